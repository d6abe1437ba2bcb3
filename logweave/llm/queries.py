"""The operators applied to the stored tables, with production settings."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logweave.llm import (best_fit, contamination, language, line_dedup, packing, periodic_runs, quality, simhash, substring_dedup,
                          token_alignment, url_rules, warc)
from logweave.llm.batches import by_size
from logweave.llm.storage import stored
from logweave.session import fresh_dir
from logweave.sources.tables import read_table

URL_RULES = """SELECT * FROM VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block') AS rules (host, path, verdict)"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the site rules allow, before anything is read from them."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), spark.sql(URL_RULES))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text statistics and whether it is good enough to train on."""
    scored = quality.score_quality(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return scored.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    found = contamination.find_benchmark_text(read_table(spark, data_dir, "documents"),
                                              read_table(spark, data_dir, "benchmark"), carry=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of a document lies in the training sequences, with a checksum of its tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(docs, tokenizer).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                                                "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to compressed web archives and read the records back."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path, payloads=False)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"), "problem")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    learned = language.profiles(docs.where(~language.held_out(F.col("doc_id"))))
    unlabelled = docs.select(F.struct("doc_id", language.held_out(F.col("doc_id")).alias("held_out")).alias("row"), "text")
    return language.identify(unlabelled, learned, "row").select("row.*", "lang_pred", "score")


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the lines that an earlier document or line has too, up to two edits."""
    docs = read_table(spark, data_dir, "documents")
    found = line_dedup.repeated_lines(docs).withColumnRenamed("id", "doc_id")
    return docs.select("doc_id").join(found, "doc_id", "left") \
        .select("doc_id", F.coalesce(F.size("repeats"), F.lit(0)).alias("n_repeats"), "repeats")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of earlier text, and a digest of the rest."""
    found = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def best_fit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into as few sequences of 2048 tokens as best fit finds, with a checksum of each piece's tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return best_fit.pack_best_fit(read_table(spark, data_dir, "documents"), tokenizer) \
        .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


@F.arrow_udf(StringType())
def groups_digest(a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array) -> pa.Array:
    """SHA-256 of each text's groups of aligned tokens; empty without tokens."""
    whole = pa.RecordBatch.from_arrays([a_ids, b_ids, steps], ["a_ids", "b_ids", "steps"])
    return pa.array([t and hashlib.sha256(t).hexdigest() or "" for part in by_size(whole, "steps", token_alignment.SLICE_BYTES)
                     for t in token_alignment.group_texts(part)], pa.string())


def tokenizer_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens correspond in each document, and how usual these pairs of tokens are in all documents."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = stored(token_alignment.align(read_table(spark, data_dir, "documents"), *files), "aligned-tokens", compression="zstd")
    scored = token_alignment.score_alignments(aligned, stored(token_alignment.pair_counts(aligned), "token-pairs"))
    return scored.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         groups_digest("a_ids", "b_ids", "steps").alias("groups_sha256"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the longest one, and digests of all and of the text without them."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = periodic_runs.find_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
