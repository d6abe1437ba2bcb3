"""Exact substring deduplication: remove text that stands word for word earlier in the corpus.

Two suffixes that agree in their first ``length`` bytes belong together in the
suffix order. The suffixes are cut into blocks by a cover sample (see
:mod:`suffix_cover`), and the blocks are sorted one bucket at a time, by the
hash of their sample position and then of all their text. A block whose text
stands earlier is repeated as a whole. Only where blocks share a sample position
but not all their text are single suffixes told apart, in a second sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.batches import by_size
from logweave.llm.storage import stored
from logweave.llm.suffix_cover import GRAM, blocks, string_hashes

PIECE = 1 << 20             # bytes of a text hashed at a time
BATCH_BYTES = 4 << 20       # text whose records are held at a time
BUCKETS = 2                 # for each shuffle partition, at least
BUCKET_BYTES = 32 << 20     # records sorted at a time, about
BROADCAST_BYTES = 64 << 20

RECORD = np.dtype([("sample", "<u8"), ("text", "<u8"), ("doc", "<i8"), ("begin", "<i4"), ("end", "<i4")])


def _pack(records: np.ndarray) -> bytes:
    """Records column by column and compressed; what columns have in common takes no room."""
    columns = records["sample"], records["text"] ^ records["sample"], records["doc"], records["begin"], records["end"] - records["begin"]
    return zstandard.compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns), 1)


def _unpack(packed: bytes) -> np.ndarray:
    data = zstandard.decompress(packed)
    records, at = np.empty(len(data) // RECORD.itemsize, RECORD), 0
    for name in RECORD.names:
        records[name] = np.frombuffer(data, RECORD[name], len(records), at)
        at += len(records) * RECORD[name].itemsize
    records["text"] ^= records["sample"]
    records["end"] += records["begin"]
    return records


def _pieces(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(len(data) - length + 1, 0), PIECE):
        yield at, data[at:at + PIECE + length - 1]


def _block_records(doc: int, text: bytes, length: int) -> Iterator[np.ndarray]:
    for at, data in _pieces(text, length):
        begin, end, sample, whole = blocks(data, length)
        found = np.empty(len(begin), RECORD)
        found["sample"], found["text"], found["doc"], found["begin"], found["end"] = sample, whole, doc, begin + at, end + at
        yield found


def _single_records(doc: int, text: bytes, open_: list[dict], length: int) -> Iterator[np.ndarray]:
    wanted = np.zeros(max(len(text) - length + 1, 0), bool)
    for block in open_:
        wanted[block["begin"]:block["end"]] = True
    for at, data in _pieces(text, length):
        starts = np.flatnonzero(wanted[at:at + PIECE])
        if len(starts):
            found = np.empty(len(starts), RECORD)
            found["text"] = string_hashes(data, length)[starts]
            found["sample"], found["doc"], found["begin"], found["end"] = found["text"], doc, starts + at, starts + at + 1
            yield found


def judge(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort records and tell repeats from firsts.

    Returns the first record of each text, whether another text shares its
    sample, and the records that repeat an earlier one. Equal records of one
    place, from repeated rows, are one.
    """
    records = records[np.lexsort((records["begin"], records["doc"], records["text"], records["sample"]))]
    new_sample = np.concatenate(([True], records["sample"][1:] != records["sample"][:-1]))[:len(records)]
    new_text = new_sample | np.concatenate(([True], records["text"][1:] != records["text"][:-1]))[:len(records)]
    first = records[new_text]
    of = first[np.cumsum(new_text) - 1]
    repeats = records[(of["doc"] != records["doc"]) | (of["begin"] != records["begin"])]
    sample = np.cumsum(new_sample)[new_text] - 1
    return first, np.bincount(sample)[sample] > 1 if len(first) else np.zeros(0, bool), repeats


PLACES = "kind string, doc long, begin int, end int"


def _places(kind: str, records: np.ndarray) -> list[pa.Array]:
    return [pa.array([kind] * len(records), pa.string()), *(pa.array(np.ascontiguousarray(records[c])) for c in ("doc", "begin", "end"))]


def _sort_buckets(texts: DataFrame, length: int, n_records: int) -> DataFrame:
    """Sort all records bucket by bucket; return ``repeat`` and ``open`` places.

    ``texts`` has ``doc``, ``text`` and ``open``: null to cut the text into
    blocks, else the blocks of which single strings are wanted. Each batch of
    texts is judged by itself first, so that text repeated in very many
    documents reaches its bucket once a batch; what that settles travels in
    buckets of its own, with negative numbers. ``n_records``, about as many as
    there will be, decides the number of buckets, so that none outgrows memory.
    """
    n_buckets = max(BUCKETS * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                    n_records * RECORD.itemsize // BUCKET_BYTES)

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_size(whole, "text", BATCH_BYTES)):
            found = [np.zeros(0, RECORD)]
            for doc, text, open_ in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                found += _single_records(doc, text.as_py(), open_.as_py(), length) if open_.is_valid else _block_records(doc, text.as_py(), length)
            first, _, repeats = judge(np.concatenate(found))
            bucket = (first["sample"] >> np.uint64(32)).astype(np.int64) * n_buckets >> 32
            cuts = np.searchsorted(bucket, np.arange(n_buckets + 1))        # the records are in order of their sample
            filled = np.flatnonzero(cuts[1:] > cuts[:-1])
            packed = [_pack(first[cuts[k]:cuts[k + 1]]) for k in filled]
            settled = -1 - batch.column(0)[0].as_py() % n_buckets       # spread over as many negative numbers
            yield pa.RecordBatch.from_arrays([pa.array([*filled, *([settled] if len(repeats) else [])], pa.int32()),
                                              pa.array(packed + ([_pack(repeats)] if len(repeats) else []), pa.binary())], ["bucket", "records"])

    def sort_bucket(table: pa.Table) -> pa.Table:
        records = np.concatenate([_unpack(r.as_buffer()) for r in table.column("records")])
        if table.column("bucket")[0].as_py() < 0:
            parts = [_places("repeat", records)]
        else:
            first, shared, repeats = judge(records)
            parts = [_places("repeat", repeats), _places("open", first[shared])]
        return pa.table([pa.concat_arrays(c) for c in zip(*parts)], ["kind", "doc", "begin", "end"])

    return texts.mapInArrow(hash_texts, "bucket int, records binary").groupBy("bucket").applyInArrow(sort_bucket, PLACES)


def _by_document(places: DataFrame, reach: int) -> DataFrame:
    """``doc`` and ``spans``: the united places of each document, each with ``reach`` bytes more."""
    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            rows = []
            for spans in batch.column(1):
                begin, end = (spans.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(begin)
                begin, end = begin[order], np.maximum.accumulate(end[order] + reach)
                new = np.flatnonzero(np.concatenate(([True], begin[1:] > end[:-1])))
                rows.append([{"begin": a, "end": b} for a, b in zip(begin[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc", "spans"])

    return places.groupBy("doc").agg(F.collect_list(F.struct("begin", "end")).alias("spans")) \
        .mapInArrow(unite, "doc long, spans array<struct<begin:int,end:int>>")


def _small(spans: DataFrame) -> DataFrame:
    """Mark a stored table of spans for broadcast if it is small enough."""
    size = spans.agg(F.sum(F.size("spans") * 8 + 40)).first()[0] or 0
    return F.broadcast(spans) if size <= BROADCAST_BYTES else spans


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier.

    Texts are UTF-8 bytes. Earlier means in a document with a smaller id, or
    further up in the same one; strings do not cross documents, may overlap,
    and are judged on the input. Returns one row per row of ``docs``: the id,
    ``n_bytes``, ``spans`` (the removed runs, end exclusive), ``n_removed`` and
    ``kept`` (the remaining bytes). Null texts are empty. Ids are integers and
    unique; repeated rows count as one document, and rows without an id are
    returned whole.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    judged = texts.where("doc IS NOT NULL")
    opened = F.lit(None).cast("array<struct<begin:int,end:int>>").alias("open")
    n_bytes = judged.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 2 * n_bytes // max(length - GRAM + 2, 2)         # the smallest of so many hashes changes about as often
    places = stored(_sort_buckets(judged.select("doc", "text", opened), length, n_blocks), "suffix-blocks")
    open_ = stored(_by_document(places.where("kind = 'open'"), 0), "open-blocks")
    n_open = open_.agg(F.sum(F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"]))).first()[0] or 0
    single = _sort_buckets(judged.join(_small(open_), "doc").select("doc", "text", F.col("spans").alias("open")), length, n_open)
    spans = stored(_by_document(places.where("kind = 'repeat'").union(single.where("kind = 'repeat'")), length - 1), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_size(whole, "text", BATCH_BYTES)):
            kept = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data, at, parts = text.as_buffer(), 0, []
                for span in spans or []:
                    parts.append(data[at:span["begin"]])
                    at = span["end"]
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array([len(t.as_buffer()) for t in batch.column("text")], pa.int64()),
                                              batch.column("spans"), pa.array(kept, pa.binary())], ["doc", "n_bytes", "spans", "kept"])

    return texts.join(_small(spans), "doc", "left").select("doc", "text", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")) \
        .mapInArrow(cut, "doc long, n_bytes long, spans array<struct<begin:int,end:int>>, kept binary") \
        .select(F.col("doc").alias(id_col), "n_bytes", "spans", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "kept")
