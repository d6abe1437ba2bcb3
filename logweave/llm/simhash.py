"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

A fingerprint is cut into blocks. Two fingerprints that differ in at most ``d``
bits agree on all but ``d`` of the blocks, so each is filed under every choice
of the other blocks; those that meet are verified by their Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.components import components
from logweave.llm.storage import stored

PIECE = 1 << 16     # shingles whose bits are counted at a time


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number.

    ASCII letters are lower-cased and words are separated by ASCII white
    space. A bit is set if over half of the shingles' XXH64 values have it.
    A text with fewer words is one shingle; without words the result is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), PIECE):
        values = np.array([digest(joined[a:b], seed) for a, b in zip(starts[at:at + PIECE], ends[at:at + PIECE])], "<u8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """``id`` and ``bits`` (the fingerprint as a signed long) for each row; a null text has no words."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(bits, "<u8").view("<i8"))], ["id", "bits"])

    ids = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(of_batches, f"id {ids}, bits long")


def block_masks(distance: int, spare: int = 3) -> list[int]:
    """Bit masks, one for each choice of ``spare`` of ``distance + spare`` blocks, as signed longs."""
    n = distance + spare
    edges = [round(64 * k / n) for k in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (sum(c) for c in combinations(blocks, spare))]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 2) -> DataFrame:
    """Group the documents whose fingerprints are linked by at most ``distance`` bits, directly or in steps.

    Returns one row per row of ``docs``: the id, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id of its group. Null and
    empty texts have fingerprint zero and are linked like any other. A row
    without an id takes the smallest id of its group, if there is one.

    Equal fingerprints are merged before the join, so many copies of one text
    cost one entry, and only ids and fingerprints are shuffled.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    groups = stored(prints.groupBy("bits").agg(F.min("id").alias("first_id")), "fingerprint-groups")
    masks = F.array(*[F.lit(m).cast("long") for m in block_masks(distance)])
    filed = groups.select("bits", F.posexplode(masks).alias("choice", "mask")) \
        .select("bits", "choice", F.col("bits").bitwiseAND(F.col("mask")).alias("block"))
    a, b = filed.alias("a"), filed.alias("b")
    links = a.join(b, ["choice", "block"]) \
        .where((F.col("a.bits") < F.col("b.bits"))
               & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= distance)) \
        .select(F.col("a.bits").alias("x"), F.col("b.bits").alias("y"))
    roots = components(links)
    known = groups.join(roots, groups["bits"] == roots["vertex"], "left") \
        .select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = stored(known.join(smallest, "root").select("bits", "component_id"), "fingerprint-labels")
    return prints.join(labels, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                       distance: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Ids are taken to be unique: of rows that repeat one, one stays. Rows
    without an id all stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, distance)
    first = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(id_col).distinct()
    return docs.join(first, id_col, "left_semi").dropDuplicates([id_col]).select(docs.columns) \
        .union(docs.where(F.col(id_col).isNull()))
