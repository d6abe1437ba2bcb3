"""Best-fit packing: whole documents in as few training sequences as possible.

Pieces are placed in the order of falling length, each into the sequence with the
least room that still takes it. Only lengths matter for this, so the placement is
worked out from the number of pieces of each length in the whole corpus: equal
pieces that go to sequences with equal room are placed together. The result is a
short table of where the first, second, ... piece of each length goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.batches import by_size
from logweave.llm.byte_tokens import ByteTokenizer
from logweave.llm.storage import stored

END = 0                     # follows every document
SLICE_BYTES = 8 << 20       # text tokenised at a time
BROADCAST_ROWS = 300_000    # of six numbers each


class OpenSequences:
    """Sequences that are not full, by the room left in them.

    A segment tree over all possible rooms counts the runs of sequences below
    each node, so the tightest fit is found in logarithmic time.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.tree[node] += change
            node >>= 1

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` sequences, numbered from ``first``, with ``room`` left each."""
        if room and count:
            self.runs.setdefault(room, []).append((first, count))
            self._count(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        """Remove one run of sequences with exactly this room: its first number and its count."""
        self._count(room, -1)
        return self.runs[room].pop()

    def tightest(self, need: int) -> int | None:
        """The smallest room of at least ``need`` that a sequence has."""
        node = self.leaves + need
        if not self.tree[node]:
            while node & 1 or not self.tree[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        return node - self.leaves


def placement(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where best-fit decreasing puts ``counts[size]`` pieces of each size.

    Rows ``(size, low, high, sequence, each, offset)``: of the pieces of this
    size, those numbered from ``low`` to before ``high`` fill the sequences from
    ``sequence`` on, ``each`` to a sequence, starting at ``offset``. The number
    of rows is bounded by ``length``, not by the pieces.
    """
    opened, rooms, rows = 0, OpenSequences(length), []
    for size in sorted(counts, reverse=True):
        low = 0
        while low < counts[size]:
            room = rooms.tightest(size)
            if room is None:
                room, first = length, opened
                count = -(-(counts[size] - low) // (length // size))
                opened += count
            else:
                first, count = rooms.take(room)
            each = room // size         # the sequence just used stays the tightest until it is too full
            placed = min(counts[size] - low, count * each)
            full, rest = divmod(placed, each)
            rows.append((size, low, low + placed, first, each, length - room))
            rooms.add(room - each * size, first, full)
            rooms.add(room - rest * size, first + full, int(rest > 0))
            untouched = full + (rest > 0)
            rooms.add(room, first + untouched, count - untouched)
            low += placed
    return rows


_TOKENIZERS: dict[str, ByteTokenizer] = {}      # kept by a Python worker from task to task


def cut_documents(docs: DataFrame, tokenizer_file: str, length: int, id_col: str, text_col: str) -> DataFrame:
    """The pieces of all documents: ``id``, ``piece``, ``start``, ``length``, ``ids``, and ``nth`` of this length in its ``part``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _TOKENIZERS.get(definition.value) or _TOKENIZERS.setdefault(definition.value, ByteTokenizer(definition.value))
        part, seen, end = TaskContext.get().partitionId(), [0] * (length + 1), np.array([END], "<u4").tobytes()
        for whole in batches:
            for batch in by_size(whole, "text", SLICE_BYTES):
                rows, piece, start, size, ids, nth = [], [], [], [], [], []
                for row, text in enumerate(batch.column("text")):
                    data = tokenizer.ids(text.as_py()).astype("<u4", copy=False).tobytes() + end
                    n = len(data) // 4
                    edges = [0, *range(n % length or length, n + 1, length)]
                    for k, (a, b) in enumerate(zip(edges, edges[1:])):
                        rows.append(row)
                        piece.append(k)
                        start.append(a)
                        size.append(b - a)
                        ids.append(data[4 * a:4 * b])
                        nth.append(seen[b - a])
                        seen[b - a] += 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows, pa.int32())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(size, pa.int64()), pa.array(ids, pa.binary()), pa.array([part] * len(rows), pa.int32()), pa.array(nth, pa.int64())],
                    ["id", "piece", "start", "length", "ids", "part", "nth"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .mapInArrow(of_batches, f"id {kind}, piece int, start long, length long, ids binary, part int, nth long")


def pack_best_fit(docs: DataFrame, tokenizer_file: str, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens, cutting only those that are longer.

    A row per piece of a document: the id; ``piece``, counted from 0; ``start``,
    its first token's place in the document; ``length``; ``ids`` (binary,
    little-endian unsigned 32-bit numbers); ``sequence_id``; and ``offset``, its
    place in the sequence. Of a document that is cut, the first piece may be
    short. Null and empty texts are a single end mark. Repeated rows are packed
    each, rows without an id too. An empty table gives no pieces.

    The driver gets one number per length. Pieces are numbered by adding up the
    counts of their length over the partitions of the stored, tokenised table.
    """
    spark = docs.sparkSession
    pieces = stored(cut_documents(docs, tokenizer_file, length, id_col, text_col), "best-fit-pieces")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
                    .withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "best-fit-counts")
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(placement(totals, length), "length long, low long, high long, sequence long, each long, at long")
    places = stored(counts.join(F.broadcast(plan), "length").where("low < base + n AND high > base")
                    .select("part", "length", "low", "high", "base", "sequence", "each", "at"), "best-fit-places")
    places = F.broadcast(places) if places.count() <= BROADCAST_ROWS else places
    nth = F.col("base") + F.col("nth")
    within = nth - F.col("low")
    return pieces.join(places, ["part", "length"]).where((nth >= F.col("low")) & (nth < F.col("high"))) \
        .select(F.col("id").alias(id_col), "piece", "start", "length", "ids", (F.col("sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
                (F.col("at") + within % F.col("each") * F.col("length")).alias("offset"))
