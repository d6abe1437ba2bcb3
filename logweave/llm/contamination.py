"""Benchmark decontamination: find test phrases in training documents.

Each shard of documents gets an FM-index over its words, in which all windows
of the benchmark are searched at once. The occurrences are located and merged
into spans of words to remove.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.batches import by_size
from logweave.llm.fm_index import FmIndex

WINDOW = 13
SHARD_BYTES = 16 << 20          # text indexed at a time
BENCHMARK_BYTES = 16 << 20      # benchmark text searched in one pass
SEARCHED = 1 << 16              # windows searched at a time

#: Lower-cases ASCII letters; everything but digits, letters and non-ASCII bytes becomes a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


@dataclass
class Windows:
    """The different windows of one length, by where they first begin in the row of all words, and the items that hold each."""

    begin: np.ndarray
    cuts: np.ndarray        # where each window's items begin and end in ``holders``
    holders: np.ndarray     # numbers of items


@dataclass
class Phrases:
    """Benchmark items as one row of word numbers, and their windows by length."""

    words: dict[bytes, int]
    row: np.ndarray
    items: list[str]
    windows: dict[int, Windows]


def window_ranks(row: np.ndarray, width: int) -> np.ndarray:
    """Equal numbers for equal windows, from each position; made of those of half the width."""
    rank, size = np.unique(row, return_inverse=True)[1], 1
    while size < width:
        step = min(size, width - size)
        rank = np.unique(rank[:len(rank) - step] * len(row) + rank[step:], return_inverse=True)[1]
        size += step
    return rank


def phrases(items: list[tuple[str, bytes]], window: int) -> Phrases:
    words: dict[bytes, int] = {}
    numbers = [np.array([words.setdefault(w, len(words) + 1) for w in split_words(text)], np.int32) for _, text in items]
    row = np.concatenate([np.zeros(0, np.int32), *numbers])
    sizes = np.array([len(n) for n in numbers], np.int64)
    first, widths = np.cumsum(sizes) - sizes, np.minimum(sizes, window)
    found = {}
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        counts = sizes[own] - width + 1
        item = np.repeat(own, counts)
        begin = np.repeat(first[own] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        rank = window_ranks(row, width)[begin]
        order = np.lexsort((item, rank))
        rank, item, begin = rank[order], item[order], begin[order]
        new = np.concatenate(([True], rank[1:] != rank[:-1]))
        kept = new | np.concatenate(([True], item[1:] != item[:-1]))        # an item holds a window once
        cuts = np.append(np.flatnonzero(new[kept]), kept.sum())
        found[width] = Windows(begin[new].astype(np.int32), cuts, item[kept].astype(np.int32))
    return Phrases(words, row, [item for item, _ in items], found)


def find(texts: list[bytes | None], sought: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[set[str]]]:
    """Index the texts and search them for all phrases.

    Returns the end of each text in the row of all words; starts and ends of
    the occurrences there; and the items that occur in each text.

    Only stretches of words that the benchmark also uses are indexed, if they
    are as long as its shortest window: no occurrence can lie elsewhere.
    """
    lengths, numbers = [], []
    for text in texts:
        words = split_words(text)
        lengths.append(len(words))
        numbers.append(np.fromiter(map(sought.words.get, words, repeat(0)), np.int64, len(words)))
        numbers.append(np.zeros(1, np.int64))       # no occurrence crosses documents
    ends = np.cumsum(lengths)
    row = np.concatenate(numbers) if numbers else np.zeros(0, np.int64)
    items: list[set[str]] = [set() for _ in texts]
    known = np.flatnonzero(np.diff(np.concatenate(([0], row != 0, [0])).astype(np.int8)))
    starts, stops = known[::2], known[1::2]
    long = stops - starts >= min(sought.windows, default=1)
    starts, stops = starts[long], stops[long]
    if not len(starts) or not sought.windows:
        return ends, np.zeros(0, np.int64), np.zeros(0, np.int64), items
    sizes = stops - starts + 1                      # with the separator that follows
    at = np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
    index = FmIndex(row[at])
    begun, ended = [], []
    for width, windows in sought.windows.items():
        for part in range(0, len(windows.begin), SEARCHED):
            low, high = index.search(sought.row[windows.begin[part:part + SEARCHED, None] + np.arange(width)])
            count = high - low
            which = np.repeat(np.arange(len(count)), count) + part
            rows = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
            place = at[index.locate(rows)]
            text_of = np.searchsorted(ends + np.arange(1, len(ends) + 1), place, side="right")
            for doc, w in {*zip(text_of.tolist(), which.tolist())}:
                items[doc].update(sought.items[k] for k in windows.holders[windows.cuts[w]:windows.cuts[w + 1]].tolist())
            begun.append(place - text_of)               # without the separators between documents
            ended.append(place - text_of + width)
    return ends, np.concatenate(begun), np.concatenate(ended), items


def merge_spans(starts: np.ndarray, ends: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite overlapping and adjacent spans that lie between the same two edges."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    part = np.searchsorted(edges, starts, side="right")
    new = np.flatnonzero(np.concatenate(([True], (starts[1:] > ends[:-1]) | (part[1:] != part[:-1]))))
    return starts[new], ends[np.append(new[1:], len(ends)) - 1]


def _search_pass(docs: DataFrame, items: list[tuple[str, bytes]], window: int, columns: list[str]) -> DataFrame:
    """Add what one part of the benchmark finds to ``spans`` and ``items``; return ``columns``."""
    sought = docs.sparkSession.sparkContext.broadcast(phrases(items, window))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, "text", SHARD_BYTES):
                ends, starts, stops, items = find(batch.column("text").to_pylist(), sought.value)
                first = np.concatenate(([0], ends[:-1]))
                for k, (known, had) in enumerate(zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())):
                    if known:
                        starts = np.concatenate((starts, first[k] + [s["start"] for s in known]))
                        stops = np.concatenate((stops, first[k] + [s["end"] for s in known]))
                        items[k].update(had)
                starts, stops = merge_spans(starts, stops, ends)
                doc = np.searchsorted(ends, starts, side="right")
                offsets = pa.array(np.searchsorted(doc, np.arange(len(ends) + 1)), pa.int32())
                pairs = pa.StructArray.from_arrays([pa.array(starts - first[doc]), pa.array(stops - first[doc])], ["start", "end"])
                new = {"n_words": pa.array(ends - first, pa.int64()), "spans": pa.ListArray.from_arrays(offsets, pairs),
                       "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in columns], columns)

    return docs.mapInArrow(search, docs.select(columns).schema)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", carry: list[str] | None = None, window: int = WINDOW) -> DataFrame:
    """Mark the words of each document that repeat a window of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, ASCII letters
    lower-cased. A window is ``window`` consecutive words of an item, or all
    words of a shorter item. Returns per row of ``docs``: the columns named by
    ``carry`` (default all) in the struct ``row``; ``n_words``; ``spans``, the
    merged word ranges to remove (end exclusive); ``n_hit``, the words in them;
    ``items``, the ids of the items found, as sorted strings; and
    ``contaminated``: at least a twentieth of the words are hit.

    Null texts have no words, and items without words, text or id find
    nothing. The documents are never shuffled. The benchmark is sent to all
    tasks in parts of about ``BENCHMARK_BYTES``, each searched in a pass of its own.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("binary").alias("text")) \
        .dropna().distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / BENCHMARK_BYTES))
    row = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)]).alias("row")
    found = docs.select(row, F.col(text_col).cast("binary").alias("text"), F.lit(None).cast("long").alias("n_words"),
                        F.lit(None).cast("array<struct<start:long,end:long>>").alias("spans"),
                        F.lit(None).cast("array<string>").alias("items"))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        columns = [c for c in found.columns if c != "text" or part < parts - 1]
        found = _search_pass(found, [(r.item, bytes(r.text)) for r in own], window, columns)
    hit: Column = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("row", "n_words", "spans", hit.alias("n_hit"), "items") \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def uncontaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; the others stay as they are."""
    return find_benchmark_text(docs, benchmark).where(~F.col("contaminated")).select("row.*")
