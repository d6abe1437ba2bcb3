"""Periodic runs: stretches of a text that say the same few words over and over.

A run repeats its first words at least four times. To find runs whose period lies
between a power of two and the next, texts are cut into blocks of that many
words, and each block is compared with the words one to two blocks further on.
All distances are compared at once: the squared differences between a block and
what follows it are sums and products, and the products are a convolution, which a
number-theoretic transform computes exactly. Where two blocks in a row match at the
same distance, the match is extended word by word to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.batches import by_size

PRIME, ROOT = 65537, 3          # of the transform, and a generator of its multiplicative group
DIRECT = 128                    # transforms of this length or less are one matrix product
SLICE_BYTES = 1 << 20           # text searched at a time
REPEATS, SHORTEST = 4, 6        # a run has this many periods and words, at least
LONGEST_BLOCK = PRIME // 2      # a transform has at most PRIME - 1 places


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, near zero; exact for whole numbers below 2^52."""
    return x - PRIME * np.rint(x * (1 / PRIME))


@lru_cache(maxsize=None)
def _powers(n: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """``w ** (row * column)`` for an ``n``-th root of unity ``w``."""
    w = pow(ROOT, (PRIME - 1) // n * (-1 if inverse else 1), PRIME)
    table = np.empty(n, np.float64)
    value = 1
    for k in range(n):
        table[k] = value
        value = value * w % PRIME
    return _reduced(table)[np.outer(np.arange(rows), np.arange(columns)) % n]


def transform(x: np.ndarray, n: int, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row of ``x``, filled up with zeros to ``n`` places.

    Places of long transforms come in an order of their own, which :func:`restore` expects.
    """
    if n <= DIRECT:
        return _reduced(x @ _powers(n, x.shape[1], n, inverse))
    inner = n // DIRECT
    rows = -(-x.shape[1] // inner)
    grid = x.reshape(len(x), rows, inner).transpose(0, 2, 1)
    first = _reduced(grid @ _powers(DIRECT, rows, DIRECT, inverse)) * _powers(n, inner, DIRECT, inverse)
    return transform(_reduced(first).transpose(0, 2, 1).reshape(-1, inner), inner, inverse).reshape(len(x), n)


def restore(y: np.ndarray, n: int) -> np.ndarray:
    """The rows that :func:`transform` turned into ``y``."""
    return _reduced(_restored(y, n) * pow(n, -1, PRIME))


def _restored(y: np.ndarray, n: int) -> np.ndarray:
    if n <= DIRECT:
        return _reduced(y @ _powers(n, n, n, True))
    inner = n // DIRECT
    first = _restored(y.reshape(-1, inner), inner).reshape(len(y), DIRECT, inner).transpose(0, 2, 1) * _powers(n, inner, DIRECT, True)
    return _reduced(_reduced(first) @ _powers(DIRECT, DIRECT, DIRECT, True)).transpose(0, 2, 1).reshape(len(y), n)


def block_matches(words: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks, and distances of ``block`` to before twice as much, where a block and the next match what follows.

    Words are whole numbers. For the comparison they are hashed to so few values
    that the sum of squared differences stays below the prime, so it is zero only
    if all values are equal; different words can still match.
    """
    part = min(block, LONGEST_BLOCK)            # of longer blocks the beginning is compared, in windows of its own length
    if len(words) < 3 * block:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    top = isqrt((PRIME - 1) // part)
    values = (words * np.int64(0x9E3779B97F4A7C1 | 1) >> np.int64(17)) % (top + 1)
    count, n = len(words) // block, 2 * part
    values = np.concatenate([values, np.zeros((count + 3) * block + n - len(values), np.int64)]).astype(np.float64)
    squares = np.concatenate([[0.0], np.cumsum(values * values)])
    starts = np.arange(count) * block
    heads = values[:count * block].reshape(count, block)[:, :part]
    turned = transform(heads, n, inverse=True)
    own, found = squares[starts + part] - squares[starts], []
    for ahead in range(block, 2 * block, part):
        begin = starts + ahead
        windows = np.lib.stride_tricks.sliding_window_view(values, n)[begin]
        products = restore(_reduced(turned * transform(windows, n)), n)[:, :part]
        at = begin[:, None] + np.arange(part)
        difference = _reduced(own[:, None] + squares[at + part] - squares[at] - 2 * products)
        row, place = np.nonzero(difference == 0)
        keep = place + ahead < 2 * block
        found.append((row[keep], place[keep] + ahead))
    row, distance = (np.concatenate(x) for x in zip(*found))
    key = np.sort(distance * (count + 1) + row)
    both = key[np.isin(key + 1, key, assume_unique=True)] if len(key) else key
    return both % (count + 1) * block, both // (count + 1)


def _agreeing(words: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words equal those ``distance`` further on."""
    low, high, step = at, at, 64
    while low > 0:
        a = max(0, low - step)
        differ = np.flatnonzero(words[a:low] != words[a + distance:low + distance])
        if len(differ):
            low = a + int(differ[-1]) + 1
            break
        low, step = a, 2 * step
    last, step = len(words) - distance, 64
    while high < last:
        b = min(last, high + step)
        differ = np.flatnonzero(words[high:b] != words[high + distance:b + distance])
        if len(differ):
            high += int(differ[0])
            break
        high, step = b, 2 * step
    return low, high


def runs_of(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and period of every run in texts of the given ``sizes``, whose ``words`` stand one after another.

    Words are numbers; a run ends with its text.
    """
    begins = np.cumsum(sizes) - sizes
    found: dict[tuple[int, int], int] = {}
    block = 1
    while len(long := np.flatnonzero(sizes >= max(SHORTEST, REPEATS * block))):
        # texts that are long enough, each closed by a word of its own
        places = np.concatenate([np.append(np.arange(begins[k], begins[k] + sizes[k]), -1 - k) for k in long])
        text = np.where(places < 0, places, words[places])
        starts, distances = block_matches(text, block)
        known = sorted(found)           # a longer period within a run is a multiple of the run's
        if known and len(starts):
            reach = np.maximum.accumulate([end for _, end in known])
            at = places[starts]
            before = np.searchsorted([start for start, _ in known], at, "right") - 1
            new = (before < 0) | (reach[before] < at + 2 * block + distances)
            starts, distances = starts[new], distances[new]
        done: dict[int, int] = {}
        for at, distance in zip(starts.tolist(), distances.tolist()):       # by distance, then from left to right
            if at < done.get(distance, 0):
                continue
            low, high = _agreeing(text, at, distance)
            done[distance] = max(high, at + 1)
            length = high + distance - low
            if length >= max(SHORTEST, REPEATS * distance):
                start = int(places[low])
                found.setdefault((start, start + length), distance)
        block *= 2
    return sorted((start, end, period) for (start, end), period in found.items())


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Words are separated by ASCII white space and compared as they are. A run has
    at least six words and four periods, its period is the smallest it has, and no
    word beside it continues it. Returns a row per row: the id; ``n_words``;
    ``runs``, an array of ``start`` (word number from 0), ``length`` and
    ``period``, in order of start, then period; and ``collapsed``, the words
    that no run repeats, joined by single spaces. Null and empty texts have no
    words. Runs may overlap; a word goes if any of them repeats it.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_size(whole, "text", SLICE_BYTES):
                split = [t.split() for t in batch.column("text").cast(pa.binary()).to_pylist()]
                sizes = np.fromiter(map(len, split), np.int64, len(split))
                begins = np.cumsum(sizes) - sizes
                words = pa.array([w for text in split for w in text], pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
                runs: list[list[dict]] = [[] for _ in split]
                for start, end, period in runs_of(words, sizes):
                    text = int(np.searchsorted(begins, start, "right")) - 1
                    runs[text].append({"start": start - int(begins[text]), "length": end - start, "period": period})
                for text, own in enumerate(runs):
                    if own:
                        edges = np.zeros(len(split[text]) + 1, np.int64)
                        for r in own:
                            edges[r["start"] + r["period"]] += 1
                            edges[r["start"] + r["length"]] -= 1
                        split[text] = [split[text][k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                        own.sort(key=lambda r: (r["start"], r["period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(sizes), pa.array(runs, pa.list_(kind)), pa.array([b" ".join(x) for x in split], pa.binary()).cast(pa.string())],
                    ["id", "n_words", "runs", "collapsed"])

    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    ids = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .mapInArrow(of_batches, f"id {ids}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string") \
        .withColumnRenamed("id", id_col)
