"""Language identification by rank-order profiles.

A text's most frequent letter n-grams, in order, are compared with those of each
language: the sum of how far every n-gram is out of place is the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP = 300           # n-grams in a profile
CHAR_BITS = 21      # of a Unicode code point; three fit into a long
GAP = 1             # stands for every character that is no letter
PIECE = 1 << 20     # characters counted at a time
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Each code point's own number if it is a letter, else ``GAP``."""
    return np.array([c if chr(c).isalpha() else GAP for c in range(0x110000)], np.int64)


def _merge(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))[:len(codes)]
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams of one to three letters, as numbers in order, and their counts.

    Letters are lower-cased. All else counts as a gap, which an n-gram may
    begin or end with but not consist of.
    """
    known = np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    for at in range(0, len(points), PIECE):
        before = min(at, 2)     # characters of the last piece that complete this one's first n-grams
        c = _letters()[points[at - before:at + PIECE]]
        one, two, three = c[before:], (c[:-1] << CHAR_BITS) | c[1:], (c[:-2] << 2 * CHAR_BITS) | (c[1:-1] << CHAR_BITS) | c[2:]
        two = two[(c[:-1] > GAP) | (c[1:] > GAP)] if before < 2 else two[1:][(c[1:-1] > GAP) | (c[2:] > GAP)]
        codes, counts = np.unique(np.concatenate((one[one > GAP], two, three[c[1:-1] > GAP])), return_counts=True)
        known = _merge(np.concatenate((known[0], codes)), np.concatenate((known[1], counts))) if at else (codes, counts)
    return known


def profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[int]]:
    """Each language's most frequent n-grams, most frequent first, from all labelled texts.

    Rows without a text or language teach nothing. Tasks add up their own
    counts before the shuffle; ``TOP`` rows a language reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple] = {}
        for batch in batches:
            found: dict[str, list] = {}
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                found.setdefault(lang, []).append(ngram_counts(text.as_py()))
            for lang, parts in found.items():
                parts.append(seen.get(lang, (np.zeros(0, np.int64),) * 2))
                seen[lang] = _merge(*map(np.concatenate, zip(*parts)))
        for lang, (codes, counts) in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)],
                                             ["lang", "ngram", "n"])

    counts = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna() \
        .mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    learned: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.rank)):
        learned.setdefault(row.lang, []).append(row.ngram)
    return learned


class Ranks:
    """The profiles as one table: where each known n-gram stands in each language."""

    def __init__(self, learned: dict[str, list[int]]):
        self.languages = sorted(learned)
        self.ngrams = np.unique(np.array([g for p in learned.values() for g in p], np.int64))
        self.places = np.full((len(self.ngrams) + 1, len(self.languages)), -1)
        for k, language in enumerate(self.languages):
            self.places[np.searchsorted(self.ngrams, learned[language]), k] = np.arange(len(learned[language]))

    def predict(self, text: str | None) -> tuple[str, float]:
        codes, counts = ngram_counts(text or "")
        if not len(codes) or not self.languages:
            return UNKNOWN, 0.0
        top = np.lexsort((codes, -counts))[:TOP]
        at = np.searchsorted(self.ngrams, codes[top])
        known = np.append(self.ngrams, -1)[at] == codes[top]
        place = self.places[np.where(known, at, -1)]
        away = np.where(place >= 0, np.abs(place - np.arange(len(top))[:, None]), TOP).sum(axis=0)
        order = np.argsort(away, kind="stable")
        nearest, next_ = away[order[0]], away[order[1]] if len(order) > 1 else TOP * len(top)
        return self.languages[order[0]], float(next_ / max(1, nearest + next_))


def identify(docs: DataFrame, learned: dict[str, list[int]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each row's text: the id, ``lang_pred`` and ``score``.

    The score compares the nearest language's distance with the next one's:
    one half if they are equal, near 1 if the nearest is far ahead. A text
    that is null or has no letter is ``und`` with score 0, as is every text if
    nothing was learned. Of equally near languages the first by name is taken.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Ranks(learned))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ranks.value.predict(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(of_batches, f"id {kind}, lang_pred string, score double") \
        .withColumnRenamed("id", id_col)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id, from which nothing is learned."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0
