"""Document quality by weak supervision.

Simple rules look at a text's statistics and vote for good, vote for bad, or
abstain. Expectation-maximisation over all documents' votes estimates how often
each rule is right, without labels, and the votes weighted by that give each
document's probability of being good. Only DataFrame functions touch the texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.expressions import SPACE, bind
from logweave.llm.storage import stored

SPACE_CHARS = " \t\n\x0b\f\r"
BAD, GOOD = -1, 1

#: What every rule starts with: of (good, bad) documents, the pseudo-counts on which a vote against
#: them is cast. Rules seldom speak against a good document, but many miss a bad one. A vote for good
#: is taken to be right as often as a vote against is.
PRIOR_CAST = (0.1, 4.0)
PRIOR_SEEN = 10.0
#: Pseudo-counts of good and bad documents.
PRIOR_DOCUMENTS = (9.0, 1.0)


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found more than once in the text."""
    def covered(pairs: Column) -> Column:
        twice = F.filter(pairs, lambda p, i: (p["h"] == F.get(pairs, i - 1)["h"]) | (p["h"] == F.get(pairs, i + 1)["h"]))
        spots = F.flatten(F.transform(twice, lambda p: F.array(p["i"], p["i"] + 1, p["i"] + 2)))
        return F.size(F.array_distinct(spots)).cast("long")

    windows = F.slice(F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return bind(F.sort_array(windows), covered)


def text_statistics(text: Column) -> Column:
    """Counts of a text, as a struct of longs; all 0 for a null text.

    Words are runs of characters other than ASCII white space.
    ``word_chars``: code points in words. ``n_symbols``: characters of
    ``#*$%&|<>``. ``n_lines``: lines with a word; ``n_dup_lines``: those equal
    to an earlier line. ``n_repeat_words``: words in three-word windows that
    occur more than once. ``n_distinct``: different words.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
            _repeat_words(words).alias("n_repeat_words"))

    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
    line_counts = bind(F.coalesce(lines, F.array().cast("array<string>")), lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long")
    return F.struct(bind(words, of_words).alias("words"), line_counts.alias("lines"), symbols.alias("n_symbols"))


def votes() -> dict[str, tuple[Column, int]]:
    """The rules, over the columns of :func:`text_statistics`; each has the verdict it votes for and when it does."""
    words, lines = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_lines"), F.lit(1))
    length, symbols = F.col("word_chars") / words, F.col("n_symbols") / words
    repeats, copies, variety = F.col("n_repeat_words") / words, F.col("n_dup_lines") / lines, F.col("n_distinct") / words

    return {
        "symbols": (symbols > 0.1, BAD),
        "repeats": (repeats > 0.3, BAD),
        "copied_lines": ((copies > 0.3) & (F.col("n_dup_lines") > 3), BAD),
        "word_length": ((length > 7.5) | (length < 3), BAD),
        "variety": ((variety < 0.15) & (words >= 50), BAD),
        "prose": ((symbols < 0.02) & (repeats < 0.1) & (copies < 0.1) & length.between(3.5, 7), GOOD),
    }


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[float]]:
    """Estimate the rules' accuracies from how often each combination of votes occurs.

    A rule votes one way or abstains. Each round takes the documents' current
    probabilities of being good and counts how often every rule votes on good
    and on bad ones; the ratio of the two is what its vote weighs in the next
    round. Abstaining says nothing.

    Returns the log-odds of a good document before any vote, and what each
    rule's vote adds to it. The input has at most two to the power of the
    number of rules entries, whatever the number of documents.
    """
    sides = [v[1] for v in votes().values()]
    start = [PRIOR_CAST if side == BAD else PRIOR_CAST[::-1] for side in sides]
    prior = math.log(PRIOR_DOCUMENTS[0] / PRIOR_DOCUMENTS[1])
    added = [math.log(g / b) for g, b in start]
    for _ in range(rounds):
        good, bad = PRIOR_DOCUMENTS
        cast = [list(x) for x in start]
        for voted, n in patterns:
            share = 1 / (1 + math.exp(-prior - sum(w for w, v in zip(added, voted, strict=True) if v)))
            good, bad = good + n * share, bad + n * (1 - share)
            for k, v in enumerate(voted):
                if v:
                    cast[k][0] += n * share
                    cast[k][1] += n * (1 - share)
        prior = math.log(good / bad)
        seen = math.log((good + PRIOR_SEEN) / (bad + PRIOR_SEEN))
        added = [math.log(g / b) - seen for g, b in cast]
    return prior, added


def score_quality(docs: DataFrame, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Text statistics, ``quality`` (probability of being good) and ``kept`` for each row.

    ``carry`` names the columns to keep, each under its own name; they come
    back in the struct ``row``, so they cannot clash with the new ones.
    ``base_failed`` marks texts of fewer than 50 words, or with over half of
    the words in repeated windows; these are never kept. Others are kept if
    their quality is at least one half. Null texts have no words. An empty
    table gives an empty result.

    The texts are read once: the statistics go to a stored table, from which
    the votes are counted and the result is made.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)]).alias("row")
    counts = stored(docs.select(row, text_statistics(F.col(text_col)).alias("s")), "text-statistics") \
        .select("row", "s.words.*", "s.lines.*", "s.n_symbols")
    rules = votes()
    voted = counts.groupBy(*[when.alias(k) for k, (when, _) in rules.items()]).count().collect()  # 2 ** len(rules) at most
    prior, added = fit_votes([(tuple(r)[:-1], r["count"]) for r in voted])
    odds = F.lit(prior)
    for (when, _), weight in zip(rules.values(), added, strict=True):
        odds = odds + F.when(when, weight).otherwise(0.0)
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counts.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("base_failed", base) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that :func:`score_quality` keeps, with all their columns."""
    return score_quality(docs).where("kept").select("row.*")
