import random

import numpy as np
import pytest

from logweave.llm import periodic_runs as P
from tests.llm.rows import DOCS, ODD_TEXTS, documents


def compared(words):
    """The runs found by comparing all words at every distance: start, end and period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    return sorted((a, b, p) for (a, b), p in found.items())


def looping_words(rng):
    size, kinds = rng.choice([0, 1, 5, 6, 7, 20, 60, 200, 600]), rng.choice([1, 2, 3, 50])
    words = [rng.randrange(kinds) for _ in range(size)]
    for _ in range(rng.randrange(4) if size > 8 else 0):
        start = rng.randrange(size)
        period = rng.randint(1, max(1, (size - start) // 3))
        for k in range(start + period, start + rng.randint(0, size - start)):
            words[k] = words[k - period]
    return words


def test_runs_equal_a_comparison_of_all_words():
    rng = random.Random(3)
    for _ in range(600):
        texts, want, begin = [looping_words(rng) for _ in range(rng.randint(1, 4))], [], 0
        for words in texts:
            want += [(a + begin, b + begin, p) for a, b, p in compared(words)]
            begin += len(words)
        assert P.runs_of(np.array(sum(texts, []), np.int64), np.array(list(map(len, texts)))) == sorted(want)


@pytest.mark.parametrize("n", [2, 8, 128, 256, 2048, 1 << 16])
def test_transform_gives_exact_products(n):
    rng = np.random.default_rng(n)
    block, window = rng.integers(0, 2, (2, n // 2)).astype(float), rng.integers(0, 2, (2, n)).astype(float)
    assert (np.mod(P.restore(P.transform(block, n), n)[:, :n // 2], P.PRIME) == block).all()
    products = np.mod(P.restore(P._reduced(P.transform(block, n, inverse=True) * P.transform(window, n)), n), P.PRIME)
    for k in {0, 1, n // 4, n // 2 - 1}:
        assert (products[:, k] == (block * window[:, k:k + n // 2]).sum(axis=1)).all()


def test_periods_longer_than_the_longest_block(monkeypatch):
    monkeypatch.setattr(P, "LONGEST_BLOCK", 8)
    rng = np.random.default_rng(5)
    words = np.concatenate([rng.integers(0, 90, 77), np.tile(rng.integers(0, 90, 61), 5), rng.integers(0, 90, 40)])
    assert P.runs_of(words, np.array([len(words)])) == compared(words.tolist())


def test_texts_lose_what_runs_repeat(spark):
    texts = [*ODD_TEXTS, "so it is  " + "on and\n" * 4 + "off", "la " * 6, "la " * 5, "a b a b a b a b b b b b b", "x " + "é ü " * 40_000]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in P.find_runs(docs.union(docs).repartition(3)).collect()}
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [tuple(r) for r in rows[k].runs]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert rows[k].n_words == len(words)
        assert rows[k].collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
        if len(words) < 1000:
            assert runs == [(a, b - a, p) for a, b, p in compared(words)]
    n = len(ODD_TEXTS)
    assert rows[n].collapsed == "so it is on and off" and [tuple(r) for r in rows[n].runs] == [(3, 8, 2)]
    assert [len(rows[n + k].runs) for k in (1, 2, 3, 4)] == [1, 0, 2, 1]
    assert rows[n + 4].collapsed == "x é ü"


def test_no_documents(spark):
    assert P.find_runs(spark.createDataFrame([], DOCS)).count() == 0
