import hashlib
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.llm import contamination
from logweave.llm.fm_index import FmIndex
from tests.llm.rows import DOCS, ODD_TEXTS, documents, prose

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, other in items:
        w = words(other)
        n = min(13, len(w))
        sought = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else set()
        for k in range(len(own) - n + 1 if n else 0):
            if tuple(own[k:k + n]) in sought and item is not None:
                hit |= {*range(k, k + n)}
                found.add(str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(own)


def tables(spark):
    items = [(i, prose(100 + i, 30, 60)) for i in range(12)] + [(12, "Short, item!"), (13, "tie"), (14, None), (15, "..."),
             (2, prose(102, 30, 60)), (None, "word"), (16, prose(100, 30, 60)), (17, "tie tie tie tie tie tie tie tie tie tie tie tie tie tie tie")]
    texts = [*ODD_TEXTS, *[prose(s, 200, 60) for s in range(6)], "tie " * 40, "short ITEM short item", prose(100, 30, 60).upper()]
    for k in range(12):
        own, other = prose(k, 300).split(), items[k][1].split()
        texts.append(" ".join(own[:20 * k] + other[k:k + 10 + k] + own[20 * k:]))
    return texts, items


@pytest.mark.parametrize("part_bytes, shard_bytes", [(1 << 26, 1 << 24), (600, 3000)])
def test_hits_equal_a_direct_search(spark, monkeypatch, part_bytes, shard_bytes):
    monkeypatch.setattr(contamination, "BENCHMARK_BYTES", part_bytes)
    monkeypatch.setattr(contamination, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(contamination, "SEARCHED", shard_bytes // 500)
    texts, items = tables(spark)
    docs = documents(spark, texts).withColumn("spans", F.lit(1)).withColumn("item_id", F.lit(2))
    got = contamination.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = got.select("row.doc_id", "n_words", "n_hit", F.size("items"), F.sha2(F.array_join("items", ","), 256), "contaminated").collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: expected(t, items) for i, t in enumerate(texts)}


def test_only_contaminated_documents_go(spark):
    texts, items = tables(spark)
    docs, benchmark = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    kept = contamination.uncontaminated_documents(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {i: t for i, t in enumerate(texts) if not expected(t, items)[4]}


def test_empty_tables(spark):
    none, benchmark = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_benchmark_text(none, benchmark).count() == 0
    assert [r.n_hit for r in contamination.find_benchmark_text(documents(spark, ["a b", None]), benchmark).collect()] == [0, 0]


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(0, 5, 3000), 0)
    index = FmIndex(text)
    for width in (1, 2, 5):
        phrases = np.unique(rng.integers(1, 7, (40, width)), axis=0)
        for phrase, low, high in zip(phrases, *index.search(phrases)):
            want = [i for i in range(len(text) - width + 1) if (text[i:i + width] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high))) == want


def test_windows_take_little_memory():
    items = [(str(i), prose(i, 400).encode()) for i in range(600)]
    size = sum(len(text) for _, text in items)
    tracemalloc.start()
    found = contamination.phrases(items, 13).windows[13]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found.begin) > 100_000 and peak < 25 * size
