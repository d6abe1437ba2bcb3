import random

import pytest
from pyspark.sql import functions as F

from logweave.llm import substring_dedup
from tests.llm.rows import DOCS, ODD_TEXTS, documents, prose


def expected(rows, length):
    seen, out = set(), {}
    for i, text in enumerate(rows):
        data = (text or "").encode()
        hit = bytearray(len(data))
        for p in range(len(data) - length + 1):
            s = data[p:p + length]
            if s in seen:
                hit[p:p + length] = b"\1" * length
            seen.add(s)
        spans = sum(1 for k, h in enumerate(hit) if h and not (k and hit[k - 1]))
        out[i] = (len(data), sum(hit), spans, bytes(b for b, h in zip(data, hit) if not h))
    return out


def texts():
    rng, out = random.Random(3), [*ODD_TEXTS, "ab" * 200, "x" * 99, "x" * 101, "é" * 80]
    passages = [prose(s, 25 + s) for s in range(6)]
    for seed in range(40):
        words = prose(seed % 25, 60 + 10 * (seed % 4)).split()
        for _ in range(seed % 3):
            words[rng.randrange(len(words))] = "edited"
        words.insert(rng.randrange(len(words)), rng.choice(passages))
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("piece, broadcast", [(1 << 20, 1 << 26), (150, -1)])
def test_removed_bytes_equal_a_direct_search(spark, monkeypatch, piece, broadcast):
    monkeypatch.setattr(substring_dedup, "PIECE", piece)
    monkeypatch.setattr(substring_dedup, "BROADCAST_BYTES", broadcast)
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 32 * piece)
    rows = [t for t in texts() if piece > 1000 or len(t or "") < 5000]
    docs = documents(spark, rows).withColumn("spans", F.lit(1)).withColumn("doc", F.lit("x")).repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == expected(rows, 100)


def test_repeated_rows_are_one_document_and_no_documents_give_none(spark):
    docs = documents(spark, [prose(1, 50), prose(1, 50)])
    got = substring_dedup.remove_repeats(docs.union(docs)).groupBy("doc_id").agg(F.collect_list("n_removed")).collect()
    n = len(prose(1, 50).encode())
    assert sorted(map(tuple, got)) == [(0, [0, 0]), (1, [n, n])]
    assert substring_dedup.remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
