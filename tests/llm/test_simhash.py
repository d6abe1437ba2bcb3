import random

import xxhash
from pyspark.sql import functions as F

from logweave.llm.components import components
from logweave.llm.simhash import distinct_documents, near_duplicates
from tests.llm.rows import DOCS, ODD_TEXTS, documents, prose


def expected_print(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    values = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def groups(n, linked):
    """The smallest member of each number's group."""
    root = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b):
                x, y = root[a], root[b]
                root = [min(x, y) if r in (x, y) else r for r in root]
    return root


def texts():
    rng, out = random.Random(5), [*ODD_TEXTS]
    for seed in range(25):
        words = prose(seed, 60 + 200 * (seed % 3)).split()
        out.append(" ".join(words))
        for _ in range(5):      # edited copies, some of them copies of a copy
            words[rng.randrange(len(words))] = "edited"
            out.append(" ".join(words))
    return out


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = texts()
    prints = [expected_print(t) for t in rows]
    want = groups(len(rows), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len({p for p in prints}) > len(set(want)) > 25
    docs = documents(spark, rows).withColumn("bits", F.lit(1)).withColumn("component_id", F.lit("x"))
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (p, r) for i, (p, r) in enumerate(zip(prints, want))}
    kept = distinct_documents(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_chain_a_star_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(1000 + i, 999) for i in range(300)]
    rows = spark.createDataFrame([*chain, *star, (5, 5), (None, 3), (7, None), (1001, 999)], "x long, y long")
    got = {r.vertex: r.root for r in components(rows).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 999 for i in range(999, 1300)}}


def test_documents_without_an_id_stay(spark):
    docs = spark.createDataFrame([(None, prose(1, 60)), (1, prose(2, 60)), (2, prose(2, 60))], "doc_id long, text string")
    assert {r.doc_id for r in distinct_documents(docs).collect()} == {None, 1}
