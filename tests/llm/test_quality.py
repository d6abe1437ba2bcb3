import re
from collections import Counter

from pyspark.sql import functions as F

from logweave.llm.quality import good_documents, score_quality
from tests.llm.rows import DOCS, ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORD.findall(text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often, hit = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            hit |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit))


def junk(seed):
    text = prose(seed, 150)
    return [text.replace(" ", "### "), " ".join([text.split()[0]] * 200), (text[:60] + "\n") * 20, text.replace(" ", " | ")][seed % 4]


def test_statistics_equal_a_direct_count(spark):
    texts = [*ODD_TEXTS, *[prose(s, 300, 12) for s in range(5)], "a b c\na b c\n\n a b c\n" * 3, "\n".join(prose(3, 5) for _ in range(9)), "x\u00a0y z #|"]
    got = score_quality(documents(spark, texts), carry=["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert len(got) == len(texts)
    for row in got:
        want = expected(texts[row.doc_id])
        assert tuple(row)[1:6] == want, texts[row.doc_id]
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)


def test_junk_goes_and_clean_documents_stay(spark):
    texts = [junk(s) if s % 10 == 0 or s % 15 == 1 else prose(s, 80 + s) for s in range(400)]
    docs = documents(spark, texts).withColumn("quality", F.lit("theirs"))
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {s for s in range(400) if not (s % 10 == 0 or s % 15 == 1)}


def test_clean_documents_alone_all_stay(spark):
    assert good_documents(documents(spark, [prose(s, 100) for s in range(50)])).count() == 50


def test_no_documents(spark):
    assert score_quality(spark.createDataFrame([], DOCS)).count() == 0
