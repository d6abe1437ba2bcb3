import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

from logweave.llm import language
from tests.llm.rows import ODD_TEXTS

SYLLABLES = {"de": ("sch", "ein", "ung", "über", "der"), "fr": ("eau", "qué", "tion", "les", "oi"), "en": ("the", "ing", "tion", "wh", "ed")}


def sentence(lang, seed, n=30):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n)).capitalize() + "."


def counted(text):
    c = "".join(x if x.isalpha() else "_" for x in f"_{text.lower()}_")
    grams = [c[i:i + n] for n in (1, 2, 3) for i in range(len(c) - n + 1)]
    return Counter(g for g in grams if g.strip("_") and not (len(g) == 3 and g[1] == "_"))


def test_ngrams_equal_a_direct_count(monkeypatch):
    for piece in (1 << 20, 5):
        monkeypatch.setattr(language, "PIECE", piece)
        for text in ["", "a", "Ab ab, É1ab\n", sentence("de", 1), "𝒳 日本"]:
            codes, counts = language.ngram_counts(text)
            names = ["".join(chr(x) if x > 1 else "_" for s in (42, 21, 0) if (x := (int(c) >> s) & 0x1FFFFF)) for c in codes]
            assert dict(zip(names, counts.tolist())) == counted(text), text


def test_held_out_documents_get_their_language(spark):
    rows = [(i, sentence(lang, i), lang) for i, lang in enumerate(["de", "fr", "en"] * 60)]
    rows += [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)] + [(2000, "12 ?", "en"), (2001, None, "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("lang_pred", F.lit("theirs"))
    learned = language.profiles(docs.where(~language.held_out(F.col("doc_id"))))
    assert sorted(learned) == ["de", "en", "fr"]
    got = {r.doc_id: r for r in language.identify(docs, learned).collect()}
    assert len(got) == len(rows)
    for i, text, lang in rows:
        if not any(c.isalpha() for c in text or ""):
            assert tuple(got[i]) == (i, "und", 0.0)
        elif lang:
            assert got[i].lang_pred == lang and 0.5 < got[i].score <= 1
    folds = docs.select("doc_id", language.held_out(F.col("doc_id"))).collect()
    assert all(h == (zlib.crc32(str(i).encode()) % 5 == 0) for i, h in folds)


def test_nothing_to_learn_or_to_name(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    assert language.profiles(docs) == {}
    assert [tuple(r) for r in language.identify(docs, {}).collect()] == [(1, "und", 0.0)]
    assert language.identify(docs.limit(0), {"en": [1]}).count() == 0
