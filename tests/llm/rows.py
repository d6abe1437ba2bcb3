"""Small tables for the operators' tests; all texts are made up."""

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, schema=DOCS):
    """A documents table with the given texts, numbered from 0."""
    return spark.createDataFrame([(i, t, "en", "src0", None if t is None else len(t)) for i, t in enumerate(texts)], schema)


def prose(seed, n_words, vocabulary=3000):
    """Words of a made-up language, with a full stop after some."""
    rng = random.Random(seed)
    words = ["".join(rng.choice(("ta", "re", "on", "li", "mé", "sur", "no")) for _ in range(1 + w % 4)) for w in
             (rng.randrange(vocabulary) for _ in range(n_words))]
    return " ".join(w + ("." if rng.random() < 0.1 else "") for w in words)


ODD_TEXTS = [None, "", " ", "\n\n", "a", "Word", "é", "\u2003", "a b", "\x00\x01", "x" * 30_000, "tie tie tie tie", "tie tie tie tie"]
