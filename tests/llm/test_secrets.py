import random

from pyspark.sql import functions as F

from logweave.llm import secrets
from tests.llm.rows import DOCS, ODD_TEXTS, documents, prose


def made_up(seed):
    """A text with a made-up finding of one of five kinds, and whether it is a secret."""
    rng = random.Random(seed)
    digits = "".join(rng.choices("0123456789abcdef", k=rng.choice((32, 40))))
    kinds = [(f'api_key = "{digits}"', True), (f"password: '{digits[:24].upper()}9'", True), (f"see commit {digits}", False),
             (f"write to anna.{seed}@mail{seed}.example.com", False), ('token = "example-1234567890-xxxx"', False)]
    finding, secret = kinds[seed % 5]
    return f"{prose(seed, 30)} {finding} {prose(seed + 1, 30)}", secret


def test_candidates_are_found_in_whole_texts(spark):
    texts = [*ODD_TEXTS, "a" * 16, "1" * 15, "1" * 16, "first 0123456789abcdef\n'x0123456789abcdef' last", prose(1, 9000) + " id=0123456789abcdef"]
    got = secrets.find_candidates(documents(spark, texts)).collect()
    n = len(ODD_TEXTS)
    assert sorted((r.id, r.word_no, r.value, r.quoted) for r in got) == [
        (n + 2, 0, "1" * 16, False), (n + 3, 1, "0123456789abcdef", False), (n + 3, 2, "x0123456789abcdef", True),
        (n + 4, 9000, "id=0123456789abcdef", False)]
    assert {(r.before, r.after) for r in got if r.id == n + 3} == {("first", "'x0123456789abcdef' last"), ("first 0123456789abcdef", "last")}


def test_every_value_in_a_word_and_short_passwords_are_candidates(spark):
    key = "wJalrXUtnFEMIK7MDENGbPxRfiCYzz1"      # made up for the test, like the passwords
    texts = [f'AWS_SECRET_ACCESS_KEY="{key}"', f'{{"a":"{key}","b":"{key}2"}}', 'password = "Summer2024!"', '{"password":"hunter"}', "plain words"]
    got = secrets.find_candidates(documents(spark, texts)).collect()
    assert sorted((r.id, r.value) for r in got) == [(0, key), (1, key), (1, f"{key}2"), (2, "Summer2024!"), (3, "hunter")]


def test_held_out_findings_are_told_apart(spark):
    rows = [made_up(s) for s in range(400)]
    docs = documents(spark, [t for t, _ in rows]).withColumn("value", F.lit("x")).withColumn("features", F.lit(1))
    truth = spark.createDataFrame([(i, s) for i, (_, s) in enumerate(rows)], "id long, is_secret boolean")
    labelled = secrets.find_candidates(docs.where("doc_id < 250")).join(truth, "id", "left")
    got = {r.doc_id: r for r in secrets.scan(docs, labelled).collect()}
    assert len(got) == 400 and all(0 <= r.probability <= 1 for r in got.values())
    right = [got[i].is_secret == rows[i][1] for i in range(250, 400)]
    assert sum(right) >= 0.97 * len(right)
    assert secrets.scan(spark.createDataFrame([], DOCS), labelled).count() == 0


def test_frequent_words_are_counted_before_they_are_looked_up(spark, monkeypatch):
    plans = {}

    def seen(df, name, store=secrets.stored):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return store(df, name)

    monkeypatch.setattr(secrets, "stored", seen)
    docs = documents(spark, ["the server server"] * 5 + ["the rare word"] * 4 + [None])
    findings = spark.createDataFrame([("server-1-rare-2-other",)], "value string")
    assert [r.word for r in secrets.dictionary(findings, docs).collect()] == ["server"]
    assert plans["dictionary"].index("Join") < plans["dictionary"].index("Aggregate")
