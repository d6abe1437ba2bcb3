"""Gap filling, ranking and ordered lags checked against plain Python."""

import datetime as dt
import random

from pyspark.sql import functions as F

from logweave.operators.gapfill import CHUNK_BUCKETS, carried_lag, fill_constant, fill_previous, global_rank

START = dt.datetime(2024, 1, 1)


def _brute_previous(values, n):
    out, last, seen = [], None, False
    for i in range(n):
        if i in values:
            last, seen = values[i], True
        out.append(last if seen else None)
    return out


def test_fill_previous_across_chunks(spark):
    n = CHUNK_BUCKETS * 3 + 17
    rnd = random.Random(7)
    # sparse buckets, one of them holding a null value that must be carried as null
    values = {i: float(rnd.randint(1, 100)) for i in rnd.sample(range(5, n), 40)}
    values[CHUNK_BUCKETS * 2 + 3] = None
    rows = [(START + dt.timedelta(minutes=i), v) for i, v in values.items()]
    series = spark.createDataFrame(rows, "bucket timestamp, v double")
    end = START + dt.timedelta(minutes=n - 1, seconds=30)
    got = [r.v for r in fill_previous(series, ["v"], START, end, "1 minute").orderBy("bucket").collect()]
    assert got == _brute_previous(values, n)


def test_fill_previous_with_keys(spark):
    rows = [("a", START + dt.timedelta(minutes=1), 1), ("b", START + dt.timedelta(minutes=3), 5)]
    series = spark.createDataFrame(rows, "k string, bucket timestamp, n bigint")
    end = START + dt.timedelta(minutes=4)
    got = {(r.k, r.bucket.minute): r.n for r in fill_previous(series, ["n"], START, end, "1 minute", by=("k",)).collect()}
    assert [got[("a", m)] for m in range(5)] == [None, 1, 1, 1, 1]
    assert [got[("b", m)] for m in range(5)] == [None, None, None, 5, 5]


def test_fill_constant_only_seen_keys(spark):
    rows = [("GET", START + dt.timedelta(minutes=2), 3.0)]
    series = spark.createDataFrame(rows, "method string, bucket timestamp, latency double")
    out = fill_constant(series, ["latency"], START, START + dt.timedelta(minutes=3), "1 minute", by=("method",))
    assert sorted((r.method, r.bucket.minute, r.latency) for r in out.collect()) == \
        [("GET", 0, 0.0), ("GET", 1, 0.0), ("GET", 2, 3.0), ("GET", 3, 0.0)]


def test_global_rank_matches_sort(spark):
    rnd = random.Random(3)
    rows = [(f"/p{i}", rnd.choice([None, 1.0, 2.0, float(rnd.randint(1, 50))])) for i in range(500)]
    rows.append((None, 7.0))
    df = spark.createDataFrame(rows, "page string, avg double").repartition(7)
    ranked = global_rank(df, [F.col("avg").desc_nulls_last(), F.col("page").asc_nulls_last()])
    got = [(r.page, r["rank"]) for r in ranked.orderBy("rank").collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or ""))
    assert got == [(p, i + 1) for i, (p, _) in enumerate(expected)]


def test_carried_lag_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [("f1" if i % 3 else "f2", i, rnd.randint(0, 10_000)) for i in range(1, 400) if rnd.random() < 0.7]
    df = spark.createDataFrame(rows, "path string, line_no bigint, ms bigint")
    got = {(r.path, r.line_no): r.prev for r in carried_lag(df, ["path"], "line_no", "ms", "prev", chunk_rows=16).collect()}
    for path in ("f1", "f2"):
        prev = None
        for p, n, ms in sorted(r for r in rows if r[0] == path):
            assert got[(p, n)] == prev
            prev = ms
