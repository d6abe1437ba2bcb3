"""Approximate reports checked against brute force: percentile ranks, distinct counts, alerts."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logweave.operators import parsing as P
from logweave.operators import summaries as S
from logweave.sources import tables as T
from logweave.streaming.alerts import flag_outliers
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_within_rank_bound(spark, scale):
    reqs = P.page_requests_of(T.log_lines(spark, data_dir(scale)))
    got = {(r.window_start, r.page): r for r in S.page_latency_percentiles(reqs).collect()}
    groups = defaultdict(list)
    for r in reqs.select(
            F.timestamp_micros(F.floor(F.unix_micros("event_time") / 300_000_000) * 300_000_000).alias("w"),
            "page", "duration").collect():
        groups[(r.w, r.page)].append(r.duration)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.request_count == n
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, q, v)
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks), (key, q, v, n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_pages_within_bound(spark, scale):
    rows = T.page_measurements(spark, data_dir(scale))
    got = {r.event_date: r for r in S.distinct_pages_per_day(rows).collect()}
    exact = {r.event_date: (r.d, r.n) for r in rows.filter(F.col("page").isNotNull())
             .groupBy("event_date").agg(F.count_distinct("page").alias("d"), F.count("*").alias("n")).collect()}
    assert set(got) == set(exact)
    for day, (d, n) in exact.items():
        assert got[day].rows == n
        if d <= 100:
            assert got[day].distinct_pages == d
        else:
            assert abs(got[day].distinct_pages - d) <= 0.05 * d


def test_distinct_pages_small_days_are_exact(spark):
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame([(day, f"/p{i % 37}") for i in range(500)] + [(day, None)],
                                 "event_date date, page string")
    r = S.distinct_pages_per_day(rows).first()
    assert (r.distinct_pages, r.rows) == (37, 500)


def test_flag_outliers_against_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    counts = [10, 12, 11, 9, 10, 11, 10, 50, 12, 11]
    series = spark.createDataFrame([(base + dt.timedelta(minutes=5 * i), "ERROR", c) for i, c in enumerate(counts)],
                                   "window_end timestamp, level string, event_count bigint")
    flagged = [r.event_count for r in flag_outliers(series, "level", "event_count",
                                                    history=12, sigmas=3.0, floor=10.0).collect()]
    expected = []
    for i, c in enumerate(counts):
        prev = counts[max(0, i - 12):i]
        if len(prev) < 6:
            continue
        mean = sum(prev) / len(prev)
        std = math.sqrt(sum((x - mean) ** 2 for x in prev) / len(prev))
        if c > max(mean + 3 * std, 10.0):
            expected.append(c)
    assert flagged == expected == [50]
