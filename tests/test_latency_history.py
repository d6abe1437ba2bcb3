"""Percentiles from hourly sketches, and levels of daily latency."""

import datetime as dt
import random
from itertools import combinations
from math import log

import duckdb
import numpy as np
from logweave.plans.catalog import latency_change_points, latency_series
from logweave.plans.latency_levels import PENALTY, latency_levels, level_starts
from tests.conftest import data_dir

ROWS = "event_time timestamp, page string, method string, duration bigint, event_date date"
START = dt.datetime(2025, 3, 3)


def within_bounds(values, found, q):
    values = np.asarray(values)
    return (values < found).mean() <= q + 0.01 and (values <= found).mean() >= q - 0.01 and found in values


def best_split(values):
    """The cheapest division into levels, of all there are."""
    n = len(values)
    price = PENALTY * (np.mean(np.diff(values) ** 2) / 2 if n > 1 else 0) * log(n)
    costs = []
    for k in range(n):
        for cut in combinations(range(1, n), k):
            edges = [0, *cut, n]
            costs.append((round(sum(np.var(values[a:b]) * (b - a) + price for a, b in zip(edges, edges[1:])), 6), len(edges), edges[:-1]))
    return min(costs)[2]


def test_levels_are_the_cheapest_of_all():
    rng = random.Random(4)
    for _ in range(300):
        steps = [rng.choice([0, 0, 0, 50, -20]) for _ in range(rng.randint(1, 9))]
        values = np.cumsum(steps) + [rng.choice([0, 0, 1, 2.5]) for _ in steps]
        assert level_starts(values) == best_split(values) == level_starts(2 * values), values
    assert level_starts([7] * 400) == [0]
    slow = [10, 11] * 100 + [30, 31] * 50
    assert level_starts(slow) == [0, 200]


def test_levels_of_pages(spark):
    days = [(START + dt.timedelta(days=d, hours=h), page, "GET", (20 if d < 10 or page == "/even" else 90) + h + d % 2, None)
            for d in range(20) for h in (1, 2, 3, 4) for page in ("/even", "/slower")]
    got = latency_levels(spark.createDataFrame([*days, (START, None, "GET", 1, None), (START, "/x", "GET", None, None)], ROWS)).collect()
    assert sorted((r.page, r.level_start.day, r.level_end.day, r.day_count, r.level) for r in got) == [
        ("/even", 3, 22, 20, 23.0), ("/slower", 3, 12, 10, 23.0), ("/slower", 13, 22, 10, 93.0)]


def test_every_day_of_the_stored_table_is_in_one_level(spark):
    got = latency_change_points(spark, data_dir("odd")).collect()
    days = dict(duckdb.sql(f"""SELECT page, count(DISTINCT timezone('UTC', event_time)::DATE) FROM '{data_dir('odd')}/page_measurements.parquet'
                               WHERE page IS NOT NULL AND duration IS NOT NULL GROUP BY 1""").fetchall())
    counted = {}
    for r in got:
        counted[r.page] = counted.get(r.page, 0) + r.day_count
    assert counted == days


def test_the_latency_series_comes_in_order_of_time(spark):
    buckets = [r.bucket for r in latency_series(spark, data_dir("sf0.001")).collect()]
    assert len(buckets) > 300 and buckets == sorted(buckets)
