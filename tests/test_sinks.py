"""Sinks and stores: JDBC, the partitioned measurement table, constraint checks."""

import datetime as dt
import uuid

import pytest
from logweave.plans.dashboards import in_time_range
from logweave.sources.measurements import read_measurements, write_measurements

SCHEMA = "event_time timestamp, page string, method string, duration bigint, event_date date"
T0 = dt.datetime(2024, 1, 1, 10)


def _rows(spark):
    return spark.createDataFrame([
        (T0, "p" * 255, "GET", 5, T0.date()),
        (T0, "p" * 256, "GET", 5, T0.date()),
        (None, "/a", "GET", 5, T0.date()),
        (T0, None, "GET", 5, T0.date()),
        (T0, "/a", None, 5, T0.date()),
        (T0, "/a", "GET", None, T0.date()),
        (T0, "", "get", -3, T0.date()),
        (T0, "é" * 127 + "x", "GET", 1, T0.date()),
    ], SCHEMA)


def test_partitioned_table_round_trip_and_pruning(spark, scratch):
    rows = spark.createDataFrame(
        [(T0 + dt.timedelta(days=d, hours=h), f"/p{h}", "GET", h, (T0 + dt.timedelta(days=d)).date())
         for d in range(5) for h in range(3)], SCHEMA)
    location = f"{scratch}/measurements"
    write_measurements(rows, location, mode="overwrite")
    assert sorted(map(tuple, read_measurements(spark, location).select(*rows.columns).collect())) == \
        sorted(map(tuple, rows.collect()))
    start, end = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2, hours=1)
    scan = read_measurements(spark, location, start, end)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert sorted(map(tuple, scan.select(*rows.columns).collect())) == \
        sorted(map(tuple, in_time_range(rows, start, end).collect()))
