"""Time-series dashboard: queries over the point store's content.

The store keeps one point per (measurement, time, tag set), so every panel
first resolves colliding writes with :func:`latest_points`. The range and
measurement filters run before that, on identity columns, so only the range
is resolved.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import bucket_start, interval_micros, time_literal
from ..operators.gapfill import fill_constant, fill_previous
from ..operators.points import latest_points
from ..session import materialize
from .dashboards import series_status

LATENCY_INTERVAL = "1 minute"


def stored_points(points: DataFrame, start, end, measurement: str = "page") -> DataFrame:
    """Resolved points of one measurement with ``start <= time <= end``."""
    chosen = points.filter((F.col("measurement") == F.lit(measurement))
                           & (F.col("time") >= time_literal(start))
                           & (F.col("time") <= time_literal(end)))
    return latest_points(chosen)


def point_rollup(stored: DataFrame, interval, by: tuple = ("method", "page")) -> DataFrame:
    """Per fine bucket and the tags in ``by``: points, points with a duration, sum and count of durations.

    The fine bucket divides both the count interval and one minute, so every
    panel re-buckets the rollup exactly. Missing method or page tags are ''.
    """
    fine = math.gcd(interval_micros(interval), interval_micros(LATENCY_INTERVAL))
    has = F.map_contains_key("fields", F.lit("duration"))
    duration = F.when(has, F.col("fields")["duration"])
    return (
        stored.select(bucket_start(F.col("time"), fine).alias("bucket"),
                      F.coalesce(F.col("tags")["method"], F.lit("")).alias("method"),
                      F.coalesce(F.col("tags")["page"], F.lit("")).alias("page"),
                      has.alias("_has"), duration.alias("_d"))
        .groupBy("bucket", *by)
        .agg(F.count(F.lit(1)).alias("n_points"),
             F.count(F.when(F.col("_has"), 1)).alias("n_timed"),
             F.count("_d").alias("n"), F.sum(F.col("_d").cast("double")).alias("s")))


def point_count_series_from(rollup: DataFrame, start, end, interval) -> DataFrame:
    """Points with a duration per bucket; empty buckets take the previous count."""
    counts = (rollup.filter(F.col("n_timed") > 0)
              .groupBy(bucket_start(F.col("bucket"), interval).alias("bucket"))
              .agg(F.sum("n_timed").cast("bigint").alias("point_count")))
    return fill_previous(counts, ["point_count"], start, end, interval, anchor=rollup)


def _latency(rollup: DataFrame, start, end, by: tuple) -> DataFrame:
    series = (rollup.filter(F.col("n_timed") > 0)
              .groupBy(bucket_start(F.col("bucket"), LATENCY_INTERVAL).alias("bucket"), *by)
              .agg(F.try_divide(F.sum("s"), F.sum("n")).alias("latency")))
    return fill_constant(series, ["latency"], start, end, LATENCY_INTERVAL, by=by, value=0.0)


def point_latency_series_from(rollup: DataFrame, start, end) -> DataFrame:
    """Mean duration per minute; empty minutes are 0."""
    return _latency(rollup, start, end, ())


def point_latency_by_from(rollup: DataFrame, start, end, key: str) -> DataFrame:
    """Mean duration per minute and tag ``key``; 0 where a key has no point."""
    return _latency(rollup, start, end, (key,)).select("bucket", key, "latency")


def _rollup(points, start, end, interval=LATENCY_INTERVAL, by: tuple = ()):
    return point_rollup(stored_points(points, start, end), interval, by)


def point_count_series(points: DataFrame, start, end, interval) -> DataFrame:
    return point_count_series_from(_rollup(points, start, end, interval), start, end, interval)


def point_latency_series(points: DataFrame, start, end) -> DataFrame:
    return point_latency_series_from(_rollup(points, start, end), start, end)


def point_latency_by_method(points: DataFrame, start, end) -> DataFrame:
    return point_latency_by_from(_rollup(points, start, end, by=("method",)), start, end, "method")


def point_latency_by_page(points: DataFrame, start, end) -> DataFrame:
    return point_latency_by_from(_rollup(points, start, end, by=("page",)), start, end, "page")


def point_count_status(points: DataFrame, start, end, interval, red_from: float = 80.0) -> DataFrame:
    return series_status(point_count_series(points, start, end, interval), "point_count", red_from)


def point_dashboard_refresh(points: DataFrame, start, end, interval) -> DataFrame:
    """One refresh of the time-series dashboard as one long table."""
    rollup = materialize(_rollup(points, start, end, interval, ("method", "page")))
    nb = F.lit(None).cast("timestamp")
    ns = F.lit(None).cast("string")
    counts = point_count_series_from(rollup, start, end, interval)
    parts = [
        counts.select(F.lit("request_count").alias("panel"), "bucket", ns.alias("series"),
                      F.col("point_count").cast("double").alias("value")),
        point_latency_series_from(rollup, start, end).select(
            F.lit("latency").alias("panel"), "bucket", ns.alias("series"), F.col("latency").alias("value")),
        point_latency_by_from(rollup, start, end, "method").select(
            F.lit("latency_by_method").alias("panel"), "bucket", F.col("method").alias("series"),
            F.col("latency").alias("value")),
        point_latency_by_from(rollup, start, end, "page").select(
            F.lit("latency_by_page").alias("panel"), "bucket", F.col("page").alias("series"),
            F.col("latency").alias("value")),
        series_status(counts, "point_count").select(
            F.lit("request_count_mean").alias("panel"), nb.alias("bucket"), ns.alias("series"),
            F.col("mean_count").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
