"""Relational dashboard: queries over the stored measurement table.

Every panel reads the same time range. A single panel aggregates the rows
straight to its own keys. A whole refresh derives its panels from one stored
pre-aggregate per (bucket, page, method) holding row counts and duration sums,
so it scans the table once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import bucket_start, status_color, time_literal, utc_date
from ..operators.gapfill import fill_previous, global_rank
from ..session import materialize

PANEL_COLUMNS = ["panel", "bucket", "series", "value"]


def default_range(now: _dt.datetime, from_days: int = 40, to_days: int = 20):
    """The dashboard's default range: ``now - from_days`` to ``now - to_days``."""
    return now - _dt.timedelta(days=from_days), now - _dt.timedelta(days=to_days)


def in_time_range(rows: DataFrame, start, end, ts: str = "event_time") -> DataFrame:
    """Rows with ``start <= ts <= end`` (inclusive at both ends); empty if start > end."""
    return rows.filter((F.col(ts) >= time_literal(start)) & (F.col(ts) <= time_literal(end)))


def range_scan(rows: DataFrame, start, end, ts: str = "event_time",
               partition_col: str = "event_date") -> DataFrame:
    """:func:`in_time_range` plus a predicate on the date partition column.

    The extra predicate lets Spark skip every ``event_date`` partition outside
    the range; it is exact when the partition column is the UTC date of ``ts``.
    """
    lo = utc_date(time_literal(start))
    hi = utc_date(time_literal(end))
    return in_time_range(rows, start, end, ts).filter(
        (F.col(partition_col) >= lo) & (F.col(partition_col) <= hi))


def measurement_rollup(rows: DataFrame, interval, by: tuple = ("bucket", "page", "method")) -> DataFrame:
    """Per ``by``: rows, non-null durations and their sum.

    Durations are summed as doubles, which is exact for integer totals below
    2^53 and cannot overflow. The functions below accept a rollup by these
    keys or finer ones.
    """
    return (rows.select(bucket_start(F.col("event_time"), interval).alias("bucket"),
                        "page", "method", "duration")
            .groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count("duration").alias("n_dur"),
                 F.sum(F.col("duration").cast("double")).alias("sum_dur")))


def _mean() -> F.Column:
    return F.try_divide(F.sum("sum_dur"), F.sum("n_dur")).alias("avg_duration")


def page_means(rollup: DataFrame) -> DataFrame:
    """Average duration per page."""
    return rollup.groupBy("page").agg(_mean())


def slowest_pages_from(rollup: DataFrame) -> DataFrame:
    """Average duration per page, ranked highest first, ties by page."""
    per_page = page_means(rollup)
    order = [F.col("avg_duration").desc_nulls_last(), F.col("page").asc_nulls_last()]
    return global_rank(per_page, order).select("page", "avg_duration", "rank")


def latency_series_from(rollup: DataFrame, start, end, interval) -> DataFrame:
    """Average duration per bucket, empty buckets carrying the previous value."""
    series = rollup.groupBy("bucket").agg(_mean())
    return fill_previous(series, ["avg_duration"], start, end, interval)


def request_count_series_from(rollup: DataFrame, start, end, interval) -> DataFrame:
    """Rows per bucket, empty buckets taking the previous count."""
    series = rollup.groupBy("bucket").agg(F.sum("n_rows").cast("bigint").alias("request_count"))
    return fill_previous(series, ["request_count"], start, end, interval)


def latency_by_from(rollup: DataFrame, key: str) -> DataFrame:
    """Average duration per bucket and ``key`` (page or method); gaps absent."""
    return rollup.groupBy("bucket", key).agg(_mean())


def series_status(series: DataFrame, value: str, red_from: float = 80.0) -> DataFrame:
    """Headline: mean of the non-null values of a filled series and its status."""
    return (series.agg(F.avg(value).alias("mean_count"))
            .select("mean_count", status_color(F.col("mean_count"), red_from).alias("status")))


def slowest_pages(rows: DataFrame, start, end) -> DataFrame:
    """'Slowest Pages' table over a range."""
    return slowest_pages_from(measurement_rollup(in_time_range(rows, start, end), "1 day", ("page",)))


def latency_series(rows: DataFrame, start, end, interval) -> DataFrame:
    """'Latency' series over a range."""
    return latency_series_from(measurement_rollup(in_time_range(rows, start, end), interval, ("bucket",)),
                               start, end, interval)


def request_count_series(rows: DataFrame, start, end, interval) -> DataFrame:
    """'Request Count' series over a range."""
    return request_count_series_from(measurement_rollup(in_time_range(rows, start, end), interval, ("bucket",)),
                                     start, end, interval)


def latency_by_page(rows: DataFrame, start, end, interval) -> DataFrame:
    """'Latency by Page' series over a range."""
    return latency_by_from(measurement_rollup(in_time_range(rows, start, end), interval, ("bucket", "page")), "page")


def latency_by_method(rows: DataFrame, start, end, interval) -> DataFrame:
    """'Latency by Method' series over a range."""
    return latency_by_from(measurement_rollup(in_time_range(rows, start, end), interval, ("bucket", "method")), "method")


def request_count_status(rows: DataFrame, start, end, interval, red_from: float = 80.0) -> DataFrame:
    """Headline of the 'Request Count' panel: mean of the filled series and status."""
    return series_status(request_count_series(rows, start, end, interval), "request_count", red_from)


def sql_dashboard_refresh(rows: DataFrame, start, end, interval) -> DataFrame:
    """One refresh of the relational dashboard as one long table.

    Columns: panel, bucket, series, value. All panels share one scan of the
    range and one pre-aggregate.
    """
    rollup = materialize(measurement_rollup(in_time_range(rows, start, end), interval))
    nb = F.lit(None).cast("timestamp")
    ns = F.lit(None).cast("string")
    counts = request_count_series_from(rollup, start, end, interval)
    parts = [
        page_means(rollup).select(F.lit("slowest_pages").alias("panel"), nb.alias("bucket"),
                                          F.col("page").alias("series"),
                                          F.col("avg_duration").alias("value")),
        latency_series_from(rollup, start, end, interval).select(
            F.lit("latency").alias("panel"), "bucket", ns.alias("series"),
            F.col("avg_duration").alias("value")),
        counts.select(F.lit("request_count").alias("panel"), "bucket", ns.alias("series"),
                      F.col("request_count").cast("double").alias("value")),
        latency_by_from(rollup, "page").select(F.lit("latency_by_page").alias("panel"), "bucket",
                                               F.col("page").alias("series"),
                                               F.col("avg_duration").alias("value")),
        latency_by_from(rollup, "method").select(F.lit("latency_by_method").alias("panel"), "bucket",
                                                 F.col("method").alias("series"),
                                                 F.col("avg_duration").alias("value")),
        series_status(counts, "request_count").select(
            F.lit("request_count_mean").alias("panel"), nb.alias("bucket"), ns.alias("series"),
            F.col("mean_count").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_AGGS = {
    "avg": lambda c: F.avg(c),
    "count": lambda c: F.count(F.lit(1)),
    "count_values": lambda c: F.count(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "sum": lambda c: F.sum(c),
}


def bucketed(rows: DataFrame, start, end, interval, agg: str = "avg", value: str = "duration",
             by: tuple = (), fill=None, ts: str = "event_time") -> DataFrame:
    """Generic dashboard series: ``agg`` of ``value`` per time bucket (and ``by`` keys).

    ``fill`` completes the grid from the bucket of ``start`` to that of
    ``end``: None leaves gaps absent, "previous" carries the last non-empty
    bucket forward, a number fills gaps with that constant (for every key
    seen). Rows are restricted to the range first; the output is ordered by
    bucket and keys.
    """
    if agg not in _AGGS:
        raise ValueError(f"agg must be one of {sorted(_AGGS)}")
    series = (in_time_range(rows, start, end, ts)
              .groupBy(bucket_start(F.col(ts), interval).alias("bucket"), *by)
              .agg(_AGGS[agg](F.col(value)).alias("value")))
    if fill == "previous":
        series = fill_previous(series, ["value"], start, end, interval, by=tuple(by))
    elif fill is not None:
        from ..operators.gapfill import fill_constant
        series = fill_constant(series, ["value"], start, end, interval, by=tuple(by), value=fill)
    return order_series(series, by)


def order_series(series: DataFrame, by: tuple = ()) -> DataFrame:
    """Buckets ascending (then keys), as a dashboard draws them."""
    return series.orderBy("bucket", *by)
