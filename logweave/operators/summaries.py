"""Event-time summaries of log events and page requests.

Each summary is one ``groupBy`` over epoch-aligned tumbling windows; Spark
runs a partial aggregate before the shuffle, so even a window or page that
holds a large share of all rows is combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import bucket_start, interval_micros


def _window_cols(ts: str, size) -> list:
    step = interval_micros(size)
    start = bucket_start(F.col(ts), size)
    return [start.alias("window_start"),
            F.timestamp_micros(F.unix_micros(start) + F.lit(step)).alias("window_end")]


def log_volume(events: DataFrame, size="5 minutes") -> DataFrame:
    """Per event-time window: number of events and earliest/latest log time.

    Windows are assigned by event time but the extremes are of log time, so
    they can lie outside the window. Empty windows give no row.
    """
    return (events.select(*_window_cols("event_time", size), "log_time")
            .groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.min("log_time").alias("min_log_time"),
                 F.max("log_time").alias("max_log_time")))


def page_latency(requests: DataFrame, size="5 minutes") -> DataFrame:
    """Per event-time window and page: request count, min and max duration."""
    return (requests.select(*_window_cols("event_time", size), "page", "duration")
            .groupBy("window_start", "window_end", "page")
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.min("duration").alias("min_duration"),
                 F.max("duration").alias("max_duration")))


def log_volume_by_level(events: DataFrame, size="5 minutes") -> DataFrame:
    """Per event-time window and level: number of events."""
    return (events.select(*_window_cols("event_time", size), "level")
            .groupBy("window_start", "level")
            .agg(F.count(F.lit(1)).alias("event_count")))


def page_latency_percentiles(requests: DataFrame, size="5 minutes",
                             accuracy: int = 10_000) -> DataFrame:
    """Per window and page: exact count and approximate p50, p95 and p99.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    after the shuffle, so a hot page never needs all its values in one place.
    The rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("duration", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    return (requests.select(*_window_cols("event_time", size), "page", "duration")
            .groupBy("window_start", "page")
            .agg(F.count(F.lit(1)).alias("request_count"), q.alias("_q"))
            .select("window_start", "page", "request_count",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def lateness_ms() -> F.Column:
    """Log time minus event time, in milliseconds (negative when the log clock is behind)."""
    return F.unix_millis("log_time") - F.unix_millis("event_time")


def lateness_stats(lateness: DataFrame, late_after_ms: int = 300_000) -> DataFrame:
    """Per host: count, min, max and late count of a ``lateness_ms`` column.

    Used to choose the delay of the streaming summaries: ``late_count`` is the
    number of events that would miss a window of ``late_after_ms``.
    """
    return (lateness.groupBy("host")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.min("lateness_ms").alias("min_lateness_ms"),
                 F.max("lateness_ms").alias("max_lateness_ms"),
                 F.count(F.when(F.col("lateness_ms") > F.lit(late_after_ms), 1)).alias("late_count")))


def distinct_pages_per_day(rows: DataFrame, log_entries: int = 14) -> DataFrame:
    """Estimated distinct pages per event_date, with exact row counts.

    One pass keeps a sketch of up to ``2 ** log_entries`` hashes per day. Days
    with fewer pages are exact; the error of larger ones is about 1 %.
    """
    sketch = F.theta_sketch_agg("page", log_entries)
    return (rows.filter(F.col("page").isNotNull()).groupBy("event_date")
            .agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("distinct_pages"),
                 F.count(F.lit(1)).alias("rows")))


def reject_summary(lines: DataFrame, keep: tuple = ("host",)) -> DataFrame:
    """Rejected lines and requests per host, kind and reason, for quarantine monitoring.

    ``kind`` is 'line' for lines that are not log events and 'request' for
    request events whose method, page or duration could not be extracted.
    """
    from . import parsing as P
    parsed = P.parse_logs(lines)
    line_rejects = P.log_rejects(parsed).select(*keep, F.lit("line").alias("kind"), "reject_reason")
    reqs = P.parse_requests(P.request_events(P.valid_logs(parsed)))
    req_rejects = P.request_rejects(reqs).select(*keep, F.lit("request").alias("kind"), "reject_reason")
    return (line_rejects.unionByName(req_rejects)
            .groupBy(*keep, "kind", "reject_reason").agg(F.count(F.lit(1)).alias("rows")))


def error_classes_by_day(events: DataFrame, level: str = "ERROR") -> DataFrame:
    """ERROR events per UTC day and logging class, with the hosts and threads involved."""
    from ..functions.columns import utc_date
    errors = events.filter(F.col("level") == F.lit(level))
    return (errors.groupBy(utc_date(F.col("event_time")).alias("event_date"), "class_name")
            .agg(F.count(F.lit(1)).alias("error_count"),
                 F.count_distinct("host").alias("hosts"),
                 F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")))
