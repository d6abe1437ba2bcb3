"""Windowed log-volume and page-latency summaries on a stream.

Two queries share the work. The first parses every topic record once and lands
the result through Spark's exactly-once file sink: events in narrow form,
rejected lines and requests with their text and reason. The second aggregates
the landed events per (window, request or not, page) and appends windows as
they close; log volume is the roll-up of these groups. Events that are no
requests take part, so they close page windows too.

The watermark sits on the window end with a delay of one window. Since
windows are epoch-aligned, that closes a window exactly when an event at or
after its end has been seen, as a zero-delay watermark on event time would,
and lets the per-record de-duplication state expire with its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import bucket_start, interval_micros, time_of_day
from ..operators import parsing as P
from ..sources.kafka import RECORD_KEY
from ..sources.tables import path_exists
from . import runner
from .console import print_lines
from .sinks import append_new

SUMMARY_COLUMNS = ["summary", "window_start", "window_end", "page", "event_count", "min_log_time",
                   "max_log_time", "min_duration", "max_duration"]

# Columns of the landed records. ``event_time`` is null for rejected lines; a
# rejected request is an event all the same, and has a reject reason.
PARSED_SCHEMA = ("topic string, partition int, offset bigint, log_time timestamp, event_time timestamp, level string, "
                 "window_end timestamp, is_request boolean, page string, duration bigint, kind string, text string, "
                 "reject_reason string")


def parsed_records(records: DataFrame, size="5 minutes", keep: tuple = (), request_columns: tuple = ()) -> DataFrame:
    """Each record with a value in the form of ``PARSED_SCHEMA``, parsed once.

    ``keep`` names further columns of the records, ``request_columns`` those of the requests in them.
    """
    lines = records.filter(F.col("value").isNotNull()).select(*RECORD_KEY, "value", *[c for c in keep if c != "value"])
    parsed = P.parse_logs(lines, keep_value=True).withColumnRenamed("reject_reason", "_line_reason")
    parsed = P.parse_requests(parsed.withColumn("_shaped", F.coalesce(F.col("msg").rlike(P.REQUEST_MESSAGE_SHAPE), F.lit(False))))
    bad_line = F.col("_line_reason").isNotNull()
    bad_request = F.col("_shaped") & F.col("reject_reason").isNotNull()
    valid = F.col("_shaped") & F.col("reject_reason").isNull()
    end = F.timestamp_micros(F.unix_micros(bucket_start(F.col("event_time"), size)) + F.lit(interval_micros(size)))
    return parsed.select(
        *RECORD_KEY, "log_time", "event_time", "level", end.alias("window_end"), valid.alias("is_request"),
        F.when(valid, F.col("page")).alias("page"), F.when(valid, F.col("duration")).alias("duration"),
        F.when(bad_line, "line").when(bad_request, "request").alias("kind"),
        F.when(bad_line, F.col("value")).when(bad_request, F.col("msg")).alias("text"),
        F.coalesce("_line_reason", F.when(bad_request, F.col("reject_reason"))).alias("reject_reason"), *keep,
        *[F.when(valid, F.col(c)).alias(c) for c in request_columns])


def keyed_events(records: DataFrame, size="5 minutes") -> DataFrame:
    """The log events among the records, with their window end."""
    return parsed_records(records, size).filter(F.col("event_time").isNotNull())


def aggregate_windows(events: DataFrame, size="5 minutes", extra_windows: int = 0) -> DataFrame:
    """Streaming aggregate per (window, request or not, page), emitted once per closed window.

    Repeated (topic, partition, offset) records count once; the state holds
    the keys of the open windows only. ``extra_windows`` keeps each window
    open for that many more windows, to accept more disorder (0 matches a
    zero-delay event-time watermark).
    """
    step = interval_micros(size)
    events = (events.withWatermark("window_end", f"{step * (1 + extra_windows)} microseconds")
              .dropDuplicates([*RECORD_KEY, "window_end"]))
    return (events.groupBy("window_end", "is_request", "page")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.min("log_time").alias("min_log_time"), F.max("log_time").alias("max_log_time"),
                 F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration"),
                 F.sum(F.col("duration").cast("double")).alias("sum_duration"))
            .withColumn("window_start", F.timestamp_micros(F.unix_micros("window_end") - F.lit(step))))


def split_summaries(groups: DataFrame) -> DataFrame:
    """Both summaries from closed window groups, as one long table."""
    volume = (groups.groupBy("window_start", "window_end")
              .agg(F.sum("event_count").alias("event_count"),
                   F.min("min_log_time").alias("min_log_time"), F.max("max_log_time").alias("max_log_time"))
              .select(F.lit("log_volume").alias("summary"), "window_start", "window_end",
                      F.lit(None).cast("string").alias("page"), "event_count", "min_log_time", "max_log_time",
                      F.lit(None).cast("bigint").alias("min_duration"),
                      F.lit(None).cast("bigint").alias("max_duration")))
    latency = groups.filter("is_request").select(
        F.lit("page_latency").alias("summary"), "window_start", "window_end", "page", "event_count",
        F.lit(None).cast("timestamp").alias("min_log_time"), F.lit(None).cast("timestamp").alias("max_log_time"),
        "min_duration", "max_duration")
    return volume.unionByName(latency)


def summary_writer(table: str, groups_table: str, console: bool = False, alerts_table: str | None = None):
    """foreachBatch function: append closed windows to the summary table once.

    A replayed batch re-emits the same windows; the append skips keys already
    stored. ``groups_table`` keeps the window groups themselves (with duration
    sums); with ``alerts_table`` slow page windows are flagged against them.
    """
    anomalies = None
    if alerts_table:
        from .alerts import latency_anomaly_writer
        anomalies = latency_anomaly_writer(groups_table, alerts_table)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if anomalies is not None:
                anomalies(batch, batch_id)
            out = split_summaries(batch).withColumn("page_key", F.coalesce("page", F.lit("")))
            append_new(out, table, ["summary", "window_start", "page_key"], "window_start",
                       group_col="summary")
            append_new(batch.withColumn("page_key", F.coalesce("page", F.lit(""))), groups_table,
                       ["window_end", "is_request", "page_key"], "window_end")
            if console:
                print_lines(summary_lines(out))
        finally:
            batch.unpersist()
    return write


def summary_lines(summaries: DataFrame) -> DataFrame:
    """One console line per closed window of either summary."""
    volume = F.format_string("[%s] log volume %s-%s: %d events, log time %s to %s",
                             F.col("summary"), time_of_day(F.col("window_start")),
                             time_of_day(F.col("window_end")), F.col("event_count"),
                             time_of_day(F.col("min_log_time")), time_of_day(F.col("max_log_time")))
    latency = F.format_string("[%s] page %s %s-%s: %d requests, %d to %d",
                              F.col("summary"), F.col("page"), time_of_day(F.col("window_start")),
                              time_of_day(F.col("window_end")), F.col("event_count"),
                              F.col("min_duration"), F.col("max_duration"))
    return summaries.select("summary", "window_start", "page",
                            F.when(F.col("summary") == "log_volume", volume).otherwise(latency).alias("line"))


def run_summaries(records_stream, out_dir: str, size="5 minutes", available_now: bool = True,
                  console: bool = False, alerts: bool = False, extra_windows: int = 0,
                  state_partitions: int | None = None) -> list:
    """Run the windowed summaries job from a topic stream.

    ``records_stream`` is a function returning a fresh streaming DataFrame of
    topic records. Results land under ``out_dir``: ``parsed`` (see
    ``PARSED_SCHEMA``), ``summaries``, ``groups``, optionally
    ``latency_alerts``, and the checkpoints. :func:`rejects` and
    :func:`late_counts` read the rest of the job's outcome from these.
    ``extra_windows`` is the delay allowed for disorder, in windows.
    ``state_partitions`` sizes the state of a new job (see :func:`runner.start`).
    Returns the queries, which are still running unless ``available_now``.
    """
    parsed = parsed_records(records_stream(), size)
    spark = parsed.sparkSession
    land = runner.start(parsed, f"{out_dir}/_checkpoints/land", sink_format="parquet", path=f"{out_dir}/parsed",
                        available_now=available_now)
    if available_now:
        runner.run_to_end(land)
    events = spark.readStream.schema(PARSED_SCHEMA).parquet(f"{out_dir}/parsed").filter(F.col("event_time").isNotNull())
    query = runner.start(aggregate_windows(events, size, extra_windows), f"{out_dir}/_checkpoints/summaries",
                         foreach_batch=summary_writer(f"{out_dir}/summaries", f"{out_dir}/groups", console,
                                                      f"{out_dir}/latency_alerts" if alerts else None),
                         available_now=available_now, state_partitions=state_partitions)
    if available_now:
        runner.run_to_end(query)
    return [land, query]


def read_parsed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed records of a summaries job, each (topic, partition, offset) once."""
    return spark.read.schema(PARSED_SCHEMA).parquet(f"{out_dir}/parsed").dropDuplicates(RECORD_KEY)


def rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines and requests that a summaries job rejected: ``kind``, ``text`` and ``reject_reason``."""
    return read_parsed(spark, out_dir).filter(F.col("reject_reason").isNotNull()) \
        .select(*RECORD_KEY, "kind", "text", "reject_reason")


def late_counts(spark: SparkSession, out_dir: str, extra_windows: int = 0, size="5 minutes") -> DataFrame:
    """Per summary: events of closed windows, how many were counted, and how many came too late.

    Computed from what the job stored, so it covers the job's whole life,
    counts copies of a record once, and tells late requests from other late
    events. While the job runs, windows that closed but are not stored yet
    show up as late; the next call corrects that.
    """
    events = read_parsed(spark, out_dir).filter(F.col("event_time").isNotNull())
    newest = events.agg(F.max("window_end")).first()[0]
    closed = F.unix_micros("window_end") <= F.unix_micros(F.lit(newest)) - F.lit(interval_micros(size) * (1 + extra_windows))
    seen = events.filter(closed).agg(F.count("*").alias("log_volume"), F.count_if("is_request").alias("page_latency"))
    counted = {}
    if path_exists(spark, f"{out_dir}/summaries"):
        stored = spark.read.parquet(f"{out_dir}/summaries").groupBy("summary").agg(F.sum("event_count").alias("n"))
        counted = {r["summary"]: r["n"] for r in stored.collect()}
    rows = [F.struct(F.lit(s).alias("summary"), F.col(s).alias("event_count"), F.lit(counted.get(s, 0)).cast("long").alias("counted"))
            for s in ("log_volume", "page_latency")]
    return seen.select(F.explode(F.array(*rows)).alias("r")).select("r.*") \
        .withColumn("late_count", F.col("event_count") - F.col("counted"))
