"""Late events, and summaries that stay complete in spite of them.

Records reach the topic in deliveries: those whose broker times lie in the same
span of time count as arriving together. An event is late if an earlier delivery
had already closed its window. The summaries here are published when their
window closes and corrected when late events arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import interval_micros, utc_date
from ..sources.kafka import RECORD_KEY
from ..sources.tables import stored_rows
from . import runner
from .summaries import parsed_records

DELIVERY_SCHEMA = "delivery bigint, newest timestamp, batch_id bigint"
SUMMARY_SCHEMA = ("summary string, window_start timestamp, window_end timestamp, page string, event_count bigint, late_count bigint, "
                  "min_log_time timestamp, max_log_time timestamp, min_duration bigint, max_duration bigint, event_date date")

EVENT_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, log_time timestamp, event_time timestamp, "
                "window_end timestamp, is_request boolean, page string, duration bigint, value string, event_date date")


def land_events(records_stream, out_dir: str, size="5 minutes", available_now: bool = True):
    """Land the topic's log events under ``out_dir/events``, by UTC date of their window's end, exactly once."""
    events = parsed_records(records_stream(), size, keep=("timestamp", "value")).filter(F.col("event_time").isNotNull()) \
        .withColumn("event_date", utc_date(F.col("window_end")))
    columns = [c.split()[0] for c in EVENT_SCHEMA.split(", ")]
    query = runner.start(events.select(columns), f"{out_dir}/_checkpoints/events", sink_format="parquet",
                         path=f"{out_dir}/events", partition_by=("event_date",), available_now=available_now)
    if available_now:
        runner.run_to_end(query)
    return query


def newest_by_delivery(events: DataFrame, delivery="6 hours") -> DataFrame:
    """The newest event time that each delivery brought."""
    return events.groupBy(_delivery(delivery)).agg(F.max("event_time").alias("newest"))


def closing_times(newest: DataFrame, delay="0 seconds") -> DataFrame:
    """Per delivery: ``closed_until``, the newest event time of all earlier ones minus ``delay``.

    Takes :func:`newest_by_delivery`. The window runs over one row per delivery.
    """
    earlier = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    until = F.unix_micros(F.max("newest").over(earlier)) - F.lit(_micros(delay))
    return newest.select("delivery", F.timestamp_micros(until).alias("closed_until"))


def _delivery(length) -> F.Column:
    return F.floor(F.unix_micros("timestamp") / F.lit(interval_micros(length))).alias("delivery")


def _micros(delay) -> int:
    return 0 if str(delay).split()[0] in ("0", "0.0") else interval_micros(delay)


def with_lateness(events: DataFrame, closings: DataFrame, delivery="6 hours") -> DataFrame:
    """Each record once, with ``closed_until`` at its arrival and whether it was ``late``."""
    return (events.dropDuplicates(RECORD_KEY).withColumn("delivery", _delivery(delivery)).join(closings, "delivery", "left")
            .withColumn("late", F.coalesce(F.col("window_end") <= F.col("closed_until"), F.lit(False))))


def read_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The events landed under ``out_dir``."""
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{out_dir}/events")


def late_events(spark: SparkSession, out_dir: str, size="5 minutes", delivery="6 hours", delay="0 seconds") -> DataFrame:
    """One row per landed event whose window had closed before its delivery came."""
    events = read_events(spark, out_dir)
    start = F.timestamp_micros(F.unix_micros("window_end") - F.lit(interval_micros(size)))
    return with_lateness(events, closing_times(newest_by_delivery(events, delivery), delay), delivery).filter("late") \
        .select(*RECORD_KEY, "event_time", start.alias("window_start"), "closed_until", "value")


def complete_summaries(events: DataFrame, closed_until, size="5 minutes") -> DataFrame:
    """Both summaries of events with ``late``, for the windows closed until then."""
    closed = events.filter(F.col("window_end") <= F.lit(closed_until))
    counts = [F.count(F.lit(1)).alias("event_count"), F.count_if("late").alias("late_count")]
    null = lambda kind, *names: [F.lit(None).cast(kind).alias(n) for n in names]
    volume = closed.groupBy("event_date", "window_end").agg(
        *counts, F.min("log_time").alias("min_log_time"), F.max("log_time").alias("max_log_time")) \
        .select(F.lit("log_volume").alias("summary"), "*", *null("string", "page"), *null("bigint", "min_duration", "max_duration"))
    latency = closed.filter("is_request").groupBy("event_date", "window_end", "page").agg(
        *counts, F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration")) \
        .select(F.lit("page_latency").alias("summary"), "*", *null("timestamp", "min_log_time", "max_log_time"))
    start = F.timestamp_micros(F.unix_micros("window_end") - F.lit(interval_micros(size)))
    return volume.unionByName(latency).select(
        "summary", start.alias("window_start"), "window_end", "page", "event_count", "late_count", "min_log_time",
        "max_log_time", "min_duration", "max_duration", "event_date")


def run_corrected_summaries(records_stream, out_dir: str, size="5 minutes", delivery="6 hours", delay="0 seconds") -> str:
    """Take in what the topic has and bring the result table up to date; returns its path.

    Only dates that new events touch, or whose windows closed since the last
    run, are computed again and replaced in the table. A run that is repeated
    after a failure gives the same table.
    """
    land_events(records_stream, out_dir, size)
    table = f"{out_dir}/summaries"

    def correct(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest_by_delivery(batch, delivery).write.mode("overwrite").parquet(f"{out_dir}/deliveries/batch_id={batch_id}")
        known = stored_rows(spark, f"{out_dir}/deliveries", DELIVERY_SCHEMA).groupBy("delivery").agg(F.max("newest").alias("newest"))
        closed_until = known.agg(F.timestamp_micros(F.unix_micros(F.max("newest")) - F.lit(_micros(delay)))).first()[0]
        dates = [r.event_date for r in batch.select("event_date").distinct().collect()]     # a row per day
        changed = F.col("event_date").isin(dates)
        last = stored_rows(spark, table, SUMMARY_SCHEMA).agg(F.max("event_date")).first()[0]
        changed |= F.lit(last is None) | (F.col("event_date") >= F.lit(last).cast("date"))
        late = with_lateness(read_events(spark, out_dir).filter(changed), closing_times(known, delay), delivery)
        (complete_summaries(late, closed_until, size).hint("rebalance", "event_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(table))

    landed = records_stream().sparkSession.readStream.schema(EVENT_SCHEMA).parquet(f"{out_dir}/events")
    runner.run_to_end(runner.start(landed, f"{out_dir}/_checkpoints/corrections", foreach_batch=correct))
    return table
