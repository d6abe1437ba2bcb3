"""Alerts for hosts that stop logging, corrected when late lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.activity import silences, slot
from ..operators.parsing import log_events_of
from ..sources.kafka import read_topic_folder, write_topic_folder
from ..sources.tables import path_exists, stored_rows
from . import runner

ACTIVITY = "host string, slot bigint, first timestamp, last timestamp, batch_id bigint"
ALERT = "host string, silent_since timestamp, resumed_at timestamp, silence_ms bigint"
TOPIC = "shop.alerts.silence"
PARTITIONS = 8


def current_alerts(spark: SparkSession, topic_dir: str) -> DataFrame:
    """``key`` and ``value`` of the alerts that stand: the newest record of each key, unless it withdraws the alert."""
    if not path_exists(spark, topic_dir):
        return spark.createDataFrame([], "key string, value string")
    newest = F.max_by(F.struct("value"), "offset").alias("newest")
    return read_topic_folder(spark, topic_dir, streaming=False).groupBy("key").agg(newest).select("key", "newest.value").where("value IS NOT NULL")


def silence_alerter(out_dir: str, limit="1 hour"):
    """foreachBatch function: note when each host was active, and publish what that changes.

    Every alert has its own key, host and beginning. Its record is replaced when
    the host resumes, and followed by one without a value when a late line shows
    that there was no silence. Only differences from the topic are published, so a
    repeated batch publishes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (log_events_of(batch).groupBy("host", slot(F.col("log_time"), limit).alias("slot"))
         .agg(F.min("log_time").alias("first"), F.max("log_time").alias("last"))
         .write.mode("overwrite").parquet(f"{out_dir}/activity/batch_id={batch_id}"))
        active = stored_rows(spark, f"{out_dir}/activity", ACTIVITY).groupBy("host", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        found = silences(active, "host", limit)
        wanted = found.select(F.concat_ws(" ", "host", F.unix_millis("silent_since")).alias("key"), F.to_json(F.struct(*found.columns)).alias("wanted"))
        changes = wanted.join(current_alerts(spark, f"{out_dir}/alerts"), "key", "full").where("NOT wanted <=> value") \
            .select("key", F.col("wanted").alias("value"), F.pmod(F.xxhash64("key"), F.lit(PARTITIONS)).alias("partition")).persist()
        try:
            if not changes.isEmpty():
                write_topic_folder(changes, f"{out_dir}/alerts", TOPIC)
        finally:
            changes.unpersist()
    return write


def run_silence_alerts(lines_stream, out_dir: str, limit="1 hour", available_now: bool = True, shuffle_partitions: int | None = None) -> DataFrame:
    """Watch a stream of log lines for hosts that are silent longer than ``limit``, by log time; returns the alerts that stand.

    The changes to the alerts are the records of the topic ``out_dir/alerts``.
    """
    stream = lines_stream()
    query = runner.start(stream, f"{out_dir}/_checkpoint", foreach_batch=silence_alerter(out_dir, limit), available_now=available_now,
                         state_partitions=shuffle_partitions)
    if available_now:
        runner.run_to_end(query)
    return current_alerts(stream.sparkSession, f"{out_dir}/alerts").select(F.from_json("value", ALERT).alias("alert")).select("alert.*")
