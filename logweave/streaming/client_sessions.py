"""Sessions of the web server's clients, kept right while requests arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import index_to_time, utc_date
from ..operators.activity import slot, with_stretch
from ..sources.tables import stored_rows
from . import runner

LANDED = "request_id bigint, client_ip string, received_at timestamp, uri string, status int, day date"
REQUEST = "struct<received_at: timestamp, request_id: bigint, uri: string>"
STORED = f"client_ip string, entry {REQUEST}, exit {REQUEST}, request_count bigint, failed_count bigint, day date"
GAP = "30 minutes"


def slot_requests(requests: DataFrame, gap=GAP, by: tuple = ("client_ip",)) -> DataFrame:
    """Each client's requests of a slot in one row: the first and last one, how many, and how many failed."""
    request = F.struct("received_at", "request_id", "uri")
    return requests.groupBy(*by, slot(F.col("received_at"), gap).alias("slot")).agg(
        F.min(request).alias("entry"), F.max(request).alias("exit"), F.count("*").alias("request_count"),
        F.count_if(F.col("status") >= 500).alias("failed_count"))


def join_parts(parts: DataFrame, gap=GAP, by: tuple = ("client_ip",)) -> DataFrame:
    """Join slots, or parts of sessions, that follow one another within the gap."""
    found = with_stretch(parts, by, F.col("entry.received_at"), F.col("exit.received_at"), gap)
    return found.groupBy(*by, "stretch").agg(
        F.min("entry").alias("entry"), F.max("exit").alias("exit"), F.sum("request_count").alias("request_count"),
        F.sum("failed_count").alias("failed_count")).drop("stretch")


def as_sessions(parts: DataFrame) -> DataFrame:
    """Joined parts as rows of the session report."""
    return parts.select("client_ip", F.col("entry.received_at").alias("session_start"), F.col("exit.received_at").alias("session_end"),
                        "request_count", "failed_count", F.col("entry.uri").alias("entry_uri"), F.col("exit.uri").alias("exit_uri"))


def read_sessions(spark: SparkSession, out_dir: str, gap=GAP) -> DataFrame:
    """All sessions, open ones included; those that run past midnight are put together from a row for each day."""
    return as_sessions(join_parts(stored_rows(spark, f"{out_dir}/sessions", STORED), gap))


def run_client_sessions(access_stream, out_dir: str, gap=GAP, shuffle_partitions: int | None = None) -> DataFrame:
    """Take in the requests that have arrived and correct the session table; returns :func:`read_sessions`.

    A client's requests belong to one session while less than ``gap`` passes
    between them. Requests are landed once, by day, and the table
    ``out_dir/sessions`` holds the sessions of each day. A late request makes its
    day be computed again from what has landed, so no count is ever added twice,
    whatever is repeated after a failure.
    """
    requests, columns = access_stream(), [c.split()[0] for c in LANDED.split(", ")]
    day = utc_date(index_to_time(slot(F.col("received_at"), gap), gap))         # a slot belongs to one day
    runner.run_to_end(runner.start(requests.withColumn("day", day).select(columns), f"{out_dir}/_checkpoints/requests", sink_format="parquet",
                                   path=f"{out_dir}/requests", partition_by=("day",)))
    spark = requests.sparkSession

    def correct(batch: DataFrame, batch_id: int) -> None:
        days = [r.day for r in batch.select("day").distinct().collect()]
        landed = stored_rows(batch.sparkSession, f"{out_dir}/requests", LANDED).where(F.col("day").isin(days)).dropDuplicates(["request_id"])
        key = ("client_ip", "day")
        join_parts(slot_requests(landed, gap, key), gap, key).hint("rebalance", "day").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{out_dir}/sessions")

    new = spark.readStream.schema(LANDED).parquet(f"{out_dir}/requests")
    runner.run_to_end(runner.start(new, f"{out_dir}/_checkpoints/sessions", foreach_batch=correct, state_partitions=shuffle_partitions))
    return read_sessions(spark, out_dir, gap)
