"""Hourly totals of stored requests, for dashboards over long ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import bucket_start, time_literal, utc_date
from ..sources.tables import stored_rows

KEYS = ["hour", "page", "method"]
TOTALS_SCHEMA = ("hour timestamp, page string, method string, row_count bigint, duration_count bigint, "
                 "duration_sum decimal(38,0), min_duration bigint, max_duration bigint, day date, batch_id bigint")


def hourly_totals(rows: DataFrame) -> DataFrame:
    """Per hour, page and method: rows, and count, exact sum and extremes of their durations."""
    return (rows.select(bucket_start(F.col("event_time"), "1 hour").alias("hour"), "page", "method", "duration")
            .groupBy(*KEYS).agg(
                F.count(F.lit(1)).alias("row_count"), F.count("duration").alias("duration_count"),
                F.sum(F.col("duration").cast("decimal(19,0)")).cast("decimal(38,0)").alias("duration_sum"),
                F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration")))


def add_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Add a batch of stored requests to the totals at ``table``.

    A batch has a folder of its own within each day, so one that is applied again replaces itself.
    """
    totals = hourly_totals(rows).withColumn("day", utc_date(F.col("hour"))).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    totals.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(table)


def read_totals(spark: SparkSession, table: str, start=None, end=None) -> DataFrame:
    """The totals over all batches, from ``start`` to before ``end`` (whole hours; all without). Reads only the days of the range."""
    rows = stored_rows(spark, table, TOTALS_SCHEMA)
    if start is not None:
        rows = rows.where((F.col("day") >= utc_date(time_literal(start))) & (F.col("hour") >= time_literal(start)))
    if end is not None:
        rows = rows.where((F.col("day") <= utc_date(time_literal(end))) & (F.col("hour") < time_literal(end)))
    return rows.groupBy(*KEYS).agg(
        F.sum("row_count").alias("row_count"), F.sum("duration_count").alias("duration_count"),
        F.sum("duration_sum").cast("decimal(38,0)").alias("duration_sum"),
        F.min("min_duration").alias("min_duration"), F.max("max_duration").alias("max_duration"))
