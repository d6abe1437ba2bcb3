"""A stored point table, maintained by merging batches of writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..operators.points import latest_points
from ..sources.tables import path_exists, stored_rows

DATE_COLUMN = "point_date"
SCHEMA = "write_seq bigint, measurement string, time timestamp, tags map<string, string>, fields map<string, bigint>, point_date date"


def merge_point_batch(spark: SparkSession, store: str, batch: DataFrame) -> None:
    """Merge one batch of point writes into the store at ``store``, in place.

    The store is partitioned by the UTC date of the point time. Only the
    dates the batch touches are read, merged with the batch (field by field,
    the highest write_seq winning) and rewritten by a dynamic partition
    overwrite; other dates are not touched. A failed job leaves the old
    partitions in place, and applying the same batch again rewrites the same
    rows, so replays change nothing. Batches must arrive in write order.
    """
    writes = batch.select("write_seq", "measurement", "time", "tags", "fields")
    if path_exists(spark, store):
        # The semi-join on the partition column lets dynamic partition pruning
        # read only the dates the batch touches.
        dates = writes.select(utc_date(F.col("time")).alias(DATE_COLUMN)).distinct()
        current = (stored_rows(spark, store, SCHEMA).join(dates, DATE_COLUMN, "left_semi")
                   .select("write_seq", "measurement", "time", "tags", "fields"))
        writes = current.unionByName(writes)
    merged = latest_points(writes).withColumn(DATE_COLUMN, utc_date(F.col("time")))
    merged = merged.hint("rebalance", DATE_COLUMN)      # few files per date
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DATE_COLUMN).parquet(store))


def write_seq_batches(points: DataFrame, batches: int) -> list[DataFrame]:
    """Split writes into consecutive write_seq ranges of roughly equal size.

    Only the range bounds (``batches - 1`` quantiles) reach the Spark driver.
    """
    cuts = sorted(set(points.approxQuantile("write_seq", [i / batches for i in range(1, batches)], 0.001)))
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("write_seq") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("write_seq") <= F.lit(hi))
        out.append(points.filter(cond))
    return out


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored points, without the partition column."""
    return stored_rows(spark, store, SCHEMA).drop(DATE_COLUMN)
