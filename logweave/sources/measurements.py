"""The measurement table stored as Parquet, partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.dashboards import range_scan
from .tables import stored_rows

SCHEMA = "event_time timestamp, page string, method string, duration bigint, event_date date"
PARTITION_COLUMN = "event_date"


def write_measurements(rows: DataFrame, location: str, mode: str = "append") -> None:
    """Store measurement rows partitioned by ``event_date``.

    Rows are clustered by date before the write so each task writes few
    files per date; the rebalance lets adaptive execution split a date that
    holds a large share of the rows over several tasks.
    """
    (rows.hint("rebalance", PARTITION_COLUMN)
     .write.mode(mode).partitionBy(PARTITION_COLUMN).parquet(location))


def read_measurements(spark: SparkSession, location: str, start=None, end=None) -> DataFrame:
    """Read the table; with a range, only the ``event_date`` partitions it touches."""
    rows = stored_rows(spark, location, SCHEMA)
    if start is None and end is None:
        return rows
    return range_scan(rows, start, end)
