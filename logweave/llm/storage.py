"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logweave.session import fresh_dir

BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 2000


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to a new folder that all executors share and read it back.

    Used where several later steps read a costly intermediate. The written
    table survives lost executors, and its row order is fixed from then on.
    While it is written, Python tasks get at most ``BATCH_ROWS`` rows at a time,
    since each row can be a whole text. ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path, before = fresh_dir(spark, name), spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(min(int(before), BATCH_ROWS) if int(before) > 0 else BATCH_ROWS))
    try:
        df.write.options(**options).parquet(path)
    finally:
        spark.conf.set(BATCH_CONF, before)
    return spark.read.schema(df.schema).parquet(path)
