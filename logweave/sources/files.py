"""Log files as tables or streams of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, location: str, streaming: bool = False,
                   recursive_lookup: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per line of the log files under ``location``: ``path``, ``value``.

    A newline, a carriage return or CR+LF ends a line and is removed; an
    empty line gives ''. Partition folders (``key=value``) under ``location``
    appear as extra columns; ``recursive_lookup`` instead reads files in any
    sub-folder (without partition columns). With ``streaming=True`` new files
    are picked up as they arrive.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("text")
    if recursive_lookup:
        reader = reader.option("recursiveFileLookup", "true")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(location)
    return df.select(F.col("_metadata.file_path").alias("path"), "*")


def write_log_files(lines: DataFrame, location: str, file_key: str = "path",
                    order: str = "line_no", value: str = "value", clustered: bool = False,
                    mode: str = "errorifexists") -> None:
    """Write lines as text files, one file per ``file_key`` value, lines in ``order``.

    Files land in partition folders named after the key. Each key's lines are
    routed to one task and sorted there, so a file is written sequentially;
    ``clustered=True`` says the input is already hash-partitioned by the key.
    By default an existing ``location`` is left alone and the write fails.
    """
    staged = lines.select(file_key, order, value)
    if not clustered:
        staged = staged.repartition(file_key)
    (staged.sortWithinPartitions(file_key, order)
     .select(F.col(file_key).alias("file"), F.col(value).alias("value"))
     .write.mode(mode).partitionBy("file").text(location))
