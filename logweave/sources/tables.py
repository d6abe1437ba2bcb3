"""The stored tables the jobs read, by name, from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Parsing lines is CPU-bound; a small table stored as one row group would
    otherwise be parsed by a single task. Large inputs already have many
    splits and are returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines from log files: host, path, line_no, value, read_at."""
    return spread(read_table(spark, data_dir, "log_lines"))


def page_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored request table, partitioned by event_date."""
    return read_table(spark, data_dir, "page_measurements")


def page_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point writes to the time-series store, in write order."""
    return read_table(spark, data_dir, "page_points")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file-system path exists (through Hadoop, so any scheme works)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a job has stored at ``path`` so far; no rows before its first write, or if that wrote none."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).where(F.lit(False))       # known to be empty, so joins with it cost nothing
    return spark.read.schema(schema).parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path exists and is a folder (through Hadoop, so any scheme works)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int = 1000):
    """A function returning a fresh stream of a stored table's rows, from the first on."""
    table = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = lambda: spark.readStream.schema(spark.read.parquet(table).schema).option("maxFilesPerTrigger", max_files)
    if is_directory(spark, table):
        return lambda: reader().parquet(table)
    return lambda: reader().option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
