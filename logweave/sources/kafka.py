"""Kafka topics of log lines, and a folder-backed topic with the same shape.

Both sources deliver the Kafka source's columns (key, value, topic,
partition, offset, timestamp) with key and value as strings, so every job
runs unchanged on either. The folder-backed topic is a set of Parquet files
in that shape; it serves replays of archived records and tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import path_exists

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
RECORD_KEY = ["topic", "partition", "offset"]


def read_kafka_records(spark: SparkSession, servers: str, topic: str, start: str = "latest",
                       streaming: bool = True, min_partitions: int | None = None,
                       max_records_per_trigger: int = 50_000_000, options: dict | None = None) -> DataFrame:
    """Records of a Kafka topic, key and value decoded as UTF-8 strings.

    A stream takes a backlog ``max_records_per_trigger`` records at a time.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", start))
    if streaming:
        reader = reader.option("maxOffsetsPerTrigger", max_records_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(F.col("key").cast("string").alias("key"),
                                F.col("value").cast("string").alias("value"),
                                "topic", "partition", "offset", "timestamp")


def read_kafka_lines(spark: SparkSession, servers: str, topic: str, start: str = "latest") -> DataFrame:
    """A stream of log lines from a topic: the record values, keys ignored."""
    records = read_kafka_records(spark, servers, topic, start)
    return topic_lines(records)


def read_topic_folder(spark: SparkSession, location: str, file_glob: str | None = None,
                      streaming: bool = True, max_files_per_trigger: int = 1000) -> DataFrame:
    """Records from a folder of Parquet files in the Kafka source's shape.

    Streaming reads each file once, in arrival order, and remembers progress
    in the query's checkpoint (the folder plays the role of the topic's
    earliest offset).
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if streaming:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def topic_lines(records: DataFrame) -> DataFrame:
    """Each record's value as a line (null values carry no line and are skipped)."""
    return records.filter(F.col("value").isNotNull()).select(*RECORD_KEY, "value")


def kafka_writer_columns(records: DataFrame, topic: str | None = None) -> DataFrame:
    """The columns the Kafka sink expects: key, value, optional partition and topic."""
    cols = [F.col("key").cast("string"), F.col("value").cast("string")]
    if "partition" in records.columns:
        cols.append(F.col("partition").cast("int"))
    if topic is None and "topic" in records.columns:
        cols.append(F.col("topic"))
    return records.select(*cols)


def write_kafka_lines(records: DataFrame, servers: str, topic: str) -> None:
    """Publish keyed records (key, value[, partition]) to a topic as one batch job."""
    (kafka_writer_columns(records, topic).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def write_topic_folder(records: DataFrame, location: str, topic: str, headers: tuple = ()) -> None:
    """Publish keyed records (key, value, partition) to a folder-backed topic.

    Records may bring their own ``offset``, counted from 0 in each partition.
    Without one, offsets follow each writing task's order and are unique and
    increasing per task, like a producer appending to a partition. Both go on
    from the highest offset in the folder, so publish one batch at a time.
    ``headers`` columns are stored beside each record, as Kafka record headers
    would be.
    """
    spark, start = records.sparkSession, 0
    if path_exists(spark, location):
        newest = spark.read.schema(RECORD_SCHEMA).parquet(location).agg(F.max("offset")).first()[0]
        start = 0 if newest is None else newest + 1
    offset = F.col("offset") if "offset" in records.columns else F.monotonically_increasing_id()
    out = records.select(*headers, "key", "value", F.lit(topic).alias("topic"), F.col("partition").cast("int"),
                         (offset + F.lit(start)).alias("offset"), F.current_timestamp().alias("timestamp"))
    out.write.mode("append").parquet(location)
