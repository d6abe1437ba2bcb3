"""Sources: log files as a stream, Kafka-shaped records, folder-backed topics."""

import os

from pyspark.sql import functions as F

from logweave.sources.files import read_log_lines
from logweave.sources.kafka import kafka_writer_columns, read_topic_folder, topic_lines, write_topic_folder
from logweave.streaming import runner


def test_log_files_as_a_stream(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "w", newline="") as f:
        f.write("one\r\ntwo\rthree\n\nfour")
    stream = read_log_lines(spark, folder, streaming=True)
    out = os.path.join(scratch, "out")
    query = runner.start(stream.select("value"), os.path.join(scratch, "cp"), sink_format="parquet",
                         path=out)
    runner.run_to_end(query)
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["", "four", "one", "three", "two"]


def test_kafka_writer_columns_and_topic_lines(spark):
    records = spark.createDataFrame([("k", "v", 3, "t", 1), (None, None, 1, "t", 2)],
                                    "key string, value string, partition int, topic string, offset bigint")
    assert kafka_writer_columns(records, topic="logs").columns == ["key", "value", "partition"]
    assert kafka_writer_columns(records).columns == ["key", "value", "partition", "topic"]
    assert [r.value for r in topic_lines(records).collect()] == ["v"]


def test_topic_folder_round_trip(spark, scratch):
    records = spark.createDataFrame([(f"k{i}", f"line {i}", i % 2) for i in range(10)],
                                    "key string, value string, partition int")
    folder = os.path.join(scratch, "topic")
    write_topic_folder(records.repartition(1).sortWithinPartitions("partition"), folder, "logs")
    back = read_topic_folder(spark, folder, streaming=False)
    assert back.count() == 10
    assert back.select("topic").distinct().first()[0] == "logs"
    assert back.groupBy("partition", "offset").count().filter(F.col("count") > 1).count() == 0
