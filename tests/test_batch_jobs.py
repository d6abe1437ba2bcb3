"""Batch jobs: idempotent ingest of collected files and ordered replay to a topic."""

import uuid

from pyspark.sql import functions as F

from logweave.plans.batch_jobs import ingest_log_files, replay_records
from logweave.sources import tables as T
from logweave.sources.kafka import write_topic_folder
from tests.conftest import data_dir
from tests.test_streaming import line


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_is_idempotent(spark, scratch):
    lines = T.log_lines(spark, data_dir("odd"))
    out = f"{scratch}/ingest"
    paths = ingest_log_files(lines, out)
    first = {k: _rows(spark.read.parquet(p)) for k, p in paths.items()}
    ingest_log_files(lines, out)
    second = {k: _rows(spark.read.parquet(p)) for k, p in paths.items()}
    assert first == second
    events = spark.read.parquet(paths["events"])
    assert events.count() == events.select("path", "line_no").distinct().count()
    rejects = spark.read.parquet(paths["rejects"])
    assert rejects.filter(F.col("reject_reason").isNull()).count() == 0
    assert set(r.kind for r in rejects.select("kind").distinct().collect()) == {"line", "request"}


def test_replay_keeps_file_order_in_one_partition(spark, scratch):
    lines = T.log_lines(spark, data_dir("odd"))
    topic = f"{scratch}/topic"
    write_topic_folder(replay_records(lines, partitions=4), topic, "logs", headers=("path", "line_no"))
    back = spark.read.parquet(topic)
    assert back.count() == lines.select("path", "line_no").distinct().count()
    assert back.groupBy("path").agg(F.count_distinct("partition").alias("n")).filter("n > 1").count() == 0
    rows = back.select("path", "partition", "offset", "line_no").collect()
    by_path = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        by_path.setdefault(r.path, []).append(r.line_no)
    assert all(v == sorted(v) for v in by_path.values())


def test_dashboard_range_from_explicit_now(spark):
    import datetime as dt

    from logweave.plans import catalog as C
    folder = data_dir("sf0.001")
    newest = C.newest_time(T.page_measurements(spark, folder), "event_time")
    now = newest.replace(tzinfo=None) + dt.timedelta(days=20)
    assert _rows(C.request_count_series(spark, folder)) == _rows(C.request_count_series(spark, folder, now=now))
    later = now + dt.timedelta(days=60)
    assert C.request_count_series(spark, folder, now=later).count() == 0
