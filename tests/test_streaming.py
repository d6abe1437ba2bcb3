"""Streaming jobs over a folder-backed topic: late data, restarts, exactly-once sinks."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logweave.sources.kafka import read_topic_folder
from logweave.sources.points import store_content
from logweave.streaming import topic_jobs
from logweave.streaming.summaries import late_counts, rejects, run_summaries

DAY = dt.datetime(2024, 1, 1)
SCHEMA = pa.schema([("key", pa.string()), ("value", pa.string()), ("topic", pa.string()),
                    ("partition", pa.int32()), ("offset", pa.int64()),
                    ("timestamp", pa.timestamp("us", tz="UTC"))])


def line(event_time: dt.datetime, msg: str = "Cache refreshed", level: str = " INFO") -> str:
    lt = event_time + dt.timedelta(milliseconds=300)
    return (f"{lt:%Y-%m-%dT%H:%M:%S}.{lt.microsecond // 1000:03d}Z "
            f"{event_time:%Y-%m-%d %H:%M:%S}.{event_time.microsecond // 1000:03d} {level} 7 --- [main] demo.Web : {msg}")


def write_records(folder: str, name: str, rows: list, order: int) -> None:
    """rows: (partition, offset, value); the file's modification time follows ``order``."""
    os.makedirs(folder, exist_ok=True)
    cols = {"key": [None if v is None else v.split(" ")[0] for _, _, v in rows],
            "value": [v for _, _, v in rows], "topic": ["logs"] * len(rows),
            "partition": [p for p, _, _ in rows], "offset": [o for _, o, _ in rows],
            "timestamp": [DAY] * len(rows)}
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(pa.table(cols, schema=SCHEMA), path)
    stamp = 1_700_000_000 + order * 10
    os.utime(path, (stamp, stamp))


def stream(spark, folder):
    return lambda: read_topic_folder(spark, folder, max_files_per_trigger=1)


def _volume(spark, out):
    df = spark.read.parquet(f"{out}/summaries").filter(F.col("summary") == "log_volume")
    return sorted((r.window_start, r.event_count) for r in df.collect())


def _late(spark, out):
    return {r.summary: r.late_count for r in late_counts(spark, out).collect()}


def deliver(spark, scratch, deliveries, **options) -> str:
    """Run the summaries job after each delivery of (offset, line) records; return its folder."""
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    for i, records in enumerate(deliveries):
        write_records(topic, f"r{i}", [(0, o, v) for o, v in records], i)
        run_summaries(stream(spark, topic), out, **options)
    return out


def minute(m: float, msg: str = "Cache refreshed") -> str:
    return line(DAY + dt.timedelta(minutes=m), msg)


def test_late_events_are_told_from_late_copies_and_late_requests(spark, scratch):
    request = "Method: GET Resource: /a Duration: 5"
    out = deliver(spark, scratch, [
        [(0, minute(3)), (1, minute(4, request)), (2, minute(1)), (3, minute(6))],
        [(0, minute(3)), (4, minute(2)), (5, minute(11))],      # a copy and an event of a closed window
        [(6, minute(2.5, request)), (1, minute(4, request))]])
    assert _volume(spark, out) == [(DAY, 3), (DAY + dt.timedelta(minutes=5), 1)]
    assert _late(spark, out) == {"log_volume": 2, "page_latency": 1}


def test_a_delay_keeps_windows_open(spark, scratch):
    out = deliver(spark, scratch, [[(0, minute(3)), (1, minute(6))], [(2, minute(2)), (3, minute(11))], [(4, minute(16))]], extra_windows=1)
    assert _volume(spark, out) == [(DAY, 2), (DAY + dt.timedelta(minutes=5), 1)]
    assert {r.late_count for r in late_counts(spark, out, extra_windows=1).collect()} == {0}


def test_requests_without_a_page_are_kept_apart_from_other_events(spark, scratch):
    out = deliver(spark, scratch, [[(0, minute(1)), (1, minute(2)), (2, minute(3, "Method: GET Resource:  Duration: 5")), (3, minute(6))]])
    groups = spark.read.parquet(f"{out}/groups").collect()
    assert sorted((r.is_request, r.page_key, r.event_count) for r in groups) == [(False, "", 2), (True, "", 1)]


def test_restart_resumes_without_loss_or_double_count(spark, scratch):
    topic = f"{scratch}/topic"
    times = [DAY + dt.timedelta(minutes=2 * i) for i in range(10)]
    reqs = [line(t, f"Method: GET Resource: /p{i % 2} Duration: {i}") for i, t in enumerate(times)]
    for i in range(5):
        write_records(topic, f"r{i}", [(0, i, reqs[i])], i)
    out = f"{scratch}/out"
    run_summaries(stream(spark, topic), out)
    for i in range(5, 10):
        write_records(topic, f"r{i}", [(0, i, reqs[i])], i)
    run_summaries(stream(spark, topic), out)
    # windows of 5 minutes: 0-5 holds 3 events, 5-10 holds 2, ..., the last (15-20) stays open
    assert _volume(spark, out) == [(DAY, 3), (DAY + dt.timedelta(minutes=5), 2),
                                   (DAY + dt.timedelta(minutes=10), 3)]
    pages = spark.read.parquet(f"{out}/summaries").filter(F.col("summary") == "page_latency")
    assert pages.groupBy().sum("event_count").first()[0] == 8


def test_archive_exactly_once_with_copies_and_replays(spark, scratch):
    topic = f"{scratch}/topic"
    rows0 = [(0, o, line(DAY)) for o in range(1, 6)] + [(1, 1, None)]
    rows1 = [(0, o, line(DAY)) for o in range(4, 9)] + [(0, 8, line(DAY))]
    write_records(topic, "r0", rows0, 0)
    cp, table = f"{scratch}/cp", f"{scratch}/archive"
    topic_jobs.run(read_topic_folder(spark, topic, max_files_per_trigger=1), cp, topic_jobs.archive_writer(table))
    write_records(topic, "r1", rows1, 1)
    topic_jobs.run(read_topic_folder(spark, topic, max_files_per_trigger=1), cp, topic_jobs.archive_writer(table))
    # a replayed micro-batch must not add rows either
    topic_jobs.archive_writer(table)(read_topic_folder(spark, topic, streaming=False), 0)
    got = sorted((r.partition, r.offset) for r in spark.read.parquet(table).collect())
    assert got == [(0, o) for o in range(1, 9)] + [(1, 1)]


def test_error_routing_only_exact_level(spark, scratch):
    topic = f"{scratch}/topic"
    values = [line(DAY, "boom", "ERROR"), line(DAY, "meh", "error"), line(DAY, "x", " WARN"),
              "\tat demo.Worker.run(Worker.java:42)", line(DAY, "boom again", "ERROR")]
    write_records(topic, "r0", [(0, i, v) for i, v in enumerate(values)], 0)
    table = f"{scratch}/alerts"
    topic_jobs.run(read_topic_folder(spark, topic), f"{scratch}/cp", topic_jobs.error_router(table))
    assert sorted(r.source_offset for r in spark.read.parquet(table).collect()) == [0, 4]


def test_measurement_load_keeps_redeliveries_and_quarantines(spark, scratch):
    topic = f"{scratch}/topic"
    ok = line(DAY, "Method: GET Resource: /a Duration: 5")
    values = [ok, ok, line(DAY, "Method: GET Resource: /b Duration: 5ms"),
              line(DAY, "Method: GET Resource: /" + "x" * 300 + " Duration: 1"), "garbage"]
    write_records(topic, "r0", [(0, i, v) for i, v in enumerate(values)] + [(0, 0, ok)], 0)
    table, rejects = f"{scratch}/m", f"{scratch}/rej"
    topic_jobs.run(read_topic_folder(spark, topic), f"{scratch}/cp", topic_jobs.measurement_loader(table, rejects))
    assert spark.read.parquet(table).count() == 2
    kinds = sorted(r.kind for r in spark.read.parquet(rejects).collect())
    assert kinds == ["line", "measurement", "request"]


def test_point_export_keeps_latest_offset(spark, scratch):
    topic = f"{scratch}/topic"
    t = DAY + dt.timedelta(seconds=1)
    values = [line(t, "Method: GET Resource: /a Duration: 1"), line(t, "Method: GET Resource: /a Duration: 2"),
              line(t, "Method: GET Resource:  Duration: 3")]
    write_records(topic, "r0", [(0, 10 + i, v) for i, v in enumerate(values)], 0)
    export = f"{scratch}/export"
    topic_jobs.run(read_topic_folder(spark, topic), f"{scratch}/cp", topic_jobs.point_exporter(export, f"{scratch}/ledger"))
    got = sorted((dict(r.tags).get("page", ""), dict(r.fields)["duration"])
                 for r in store_content(spark, export).collect())
    # an empty page is written without a page tag
    assert got == [("", 3), ("/a", 2)]


def test_append_new_with_many_groups(spark, scratch, monkeypatch):
    from logweave.streaming import sinks
    monkeypatch.setattr(sinks, "MAX_RANGE_GROUPS", 2)
    table = f"{scratch}/t"
    rows = [(p, o, "x") for p in range(5) for o in range(3)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value string")
    sinks.append_new(df, table, ["partition", "offset"], "offset", group_col="partition")
    sinks.append_new(df.union(spark.createDataFrame([(9, 9, "y")], df.schema)), table,
                     ["partition", "offset"], "offset", group_col="partition")
    assert spark.read.parquet(table).count() == 16


def test_job_matches_its_sql_and_keeps_rejects(spark, scratch):
    from tests.compare import duck, duck_rows, spark_rows
    from logweave.plans import duckdb_sql as R
    from logweave.plans.catalog import topic_stream
    from tests.conftest import data_dir
    folder = data_dir("odd")
    out = f"{scratch}/out"
    run_summaries(topic_stream(spark, folder), out)
    got = spark_rows(spark.read.parquet(f"{out}/summaries").drop("page_key"))
    assert got == duck_rows(duck(folder), R.WINDOWED_SUMMARIES_SQL)
    found = rejects(spark, out)
    assert {r.kind for r in found.select("kind").distinct().collect()} == {"line", "request"}
    assert found.filter("text IS NULL OR reject_reason IS NULL").count() == 0


def test_points_the_protocol_cannot_hold_are_kept_aside(spark, scratch):
    batch = spark.createDataFrame([("k", line(DAY, "Method: GET Resource: /a\\ Duration: 1"), "logs", 0, 0, DAY)],
                                  "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")
    topic_jobs.point_exporter(f"{scratch}/e", f"{scratch}/l", f"{scratch}/bad")(batch, 0)
    assert [r.tags["page"] for r in spark.read.parquet(f"{scratch}/bad").collect()] == ["/a\\"]
    assert store_content(spark, f"{scratch}/e").count() == 0


def test_a_second_publish_goes_on_from_the_last_offset(spark, scratch):
    from logweave.sources.kafka import write_topic_folder
    records = spark.range(5).selectExpr("'k' AS key", "cast(id AS string) AS value", "0 AS partition")
    for _ in range(2):
        write_topic_folder(records, f"{scratch}/t", "logs")
    got = read_topic_folder(spark, f"{scratch}/t", streaming=False)
    assert (got.count(), got.select("offset").distinct().count()) == (10, 10)
