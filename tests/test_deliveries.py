"""Summaries that late events correct, and alert topics, over several runs of a topic."""

import datetime as dt

from pyspark.sql import functions as F

from logweave.streaming.alert_topics import run_alert_topics
from logweave.streaming.deliveries import late_events, run_corrected_summaries
from tests.test_streaming import DAY, line, minute, stream, write_records


def test_late_events_correct_published_windows(spark, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/out"
    request = "Method: GET Resource: /a Duration: 5"
    arrivals = [[(0, minute(1)), (1, minute(6, request)), (2, minute(12))], [(3, minute(2, request)), (4, minute(3))],
                [(5, minute(60 * 30)), (6, minute(7))]]
    seen = []
    for i, records in enumerate(arrivals):
        write_records(topic, f"r{i}", [(0, o, v) for o, v in records], i)
        file = f"{topic}/r{i}.parquet"
        # each file is a delivery of its own, six hours after the last
        spark.read.parquet(file).withColumn("timestamp", F.lit(DAY + dt.timedelta(hours=6 * i))).write.mode("append").parquet(f"{scratch}/dated")
        table = spark.read.parquet(run_corrected_summaries(stream(spark, f"{scratch}/dated"), out)).filter("summary = 'log_volume'")
        seen.append(sorted((round((r.window_start - DAY).total_seconds() / 60), r.event_count, r.late_count) for r in table.collect()))
    assert seen == [[(0, 1, 0), (5, 1, 0)], [(0, 3, 2), (5, 1, 0)], [(0, 3, 2), (5, 2, 1), (10, 1, 0)]]
    assert sorted(r.offset for r in late_events(spark, out).collect()) == [3, 4, 6]


def test_one_read_feeds_three_alert_topics(spark, scratch):
    rows = [(0, o, line(DAY + dt.timedelta(minutes=5 * (o // 12), seconds=o % 12), "boom", "ERROR" if o // 12 == 3 else " INFO")) for o in range(60)]
    rows += [(1, o, line(DAY + dt.timedelta(minutes=5 * o), f"Method: GET Resource: /a Duration: {900 if o == 8 else 20}")) for o in range(10)]
    write_records(f"{scratch}/topic", "r0", rows, 0)
    sent = {name: [] for name in ("errors", "error_spikes", "latency_anomalies")}
    send = {name: (lambda rows, to=to: to.extend(rows.collect())) for name, to in sent.items()}
    for _ in range(2):
        run_alert_topics(stream(spark, f"{scratch}/topic"), f"{scratch}/out", send=send)
    assert len(sent["errors"]) == 12
    assert [(r.window_end, r.event_count) for r in sent["error_spikes"]] == [(DAY + dt.timedelta(minutes=20), 12)]
    assert [r.mean_duration for r in sent["latency_anomalies"]] == [900.0]
