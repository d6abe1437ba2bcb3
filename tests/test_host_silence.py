"""Alerts for silent hosts; all log lines are made up."""

import datetime as dt

from logweave.sources.kafka import read_topic_folder
from logweave.streaming.host_silence import run_silence_alerts

LINES = "host string, path string, line_no bigint, value string, read_at timestamp"
DAY = dt.datetime(2025, 3, 3)


def lines(spark, *times):
    rows = [(host, "f", k, f"{(DAY + dt.timedelta(minutes=m)).isoformat(timespec='milliseconds')}Z 2025-03-03 00:00:00.000  INFO 1 --- [t] c.C : up", DAY)
            for k, (host, m) in enumerate(times)]
    return spark.createDataFrame([*rows, ("a", "f", 99, "no event", DAY)], LINES).coalesce(1)


def test_alerts_are_published_replaced_and_withdrawn(spark, scratch):
    stream = lambda: spark.readStream.schema(LINES).parquet(scratch + "/lines")
    minute = lambda m: DAY + dt.timedelta(minutes=m)
    published = lambda: read_topic_folder(spark, scratch + "/out/alerts", streaming=False)

    def deliver(*times):
        lines(spark, *times).write.mode("append").parquet(scratch + "/lines")
        rows = run_silence_alerts(stream, scratch + "/out", shuffle_partitions=2).collect()
        return sorted((r.host, r.silent_since, r.resumed_at, r.silence_ms) for r in rows)

    # a gap of exactly an hour is no silence; b has been silent since minute 10
    assert deliver(("a", 0), ("a", 60), ("a", 130), ("b", 10)) == [("a", minute(60), minute(130), 4_200_000), ("b", minute(10), None, 7_200_000)]
    assert published().count() == 2
    assert deliver(("a", 0), ("a", 60)) == deliver() and published().count() == 2       # nothing new
    # a late line shows that a never stopped, and b resumes
    assert deliver(("a", 100), ("b", 120)) == [("b", minute(10), minute(120), 6_600_000)]
    assert published().where("value IS NULL").count() == 1 and published().count() == 4
