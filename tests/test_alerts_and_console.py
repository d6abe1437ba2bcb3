"""Alert streams and console renderings on small topics built by the test."""

import datetime as dt


from logweave.streaming.alerts import run_error_spikes
from logweave.streaming.console import tap_lines
from logweave.streaming.summaries import summary_lines
from tests.test_streaming import DAY, line, stream, write_records


def test_error_spikes_do_not_depend_on_batches(spark, scratch):
    # ten windows with 12 errors each, one with 60, quiet hours, a first burst after them, then a closing event
    counts = {**{w: 12 for w in range(12)}, 10: 60, 40: 15, 41: 1}
    got = []
    for parts in (1, 3):
        topic, out, offset = f"{scratch}/topic{parts}", f"{scratch}/out{parts}", 0
        windows = sorted(counts)
        for k in range(parts):
            rows = []
            for w in windows[k * len(windows) // parts:(k + 1) * len(windows) // parts]:
                for i in range(counts[w]):
                    rows.append((0, offset, line(DAY + dt.timedelta(minutes=5 * w, seconds=i), "boom", "ERROR")))
                    offset += 1
            write_records(topic, f"r{k}", rows, k)
            alerts = run_error_spikes(stream(spark, topic), out)
        got.append(sorted((r.window_end, r.event_count) for r in spark.read.parquet(alerts).collect()))
    end = lambda w: DAY + dt.timedelta(minutes=5 * w + 5)
    assert got[0] == got[1] == [(end(0), 12), (end(1), 12), (end(10), 60), (end(40), 15)]


def test_tap_and_summary_lines(spark):
    records = spark.createDataFrame(
        [("logs", 0, 1, line(DAY, "Method: GET Resource: /a Duration: 7")), ("logs", 0, 2, line(DAY, "hello"))],
        "topic string, partition int, offset bigint, value string")
    taps = sorted((r.tap, r.line) for r in tap_lines(records).collect())
    assert [t for t, _ in taps] == ["event", "event", "request"]
    assert taps[2][1] == '{"event_time":"2024-01-01T00:00:00.000Z","method":"GET","page":"/a","duration":7}'
    summaries = spark.createDataFrame(
        [("log_volume", DAY, DAY + dt.timedelta(minutes=5), None, 3, DAY, DAY + dt.timedelta(seconds=9), None, None),
         ("page_latency", DAY, DAY + dt.timedelta(minutes=5), "/a", 2, None, None, 5, 9)],
        "summary string, window_start timestamp, window_end timestamp, page string, event_count bigint, "
        "min_log_time timestamp, max_log_time timestamp, min_duration bigint, max_duration bigint")
    lines = sorted(r.line for r in summary_lines(summaries).collect())
    assert lines == ["[log_volume] log volume 00:00:00-00:05:00: 3 events, log time 00:00:00 to 00:00:09",
                     "[page_latency] page /a 00:00:00-00:05:00: 2 requests, 5 to 9"]


def test_latency_anomaly_alert(spark, scratch):
    from logweave.streaming.summaries import run_summaries
    topic = f"{scratch}/topic"
    rows, offset = [], 0
    # page /a answers in about 20 ms for ten windows, then in 400 ms; a later event closes it
    for w in range(12):
        for i in range(5):
            d = 400 if w == 10 else 20 + i
            rows.append((0, offset, line(DAY + dt.timedelta(minutes=5 * w, seconds=i),
                                         f"Method: GET Resource: /a Duration: {d}")))
            offset += 1
    write_records(topic, "r0", rows, 0)
    out = f"{scratch}/out"
    run_summaries(stream(spark, topic), out, alerts=True)
    alerts = spark.read.parquet(f"{out}/latency_alerts")
    got = [(r.window_end, r.page, r.mean_duration) for r in alerts.collect()]
    assert got == [(DAY + dt.timedelta(minutes=55), "/a", 400.0)]
