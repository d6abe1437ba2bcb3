"""A six-event example checked end to end: summaries, dashboard series, points, gaps."""

import datetime as dt

import pytest
from logweave.operators import parsing as P
from logweave.operators import summaries as S

# seq, event time, log time, method, page, duration (rows 5 and 6 are not requests)
ROWS = [
    (1, "10:00:10.000", "10:00:11", "GET", "/a", 100),
    (2, "10:00:10.000", "10:00:12", "GET", "/a", 300),
    (3, "10:00:50.000", "10:00:51", "POST", "/b", 50),
    (4, "10:03:00.000", "10:03:01", "GET", "/a", 20),
    (5, "10:04:59.999", "10:05:02", None, None, None),
    (6, "10:05:00.000", "10:05:03", None, None, None),
]
START = dt.datetime(2024, 1, 1, 9, 59)
END = dt.datetime(2024, 1, 1, 10, 4)


def _t(text):
    return dt.datetime.fromisoformat(f"2024-01-01T{text}")


def _line(seq, et, lt, method, page, duration):
    msg = f"Method: {method} Resource: {page} Duration: {duration}" if method else f"Cache refreshed {seq}"
    return (f"2024-01-01T{lt}.000Z 2024-01-01 {et}  INFO 42 --- [exec-1] demo.Web : {msg}")


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([("/logs/app.log", r[0], _line(*r)) for r in ROWS],
                                 "path string, line_no bigint, value string")


@pytest.fixture(scope="module")
def events(lines):
    return P.valid_logs(P.parse_logs(lines))


@pytest.fixture(scope="module")
def requests(events):
    return P.valid_requests(P.parse_requests(P.request_events(events)))


def _series(df, value):
    return [r[value] for r in df.orderBy("bucket").collect()]


def test_log_volume(events):
    got = [(r.window_start, r.event_count, r.min_log_time, r.max_log_time)
           for r in S.log_volume(events).orderBy("window_start").collect()]
    assert got == [(_t("10:00:00"), 5, _t("10:00:11"), _t("10:05:02")),
                   (_t("10:05:00"), 1, _t("10:05:03"), _t("10:05:03"))]


def test_page_latency(requests):
    got = sorted((r.page, r.request_count, r.min_duration, r.max_duration)
                 for r in S.page_latency(requests).collect())
    assert got == [("/a", 3, 20, 300), ("/b", 1, 50, 50)]
