"""Parsing of log lines and request messages, including malformed input."""

import datetime as dt

import pytest

from logweave.operators import parsing as P
from logweave.sources import tables as T
from tests.conftest import data_dir

BASE = ("2024-01-01T10:00:01.000Z 2024-01-01 10:00:00.500  INFO 42 --- [exec-1] demo.Web : "
        "Method: GET Resource: /a Duration: 12")

# (name, replace, with, is event, request or None); each case replaces the
# first occurrence of one string in the base line.
CASES = [
    ("base", "", "", True, ("GET", "/a", 12)),
    ("leading junk", "2024", "junk 2024", True, ("GET", "/a", 12)),
    ("padded thread", "exec-1", "   main", False, None),
    ("non-numeric pid", "42", "x", False, None),
    ("tab separator", "  INFO", "\tINFO", False, None),
    ("comma before milliseconds", ".500", ",500", False, None),
    ("impossible date", "01-01 10", "02-30 10", False, None),
    ("empty message", "Method: GET Resource: /a Duration: 12", "", True, None),
    ("prefixed message", "Method", "x Method", True, None),
    ("passes filter, fails extraction", "GET ", "GET", True, None),
    ("greedy group", "/a", "/a Resource: /b", True, ("GET Resource: /a", "/b", 12)),
    ("punctuation kept", "/a", "/a b,c=d", True, ("GET", "/a b,c=d", 12)),
    ("empty page", "/a", "", True, ("GET", "", 12)),
    ("plus sign", "12", "+5", True, ("GET", "/a", 5)),
    ("negative", "12", "-5", True, ("GET", "/a", -5)),
    ("unit suffix", "12", "12ms", True, None),
    ("fraction", "12", "1.5", True, None),
    ("trailing space", "12", "12 ", True, None),
    ("overflow", "12", "9223372036854775808", True, None),
]


def _lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no bigint, value string")


def _case_line(old, new):
    return BASE.replace(old, new, 1) if old else BASE


def test_edge_cases(spark):
    lines = _lines(spark, [_case_line(c[1], c[2]) for c in CASES])
    parsed = {r.line_no: r for r in P.parse_logs(lines).collect()}
    events = P.valid_logs(P.parse_logs(lines))
    reqs = {r.line_no: r for r in P.parse_requests(P.request_events(events)).collect()}
    for i, (name, _, _, is_event, request) in enumerate(CASES):
        assert (parsed[i].reject_reason is None) == is_event, name
        got = None
        if i in reqs and reqs[i].reject_reason is None:
            got = (reqs[i].method, reqs[i].page, reqs[i].duration)
        assert got == request, name


def test_base_line_columns(spark):
    row = P.valid_logs(P.parse_logs(_lines(spark, [BASE]))).first()
    assert row.log_time == dt.datetime(2024, 1, 1, 10, 0, 1)
    assert row.event_time == dt.datetime(2024, 1, 1, 10, 0, 0, 500000)
    assert (row.level, row.pid, row.thread, row.class_name) == ("INFO", "42", "exec-1", "demo.Web")
    assert row.msg == "Method: GET Resource: /a Duration: 12"


def test_message_ends_at_carriage_return(spark):
    row = P.valid_logs(P.parse_logs(_lines(spark, [BASE + "\r"]))).first()
    assert row.msg == "Method: GET Resource: /a Duration: 12"


def test_pid_keeps_leading_zeros(spark):
    row = P.valid_logs(P.parse_logs(_lines(spark, [BASE.replace(" 42 ", " 0042 ")]))).first()
    assert row.pid == "0042"


def test_rejects_keep_raw_value(spark):
    bad = "\tat demo.Worker.run(Worker.java:42)"
    rejects = P.log_rejects(P.parse_logs(_lines(spark, [bad, BASE]), keep_value=True)).collect()
    assert [(r.value, r.reject_reason is not None) for r in rejects] == [(bad, True)]


def test_fail_mode_raises(spark):
    with pytest.raises(Exception):
        P.parse_logs(_lines(spark, ["not a log line"]), on_error="fail").collect()
    with pytest.raises(Exception):
        P.parse_requests(P.valid_logs(P.parse_logs(_lines(spark, [_case_line("12", "1.5")]))),
                         on_error="fail").collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_events_and_rejects_partition_lines(spark, scale):
    lines = T.log_lines(spark, data_dir(scale))
    parsed = P.parse_logs(lines)
    n_events = P.valid_logs(parsed).count()
    n_rejects = P.log_rejects(parsed).count()
    assert n_events + n_rejects == lines.count()
    events = P.valid_logs(parsed)
    requests = P.request_events(events)
    req = P.parse_requests(requests)
    assert P.valid_requests(req).count() + P.request_rejects(req).count() == requests.count()


def test_each_pattern_runs_once_per_row(spark):
    lines = _lines(spark, [BASE])
    plan = P.page_requests_of(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract(") == 2
    assert plan.count("regexp_replace(") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
