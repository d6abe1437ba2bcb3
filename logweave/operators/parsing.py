"""Raw log lines -> log events -> page requests.

All steps are projections and filters of built-in expressions, so Spark keeps
them in one code-generated stage next to the scan, for tables and streams
alike. Extra input columns (host, path, offsets, ...) pass through untouched so
later steps can order or trace rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import evaluate_once, group, matched, parse_utc, plain_long, regex_groups
from ..functions.patterns import (EVENT_TIME_FORMAT, LOG_LINE_PATTERN, LOG_TIME_FORMAT,
                                  REQUEST_MESSAGE_SHAPE, REQUEST_PATTERN)

EVENT_COLUMNS = ["log_time", "event_time", "level", "pid", "thread", "class_name", "msg"]
REQUEST_COLUMNS = ["method", "page", "duration"]

# Reasons given to rejected lines and requests.
NO_LOG_LAYOUT = "line does not match the log layout"
BAD_LOG_TIME = "log time is not a valid UTC time with a dot before milliseconds"
BAD_EVENT_TIME = "event time is not a valid time with a dot before milliseconds"
NO_REQUEST_LAYOUT = "message does not match 'Method: .. Resource: .. Duration: ..'"
BAD_DURATION = "duration is not a plain 64-bit integer"


def _check_mode(on_error: str) -> None:
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")


def _fail_on(reason: Column, what: str) -> Column:
    return F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit(what + ": "), reason)))


def parse_logs(lines: DataFrame, value: str = "value", on_error: str = "reject",
               keep_value: bool = False) -> DataFrame:
    """Structure raw lines into log-event columns plus ``reject_reason``.

    A line is an event when the log layout is found anywhere in it and both
    times exist at millisecond precision. Rejected rows keep the pass-through
    columns and get null event columns and a reason. ``on_error="fail"``
    raises on the first rejected line instead.
    """
    _check_mode(on_error)
    staged = evaluate_once(lines, _groups=regex_groups(F.col(value), LOG_LINE_PATTERN, 7))
    g = F.col("_groups")
    staged = evaluate_once(staged,
                           _log_time=parse_utc(group(g, 0), LOG_TIME_FORMAT),
                           _event_time=parse_utc(group(g, 1), EVENT_TIME_FORMAT, append_zone=True))
    reason = (F.when(~matched(g, 7), F.lit(NO_LOG_LAYOUT))
              .when(F.col("_log_time").isNull(), F.lit(BAD_LOG_TIME))
              .when(F.col("_event_time").isNull(), F.lit(BAD_EVENT_TIME)))
    ok = reason.isNull()
    fields = {
        "log_time": F.col("_log_time"),
        "event_time": F.col("_event_time"),
        "level": group(g, 2),
        "pid": group(g, 3),
        "thread": group(g, 4),
        "class_name": group(g, 5),
        "msg": group(g, 6),
    }
    passthrough = [c for c in lines.columns if c != value or keep_value]
    out = staged.select(
        *passthrough,
        *[F.when(ok, expr).alias(name) for name, expr in fields.items()],
        reason.alias("reject_reason"),
    )
    if on_error == "fail":
        out = out.withColumn("reject_reason", F.coalesce(
            _fail_on(F.col("reject_reason"), "unparseable log line").cast("string"),
            F.col("reject_reason")))
    return out


def valid_logs(parsed: DataFrame) -> DataFrame:
    """The log events: parsed rows without a reject reason."""
    return parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def log_rejects(parsed: DataFrame, value: str = "value") -> DataFrame:
    """The rejected lines with their raw value and reason (quarantine)."""
    keep = [c for c in parsed.columns if c not in EVENT_COLUMNS]
    return parsed.filter(F.col("reject_reason").isNotNull()).select(*keep)


def request_events(events: DataFrame) -> DataFrame:
    """Events whose whole message reads 'Method: .. Resource: .. Duration: ..'."""
    return events.filter(F.col("msg").rlike(REQUEST_MESSAGE_SHAPE))


def parse_requests(events: DataFrame, on_error: str = "reject") -> DataFrame:
    """Extract method, page and duration from request events.

    Groups are greedy, as in the request pattern; a duration that is not a
    plain signed 64-bit integer rejects the request (the event stays valid).
    All event columns pass through; add ``reject_reason``.
    """
    _check_mode(on_error)
    staged = evaluate_once(events, _req=regex_groups(F.col("msg"), REQUEST_PATTERN, 3))
    r = F.col("_req")
    staged = evaluate_once(staged, _duration=plain_long(group(r, 2)))
    reason = (F.when(~matched(r, 3), F.lit(NO_REQUEST_LAYOUT))
              .when(F.col("_duration").isNull(), F.lit(BAD_DURATION)))
    ok = reason.isNull()
    out = staged.select(
        *[c for c in events.columns],
        F.when(ok, group(r, 0)).alias("method"),
        F.when(ok, group(r, 1)).alias("page"),
        F.when(ok, F.col("_duration")).alias("duration"),
        reason.alias("reject_reason"),
    )
    if on_error == "fail":
        out = out.withColumn("reject_reason", F.coalesce(
            _fail_on(F.col("reject_reason"), "unparseable request").cast("string"),
            F.col("reject_reason")))
    return out


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Requests that were extracted: parsed rows without a reject reason."""
    return parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def request_rejects(parsed: DataFrame) -> DataFrame:
    """Request events whose extraction failed, with the reason."""
    return parsed.filter(F.col("reject_reason").isNotNull()).drop(*REQUEST_COLUMNS)


def log_events_of(lines: DataFrame, value: str = "value") -> DataFrame:
    """Shortcut: lines -> valid log events."""
    return valid_logs(parse_logs(lines, value=value))


def page_requests_of(lines: DataFrame, value: str = "value") -> DataFrame:
    """Shortcut: lines -> valid page requests (all event columns carried)."""
    return valid_requests(parse_requests(request_events(log_events_of(lines, value))))
