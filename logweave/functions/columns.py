"""Scalar column expressions: regex groups, time parsing, buckets, statuses."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .patterns import GROUP_SEPARATOR

MICROS_PER_DAY = 86_400_000_000


def regex_groups(text: Column, pattern: str, n_groups: int) -> Column:
    """All groups of the leftmost match of ``pattern`` in ``text``, as an array.

    The array has exactly ``n_groups`` elements when the pattern matched (the
    pattern must not match the empty string), fewer otherwise; see
    :func:`matched`. Two regex passes instead of one per group: the leftmost
    match is cut out, then rewritten into its groups joined by a separator
    that cannot occur inside them, and split.
    """
    match = F.regexp_extract(text, pattern, 0)
    joined = F.regexp_replace(
        match, F.lit(pattern),
        F.lit(GROUP_SEPARATOR.join(f"${i}" for i in range(1, n_groups + 1))))
    return F.split(joined, GROUP_SEPARATOR, n_groups)


def matched(groups: Column, n_groups: int) -> Column:
    """Whether :func:`regex_groups` found a match (false for a null text)."""
    return F.coalesce(F.size(groups) == F.lit(n_groups), F.lit(False))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns computed exactly once per row.

    The values go through a one-row generator. Filters on them are then kept
    above it instead of being pushed down with the expression inlined, which
    would re-run an expensive expression (a regex) once per use.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def group(groups: Column, i: int) -> Column:
    """The i-th group (0-based) of :func:`regex_groups`; null past the end."""
    return F.get(groups, i)


def parse_utc(text: Column, fmt: str, append_zone: bool = False) -> Column:
    """Parse a time at millisecond precision as UTC; null when invalid."""
    if append_zone:
        text = F.concat(text, F.lit("Z"))
    return F.try_to_timestamp(text, F.lit(fmt))


def plain_long(text: Column) -> Column:
    """A signed 64-bit integer from ASCII digits only; null otherwise."""
    from .patterns import PLAIN_INTEGER
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint"))


def first_token(text: Column) -> Column:
    """Text before the first space; the whole text when there is none."""
    return F.substring_index(text, " ", 1)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


_UNITS = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000, "minute": 60_000_000,
    "hour": 3_600_000_000, "day": MICROS_PER_DAY, "week": 7 * MICROS_PER_DAY,
}


def interval_micros(interval) -> int:
    """Length of an interval such as ``"5 minutes"`` or a timedelta, in microseconds."""
    if isinstance(interval, _dt.timedelta):
        micros = (interval.days * MICROS_PER_DAY + interval.seconds * 1_000_000
                  + interval.microseconds)
    elif isinstance(interval, int):
        micros = interval
    else:
        m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", str(interval).lower())
        if not m or m.group(2) not in _UNITS:
            raise ValueError(f"unsupported interval: {interval!r}")
        micros = int(m.group(1)) * _UNITS[m.group(2)]
    if micros <= 0:
        raise ValueError(f"interval must be positive: {interval!r}")
    return micros


def bucket_index(ts: Column, interval) -> Column:
    """Index of the epoch-aligned bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(interval_micros(interval)))


def bucket_start(ts: Column, interval) -> Column:
    """Start of the epoch-aligned bucket of length ``interval`` holding ``ts``."""
    step = interval_micros(interval)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def index_to_time(index: Column, interval) -> Column:
    """Start time of bucket number ``index``."""
    return F.timestamp_micros(index.cast("bigint") * F.lit(interval_micros(interval)).cast("bigint"))


def micros_of(value) -> int:
    """Epoch microseconds of a Python datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    delta = value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return delta.days * MICROS_PER_DAY + delta.seconds * 1_000_000 + delta.microseconds


def time_literal(value) -> Column:
    """A timestamp literal for a Python datetime (naive means UTC) or ISO text."""
    return F.timestamp_micros(F.lit(micros_of(value)))


def status_color(value: Column, red_from: float = 80.0) -> Column:
    """Threshold status of a headline number: red from ``red_from`` upward."""
    return F.when(value >= F.lit(red_from), F.lit("red")).when(value < F.lit(red_from), F.lit("green"))


def time_of_day(ts: Column) -> Column:
    """Wall-clock time of day, for console lines."""
    return F.date_format(ts, "HH:mm:ss")
