"""Point exports in the time-series store's text protocol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import evaluate_once
from ..operators.points import latest_points, line_protocol

# An escaped token of the protocol: runs of characters other than the
# separators, each run possibly continued by a backslash and any character.
# Written as an unrolled loop with possessive quantifiers, so long tokens
# need no backtracking stack.
_TOKEN = r"[^\\ ,=]*+(?:\\.[^\\ ,=]*+)*+"
_MEASUREMENT = r"[^\\ ,]*+(?:\\.[^\\ ,]*+)*+"
PROTOCOL_LINE = rf"^({_MEASUREMENT})((?:,{_TOKEN}={_TOKEN})*) ({_TOKEN}=-?[0-9]+i(?:,{_TOKEN}=-?[0-9]+i)*) (-?[0-9]+)$"
_TAG_PAIR = rf",({_TOKEN})=({_TOKEN})"
_FIELD_PAIR = rf"({_TOKEN})=(-?[0-9]+)i"


def _unescape(arr):
    """Drop the backslash before an escaped comma, '=' or space; others stay literal."""
    return F.transform(arr, lambda x: F.regexp_replace(x, r"\\([,= ])", "$1"))


def write_line_protocol(points: DataFrame, location: str, mode: str = "append") -> None:
    """Export points as text files, one protocol line per point write."""
    points.select(line_protocol(points).alias("value")).write.mode(mode).text(location)


def parse_line_protocol(lines: DataFrame, value: str = "value") -> DataFrame:
    """Points from protocol lines: measurement, time, tags and fields maps.

    Lines that do not follow the protocol are dropped. Extra columns pass through.
    """
    staged = evaluate_once(lines, _m=F.regexp_extract_all(F.col(value), F.lit(PROTOCOL_LINE), 0))
    m = F.col("_m")[0]
    staged = evaluate_once(staged.filter(F.size("_m") == 1),
                           _meas=F.regexp_extract(m, PROTOCOL_LINE, 1),
                           _tags=F.regexp_extract(m, PROTOCOL_LINE, 2),
                           _fields=F.regexp_extract(m, PROTOCOL_LINE, 3),
                           _ts=F.regexp_extract(m, PROTOCOL_LINE, 4))
    tags = F.map_from_arrays(_unescape(F.regexp_extract_all("_tags", F.lit(_TAG_PAIR), 1)),
                             _unescape(F.regexp_extract_all("_tags", F.lit(_TAG_PAIR), 2)))
    fields = F.map_from_arrays(
        _unescape(F.regexp_extract_all("_fields", F.lit(_FIELD_PAIR), 1)),
        F.transform(F.regexp_extract_all("_fields", F.lit(_FIELD_PAIR), 2), lambda x: x.cast("bigint")))
    rest = [c for c in lines.columns if c != value]
    return staged.select(*rest,
                         F.regexp_replace("_meas", r"\\([, ])", "$1").alias("measurement"),
                         F.timestamp_millis(F.col("_ts").cast("bigint")).alias("time"),
                         tags.alias("tags"), fields.alias("fields"))


def read_line_protocol(spark: SparkSession, location: str) -> DataFrame:
    """Read exported protocol files (with any partition columns, e.g. batch_id)."""
    return parse_line_protocol(spark.read.text(location))


def store_content(spark: SparkSession, export_dir: str, order: str = "batch_id") -> DataFrame:
    """The store after applying all exported batches in order (later batches win)."""
    return latest_points(read_line_protocol(spark, export_dir).withColumn(order, F.col(order).cast("bigint")),
                         order=order)


def send_line_protocol(points: DataFrame, send, batch_size: int = 1000) -> None:
    """Send points to a store through ``send(lines)``, at most ``batch_size`` lines per call.

    Each partition sends its own points from its task (for example by HTTP to
    the store's write endpoint), so writes run in parallel; collisions
    should be resolved first (see ``latest_in_batch``). Writes of a point are
    idempotent in the store, so a retried task may send again safely.
    """
    lines = points.select(line_protocol(points).alias("line"))

    def send_partition(rows):
        buffer = []
        for row in rows:
            buffer.append(row.line)
            if len(buffer) >= batch_size:
                send(buffer)
                buffer = []
        if buffer:
            send(buffer)

    lines.foreachPartition(send_partition)
