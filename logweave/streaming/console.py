"""Console taps: parsed events and requests printed as text while a job runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import parsing as P
from ..sources.kafka import RECORD_KEY
from .sinks import append_new


def json_line(rows: DataFrame, leave_out: tuple = ()) -> Column:
    """A row's own columns as one line of JSON."""
    return F.to_json(F.struct(*[c for c in rows.columns if c not in leave_out]))


def tap_lines(records: DataFrame) -> DataFrame:
    """Console lines for the events and requests of a batch of topic records."""
    lines = records.filter(F.col("value").isNotNull()).select(*RECORD_KEY, "value")
    events = P.valid_logs(P.parse_logs(lines))
    reqs = P.valid_requests(P.parse_requests(P.request_events(events))).select(*RECORD_KEY, "event_time", "method", "page", "duration")
    return (events.select(*RECORD_KEY, F.lit("event").alias("tap"), json_line(events, RECORD_KEY).alias("line"))
            .unionByName(reqs.select(*RECORD_KEY, F.lit("request").alias("tap"), json_line(reqs, RECORD_KEY).alias("line"))))


def print_lines(rows: DataFrame) -> None:
    """Print the column ``line`` of every row, each task to its own standard output."""
    def show(part) -> None:
        for row in part:
            print(row.line, flush=True)
    rows.select("line").foreachPartition(show)


def console_writer(table: str | None = None):
    """foreachBatch function: print all tap lines; optionally keep them in a table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        taps = tap_lines(batch.dropDuplicates(RECORD_KEY))
        print_lines(taps)
        if table:
            append_new(taps, table, [*RECORD_KEY, "tap"], "offset", group_col="partition")
    return write
