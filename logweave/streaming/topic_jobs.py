"""Stateless jobs on the log topic, written through ``foreachBatch``.

Every job keeps the source record's topic partition and offset, so its sink
can append each record exactly once (see :mod:`.sinks`), whatever the
micro-batch boundaries and however often the job restarts from its
checkpoint. No job sets a watermark: late rows are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..operators import parsing as P
from ..operators.points import latest_in_batch, line_protocol
from ..operators.shaping import split_measurements, to_measurements, to_points
from ..sources.jdbc import load_measurements_once
from ..sources.kafka import RECORD_KEY, topic_lines
from ..sources.tables import path_exists
from . import runner
from .sinks import append_new, first_deliveries
from .summaries import parsed_records

SOURCE = ["source_partition", "source_offset"]


def _distinct(batch: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) within a micro-batch."""
    return batch.dropDuplicates(RECORD_KEY)


def _sourced(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("partition", "source_partition").withColumnRenamed("offset", "source_offset")


def topic_line_writer(table: str):
    """foreachBatch function: land each record's value as a line, once per record."""
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = topic_lines(_distinct(batch))
        append_new(lines, table, RECORD_KEY, "offset", group_col="partition")
    return write


def archive_writer(table: str):
    """foreachBatch function: land every record unchanged, partitioned by record date."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = _distinct(batch).withColumn("record_date", utc_date(F.col("timestamp")))
        append_new(rows, table, RECORD_KEY, "offset", group_col="partition", partition_by=("record_date",))
    return write


def error_events(records: DataFrame, level: str = "ERROR") -> DataFrame:
    """Log events of exactly ``level``, with their source record's key and line."""
    lines = records.filter(F.col("value").isNotNull())
    events = P.valid_logs(P.parse_logs(lines, keep_value=True))
    return _sourced(events.filter(F.col("level") == F.lit(level))).select(
        *SOURCE, "key", "value", "event_time")


def kafka_publisher(servers: str, topic: str):
    """A ``send`` function that publishes rows to a topic: ``key`` if they have one, and ``value`` or the row as JSON."""
    from ..sources.kafka import write_kafka_lines
    from .console import json_line

    def send(rows: DataFrame) -> None:
        key = F.col("key") if "key" in rows.columns else F.lit(None).cast("string")
        value = F.col("value") if "value" in rows.columns else json_line(rows)
        write_kafka_lines(rows.select(key.alias("key"), value.alias("value")), servers, topic)
    return send


def folder_publisher(location: str, topic: str, identity: list[str], partitions: int = 8):
    """A ``send`` function that publishes rows to a folder-backed topic, each once.

    ``identity`` names the columns that tell rows apart. They are stored beside
    the record, and rows that the topic has already, as after a failure, are left out.
    """
    from ..sources.kafka import write_topic_folder
    from .console import json_line

    def send(rows: DataFrame) -> None:
        if path_exists(rows.sparkSession, location):
            rows = rows.join(rows.sparkSession.read.schema(rows.select(identity).schema).parquet(location), identity, "left_anti")
        value = F.col("value") if "value" in rows.columns else json_line(rows)
        key = F.col("key") if "key" in rows.columns else F.lit(None).cast("string")
        records = rows.select(*identity, key.alias("key"), value.alias("value"), F.pmod(F.xxhash64(*identity), F.lit(partitions)).alias("partition"))
        write_topic_folder(records, location, topic, headers=tuple(identity))
    return send


def error_router(alert_table: str, level: str = "ERROR", send=None):
    """foreachBatch function: route ERROR events to an alert topic.

    The alert table is keyed by source record and appended exactly once;
    ``send`` (see :func:`kafka_publisher`) gets the records that are new to it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(error_events(_distinct(batch), level), alert_table, SOURCE, "source_offset",
                   group_col="source_partition", send=send)
    return write


def error_kinds(records: DataFrame, level: str = "ERROR") -> DataFrame:
    """One event of each kind of error: its class, and its message with every run of digits as ``#``."""
    events = P.valid_logs(P.parse_logs(records.filter(F.col("value").isNotNull()))).filter(F.col("level") == level)
    return events.select("class_name", F.regexp_replace("msg", "[0-9]+", "#").alias("pattern"),
                         F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
                         F.col("offset").alias("source_offset"), "event_time").dropDuplicates(["class_name", "pattern"])


def new_error_alerter(alert_table: str, send=None):
    """foreachBatch function: an alert the first time that a kind of error appears.

    The table of alerts holds one row per kind and so stays small; ``send``
    (see :func:`kafka_publisher`) gets those that are new to it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        append_new(error_kinds(batch), alert_table, ["class_name", "pattern"], "class_name", send=send)
    return write


def measurement_rows(parsed: DataFrame) -> dict[str, DataFrame]:
    """Measurement rows and rejects (with reasons) of records that :func:`summaries.parsed_records` parsed, with ``method``."""
    line_rejects = parsed.filter("reject_reason IS NOT NULL").select(*RECORD_KEY, "kind", "text", "reject_reason")
    valid, bad = split_measurements(to_measurements(parsed.filter("is_request"), keep=tuple(RECORD_KEY)))
    check_rejects = bad.select(*RECORD_KEY, F.lit("measurement").alias("kind"),
                               F.to_json(F.struct("event_time", "page", "method", "duration")).alias("text"),
                               "reject_reason")
    return {"valid": valid, "rejects": line_rejects.unionByName(check_rejects)}


def measurement_loader(table: str, rejects_table: str, jdbc: dict | None = None):
    """foreachBatch function: append checked measurement rows, quarantine the rest.

    The table is partitioned by event_date and keeps the source partition and
    offset of each row, which makes the append exactly-once. With ``jdbc``
    ({"url": ..., "table": ...}) the rows that are new to the table are also
    appended over JDBC, each micro-batch in one transaction that happens once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_records(_distinct(batch), request_columns=("method",)).filter("is_request OR reject_reason IS NOT NULL").persist()    # parsed once
        out = measurement_rows(parsed)
        send = None
        if jdbc:
            send = lambda new: load_measurements_once(new, jdbc["url"], jdbc["table"], batch_id)
        try:
            append_new(_sourced(out["valid"].drop("topic")), table, SOURCE, "source_offset", group_col="source_partition",
                       partition_by=("event_date",), send=send)
            append_new(out["rejects"], rejects_table, [*RECORD_KEY, "kind"], "offset", group_col="partition")
        finally:
            parsed.unpersist()
    return write


def point_writes(records: DataFrame) -> DataFrame:
    """Points of the request records of a batch, latest write per point."""
    reqs = P.page_requests_of(records.filter(F.col("value").isNotNull()))
    pts = to_points(reqs, keep=("partition", "offset"))
    return latest_in_batch(pts.withColumn("_order", F.struct("offset", "partition")), "_order").drop("_order")


def point_exporter(export_dir: str, ledger: str, unwritable_table: str | None = None, send=None):
    """foreachBatch function: export the batch's points as text-protocol lines.

    Collisions are resolved inside the batch first (highest offset wins). Each
    batch overwrites its own folder, so a replayed batch rewrites the same
    file. Records delivered before, noted under ``ledger``, are left out, so a
    late copy never overwrites a newer value.

    The protocol cannot hold a tag that ends in a backslash; such points go to
    ``unwritable_table``. ``send`` also gets the exported points, e.g. to
    write them to a live store, which may see them again after a failure.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        records = first_deliveries(batch, ledger, batch_id)
        pts = point_writes(records).persist()
        try:
            bad = F.exists(F.map_values("tags"), lambda v: v.endswith("\\"))
            good = pts.filter(~bad)
            good.select(line_protocol(good).alias("value")).write.mode("overwrite").text(
                f"{export_dir}/batch_id={batch_id}")
            if unwritable_table:
                pts.filter(bad).write.mode("overwrite").parquet(f"{unwritable_table}/batch_id={batch_id}")
            if send:
                send(good)
        finally:
            pts.unpersist()
            records.unpersist()
    return write


def run(stream: DataFrame, checkpoint: str, writer, available_now: bool = True,
        processing_time: str | None = None, shuffle_partitions: int | None = None) -> None:
    """Run a foreachBatch job; with ``available_now`` wait until caught up.

    Micro-batches run without adaptive execution, so ``shuffle_partitions``
    sizes the shuffles inside the batch function.
    """
    query = runner.start(stream, checkpoint, foreach_batch=writer, available_now=available_now,
                         processing_time=processing_time, state_partitions=shuffle_partitions)
    if available_now:
        runner.run_to_end(query)
