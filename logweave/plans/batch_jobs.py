"""Batch jobs over collected log files and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import utc_date
from ..operators.lines import keyed_records, mark_copies, one_of_each
from ..operators.parsing import (log_rejects, parse_logs, parse_requests, request_events,
                                 request_rejects, valid_logs, valid_requests)

EVENT_TABLE_COLUMNS = ["host", "path", "line_no", "log_time", "event_time", "level", "pid",
                       "thread", "class_name", "msg"]


def ingest_log_files(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Load collected lines into events, requests and rejects tables under ``out_dir``.

    Each physical line (path, line_no) is used once, the latest read winning.
    All lines are parsed once, where they are read, into the table ``parsed``,
    partitioned by whether they have copies and by UTC event date (null for
    rejected lines); only copies are shuffled. The other tables are narrow
    selections of it. Tables are overwritten as a whole, so re-running on the same input
    leaves them unchanged. Returns the table paths.
    """
    spark = lines.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("parsed", "events", "requests", "rejects")}
    parsed = parse_logs(mark_copies(lines), keep_value=True)
    parsed = (parsed.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value")))
              .withColumn("event_date", utc_date(F.col("event_time"))))
    parsed.write.mode("overwrite").partitionBy("copied", "event_date").parquet(paths["parsed"])
    parsed = one_of_each(spark.read.schema(parsed.schema).parquet(paths["parsed"]))
    events = valid_logs(parsed.filter(F.col("event_date").isNotNull())).drop("value", "read_at")
    (events.select(*EVENT_TABLE_COLUMNS, "event_date").write.mode("overwrite")
     .partitionBy("event_date").parquet(paths["events"]))
    reqs = parse_requests(request_events(events))
    (valid_requests(reqs).select("host", "path", "line_no", "event_time", "method", "page", "duration")
     .write.mode("overwrite").parquet(paths["requests"]))
    line_rej = log_rejects(parsed.filter(F.col("event_date").isNull())).select(
        "host", "path", "line_no", F.lit("line").alias("kind"), F.col("value").alias("text"), "reject_reason")
    req_rej = request_rejects(reqs).select("host", "path", "line_no", F.lit("request").alias("kind"),
                                           F.col("msg").alias("text"), "reject_reason")
    line_rej.unionByName(req_rej).write.mode("overwrite").parquet(paths["rejects"])
    return paths


def replay_records(lines: DataFrame, partitions: int = 8, chunk_lines: int = 100_000) -> DataFrame:
    """Records to publish for collected lines: key = first token, value = the line.

    Each physical line is published once, the latest read winning. All lines of
    one file go to the same topic partition (chosen by hashing the path), with
    ``offset`` numbering its lines in order, so a consumer replays each file in
    order. Files are numbered in chunks of lines, whose first offsets come from
    the line counts of the chunks before them; so even one very large file uses
    many tasks. The text is shuffled once: copies meet in their chunk.
    """
    partition = F.pmod(F.xxhash64("path"), F.lit(partitions)).cast("int").alias("partition")
    chunk = F.floor(F.col("line_no") / F.lit(chunk_lines)).alias("_chunk")
    sizes = lines.select("path", "line_no").distinct().groupBy(partition, "path", chunk).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("partition").orderBy("path", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("partition", "path", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    in_chunk = Window.partitionBy("path", "_chunk")
    newest_first = in_chunk.orderBy("line_no", F.desc("read_at"))
    placed = (keyed_records(lines, keep=("path", "line_no", "read_at")).withColumn("_chunk", chunk)
              .withColumn("_copy", F.lag("line_no").over(newest_first).eqNullSafe(F.col("line_no")))
              .withColumn("_place", F.dense_rank().over(in_chunk.orderBy("line_no")) - 1).where("NOT _copy"))
    return (placed.join(starts, ["path", "_chunk"])
            .select("path", "line_no", "key", "value", "partition", (F.col("_start") + F.col("_place")).alias("offset")))
