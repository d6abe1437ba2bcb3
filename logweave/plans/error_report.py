"""Error events together with their stack traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.lines import mark_copies, one_of_each
from ..operators.parsing import parse_logs

#: The form of a log time, wherever it stands in a line.
LOG_TIME_FORM = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}.\d{3}Z"
CHUNK_LINES = 100_000
CAUSE = "Caused by: "


def _with_head(lines: DataFrame) -> DataFrame:
    """Add ``head``: the line number of the last line with a log time at or above each line.

    Files are cut into chunks of lines, and the last head of each is carried
    into the next, so one very long file is not a single task.
    """
    staged = lines.withColumn("_chunk", F.floor(F.col("line_no") / F.lit(CHUNK_LINES)))
    above = Window.partitionBy("path", "_chunk").orderBy("line_no")
    staged = staged.withColumn("_head", F.max(F.when(~F.col("continues"), F.col("line_no"))).over(above))
    earlier = Window.partitionBy("path").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = staged.groupBy("path", "_chunk").agg(F.max("_head").alias("_last")) \
        .select("path", "_chunk", F.max("_last").over(earlier).alias("_carried"))
    return staged.join(carried, ["path", "_chunk"]).withColumn("head", F.coalesce("_head", "_carried")) \
        .drop("_chunk", "_head", "_carried")


def report_errors(lines: DataFrame, out_dir: str, level: str = "ERROR") -> dict[str, str]:
    """Write every event of ``level`` with its trace, and the continuation lines that follow no event.

    Continuation lines have no log time. Those directly below an event are its
    trace; ``root_cause`` is what the last ``Caused by:`` names. The tables
    ``errors`` and ``orphans`` under ``out_dir`` are replaced as a whole, so
    running again on the same lines leaves them unchanged. Returns their paths.
    """
    spark = lines.sparkSession
    paths = {name: f"{out_dir}/{name}" for name in ("parsed", "errors", "orphans")}
    parsed = parse_logs(mark_copies(lines), keep_value=True).withColumn("continues", ~F.col("value").rlike(LOG_TIME_FORM))
    event, wanted = F.col("reject_reason").isNull(), F.col("level") == F.lit(level)
    narrow = parsed.select("host", "path", "line_no", "read_at", "copied", "continues", event.alias("is_event"), F.coalesce(event & wanted, F.lit(False)).alias("wanted"),
                           *[F.when(wanted, F.col(c)).alias(c) for c in ("event_time", "class_name", "msg")],
                           F.when(F.col("continues"), F.col("value")).alias("text"))
    narrow.write.mode("overwrite").partitionBy("copied").parquet(paths["parsed"])
    rows = one_of_each(spark.read.schema(narrow.schema).parquet(paths["parsed"]))
    below = _with_head(rows.select("path", "line_no", "continues", "text")).filter("continues")
    heads = rows.filter("is_event").select("path", F.col("line_no").alias("head"))
    below.join(heads, ["path", "head"], "left_anti").select("path", "line_no", F.col("text").alias("value")) \
        .write.mode("overwrite").parquet(paths["orphans"])
    reported = rows.filter("wanted").select("path", F.col("line_no").alias("head"))      # lines below others are not gathered
    traces = below.join(reported, ["path", "head"], "left_semi").groupBy("path", F.col("head").alias("line_no")) \
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]).alias("trace"))
    trace = F.coalesce("trace", F.array().cast("array<string>"))
    causes = F.filter(trace, lambda x: x.startswith(CAUSE))
    (rows.filter("wanted").join(traces, ["path", "line_no"], "left")
     .select("host", "path", "line_no", "event_time", "class_name", "msg", trace.alias("trace"),
             F.substring(F.get(causes, F.size(causes) - 1), len(CAUSE) + 1, 2**31 - 1).alias("root_cause"))
     .write.mode("overwrite").parquet(paths["errors"]))
    return paths
