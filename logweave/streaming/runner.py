"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(stream: DataFrame, checkpoint: str, foreach_batch=None, output_mode: str = "append",
          available_now: bool = True, processing_time: str | None = None,
          name: str | None = None, sink_format: str | None = None, path: str | None = None,
          partition_by: tuple = (), state_partitions: int | None = None) -> StreamingQuery:
    """Start a query with a checkpoint, so a restart resumes after the last batch.

    ``available_now`` processes everything available and stops (a catch-up or
    scheduled run); otherwise the query runs on ``processing_time`` triggers.
    ``state_partitions`` sets the number of shuffle (and state-store)
    partitions of a new query; it is recorded in the checkpoint, so a restart
    keeps the original number. Every state partition is committed each
    micro-batch, so it should follow the data rate, not a generic default.
    """
    spark = stream.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return _start(stream, checkpoint, foreach_batch, output_mode, available_now, processing_time,
                      name, sink_format, path, partition_by)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _start(stream, checkpoint, foreach_batch, output_mode, available_now, processing_time,
           name, sink_format, path, partition_by) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif sink_format:
        writer = writer.format(sink_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(path) if path else writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
