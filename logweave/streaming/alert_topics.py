"""Errors, error spikes and latency anomalies, each to a topic of its own, from one read of the log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import runner
from .alerts import count_levels, error_spike_writer, latency_anomaly_writer
from .sinks import append_new
from .summaries import PARSED_SCHEMA, aggregate_windows, parsed_records

ALERT_TOPICS = {"errors": ["source_topic", "source_partition", "source_offset"], "error_spikes": ["window_end", "level"],
                "latency_anomalies": ["window_end", "page"]}


def run_alert_topics(records_stream, out_dir: str, size="5 minutes", send: dict | None = None, available_now: bool = True,
                     state_partitions: int | None = None) -> dict[str, str]:
    """Run the three alert jobs on a topic that is read and parsed once.

    Each kind of alert has a table under ``out_dir``, named as in
    ``ALERT_TOPICS``, and can have a function in ``send`` that publishes what
    is new to it (see :func:`topic_jobs.kafka_publisher`). Returns the tables' paths.
    """
    send, paths = send or {}, {name: f"{out_dir}/{name}" for name in ALERT_TOPICS}
    parsed = parsed_records(records_stream(), size, keep=("key", "value"))
    spark = parsed.sparkSession
    land = runner.start(parsed, f"{out_dir}/_checkpoints/land", sink_format="parquet", path=f"{out_dir}/parsed", available_now=available_now)
    if available_now:
        runner.run_to_end(land)
    events = lambda: spark.readStream.schema(PARSED_SCHEMA + ", key string, value string").parquet(f"{out_dir}/parsed") \
        .filter(F.col("event_time").isNotNull())

    def route(batch: DataFrame, batch_id: int) -> None:
        errors = batch.select(*[F.col(c).alias(f"source_{c}") for c in ("topic", "partition", "offset")], "key", "value", "event_time")
        append_new(errors, paths["errors"], ALERT_TOPICS["errors"], "source_offset", group_col="source_partition", send=send.get("errors"))

    anomalies = latency_anomaly_writer(f"{out_dir}/groups", paths["latency_anomalies"], size, send=send.get("latency_anomalies"))

    def watch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("page_key", F.coalesce("page", F.lit(""))).persist()
        try:
            anomalies(batch, batch_id)
            append_new(batch, f"{out_dir}/groups", ["window_end", "is_request", "page_key"], "window_end")
        finally:
            batch.unpersist()

    jobs = {"errors": (events().filter("level = 'ERROR'"), route),
            "error_spikes": (count_levels(events(), size), error_spike_writer(f"{out_dir}/level_counts", paths["error_spikes"], size,
                                                                              send=send.get("error_spikes"))),
            "latency_anomalies": (aggregate_windows(events(), size), watch)}
    queries = [runner.start(stream, f"{out_dir}/_checkpoints/{name}", foreach_batch=write, available_now=available_now,
                            state_partitions=state_partitions) for name, (stream, write) in jobs.items()]
    if available_now:
        for query in queries:
            runner.run_to_end(query)
    return paths
