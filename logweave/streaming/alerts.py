"""Alert streams: error spikes and page-latency anomalies.

Both compare each closed window with a baseline: the windows of the same level
or page in the hour before it (``history`` windows). A window is flagged when
its value exceeds the baseline's mean by ``sigmas`` standard deviations and an
absolute floor. The baseline is read from stored history as far back as it
reaches, so the alerts do not depend on how windows were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import interval_micros
from ..sources.kafka import RECORD_KEY
from ..sources.tables import path_exists
from . import runner
from .sinks import append_new
from .summaries import keyed_events

ALERT_LEVELS = ("ERROR", "WARN")


def _with_history(batch: DataFrame, table: str, reach_micros: int) -> DataFrame:
    """The batch and the stored windows that its baselines reach back to."""
    spark = batch.sparkSession
    oldest = batch.agg(F.min("window_end")).first()[0]
    if oldest is None or not path_exists(spark, table):
        return batch
    low = F.timestamp_micros(F.unix_micros(F.lit(oldest)) - F.lit(reach_micros))
    past = spark.read.parquet(table).select(*batch.columns).filter(F.col("window_end") >= low)
    return past.unionByName(batch).distinct()       # a replayed batch is in the history already


def flag_outliers(series: DataFrame, key: str, value: str, size="5 minutes", history: int = 12,
                  sigmas: float = 3.0, floor: float = 0.0, quiet_is_zero: bool = False, min_history: int = 6) -> DataFrame:
    """Rows of ``series`` (by ``window_end``) whose ``value`` departs upward from the key's baseline.

    With ``quiet_is_zero`` the windows without a row count as zero; else they
    say nothing, and at least ``min_history`` others are needed.
    """
    step = interval_micros(size)
    w = Window.partitionBy(key).orderBy(F.unix_micros("window_end")).rangeBetween(-history * step, -1)
    total, squares, n = F.sum(value).over(w), F.sum(F.col(value).cast("double") * F.col(value)).over(w), F.count(value).over(w)
    windows = F.lit(history) if quiet_is_zero else n
    mean = F.coalesce(F.try_divide(total, windows), F.lit(0.0))
    spread = F.coalesce(F.try_divide(squares, windows), F.lit(0.0)) - mean * mean
    scored = (series.withColumn("baseline_mean", mean).withColumn("baseline_std", F.sqrt(F.greatest(spread, F.lit(0.0))))
              .withColumn("baseline_windows", windows.cast("bigint")))
    threshold = F.greatest(F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_std"), F.lit(floor))
    return scored.filter((F.col("baseline_windows") >= min_history) & (F.col(value) > threshold))


def level_counts(records: DataFrame, size="5 minutes", levels=ALERT_LEVELS) -> DataFrame:
    """Streaming count of events per closed window and level (only the watched levels)."""
    return count_levels(keyed_events(records, size), size, levels)


def count_levels(events: DataFrame, size="5 minutes", levels=ALERT_LEVELS) -> DataFrame:
    """The stateful part of :func:`level_counts`, over parsed events."""
    keyed = events.withWatermark("window_end", size).dropDuplicates([*RECORD_KEY, "window_end"])
    return (keyed.filter(F.col("level").isin(*levels))
            .groupBy("window_end", "level").agg(F.count(F.lit(1)).alias("event_count")))


def _publish(alerts: DataFrame, table: str, keys: list[str], kind: str, send) -> None:
    """Append alerts to their table once, and hand those that are new to ``send``."""
    alerts = alerts.withColumn("alert", F.lit(kind))
    append_new(alerts, table, keys, "window_end", send=send)


def error_spike_writer(history_table: str, alerts_table: str, size="5 minutes", history: int = 12,
                       sigmas: float = 3.0, floor: float = 10.0, send=None):
    """foreachBatch function: store window counts per level and append spike alerts.

    Windows without errors count as zero, so a first burst is an alert too.
    ``send`` also gets the new alerts, e.g. to publish them to a topic.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            series = _with_history(batch, history_table, interval_micros(size) * history)
            alerts = flag_outliers(series, "level", "event_count", size, history, sigmas, floor, quiet_is_zero=True)
            alerts = alerts.join(batch.select("window_end", "level"), ["window_end", "level"], "left_semi")
            _publish(alerts, alerts_table, ["window_end", "level"], "error_spike", send)
            append_new(batch, history_table, ["window_end", "level"], "window_end", group_col="level")
        finally:
            batch.unpersist()
    return write


def page_means(groups: DataFrame) -> DataFrame:
    """Mean duration per closed window and page, from the summaries job's groups."""
    return groups.filter("is_request").select(
        "window_end", "page", "event_count", (F.col("sum_duration") / F.col("event_count")).alias("mean_duration"))


def latency_anomaly_writer(groups_table: str, alerts_table: str, size="5 minutes", history: int = 12,
                           sigmas: float = 3.0, floor: float = 0.0, send=None):
    """foreachBatch function over closed window groups: flag slow windows per page.

    The value is the window's mean duration; the baseline those of the page's
    windows before it that had requests.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        series = page_means(_with_history(batch, groups_table, interval_micros(size) * history))
        alerts = flag_outliers(series, "page", "mean_duration", size, history, sigmas, floor)
        alerts = alerts.join(page_means(batch).select("window_end", "page"), ["window_end", "page"], "left_semi")
        _publish(alerts, alerts_table, ["window_end", "page"], "latency_anomaly", send)
    return write


def run_error_spikes(records_stream, out_dir: str, size="5 minutes", available_now: bool = True,
                     state_partitions: int | None = None, send=None) -> str:
    """Run the error-spike alert job; returns the alerts table path."""
    query = runner.start(level_counts(records_stream(), size), f"{out_dir}/_checkpoints/levels",
                         foreach_batch=error_spike_writer(f"{out_dir}/level_counts", f"{out_dir}/alerts", size, send=send),
                         available_now=available_now, state_partitions=state_partitions)
    if available_now:
        runner.run_to_end(query)
    return f"{out_dir}/alerts"
