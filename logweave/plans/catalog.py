"""Ready-to-run jobs over a folder of stored tables, one function per report.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. Dashboard reports default their range
to end at the newest stored time (the dashboards' "now" lies a fixed offset
after it), with a one-hour interval for bucketed series.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import lines as L
from ..operators import parsing as P
from ..operators import points as PT
from ..operators import shaping as SH
from ..operators import summaries as S
from ..session import use_utc
from ..sources import tables as T
from . import dashboards as D
from . import point_dashboards as PD

SERIES_INTERVAL = "1 hour"
EVENT_SCHEMA = ("host string, path string, line_no bigint, log_time timestamp, event_time timestamp, level string, pid string, thread string, "
                "class_name string, msg string")
# Offsets of the dashboards' default ranges before "now", in days.
SQL_RANGE_DAYS = (40, 20)
POINT_RANGE_DAYS = (40, 30)


def newest_time(df: DataFrame, col: str) -> _dt.datetime:
    """Newest value of a time column, as a UTC datetime (one value collected).

    Collected as epoch microseconds, so the Python process's local time zone
    plays no part.
    """
    micros = df.agg(F.unix_micros(F.max(col))).first()[0] or 0
    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=micros)


def _to_utc(value: _dt.datetime) -> _dt.datetime:
    if value.tzinfo is None:
        return value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def sql_range(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None):
    """Range of the relational dashboard for ``now``.

    Without ``now`` the range ends at the newest stored row, which costs one
    scan of the time column; scheduled refreshes pass the wall clock instead.
    """
    if now is None:
        rows = T.page_measurements(spark, data_dir)
        now = _to_utc(newest_time(rows, "event_time")) + _dt.timedelta(days=SQL_RANGE_DAYS[1])
    return D.default_range(now, *SQL_RANGE_DAYS)


def point_range(spark: SparkSession, data_dir: str, now: _dt.datetime | None = None):
    """Range of the time-series dashboard for ``now`` (default: ends at the newest point)."""
    if now is None:
        pts = T.page_points(spark, data_dir)
        now = _to_utc(newest_time(pts, "time")) + _dt.timedelta(days=POINT_RANGE_DAYS[1])
    return D.default_range(now, *POINT_RANGE_DAYS)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return T.log_lines(spark, data_dir)


# ---- parsing -------------------------------------------------------------

def parsed_lines(spark, data_dir):
    """Every raw line structured into log-event columns or marked rejected."""
    return P.parse_logs(_lines(spark, data_dir)).drop("read_at")


def log_events(spark, data_dir):
    """The lines that parsed as log events."""
    return P.valid_logs(P.parse_logs(_lines(spark, data_dir))).drop("read_at")


def log_rejects(spark, data_dir):
    """The lines the log-event parser rejects, raw value and reason."""
    parsed = P.parse_logs(_lines(spark, data_dir), keep_value=True)
    return P.log_rejects(parsed).select("host", "path", "line_no", "value", "reject_reason")


def request_events(spark, data_dir):
    """Log events whose message looks like a page request."""
    return P.request_events(log_events(spark, data_dir))


def parsed_requests(spark, data_dir):
    """Method, page and duration extracted from request events, or a reject reason."""
    parsed = P.parse_requests(request_events(spark, data_dir))
    return parsed.select("host", "path", "line_no", "event_time", "method", "page", "duration",
                         "reject_reason")


def page_requests(spark, data_dir):
    """Successfully extracted page requests."""
    return P.valid_requests(P.parse_requests(request_events(spark, data_dir))).select(
        "host", "path", "line_no", "event_time", "method", "page", "duration")


def request_rejects(spark, data_dir):
    """Request events whose extraction failed."""
    return P.request_rejects(P.parse_requests(request_events(spark, data_dir))).select(
        "host", "path", "line_no", "event_time", "msg", "reject_reason")


# ---- shaping -------------------------------------------------------------

def measurements(spark, data_dir):
    """Page requests shaped as rows of the measurement table."""
    return SH.to_measurements(page_requests(spark, data_dir))


def checked_measurements(spark, data_dir):
    """Stored measurement rows flagged valid or not by the table's constraints."""
    use_utc(spark)
    return SH.check_measurements(T.page_measurements(spark, data_dir))


def points(spark, data_dir):
    """Page requests shaped as time-series points."""
    return SH.to_points(page_requests(spark, data_dir))


def protocol_lines(spark, data_dir):
    """Each stored point write rendered as a line of the store's text protocol."""
    use_utc(spark)
    pts = T.page_points(spark, data_dir)
    return pts.select("write_seq", PT.line_protocol(pts).alias("line"))


def keyed_lines(spark, data_dir):
    """Each line keyed by its first token, as published by a replay."""
    return L.keyed_records(_lines(spark, data_dir))


def file_arrival_gaps(spark, data_dir):
    """Milliseconds between consecutive log times within each file."""
    return L.arrival_gaps(_lines(spark, data_dir))


# ---- summaries -----------------------------------------------------------

def log_volume(spark, data_dir):
    """Log events per 5-minute event-time window, with log-time extremes."""
    return S.log_volume(log_events(spark, data_dir))


def page_latency(spark, data_dir):
    """Requests per 5-minute window and page, with min and max duration."""
    return S.page_latency(page_requests(spark, data_dir))


def log_volume_by_level(spark, data_dir):
    """Log events per 5-minute window and level."""
    return S.log_volume_by_level(log_events(spark, data_dir))


def event_lateness_by_host(spark, data_dir):
    """Per host, how far log time trails event time (each physical line once)."""
    # One fixed-width value per copy (null when not an event), so the
    # latest-copy choice is a hash aggregation; a file belongs to one host.
    parsed = P.parse_logs(_lines(spark, data_dir)).select(
        "host", "path", "line_no", "read_at",
        F.when(F.col("reject_reason").isNull(), S.lateness_ms()).alias("lateness_ms"))
    latest = L.latest_copies(parsed, key=("host", "path", "line_no"))
    return S.lateness_stats(latest.filter(F.col("lateness_ms").isNotNull()))


def page_latency_percentiles(spark, data_dir):
    """Approximate p50/p95/p99 duration per 5-minute window and page."""
    return S.page_latency_percentiles(page_requests(spark, data_dir))


def reject_summary(spark, data_dir):
    """Rejected lines and requests per host, kind and reason."""
    return S.reject_summary(_lines(spark, data_dir))


def error_classes_by_day(spark, data_dir):
    """ERROR events per day and logging class."""
    return S.error_classes_by_day(log_events(spark, data_dir))


def distinct_pages_per_day(spark, data_dir):
    """Estimated distinct pages per day with exact row counts."""
    use_utc(spark)
    return S.distinct_pages_per_day(T.page_measurements(spark, data_dir))


# ---- relational dashboard --------------------------------------------------

def _measured(spark, data_dir):
    use_utc(spark)
    return T.page_measurements(spark, data_dir)


def time_range(spark, data_dir, now=None):
    """Stored measurements within the dashboard's default range."""
    start, end = sql_range(spark, data_dir, now)
    return D.in_time_range(_measured(spark, data_dir), start, end)


def slowest_pages(spark, data_dir, now=None):
    """Average duration per page over the dashboard range, ranked highest first."""
    start, end = sql_range(spark, data_dir, now)
    return D.slowest_pages(_measured(spark, data_dir), start, end)


def latency_series(spark, data_dir, now=None):
    """Average duration per hour in order of time, empty hours carrying the previous value."""
    start, end = sql_range(spark, data_dir, now)
    return D.order_series(D.latency_series(_measured(spark, data_dir), start, end, SERIES_INTERVAL))


def request_count_series(spark, data_dir, now=None):
    """Stored requests per hour, empty hours taking the previous count."""
    start, end = sql_range(spark, data_dir, now)
    return D.request_count_series(_measured(spark, data_dir), start, end, SERIES_INTERVAL)


def latency_by_page(spark, data_dir, now=None):
    """Average duration per hour and page (no gap filling)."""
    start, end = sql_range(spark, data_dir, now)
    return D.latency_by_page(_measured(spark, data_dir), start, end, SERIES_INTERVAL)


def latency_by_method(spark, data_dir, now=None):
    """Average duration per hour and method (no gap filling)."""
    start, end = sql_range(spark, data_dir, now)
    return D.latency_by_method(_measured(spark, data_dir), start, end, SERIES_INTERVAL)


def request_count_status(spark, data_dir, now=None):
    """Mean of the filled hourly request counts, red from 80 upward."""
    start, end = sql_range(spark, data_dir, now)
    return D.request_count_status(_measured(spark, data_dir), start, end, SERIES_INTERVAL)


def sql_dashboard_refresh(spark, data_dir, now=None):
    """All relational dashboard panels for one range, as one long table."""
    start, end = sql_range(spark, data_dir, now)
    return D.sql_dashboard_refresh(_measured(spark, data_dir), start, end, SERIES_INTERVAL)


# ---- time-series dashboard ---------------------------------------------------

def _points(spark, data_dir):
    use_utc(spark)
    return T.page_points(spark, data_dir)


def latest_points(spark, data_dir):
    """The point store's content: colliding writes resolved, later writes winning."""
    return PT.latest_points(_points(spark, data_dir))


def point_count_series(spark, data_dir, now=None):
    """Points with a duration per hour, empty hours taking the previous count."""
    start, end = point_range(spark, data_dir, now)
    return PD.point_count_series(_points(spark, data_dir), start, end, SERIES_INTERVAL)


def point_latency_series(spark, data_dir, now=None):
    """Mean point duration per minute, empty minutes shown as 0."""
    start, end = point_range(spark, data_dir, now)
    return PD.point_latency_series(_points(spark, data_dir), start, end)


def point_latency_by_method(spark, data_dir, now=None):
    """Mean point duration per minute and method, 0 where a method has none."""
    start, end = point_range(spark, data_dir, now)
    return PD.point_latency_by_method(_points(spark, data_dir), start, end)


def point_latency_by_page(spark, data_dir, now=None):
    """Mean point duration per minute and page, 0 where a page has none."""
    start, end = point_range(spark, data_dir, now)
    return PD.point_latency_by_page(_points(spark, data_dir), start, end)


def point_count_status(spark, data_dir, now=None):
    """Mean of the filled hourly point counts, red from 80 upward."""
    start, end = point_range(spark, data_dir, now)
    return PD.point_count_status(_points(spark, data_dir), start, end, SERIES_INTERVAL)


def point_dashboard_refresh(spark, data_dir, now=None):
    """All time-series dashboard panels for one range, as one long table."""
    start, end = point_range(spark, data_dir, now)
    return PD.point_dashboard_refresh(_points(spark, data_dir), start, end, SERIES_INTERVAL)


# ---- sinks and stores ----------------------------------------------------------

def _valid_measurements(spark, data_dir):
    from ..operators.shaping import split_measurements
    return split_measurements(_measured(spark, data_dir))[0]


def jdbc_round_trip(spark, data_dir, url: str | None = None, table: str = "MEASUREMENTS"):
    """Append valid measurement rows over JDBC and read back what was stored.

    Without ``url`` an embedded in-memory Derby database private to this JVM
    is used (a local run; on a cluster pass a shared database's URL).
    """
    import uuid

    from ..sources import jdbc
    url = url or f"jdbc:derby:memory:logweave_{uuid.uuid4().hex[:8]};create=true"
    jdbc.load_measurements_jdbc(_valid_measurements(spark, data_dir), url, table)
    return jdbc.read_measurements_jdbc(spark, url, table)


def measurement_table_round_trip(spark, data_dir):
    """Store valid measurement rows partitioned by event_date and read them back."""
    from ..session import fresh_dir
    from ..sources.measurements import read_measurements, write_measurements
    location = fresh_dir(spark, "measurements")
    write_measurements(_valid_measurements(spark, data_dir), location, mode="overwrite")
    return read_measurements(spark, location).select("event_time", "page", "method", "duration", "event_date")


RANGE_SCAN_DAYS = 2


def range_scan_bounds(spark, data_dir):
    """The last two days of stored measurements."""
    rows = T.page_measurements(spark, data_dir)
    end = _to_utc(newest_time(rows, "event_time"))
    return end - _dt.timedelta(days=RANGE_SCAN_DAYS), end


def measurement_range_scan(spark, data_dir):
    """Scan the measurement table for a range, reading only the dates it touches.

    The table is stored by the UTC date of each row's event time, whatever date the row came with.
    """
    from ..functions.columns import utc_date
    from ..session import fresh_dir
    from ..sources.measurements import read_measurements, write_measurements
    start, end = range_scan_bounds(spark, data_dir)
    location = fresh_dir(spark, "measurements")
    rows = _measured(spark, data_dir)
    write_measurements(rows.withColumn("event_date", utc_date(F.col("event_time"))), location, mode="overwrite")
    return D.range_scan(read_measurements(spark, location), start, end).select(rows.columns)


def point_store_merge(spark, data_dir, batches: int = 4):
    """Maintain a stored point table by merging consecutive batches of writes.

    The first batch is applied twice to show that replays change nothing.
    """
    from ..session import fresh_dir
    from . import point_store
    store = fresh_dir(spark, "point_store")
    parts = point_store.write_seq_batches(_points(spark, data_dir), batches)
    for i, part in enumerate(parts):
        point_store.merge_point_batch(spark, store, part)
        if i == 0:
            point_store.merge_point_batch(spark, store, part)
    return point_store.read_store(spark, store)


def log_file_ingest_job(spark, data_dir):
    """Load collected lines into events, requests and rejects tables; return events."""
    from ..session import fresh_dir
    from .batch_jobs import ingest_log_files
    paths = ingest_log_files(_lines(spark, data_dir), fresh_dir(spark, "ingest"))
    return T.stored_rows(spark, paths["events"], EVENT_SCHEMA + ", event_date date").drop("event_date")


def log_replay_backfill(spark, data_dir, partitions: int = 8):
    """Publish collected lines to a (folder-backed) topic; read the records back."""
    from ..session import fresh_dir
    from ..sources.kafka import write_topic_folder
    from .batch_jobs import replay_records
    topic_dir = fresh_dir(spark, "replay_topic")
    write_topic_folder(replay_records(_lines(spark, data_dir), partitions), topic_dir, "shop.app.logs",
                       headers=("path", "line_no"))
    return spark.read.parquet(topic_dir).select("path", "line_no", "key", "value")


# ---- streaming jobs on the log topic ------------------------------------------------

TOPIC_TABLE = "log_records.parquet"


def topic_stream(spark, data_dir):
    """A function returning a fresh stream of the topic's records (from the earliest)."""
    from ..sources.kafka import read_topic_folder
    use_utc(spark)
    table = f"{data_dir.rstrip('/')}/{TOPIC_TABLE}"
    if T.is_directory(spark, table):
        return lambda: read_topic_folder(spark, table)
    return lambda: read_topic_folder(spark, data_dir, file_glob=TOPIC_TABLE)


def read_topic_lines(spark, data_dir):
    """Each topic record's value as a line, one row per record."""
    from ..session import fresh_dir
    from ..streaming import topic_jobs
    out = fresh_dir(spark, "topic_lines")
    topic_jobs.run(topic_stream(spark, data_dir)(), f"{out}/_checkpoint",
                   topic_jobs.topic_line_writer(f"{out}/lines"),
                   shuffle_partitions=state_partitions(spark))
    return spark.read.parquet(f"{out}/lines")


def raw_topic_archive(spark, data_dir):
    """Every topic record landed once in an archive partitioned by record date."""
    from ..session import fresh_dir
    from ..streaming import topic_jobs
    out = fresh_dir(spark, "archive")
    topic_jobs.run(topic_stream(spark, data_dir)(), f"{out}/_checkpoint",
                   topic_jobs.archive_writer(f"{out}/records"),
                   shuffle_partitions=state_partitions(spark))
    return T.stored_rows(spark, f"{out}/records", "topic string, partition int, offset bigint, key string, value string, "
                                                  "timestamp timestamp, record_date date")


def error_event_routing(spark, data_dir):
    """ERROR events of the topic routed to an alert topic, once per source record."""
    from ..session import fresh_dir
    from ..streaming import topic_jobs
    out = fresh_dir(spark, "error_routing")
    topic_jobs.run(topic_stream(spark, data_dir)(), f"{out}/_checkpoint",
                   topic_jobs.error_router(f"{out}/alerts", send=topic_jobs.folder_publisher(f"{out}/topic", "shop.alerts.errors", topic_jobs.SOURCE)),
                   shuffle_partitions=state_partitions(spark))
    return spark.read.parquet(f"{out}/alerts")


def measurement_load_job(spark, data_dir):
    """Topic -> checked measurement rows appended to the date-partitioned table."""
    from ..session import fresh_dir
    from ..sources.measurements import read_measurements
    from ..streaming import topic_jobs
    out = fresh_dir(spark, "measurement_load")
    topic_jobs.run(topic_stream(spark, data_dir)(), f"{out}/_checkpoint",
                   topic_jobs.measurement_loader(f"{out}/measurements", f"{out}/rejects"),
                   shuffle_partitions=state_partitions(spark))
    return read_measurements(spark, f"{out}/measurements")


def point_export_job(spark, data_dir):
    """Topic -> points exported as protocol lines; the store content they produce."""
    from ..session import fresh_dir
    from ..sources.points import store_content
    from ..streaming import topic_jobs
    out = fresh_dir(spark, "point_export")
    topic_jobs.run(topic_stream(spark, data_dir)(), f"{out}/_checkpoint",
                   topic_jobs.point_exporter(f"{out}/export", f"{out}/delivered", f"{out}/unwritable"),
                   shuffle_partitions=state_partitions(spark))
    content = store_content(spark, f"{out}/export")
    return content.select("time", F.col("tags")["method"].alias("method"),
                          F.coalesce(F.col("tags")["page"], F.lit("")).alias("page"),
                          F.col("fields")["duration"].alias("duration"))


def state_partitions(spark) -> int:
    """State partitions for a new streaming job: two per core of the cluster."""
    return 2 * spark.sparkContext.defaultParallelism


def _summaries(spark, data_dir, **kw):
    from ..session import fresh_dir
    from ..streaming.summaries import run_summaries
    out = fresh_dir(spark, "summaries")
    run_summaries(topic_stream(spark, data_dir), out, state_partitions=state_partitions(spark), **kw)
    return out


def windowed_summaries_job(spark, data_dir):
    """Both 5-minute summaries from one streaming read of the topic (closed windows)."""
    out = _summaries(spark, data_dir)
    return spark.read.parquet(f"{out}/summaries").drop("page_key")


def stream_log_volume(spark, data_dir):
    """Log volume per closed 5-minute window, computed on the topic stream."""
    out = _summaries(spark, data_dir)
    return (spark.read.parquet(f"{out}/summaries").filter(F.col("summary") == "log_volume")
            .select("window_start", "window_end", "event_count", "min_log_time", "max_log_time"))


def stream_page_latency(spark, data_dir):
    """Page latency per closed 5-minute window and page, computed on the topic stream."""
    out = _summaries(spark, data_dir)
    return (spark.read.parquet(f"{out}/summaries").filter(F.col("summary") == "page_latency")
            .select("window_start", "window_end", "page", F.col("event_count").alias("request_count"),
                    "min_duration", "max_duration"))


def late_rows_dropped(spark, data_dir):
    """Per summary: events of closed windows, those counted, and those that came too late."""
    from ..streaming.summaries import late_counts
    out = _summaries(spark, data_dir)
    return late_counts(spark, out)


def summary_lines(spark, data_dir):
    """Each closed window of both streaming summaries as one console line."""
    from ..streaming.summaries import summary_lines as render
    out = _summaries(spark, data_dir)
    return render(spark.read.parquet(f"{out}/summaries"))


def console_taps(spark, data_dir):
    """Console lines for the topic's log events, page requests and both summaries.

    Every line is printed by the task that made it, and also kept in a table,
    which is returned.
    """
    from ..session import fresh_dir
    from ..streaming import topic_jobs
    from ..streaming.console import console_writer
    from ..streaming.summaries import summary_lines as render
    out = fresh_dir(spark, "console")
    topic_jobs.run(topic_stream(spark, data_dir)(), f"{out}/_checkpoint",
                   console_writer(f"{out}/taps"),
                   shuffle_partitions=state_partitions(spark))
    summaries = _summaries(spark, data_dir, console=True)
    windows = render(spark.read.parquet(f"{summaries}/summaries")).select(
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), F.lit("summary").alias("tap"), "line")
    return spark.read.parquet(f"{out}/taps").unionByName(windows)


def latency_anomaly_alerts(spark, data_dir):
    """5-minute page windows whose mean latency departs from the page's recent windows."""
    out = _summaries(spark, data_dir, alerts=True)
    from ..sources.tables import path_exists
    path = f"{out}/latency_alerts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "window_end timestamp, page string, event_count bigint, "
                                         "mean_duration double, baseline_mean double, baseline_std double, "
                                         "baseline_windows bigint, alert string")
    return spark.read.parquet(path)


def error_spike_alerts(spark, data_dir):
    """5-minute windows whose ERROR or WARN count spikes above the recent baseline."""
    from ..session import fresh_dir
    from ..sources.tables import path_exists
    from ..streaming.alerts import run_error_spikes
    path = run_error_spikes(topic_stream(spark, data_dir), fresh_dir(spark, "error_spikes"),
                            state_partitions=state_partitions(spark))
    if not path_exists(spark, path):
        return spark.createDataFrame([], "window_end timestamp, level string, event_count bigint, "
                                         "baseline_mean double, baseline_std double, baseline_windows bigint, "
                                         "alert string")
    return spark.read.parquet(path)


def new_error_alerts(spark, data_dir):
    """One alert per kind of error, sent when it first appears in the topic."""
    from ..session import fresh_dir
    from ..streaming import topic_jobs
    out = fresh_dir(spark, "new_errors")
    send = topic_jobs.folder_publisher(f"{out}/topic", "shop.alerts.new_errors", ["class_name", "pattern"])
    topic_jobs.run(topic_stream(spark, data_dir)(), f"{out}/_checkpoint", topic_jobs.new_error_alerter(f"{out}/alerts", send),
                   shuffle_partitions=state_partitions(spark))
    return spark.read.parquet(f"{out}/alerts")


def late_events(spark, data_dir):
    """The log events that arrive after an earlier delivery closed their window."""
    from ..session import fresh_dir
    from ..streaming import deliveries
    out = fresh_dir(spark, "late_events")
    deliveries.land_events(topic_stream(spark, data_dir), out)
    return deliveries.late_events(spark, out)


def corrected_summaries_job(spark, data_dir):
    """Both 5-minute summaries, complete: late events correct the windows they belong to."""
    from ..session import fresh_dir
    from ..streaming import deliveries
    table = deliveries.run_corrected_summaries(topic_stream(spark, data_dir), fresh_dir(spark, "corrected"))
    return T.stored_rows(spark, table, deliveries.SUMMARY_SCHEMA).drop("event_date")


def alert_topics_job(spark, data_dir):
    """Errors, error spikes and latency anomalies from one read of the topic, each as its alert topic gets it."""
    from ..session import fresh_dir
    from ..streaming.alert_topics import ALERT_TOPICS, run_alert_topics
    from ..streaming.topic_jobs import folder_publisher
    out = fresh_dir(spark, "alert_topics")
    send = {name: folder_publisher(f"{out}/topics/{name}", f"shop.alerts.{name}", key) for name, key in ALERT_TOPICS.items()}
    run_alert_topics(topic_stream(spark, data_dir), out, send=send, state_partitions=state_partitions(spark))
    topics = [T.stored_rows(spark, f"{out}/topics/{name}", "value string").select(F.lit(name).alias("alert_topic"), "value") for name in ALERT_TOPICS]
    return topics[0].unionByName(topics[1]).unionByName(topics[2])


# ---- jobs on stored lines and measurements -------------------------------------------

def error_report_job(spark, data_dir):
    """Every ERROR event with the stack trace that follows it."""
    from ..session import fresh_dir
    from .error_report import report_errors
    return spark.read.parquet(report_errors(_lines(spark, data_dir), fresh_dir(spark, "errors"))["errors"])


def _two_batches(rows):
    """The rows of the earlier dates as batch 0, twice, and those of the later ones as batch 1."""
    first, last = rows.agg(F.min("event_date"), F.max("event_date")).first()
    early = F.col("event_date") <= (first + (last - first) / 2 if first else None)
    return (0, rows.filter(early)), (0, rows.filter(early)), (1, rows.filter(~early))


def measurement_rollup_job(spark, data_dir):
    """Hourly totals per page and method, kept up to date batch by batch.

    The stored dates are taken in as two batches, the first of them twice, as
    after a failure.
    """
    from ..session import fresh_dir
    from . import measurement_totals as M
    table = fresh_dir(spark, "totals")
    for batch_id, batch in _two_batches(_measured(spark, data_dir)):
        M.add_batch(batch, table, batch_id)
    return M.read_totals(spark, table)


def web_app_log_join(spark, data_dir):
    """Web-server requests with the application's log line of the same request, each line used once."""
    from ..operators.access_logs import match_requests
    return match_requests(T.read_table(spark, data_dir, "web_access_logs"), _lines(spark, data_dir))


def web_app_stream_join_job(spark, data_dir):
    """Web-server requests and application log lines joined as both arrive, with the requests never logged."""
    from ..session import fresh_dir
    from ..streaming.request_joins import run_request_join
    use_utc(spark)
    streams = [T.table_stream(spark, data_dir, name) for name in ("web_access_logs", "log_lines")]
    return run_request_join(*streams, fresh_dir(spark, "request_join"), state_partitions=state_partitions(spark))


def silent_host_alerts(spark, data_dir):
    """Hosts that logged nothing for over an hour, and when they resumed."""
    from ..session import fresh_dir
    from ..streaming.host_silence import run_silence_alerts
    use_utc(spark)
    return run_silence_alerts(T.table_stream(spark, data_dir, "log_lines"), fresh_dir(spark, "silence"), shuffle_partitions=state_partitions(spark))


def client_sessions_job(spark, data_dir):
    """Each client's web requests grouped into sessions, late requests included."""
    from ..session import fresh_dir
    from ..streaming.client_sessions import run_client_sessions
    use_utc(spark)
    return run_client_sessions(T.table_stream(spark, data_dir, "web_access_logs"), fresh_dir(spark, "sessions"), shuffle_partitions=state_partitions(spark))


# ---- web server and long-range reports ------------------------------------------------

def service_report_job(spark, data_dir):
    """Per day and page: requests, failures, those never logged, and the time spent outside the application."""
    from ..session import fresh_dir
    from .service_report import write_service_report
    table = write_service_report(T.read_table(spark, data_dir, "web_access_logs"), _lines(spark, data_dir), fresh_dir(spark, "service_report"))
    return spark.read.parquet(table)


def heavy_clients(spark, data_dir):
    """Clients with an outsized share of an hour's requests."""
    from ..operators.heavy_hitters import heavy_clients as heavy
    use_utc(spark)
    return heavy(T.read_table(spark, data_dir, "web_access_logs"))


def frequent_page_paths(spark, data_dir):
    """Page sequences that many client sessions follow."""
    from .page_paths import frequent_paths
    use_utc(spark)
    return frequent_paths(T.read_table(spark, data_dir, "web_access_logs"))


def latency_change_points(spark, data_dir):
    """The levels that each page's daily latency went through."""
    from .latency_levels import latency_levels
    return latency_levels(_measured(spark, data_dir))


def latency_percentile_rollup_job(spark, data_dir, start=None, end=None):
    """Each page's latency percentiles, from hourly sketches that are kept up to date batch by batch.

    The stored dates are taken in as two batches, the first of them twice, as after a failure.
    """
    from ..session import fresh_dir
    from . import latency_sketches as K
    table = fresh_dir(spark, "latency_sketches")
    for batch_id, batch in _two_batches(_measured(spark, data_dir)):
        K.add_batch(batch, table, batch_id)
    return K.page_percentiles(spark, table, start, end)


def message_templates(spark, data_dir):
    """What the application log says, with the parts that vary left open, and how often."""
    from .message_templates import mine_templates
    return mine_templates(_lines(spark, data_dir))
