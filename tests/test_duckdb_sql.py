"""Every report with a SQL statement of its result, compared row for row with DuckDB."""

import pytest

from logweave.plans import catalog as C
from logweave.plans import duckdb_sql as R
from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_dir

PAIRS = {
    "parsed_lines": (C.parsed_lines, R.PARSED_LINES_SQL),
    "log_events": (C.log_events, R.LOG_EVENTS_SQL),
    "log_rejects": (C.log_rejects, R.LOG_REJECTS_SQL),
    "request_events": (C.request_events, R.REQUEST_EVENTS_SQL),
    "parsed_requests": (C.parsed_requests, R.PARSED_REQUESTS_SQL),
    "page_requests": (C.page_requests, R.PAGE_REQUESTS_SQL),
    "request_rejects": (C.request_rejects, R.REQUEST_REJECTS_SQL),
    "measurements": (C.measurements, R.MEASUREMENTS_SQL),
    "checked_measurements": (C.checked_measurements, R.CHECKED_MEASUREMENTS_SQL),
    "points": (C.points, R.POINTS_SQL),
    "protocol_lines": (C.protocol_lines, R.PROTOCOL_LINES_SQL),
    "keyed_lines": (C.keyed_lines, R.KEYED_LINES_SQL),
    "file_arrival_gaps": (C.file_arrival_gaps, R.FILE_ARRIVAL_GAPS_SQL),
    "log_volume": (C.log_volume, R.LOG_VOLUME_SQL),
    "page_latency": (C.page_latency, R.PAGE_LATENCY_SQL),
    "log_volume_by_level": (C.log_volume_by_level, R.LOG_VOLUME_BY_LEVEL_SQL),
    "event_lateness_by_host": (C.event_lateness_by_host, R.EVENT_LATENESS_BY_HOST_SQL),
    "reject_summary": (C.reject_summary, R.REJECT_SUMMARY_SQL),
    "error_classes_by_day": (C.error_classes_by_day, R.ERROR_CLASSES_BY_DAY_SQL),
    "time_range": (C.time_range, R.TIME_RANGE_SQL),
    "slowest_pages": (C.slowest_pages, R.SLOWEST_PAGES_SQL),
    "latency_series": (C.latency_series, R.LATENCY_SERIES_SQL),
    "request_count_series": (C.request_count_series, R.REQUEST_COUNT_SERIES_SQL),
    "latency_by_page": (C.latency_by_page, R.LATENCY_BY_PAGE_SQL),
    "latency_by_method": (C.latency_by_method, R.LATENCY_BY_METHOD_SQL),
    "request_count_status": (C.request_count_status, R.REQUEST_COUNT_STATUS_SQL),
    "sql_dashboard_refresh": (C.sql_dashboard_refresh, R.SQL_DASHBOARD_REFRESH_SQL),
    "latest_points": (C.latest_points, R.LATEST_POINTS_SQL),
    "point_count_series": (C.point_count_series, R.POINT_COUNT_SERIES_SQL),
    "point_latency_series": (C.point_latency_series, R.POINT_LATENCY_SERIES_SQL),
    "point_latency_by_method": (C.point_latency_by_method, R.POINT_LATENCY_BY_METHOD_SQL),
    "point_latency_by_page": (C.point_latency_by_page, R.POINT_LATENCY_BY_PAGE_SQL),
    "point_count_status": (C.point_count_status, R.POINT_COUNT_STATUS_SQL),
    "point_dashboard_refresh": (C.point_dashboard_refresh, R.POINT_DASHBOARD_REFRESH_SQL),
    "jdbc_round_trip": (C.jdbc_round_trip, R.JDBC_ROUND_TRIP_SQL),
    "measurement_table_round_trip": (C.measurement_table_round_trip, R.MEASUREMENT_TABLE_ROUND_TRIP_SQL),
    "measurement_range_scan": (C.measurement_range_scan, R.MEASUREMENT_RANGE_SCAN_SQL),
    "point_store_merge": (C.point_store_merge, R.POINT_STORE_MERGE_SQL),
    "log_file_ingest_job": (C.log_file_ingest_job, R.LOG_FILE_INGEST_SQL),
    "log_replay_backfill": (C.log_replay_backfill, R.LOG_REPLAY_BACKFILL_SQL),
    "read_topic_lines": (C.read_topic_lines, R.TOPIC_LINES_SQL),
    "raw_topic_archive": (C.raw_topic_archive, R.TOPIC_ARCHIVE_SQL),
    "error_event_routing": (C.error_event_routing, R.ERROR_ROUTING_SQL),
    "measurement_load_job": (C.measurement_load_job, R.MEASUREMENT_LOAD_SQL),
    "point_export_job": (C.point_export_job, R.POINT_EXPORT_SQL),
    "windowed_summaries_job": (C.windowed_summaries_job, R.WINDOWED_SUMMARIES_SQL),
    "stream_log_volume": (C.stream_log_volume, R.STREAM_LOG_VOLUME_SQL),
    "stream_page_latency": (C.stream_page_latency, R.STREAM_PAGE_LATENCY_SQL),
    "late_events": (C.late_events, R.LATE_EVENTS_SQL),
    "corrected_summaries_job": (C.corrected_summaries_job, R.CORRECTED_SUMMARIES_SQL),
    "new_error_kinds": (lambda spark, d: C.new_error_alerts(spark, d).select("class_name", "pattern"), R.NEW_ERROR_KINDS_SQL),
    "measurement_rollup_job": (C.measurement_rollup_job, R.MEASUREMENT_TOTALS_SQL),
    "error_report_job": (C.error_report_job, R.ERROR_REPORT_SQL),
    "client_sessions_job": (C.client_sessions_job, R.CLIENT_SESSIONS_SQL),
    "silent_host_alerts": (C.silent_host_alerts, R.HOST_SILENCES_SQL),
}

# The dirty copy (nulls, repeated rows and keys) for the batch reports.
ODD = ["parsed_lines", "parsed_requests", "checked_measurements", "file_arrival_gaps", "log_volume",
       "event_lateness_by_host", "slowest_pages", "sql_dashboard_refresh", "latest_points",
       "point_count_status", "measurement_range_scan", "log_file_ingest_job", "raw_topic_archive",
       "measurement_load_job", "windowed_summaries_job", "late_events", "corrected_summaries_job", "new_error_kinds",
       "measurement_rollup_job", "error_report_job", "client_sessions_job", "silent_host_alerts"]


def _check(spark, scale, name):
    folder = data_dir(scale)
    query, sql = PAIRS[name]
    got, want = spark_rows(query(spark, folder)), duck_rows(duck(folder), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_small_scale(spark, name):
    _check(spark, "sf0.001", name)


@pytest.mark.parametrize("name", ODD)
def test_dirty_copy(spark, name):
    _check(spark, "odd", name)
