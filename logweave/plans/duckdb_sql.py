"""SQL (DuckDB dialect) stating what the catalog's reports return.

Each constant is a complete query over views named after the stored tables
(log_lines, page_measurements, page_points). They are written independently
of the Spark code: the log layout is matched with RE2 classes spelled out
(Java's '.' stops at any line terminator, RE2's only at a newline), times are
parsed with strptime, and the gap-filled series use plain window functions.
The tests run them in DuckDB and compare the results row for row.
"""

# Characters a Java '.' does not match, and Java's whitespace class.
_NOT_EOL = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_NOT_WS = r"[^ \t\n\x0B\f\r]"

# The log layout and the request layout in RE2 syntax.
LOG_LINE_RE2 = (
    rf"(\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}{_NOT_EOL}\d{{3}}Z) +"
    rf"(\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}{_NOT_EOL}\d{{3}}) +"
    rf"({_NOT_WS}+) +(\d+) --- \[({_NOT_WS}+)\] +({_NOT_WS}+) +: +({_NOT_EOL}*)"
)
REQUEST_RE2 = "Method: (.*) Resource: (.*) Duration: (.*)"

def _parse_cte(source: str) -> str:
    """CTEs parsing the ``value`` column of ``source``; other columns pass through."""
    return f"""
parsed_raw AS (
  SELECT *, regexp_matches(value, '{LOG_LINE_RE2}') AS is_match,
         regexp_extract(value, '{LOG_LINE_RE2}',
                        ['lt', 'et', 'level', 'pid', 'thread', 'class_name', 'msg']) AS g
  FROM {source}
), parsed AS (
  SELECT *, try_strptime(g.lt, '%Y-%m-%dT%H:%M:%S.%gZ') AS lt_ts,
         try_strptime(g.et, '%Y-%m-%d %H:%M:%S.%g') AS et_ts
  FROM parsed_raw
), lines_parsed AS (
  SELECT * EXCLUDE (is_match, g, lt_ts, et_ts),
         CASE WHEN NOT is_match THEN 'line does not match the log layout'
              WHEN lt_ts IS NULL THEN 'log time is not a valid UTC time with a dot before milliseconds'
              WHEN et_ts IS NULL THEN 'event time is not a valid time with a dot before milliseconds'
         END AS reject_reason,
         lt_ts AS log_time, et_ts AS event_time, g.level AS level, g.pid AS pid,
         g.thread AS thread, g.class_name AS class_name, g.msg AS msg
  FROM parsed
), events AS (
  SELECT * EXCLUDE (reject_reason) FROM lines_parsed WHERE reject_reason IS NULL
), req_events AS (
  SELECT * FROM events WHERE regexp_full_match(msg, 'Method: .*Resource: .*Duration: .*')
), req_raw AS (
  SELECT *, regexp_matches(msg, '{REQUEST_RE2}') AS req_match,
         regexp_extract(msg, '{REQUEST_RE2}', ['m', 'p', 'd']) AS r
  FROM req_events
), req_parsed AS (
  SELECT *, CASE WHEN regexp_full_match(r.d, '[+-]?[0-9]+') THEN try_cast(r.d AS BIGINT) END AS dur
  FROM req_raw
), requests_all AS (
  SELECT * EXCLUDE (req_match, r, dur),
         CASE WHEN NOT req_match THEN {_NO_REQUEST}
              WHEN dur IS NULL THEN 'duration is not a plain 64-bit integer' END AS reject_reason,
         CASE WHEN req_match AND dur IS NOT NULL THEN r.m END AS method,
         CASE WHEN req_match AND dur IS NOT NULL THEN r.p END AS page,
         dur AS duration
  FROM req_parsed
), requests AS (
  SELECT * EXCLUDE (reject_reason) FROM requests_all WHERE reject_reason IS NULL
)"""


# Reject reason of a message without the request layout, as a SQL literal.
_NO_REQUEST = "'message does not match ''Method: .. Resource: .. Duration: ..'''"

_PARSED = _parse_cte("log_lines")

# Topic records, one per (topic, partition, offset), lines only.
_TOPIC = """
records AS (
  SELECT * FROM log_records QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
), topic_values AS (
  SELECT topic, "partition", "offset", key, value FROM records WHERE value IS NOT NULL
)"""
_TOPIC_PARSED = _TOPIC + "," + _parse_cte("topic_values")

_EVENT_COLS = "host, path, line_no, log_time, event_time, level, pid, thread, class_name, msg"

PARSED_LINES_SQL = f"""WITH {_PARSED}
SELECT host, path, line_no,
       CASE WHEN reject_reason IS NULL THEN log_time END AS log_time,
       CASE WHEN reject_reason IS NULL THEN event_time END AS event_time,
       CASE WHEN reject_reason IS NULL THEN level END AS level,
       CASE WHEN reject_reason IS NULL THEN pid END AS pid,
       CASE WHEN reject_reason IS NULL THEN thread END AS thread,
       CASE WHEN reject_reason IS NULL THEN class_name END AS class_name,
       CASE WHEN reject_reason IS NULL THEN msg END AS msg,
       reject_reason
FROM lines_parsed"""

LOG_EVENTS_SQL = f"WITH {_PARSED} SELECT {_EVENT_COLS} FROM events"

LOG_REJECTS_SQL = f"""WITH {_PARSED}
SELECT host, path, line_no, value, reject_reason FROM lines_parsed WHERE reject_reason IS NOT NULL"""

REQUEST_EVENTS_SQL = f"WITH {_PARSED} SELECT {_EVENT_COLS} FROM req_events"

PARSED_REQUESTS_SQL = f"""WITH {_PARSED}
SELECT host, path, line_no, event_time, method, page,
       CASE WHEN reject_reason IS NULL THEN duration END AS duration, reject_reason
FROM requests_all"""

PAGE_REQUESTS_SQL = f"""WITH {_PARSED}
SELECT host, path, line_no, event_time, method, page, duration FROM requests"""

REQUEST_REJECTS_SQL = f"""WITH {_PARSED}
SELECT host, path, line_no, event_time, msg, reject_reason FROM requests_all
WHERE reject_reason IS NOT NULL"""

MEASUREMENTS_SQL = f"""WITH {_PARSED}
SELECT event_time, page, method, duration, CAST(event_time AS DATE) AS event_date FROM requests"""

POINTS_SQL = f"""WITH {_PARSED}
SELECT path, line_no, 'page' AS measurement, event_time AS time,
       MAP {{'method': method, 'page': page}} AS tags, MAP {{'duration': duration}} AS fields
FROM requests"""

KEYED_LINES_SQL = """
SELECT host, path, line_no,
       CASE WHEN strpos(value, ' ') = 0 THEN value ELSE substr(value, 1, strpos(value, ' ') - 1) END AS key,
       value
FROM log_lines"""

_PHYSICAL = """
physical AS (
  SELECT path, line_no, arg_max(host, read_at) AS host, arg_max(value, read_at) AS value,
         max(read_at) AS read_at
  FROM log_lines GROUP BY path, line_no
)"""

FILE_ARRIVAL_GAPS_SQL = f"""WITH {_PHYSICAL}, tok AS (
  SELECT path, line_no,
         CASE WHEN strpos(value, ' ') = 0 THEN value ELSE substr(value, 1, strpos(value, ' ') - 1) END AS t
  FROM physical
), timed AS (
  SELECT path, line_no, try_strptime(t, '%Y-%m-%dT%H:%M:%S.%gZ') AS log_time FROM tok
  WHERE regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{3}}Z')
)
SELECT path, line_no, log_time,
       coalesce(epoch_ms(log_time) - lag(epoch_ms(log_time)) OVER (PARTITION BY path ORDER BY line_no), 0)
         AS gap_ms
FROM timed WHERE log_time IS NOT NULL"""

_W5 = "300000000"

LOG_VOLUME_SQL = f"""WITH {_PARSED}
SELECT make_timestamp((epoch_us(event_time) // {_W5}) * {_W5}) AS window_start,
       make_timestamp((epoch_us(event_time) // {_W5}) * {_W5} + {_W5}) AS window_end,
       count(*) AS event_count, min(log_time) AS min_log_time, max(log_time) AS max_log_time
FROM events GROUP BY 1, 2"""

PAGE_LATENCY_SQL = f"""WITH {_PARSED}
SELECT make_timestamp((epoch_us(event_time) // {_W5}) * {_W5}) AS window_start,
       make_timestamp((epoch_us(event_time) // {_W5}) * {_W5} + {_W5}) AS window_end,
       page, count(*) AS request_count, min(duration) AS min_duration, max(duration) AS max_duration
FROM requests GROUP BY 1, 2, 3"""

LOG_VOLUME_BY_LEVEL_SQL = f"""WITH {_PARSED}
SELECT make_timestamp((epoch_us(event_time) // {_W5}) * {_W5}) AS window_start, level,
       count(*) AS event_count
FROM events GROUP BY 1, 2"""

EVENT_LATENESS_BY_HOST_SQL = f"""WITH {_PARSED}, last_read AS (
  SELECT path, line_no, max(read_at) AS read_at FROM log_lines GROUP BY 1, 2
), one AS (
  SELECT e.path, e.line_no, any_value(e.host) AS host, any_value(e.log_time) AS log_time,
         any_value(e.event_time) AS event_time
  FROM events e JOIN last_read x
    ON e.path = x.path AND e.line_no = x.line_no AND e.read_at = x.read_at
  GROUP BY e.path, e.line_no
), lat AS (SELECT host, epoch_ms(log_time) - epoch_ms(event_time) AS lateness_ms FROM one)
SELECT host, count(*) AS event_count, min(lateness_ms) AS min_lateness_ms,
       max(lateness_ms) AS max_lateness_ms, count(*) FILTER (WHERE lateness_ms > 300000) AS late_count
FROM lat GROUP BY host"""

# ---- relational dashboard ----------------------------------------------------

_HOUR = "3600000000"

_MEASURED = f"""
pm AS (
  SELECT timezone('UTC', event_time) AS event_time, page, method, duration, event_date
  FROM page_measurements
), rng AS (
  SELECT max(event_time) - INTERVAL 20 DAY AS start_ts, max(event_time) AS end_ts FROM pm
), r AS (
  SELECT pm.* FROM pm, rng WHERE pm.event_time >= rng.start_ts AND pm.event_time <= rng.end_ts
), grid AS (
  SELECT unnest(generate_series(epoch_us(start_ts) // {_HOUR}, epoch_us(end_ts) // {_HOUR})) AS b
  FROM rng WHERE EXISTS (SELECT 1 FROM r)
)"""

_LATENCY = f"""
lat_agg AS (
  SELECT epoch_us(event_time) // {_HOUR} AS b, avg(duration) AS v FROM r GROUP BY 1
), latency AS (
  SELECT make_timestamp(grid.b * {_HOUR}) AS bucket,
         (last_value(CASE WHEN lat_agg.b IS NOT NULL THEN {{'v': lat_agg.v}} END IGNORE NULLS)
            OVER (ORDER BY grid.b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).v AS avg_duration
  FROM grid LEFT JOIN lat_agg ON grid.b = lat_agg.b
), cnt_agg AS (
  SELECT epoch_us(event_time) // {_HOUR} AS b, count(*) AS n FROM r GROUP BY 1
), counts AS (
  SELECT make_timestamp(grid.b * {_HOUR}) AS bucket,
         last_value(cnt_agg.n IGNORE NULLS)
            OVER (ORDER BY grid.b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS request_count
  FROM grid LEFT JOIN cnt_agg ON grid.b = cnt_agg.b
), slowest AS (
  SELECT page, avg(duration) AS avg_duration FROM r GROUP BY page
), ranked AS (
  SELECT page, avg_duration,
         row_number() OVER (ORDER BY avg_duration DESC NULLS LAST, page ASC NULLS LAST) AS rank
  FROM slowest
), by_page AS (
  SELECT make_timestamp((epoch_us(event_time) // {_HOUR}) * {_HOUR}) AS bucket, page,
         avg(duration) AS avg_duration
  FROM r GROUP BY 1, 2
), by_method AS (
  SELECT make_timestamp((epoch_us(event_time) // {_HOUR}) * {_HOUR}) AS bucket, method,
         avg(duration) AS avg_duration
  FROM r GROUP BY 1, 2
), status AS (
  SELECT avg(request_count) AS mean_count,
         CASE WHEN avg(request_count) >= 80 THEN 'red' WHEN avg(request_count) < 80 THEN 'green' END
           AS status
  FROM counts
)"""

CHECKED_MEASUREMENTS_SQL = """
SELECT timezone('UTC', event_time) AS event_time, page, method, duration, event_date,
       coalesce(event_time IS NOT NULL AND page IS NOT NULL AND method IS NOT NULL
                AND duration IS NOT NULL AND length(page) <= 255 AND length(method) <= 255, false) AS valid
FROM page_measurements"""

TIME_RANGE_SQL = f"WITH {_MEASURED} SELECT event_time, page, method, duration, event_date FROM r"
SLOWEST_PAGES_SQL = f"WITH {_MEASURED}, {_LATENCY} SELECT * FROM ranked"
LATENCY_SERIES_SQL = f"WITH {_MEASURED}, {_LATENCY} SELECT * FROM latency"
REQUEST_COUNT_SERIES_SQL = f"WITH {_MEASURED}, {_LATENCY} SELECT * FROM counts"
LATENCY_BY_PAGE_SQL = f"WITH {_MEASURED}, {_LATENCY} SELECT * FROM by_page"
LATENCY_BY_METHOD_SQL = f"WITH {_MEASURED}, {_LATENCY} SELECT * FROM by_method"
REQUEST_COUNT_STATUS_SQL = f"WITH {_MEASURED}, {_LATENCY} SELECT * FROM status"
SQL_DASHBOARD_REFRESH_SQL = f"""WITH {_MEASURED}, {_LATENCY}
SELECT 'slowest_pages' AS panel, NULL::TIMESTAMP AS bucket, page AS series, avg_duration AS value FROM ranked
UNION ALL SELECT 'latency', bucket, NULL, avg_duration FROM latency
UNION ALL SELECT 'request_count', bucket, NULL, request_count::DOUBLE FROM counts
UNION ALL SELECT 'latency_by_page', bucket, page, avg_duration FROM by_page
UNION ALL SELECT 'latency_by_method', bucket, method, avg_duration FROM by_method
UNION ALL SELECT 'request_count_mean', NULL, NULL, mean_count FROM status"""

# ---- point store and time-series dashboard -----------------------------------

_LATEST = """
pp AS (
  SELECT write_seq, measurement, timezone('UTC', time) AS time, tags, fields,
         list_sort(map_entries(tags)) AS tagset
  FROM page_points
), field_rows AS (
  SELECT measurement, time, tagset, write_seq, unnest(map_entries(fields)) AS f FROM pp
), per_field AS (
  SELECT measurement, time, tagset, f.key AS k, arg_max(f.value, write_seq) AS v
  FROM field_rows GROUP BY ALL
), ident AS (
  SELECT measurement, time, tagset, max(write_seq) AS write_seq FROM pp GROUP BY ALL
), latest AS (
  SELECT i.write_seq, i.measurement, i.time, map_from_entries(i.tagset) AS tags,
         coalesce((SELECT map_from_entries(list({'key': k, 'value': v} ORDER BY k)) FROM per_field f
                   WHERE f.measurement = i.measurement AND f.time = i.time AND f.tagset = i.tagset),
                  MAP {}) AS fields
  FROM ident i
)"""

LATEST_POINTS_SQL = f"WITH {_LATEST} SELECT * FROM latest"

_MINUTE = "60000000"

_POINT_PANELS = f"""
prng AS (
  SELECT max(time) - INTERVAL 10 DAY AS start_ts, max(time) AS end_ts FROM pp
), inr AS (
  SELECT l.* FROM latest l, prng
  WHERE l.measurement = 'page' AND l.time >= prng.start_ts AND l.time <= prng.end_ts
), dur AS (
  SELECT time, fields['duration'] AS duration,
         coalesce(tags['method'], '') AS method, coalesce(tags['page'], '') AS page
  FROM inr WHERE map_contains(fields, 'duration')
), hgrid AS (
  SELECT unnest(generate_series(epoch_us(start_ts) // {_HOUR}, epoch_us(end_ts) // {_HOUR})) AS b
  FROM prng WHERE EXISTS (SELECT 1 FROM inr)
), mgrid AS (
  SELECT unnest(generate_series(epoch_us(start_ts) // {_MINUTE}, epoch_us(end_ts) // {_MINUTE})) AS b
  FROM prng WHERE EXISTS (SELECT 1 FROM dur)
), pcnt_agg AS (
  SELECT epoch_us(time) // {_HOUR} AS b, count(*) AS n FROM dur GROUP BY 1
), pcounts AS (
  SELECT make_timestamp(hgrid.b * {_HOUR}) AS bucket,
         last_value(pcnt_agg.n IGNORE NULLS)
           OVER (ORDER BY hgrid.b ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS point_count
  FROM hgrid LEFT JOIN pcnt_agg ON hgrid.b = pcnt_agg.b
), plat_agg AS (
  SELECT epoch_us(time) // {_MINUTE} AS b, avg(duration) AS v FROM dur GROUP BY 1
), platency AS (
  SELECT make_timestamp(mgrid.b * {_MINUTE}) AS bucket, coalesce(plat_agg.v, 0.0) AS latency
  FROM mgrid LEFT JOIN plat_agg ON mgrid.b = plat_agg.b
), pm_agg AS (
  SELECT epoch_us(time) // {_MINUTE} AS b, method, avg(duration) AS v FROM dur GROUP BY 1, 2
), pby_method AS (
  SELECT make_timestamp(mgrid.b * {_MINUTE}) AS bucket, k.method, coalesce(a.v, 0.0) AS latency
  FROM mgrid, (SELECT DISTINCT method FROM dur) k
  LEFT JOIN pm_agg a ON a.b = mgrid.b AND a.method = k.method
), pp_agg AS (
  SELECT epoch_us(time) // {_MINUTE} AS b, page, avg(duration) AS v FROM dur GROUP BY 1, 2
), pby_page AS (
  SELECT make_timestamp(mgrid.b * {_MINUTE}) AS bucket, k.page, coalesce(a.v, 0.0) AS latency
  FROM mgrid, (SELECT DISTINCT page FROM dur) k
  LEFT JOIN pp_agg a ON a.b = mgrid.b AND a.page = k.page
), pstatus AS (
  SELECT avg(point_count) AS mean_count,
         CASE WHEN avg(point_count) >= 80 THEN 'red' WHEN avg(point_count) < 80 THEN 'green' END AS status
  FROM pcounts
)"""

POINT_COUNT_SERIES_SQL = f"WITH {_LATEST}, {_POINT_PANELS} SELECT * FROM pcounts"
POINT_LATENCY_SERIES_SQL = f"WITH {_LATEST}, {_POINT_PANELS} SELECT * FROM platency"
POINT_LATENCY_BY_METHOD_SQL = f"WITH {_LATEST}, {_POINT_PANELS} SELECT * FROM pby_method"
POINT_LATENCY_BY_PAGE_SQL = f"WITH {_LATEST}, {_POINT_PANELS} SELECT * FROM pby_page"
POINT_COUNT_STATUS_SQL = f"WITH {_LATEST}, {_POINT_PANELS} SELECT * FROM pstatus"
POINT_DASHBOARD_REFRESH_SQL = f"""WITH {_LATEST}, {_POINT_PANELS}
SELECT 'request_count' AS panel, bucket, NULL::VARCHAR AS series, point_count::DOUBLE AS value FROM pcounts
UNION ALL SELECT 'latency', bucket, NULL, latency FROM platency
UNION ALL SELECT 'latency_by_method', bucket, method, latency FROM pby_method
UNION ALL SELECT 'latency_by_page', bucket, page, latency FROM pby_page
UNION ALL SELECT 'request_count_mean', NULL, NULL, mean_count FROM pstatus"""

PROTOCOL_LINES_SQL = r"""
WITH e AS (
  SELECT write_seq, measurement, timezone('UTC', time) AS time,
         list_sort(list_filter(map_entries(tags), lambda x: x.value IS NOT NULL AND x.value <> '')) AS t,
         list_sort(map_entries(fields)) AS f
  FROM page_points
)
SELECT write_seq,
       regexp_replace(measurement, '([, ])', '\\\1', 'g')
       || array_to_string(list_transform(t, lambda x: ',' || regexp_replace(x.key, '([,= ])', '\\\1', 'g')
            || '=' || regexp_replace(x.value, '([,= ])', '\\\1', 'g')), '')
       || ' '
       || array_to_string(list_transform(f, lambda x: regexp_replace(x.key, '([,= ])', '\\\1', 'g')
            || '=' || CAST(x.value AS VARCHAR) || 'i'), ',')
       || ' ' || CAST(epoch_ms(time) AS VARCHAR) AS line
FROM e"""


# ---- sinks, stores and topic jobs ------------------------------------------------

_VALID_MEASUREMENTS = """
valid AS (
  SELECT timezone('UTC', event_time) AS event_time, page, method, duration, event_date
  FROM page_measurements
  WHERE event_time IS NOT NULL AND page IS NOT NULL AND method IS NOT NULL AND duration IS NOT NULL
    AND length(page) <= 255 AND length(method) <= 255
)"""

JDBC_ROUND_TRIP_SQL = f"WITH {_VALID_MEASUREMENTS} SELECT event_time, page, method, duration FROM valid"
MEASUREMENT_TABLE_ROUND_TRIP_SQL = f"WITH {_VALID_MEASUREMENTS} SELECT * FROM valid"

MEASUREMENT_RANGE_SCAN_SQL = """
WITH pm AS (
  SELECT timezone('UTC', event_time) AS event_time, page, method, duration,
         CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM page_measurements
), rng AS (SELECT max(event_time) - INTERVAL 2 DAY AS start_ts, max(event_time) AS end_ts FROM pm)
SELECT pm.* FROM pm, rng WHERE pm.event_time >= rng.start_ts AND pm.event_time <= rng.end_ts"""

POINT_STORE_MERGE_SQL = LATEST_POINTS_SQL

_PHYSICAL_LINES = """
physical_lines AS (
  SELECT host, path, line_no, value, read_at FROM log_lines
  QUALIFY row_number() OVER (PARTITION BY path, line_no ORDER BY read_at DESC) = 1
)"""

LOG_FILE_INGEST_SQL = f"""WITH {_PHYSICAL_LINES}, {_parse_cte("physical_lines")}
SELECT {_EVENT_COLS} FROM events"""

LOG_REPLAY_BACKFILL_SQL = f"""WITH {_PHYSICAL_LINES}
SELECT path, line_no,
       CASE WHEN strpos(value, ' ') = 0 THEN value ELSE substr(value, 1, strpos(value, ' ') - 1) END AS key,
       value
FROM physical_lines"""

TOPIC_LINES_SQL = f"""WITH {_TOPIC} SELECT topic, "partition", "offset", value FROM topic_values"""

TOPIC_ARCHIVE_SQL = f"""WITH {_TOPIC}
SELECT topic, "partition", "offset", key, value, timezone('UTC', "timestamp") AS "timestamp",
       CAST(timezone('UTC', "timestamp") AS DATE) AS record_date
FROM records"""

ERROR_ROUTING_SQL = f"""WITH {_TOPIC_PARSED}
SELECT "partition" AS source_partition, "offset" AS source_offset, key, value, event_time
FROM events WHERE level = 'ERROR'"""

MEASUREMENT_LOAD_SQL = f"""WITH {_TOPIC_PARSED}
SELECT event_time, page, method, duration, CAST(event_time AS DATE) AS event_date FROM requests
WHERE length(page) <= 255 AND length(method) <= 255"""

POINT_EXPORT_SQL = f"""WITH {_TOPIC_PARSED}
SELECT event_time AS time, method, page, arg_max(duration, ("offset", "partition")) AS duration
FROM requests GROUP BY event_time, method, page"""

_STREAM_WINDOWS = f"""
closed AS (SELECT max(event_time) AS max_et FROM events),
volume AS (
  SELECT make_timestamp((epoch_us(event_time) // {_W5}) * {_W5}) AS window_start,
         make_timestamp((epoch_us(event_time) // {_W5}) * {_W5} + {_W5}) AS window_end,
         count(*) AS event_count, min(log_time) AS min_log_time, max(log_time) AS max_log_time
  FROM events GROUP BY 1, 2
), latency AS (
  SELECT make_timestamp((epoch_us(event_time) // {_W5}) * {_W5}) AS window_start,
         make_timestamp((epoch_us(event_time) // {_W5}) * {_W5} + {_W5}) AS window_end,
         page, count(*) AS request_count, min(duration) AS min_duration, max(duration) AS max_duration
  FROM requests GROUP BY 1, 2, 3
)"""

STREAM_LOG_VOLUME_SQL = f"""WITH {_TOPIC_PARSED}, {_STREAM_WINDOWS}
SELECT volume.* FROM volume, closed WHERE window_end <= max_et"""

STREAM_PAGE_LATENCY_SQL = f"""WITH {_TOPIC_PARSED}, {_STREAM_WINDOWS}
SELECT latency.* FROM latency, closed WHERE window_end <= max_et"""

WINDOWED_SUMMARIES_SQL = f"""WITH {_TOPIC_PARSED}, {_STREAM_WINDOWS}
SELECT 'log_volume' AS summary, window_start, window_end, NULL::VARCHAR AS page, event_count,
       min_log_time, max_log_time, NULL::BIGINT AS min_duration, NULL::BIGINT AS max_duration
FROM volume, closed WHERE window_end <= max_et
UNION ALL
SELECT 'page_latency', window_start, window_end, page, request_count, NULL, NULL, min_duration, max_duration
FROM latency, closed WHERE window_end <= max_et"""

REJECT_SUMMARY_SQL = f"""WITH {_PARSED}
SELECT host, kind, reject_reason, count(*) AS rows FROM (
  SELECT host, 'line' AS kind, reject_reason FROM lines_parsed WHERE reject_reason IS NOT NULL
  UNION ALL
  SELECT host, 'request', reject_reason FROM requests_all WHERE reject_reason IS NOT NULL
) GROUP BY ALL"""

ERROR_CLASSES_BY_DAY_SQL = f"""WITH {_PARSED}
SELECT CAST(event_time AS DATE) AS event_date, class_name, count(*) AS error_count,
       count(DISTINCT host) AS hosts, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM events WHERE level = 'ERROR' GROUP BY ALL"""

# ---- late events, alerts, traces and totals -----------------------------------------

_LATE = f"""
dated AS (
  SELECT e.*, timezone('UTC', r."timestamp") AS ts FROM events e JOIN records r USING (topic, "partition", "offset")
), deliveries AS (
  SELECT epoch_us(ts) // 21600000000 AS delivery, max(event_time) AS newest FROM dated GROUP BY 1
), closings AS (
  SELECT delivery, max(newest) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closed_until
  FROM deliveries
), arrived AS (
  SELECT d.*, make_timestamp((epoch_us(event_time) // {_W5}) * {_W5}) AS window_start,
         make_timestamp((epoch_us(event_time) // {_W5}) * {_W5} + {_W5}) AS window_end, closed_until
  FROM dated d JOIN closings c ON epoch_us(ts) // 21600000000 = c.delivery
), late AS (SELECT *, coalesce(window_end <= closed_until, false) AS is_late FROM arrived)"""

LATE_EVENTS_SQL = f"""WITH {_TOPIC_PARSED}, {_LATE}
SELECT topic, "partition", "offset", event_time, window_start, closed_until, value FROM late WHERE is_late"""

CORRECTED_SUMMARIES_SQL = f"""WITH {_TOPIC_PARSED}, {_LATE}, newest AS (SELECT max(event_time) AS max_et FROM events)
SELECT 'log_volume' AS summary, window_start, window_end, NULL::VARCHAR AS page, count(*) AS event_count,
       count(*) FILTER (is_late) AS late_count, min(log_time) AS min_log_time, max(log_time) AS max_log_time,
       NULL::BIGINT AS min_duration, NULL::BIGINT AS max_duration
FROM late, newest WHERE window_end <= max_et GROUP BY ALL
UNION ALL
SELECT 'page_latency', window_start, window_end, requests.page, count(*), count(*) FILTER (is_late), NULL, NULL,
       min(requests.duration), max(requests.duration)
FROM late JOIN requests USING (topic, "partition", "offset"), newest WHERE window_end <= max_et GROUP BY ALL"""

NEW_ERROR_KINDS_SQL = f"""WITH {_TOPIC_PARSED}
SELECT DISTINCT class_name, regexp_replace(msg, '[0-9]+', '#', 'g') AS pattern FROM events WHERE level = 'ERROR'"""

MEASUREMENT_TOTALS_SQL = """
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour, page, method, count(*) AS row_count,
       count(duration) AS duration_count, sum(duration)::DECIMAL(38,0) AS duration_sum,
       min(duration) AS min_duration, max(duration) AS max_duration
FROM page_measurements GROUP BY ALL"""

ERROR_REPORT_SQL = f"""WITH {_PHYSICAL_LINES}, {_parse_cte("physical_lines")},
heads AS (
  SELECT path, line_no, value,
         regexp_matches(value, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}{_NOT_EOL}\\d{{3}}Z') AS starts
  FROM physical_lines
), placed AS (
  SELECT *, max(CASE WHEN starts THEN line_no END) OVER (PARTITION BY path ORDER BY line_no) AS head FROM heads
), traces AS (
  SELECT path, head AS line_no, list(value ORDER BY placed.line_no) AS trace FROM placed WHERE NOT starts GROUP BY ALL
)
SELECT host, path, line_no, event_time, class_name, msg, coalesce(trace, []) AS trace,
       substr(list_filter(trace, lambda x: starts_with(x, 'Caused by: '))[-1], 12) AS root_cause
FROM events LEFT JOIN traces USING (path, line_no) WHERE level = 'ERROR'"""

ACCESS_REQUESTS = "access AS (SELECT DISTINCT * REPLACE (timezone('UTC', received_at) AS received_at) FROM web_access_logs)"

_SESSIONS = f"""{ACCESS_REQUESTS}, followed AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER w >= INTERVAL 30 MINUTE, true) AS starts FROM access
  WINDOW w AS (PARTITION BY client_ip ORDER BY received_at, request_id)
), numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY client_ip ORDER BY received_at, request_id) AS session FROM followed
)"""

CLIENT_SESSIONS_SQL = f"""WITH {_SESSIONS}
SELECT client_ip, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS request_count,
       count(*) FILTER (status >= 500) AS failed_count, first(uri ORDER BY received_at, request_id) AS entry_uri,
       last(uri ORDER BY received_at, request_id) AS exit_uri
FROM numbered GROUP BY client_ip, session"""

HOST_SILENCES_SQL = f"""WITH {_PARSED}, spans AS (
  SELECT host, log_time AS silent_since, lead(log_time) OVER (PARTITION BY host ORDER BY log_time) AS resumed_at,
         max(log_time) OVER () AS newest
  FROM events
)
SELECT host, silent_since, resumed_at, epoch_ms(coalesce(resumed_at, newest)) - epoch_ms(silent_since) AS silence_ms
FROM spans WHERE coalesce(resumed_at, newest) - silent_since > INTERVAL 1 HOUR"""
