"""Jobs whose tables have no data yet; all log lines are made up."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from logweave.sources.tables import stored_rows
from logweave.streaming import deliveries, topic_jobs
from tests.conftest import data_dir
from tests.test_streaming import minute, stream, write_records


@pytest.fixture(scope="module")
def nothing(tmp_path_factory):
    folder, full = tmp_path_factory.mktemp("empty"), data_dir("sf0.001")
    for name in ("log_lines", "log_records", "page_measurements", "page_points", "web_access_logs"):
        pq.write_table(pq.read_table(f"{full}/{name}.parquet").slice(0, 0), os.path.join(folder, f"{name}.parquet"))
    return str(folder)


def test_a_first_batch_without_requests_does_not_stop_the_load(spark, scratch):
    for k, values in enumerate([[minute(1), "no event"], [minute(2, "Method: GET Resource: /a Duration: 5")], []]):
        write_records(f"{scratch}/topic", f"r{k}", [(0, 10 * k + o, v) for o, v in enumerate(values)], k)
        topic_jobs.run(stream(spark, f"{scratch}/topic")(), f"{scratch}/_checkpoint", topic_jobs.measurement_loader(f"{scratch}/m", f"{scratch}/rejects"))
    assert [r.page for r in stored_rows(spark, f"{scratch}/m", "page string").collect()] == ["/a"]
    assert stored_rows(spark, f"{scratch}/rejects", "text string").count() == 1


def test_a_first_run_without_a_closed_window_does_not_stop_corrections(spark, scratch):
    for k, at in enumerate((1, 2, 9)):
        write_records(f"{scratch}/topic", f"r{k}", [(0, k, minute(at))], k)
        table = deliveries.run_corrected_summaries(stream(spark, f"{scratch}/topic"), f"{scratch}/out")
    rows = stored_rows(spark, table, deliveries.SUMMARY_SCHEMA).collect()
    assert [(r.event_count, r.window_end - r.window_start) for r in rows] == [(2, dt.timedelta(minutes=5))]


def test_alerts_reach_their_topic_once(spark, scratch):
    write_records(f"{scratch}/topic", "r0", [(0, 0, minute(1).replace(" INFO", "ERROR")), (0, 1, minute(2))], 0)
    send = topic_jobs.folder_publisher(f"{scratch}/alerts", "errors", topic_jobs.SOURCE)
    for run in range(2):        # the second run knows nothing of the first, as if that had failed after publishing
        topic_jobs.run(stream(spark, f"{scratch}/topic")(), f"{scratch}/_checkpoint{run}", topic_jobs.error_router(f"{scratch}/t{run}", send=send))
        assert [r.source_offset for r in spark.read.parquet(f"{scratch}/alerts").collect()] == [0]
