"""Physical plans of the reports over raw rows: JVM-only, partitioned windows, pruned scans."""

import re

import pytest

from logweave.plans import catalog as C
from tests.conftest import data_dir

RAW_ROW_REPORTS = [C.parsed_lines, C.page_requests, C.log_volume, C.page_latency, C.page_latency_percentiles,
                   C.file_arrival_gaps, C.event_lateness_by_host, C.latest_points, C.protocol_lines,
                   C.reject_summary, C.error_classes_by_day]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", RAW_ROW_REPORTS, ids=lambda f: f.__name__)
def test_no_python_and_partitioned_windows(spark, report):
    plan = _plan(report(spark, data_dir("sf0.001")))
    assert not re.search(r"EvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF", plan)
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "a window over raw rows must be partitioned"


def test_scans_read_only_needed_columns(spark):
    plan = _plan(C.log_volume(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan
    plan = _plan(C.time_range(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[IsNotNull\(event_time\), GreaterThanOrEqual\(event_time", plan)
