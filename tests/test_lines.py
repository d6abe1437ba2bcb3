"""Copies of collected lines: found by their hashes, and told apart by their keys."""

import re

import pytest
from logweave.plans.batch_jobs import replay_records


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_replay_shuffles_the_text_once_and_takes_the_latest_read(spark):
    data = [("a", n, f"{n} {read}", read) for n in range(7) for read in range(1 + n % 3)]
    records = replay_records(spark.createDataFrame(data, "path string, line_no long, value string, read_at long"), chunk_lines=3)
    assert [r.value for r in records.orderBy("offset").collect()] == [f"{n} {n % 3}" for n in range(7)]
    assert [r.offset for r in records.orderBy("offset").collect()] == list(range(7))
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert len([x for x in re.findall(r"Exchange hashpartitioning\(.*", plan) if "_chunk" in x and "path" in x]) <= 2      # the text, and the chunks' first offsets
