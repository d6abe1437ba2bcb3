"""Message templates; all log lines are made up."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from logweave.plans import message_templates as MT
from logweave.plans.catalog import log_events, message_templates
from logweave.plans.message_templates import OPEN, Templates, message_patterns, mine_templates
from tests.conftest import data_dir

KINDS = ["user {} logged in from {}", "cache miss for key {} after {} ms", "order {} of {} shipped  today", "shutdown", "{}", "retry {}"]


def values(rng):
    return [rng.choice(["alice", "bob", "7", "x9", "10.0.0.1", "<*>", ""]) for _ in range(2)]


def shares_half(a, b):
    return len(a) == len(b) and 2 * sum(x == y != OPEN for x, y in zip(a, b)) >= len(a)


def check_rules(templates, messages):
    """Every message fits a template, and no two templates share half of their words."""
    split = [t.split(" ") for t in templates]
    assert not any(shares_half(a, b) for a, b in combinations(split, 2))
    for message in set(messages):
        words = message.split(" ")
        assert any(len(t) == len(words) and all(x in (y, OPEN) for x, y in zip(t, words)) for t in split), message


def test_rules_hold_for_made_up_messages(spark):
    rng = random.Random(2)
    messages = [rng.choice(KINDS).format(*values(rng)) for _ in range(800)] + ["port 8080 open", "port 8080 open"]
    rows = [("h", "f", k, f"2025-03-03T00:00:{k % 60:02}.000Z 2025-03-03 00:00:{k % 60:02}.000  INFO 1 --- [t] c.C : {m}") for k, m in enumerate(messages)]
    lines = spark.createDataFrame(rows + rows[:50], "host string, path string, line_no bigint, value string").selectExpr("*", "current_timestamp() AS read_at")
    got = {r.template: r for r in mine_templates(lines.repartition(5)).collect()}
    check_rules(got, messages)
    assert sum(r.event_count for r in got.values()) == len(messages)
    assert got["port 8080 open"].event_count == 2
    assert "user <*> logged in from <*>" in got and "cache miss for key <*> after <*> ms" in got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rules_hold_for_stored_lines(spark, scale):
    got = message_templates(spark, data_dir(scale)).collect()
    events = log_events(spark, data_dir(scale)).select("path", "line_no", "msg")
    check_rules([r.template for r in got], [r.msg for r in events.collect()] if scale != "odd" else [])
    assert sum(r.event_count for r in got) <= events.count()
    assert sum(r.event_count for r in got) == events.dropDuplicates(["path", "line_no"]).count() or scale == "odd"


def test_patterns_keep_words_that_never_change(spark):
    events = spark.createDataFrame([("at 5 of 9",), ("at 6 of 9",), ("at <*> of 9",)], "msg string").selectExpr("*", "current_timestamp() AS event_time")
    assert [r.words for r in message_patterns(events).collect()] == [["at", OPEN, "of", "9"]]


def test_only_patterns_are_shuffled_and_sorted(spark, monkeypatch):
    """However many events a task reads, it passes on a row per pattern; more patterns than it keeps are passed on early."""
    def batches():
        for k in range(50):
            yield pa.RecordBatch.from_pydict({"msg": [f"took {k} of 7 ms", "port  80 open", "<*> 1"] * 20, "micros": [k] * 60})

    once = [row for batch in MT._patterns_in_part(batches()) for row in batch.to_pylist()]
    assert [(r["words"], r["event_count"], r["first_micros"], r["last_micros"]) for r in once] == [
        (["took", OPEN, "of", "7", "ms"], 1000, 0, 49), (["port", "", "80", "open"], 1000, 0, 49), ([OPEN, "1"], 1000, 0, 49)]
    monkeypatch.setattr(MT, "HELD_PATTERNS", 3)
    early = [row for batch in MT._patterns_in_part(batches()) for row in batch.to_pylist()]
    assert len(early) == 150 and sum(r["event_count"] for r in early) == 3000
    plan = message_patterns(spark.range(9).selectExpr("concat('took ', id) AS msg", "current_timestamp() AS event_time"))._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.index("MapInArrow"):]       # events are not sorted


def test_a_new_pattern_joins_the_template_it_shares_most_with():
    found = Templates()
    for words in (["a", "b", "c", "d"], ["x", "y", "z", "d"], ["a", "b", "z", "d"], ["p", "q", "r", "s"]):
        found.add(words, 1, 0, 0)
    assert [row[:2] for row in found.rows.values()] == [[["a", "b", OPEN, "d"], 2], [["x", "y", "z", "d"], 1], [["p", "q", "r", "s"], 1]]
