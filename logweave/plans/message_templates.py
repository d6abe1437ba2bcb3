"""Templates of log messages: what stays the same in messages of one kind.

Messages that differ only in words with digits are one pattern, which Spark
groups. Patterns of as many words are then merged while they share at least half of
their words. That happens in several passes: first among a part of the patterns,
then among what is left of several parts, so that no task gets all patterns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.lines import mark_copies, one_of_each
from ..operators.parsing import parse_logs

OPEN = "<*>"
VARIABLE = re.compile("(?<![^ ])[^ 0-9]*+[0-9][^ ]*")      # a word with a digit
HELD_PATTERNS = 50_000      # a task keeps at most, but for those of one batch, before it passes them on
PARTS = (64, 1)             # into which the patterns of as many words are divided, pass by pass
COLUMNS = "words array<string>, event_count bigint, first_micros bigint, last_micros bigint"


class Templates:
    """Templates of equally many words, no two of which share half of them.

    An index by place and word finds the template that a new one belongs to.
    """

    def __init__(self) -> None:
        self.rows: dict[int, list] = {}
        self.holders: dict[tuple[int, str], set[int]] = defaultdict(set)

    def add(self, words: list[str], count: int, first, last) -> None:
        shared: dict[int, int] = defaultdict(int)
        for place in enumerate(words):
            for k in self.holders.get(place, ()) if place[1] != OPEN else ():
                shared[k] += 1
        match = min(((-n, k) for k, n in shared.items() if 2 * n >= len(words)), default=None)
        if match is None:
            k = len(self.rows)
            self.rows[k] = [words, count, first, last]
            for place in enumerate(words):
                if place[1] != OPEN:
                    self.holders[place].add(k)
            return
        row = self.rows[match[1]]
        for place, (old, new) in enumerate(zip(row[0], words)):
            if old != new and old != OPEN:
                self.holders[place, old].discard(match[1])
        row[0] = [old if old == new else OPEN for old, new in zip(row[0], words)]
        row[1:] = row[1] + count, min(row[2], first), max(row[3], last)


def _merged(patterns: DataFrame, parts: int) -> DataFrame:
    """Merge the patterns that meet in a part."""
    def of_group(table: pa.Table) -> pa.Table:
        found = Templates()
        for row in sorted(table.select(names).to_pylist(), key=lambda r: (-r["event_count"], r["words"])):
            found.add(*row.values())
        return pa.Table.from_pylist([dict(zip(names, row)) for row in found.rows.values()], schema)

    names = [c.split()[0] for c in COLUMNS.split(", ")]
    schema = pa.schema([(names[0], pa.list_(pa.string())), *((name, pa.int64()) for name in names[1:])])
    part = F.pmod(F.xxhash64("words"), F.lit(parts)).alias("part")
    return patterns.groupBy(F.size("words").alias("n"), part).applyInArrow(of_group, COLUMNS)


def _patterns_in_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The patterns of a part of the events, a row for each; one that is rare may get several rows.

    Memory follows the number of different patterns, not of events, and is bounded by ``HELD_PATTERNS``.
    """
    def rows() -> pa.RecordBatch:
        split = {pattern: pattern.split(" ") for pattern in found}
        words = [[row[0].get(k, w) for k, w in enumerate(split[pattern])] for pattern, row in found.items()]
        return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(words, pa.list_(pa.string())),
                                           *[pa.array([row[k] for row in found.values()], pa.int64()) for k in (1, 2, 3)]], names)

    names = ["pattern", *(c.split()[0] for c in COLUMNS.split(", "))]
    found: dict[str, list] = {}         # words that vary between patterns but not yet in this one, by place; count, first, last
    for batch in batches:
        for msg, micros in zip(*(column.to_pylist() for column in batch.columns)):
            pattern = VARIABLE.sub(OPEN, msg)
            row = found.get(pattern)
            if row is None:
                places = enumerate(zip(msg.split(" "), pattern.split(" ")))
                found[pattern] = [{k: word for k, (word, shown) in places if word != shown}, 1, micros, micros]
                continue
            if row[0]:
                words = msg.split(" ")
                row[0] = {k: word for k, word in row[0].items() if words[k] == word}
            row[1:] = row[1] + 1, min(row[2], micros), max(row[3], micros)
        if len(found) >= HELD_PATTERNS:
            yield rows()
            found.clear()
    yield rows()


def message_patterns(events: DataFrame) -> DataFrame:
    """One row per pattern of ``msg``, its words as in ``COLUMNS``; a word with digits stays if all events have the same.

    The events are counted where they are read, so that only patterns are shuffled and sorted.
    """
    def common(a, b):
        return F.zip_with(a, b, lambda x, y: F.when(x == y, x).otherwise(OPEN))

    return events.select("msg", F.unix_micros("event_time")).mapInArrow(_patterns_in_part, f"pattern string, {COLUMNS}") \
        .groupBy("pattern").agg(F.collect_set("words").alias("found"), F.sum("event_count").alias("event_count"),
                                F.min("first_micros").alias("first_micros"), F.max("last_micros").alias("last_micros")) \
        .select(F.reduce("found", F.col("found")[0], common).alias("words"), "event_count", "first_micros", "last_micros")


def mine_templates(lines: DataFrame) -> DataFrame:
    """The templates of all log events' messages, with their number and first and last event time.

    Words stand between single spaces; ``<*>`` takes the place of those that
    differ. Each physical line counts once, as it was read last.
    """
    found = message_patterns(parse_logs(one_of_each(mark_copies(lines))).where("msg IS NOT NULL"))
    for parts in PARTS:
        found = _merged(found, parts)
    return found.select(F.array_join("words", " ").alias("template"), "event_count", F.timestamp_micros("first_micros").alias("first_event_time"),
                        F.timestamp_micros("last_micros").alias("last_event_time"))
