"""Stretches of activity: times of a key that follow one another within a gap.

Times are first gathered in slots as long as the gap. Within a slot no two times
are further apart than that, so only the first and last of each slot matter. That
is a plain aggregation, combined before the shuffle, and what is left of even the
busiest key is a row per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import bucket_index, interval_micros


def slot(time: Column, gap) -> Column:
    """Number of the slot that a time lies in."""
    return bucket_index(time, gap).cast("bigint")


def with_stretch(parts: DataFrame, by: tuple, first: Column, last: Column, gap) -> DataFrame:
    """Add ``stretch``, the first time of the stretch of activity that each part belongs to.

    Parts are slots, or stretches found within them; those of a key don't
    overlap. A new stretch begins when ``gap`` or more has passed.
    """
    order = Window.partitionBy(*by).orderBy(first)
    pause = F.unix_micros(first) - F.unix_micros(F.lag(last).over(order))
    begins = F.coalesce(pause >= F.lit(interval_micros(gap)), F.lit(True))
    return parts.withColumn("_begins", F.when(begins, first)).withColumn("stretch", F.max("_begins").over(order)).drop("_begins")


def silences(slots: DataFrame, by: str, limit) -> DataFrame:
    """Spans longer than ``limit`` without a time of a key: ``silent_since``, ``resumed_at`` and ``silence_ms``.

    ``slots`` has ``first`` and ``last`` of every slot. The span from a key's last
    time to the newest of all keys counts too; its ``resumed_at`` is null.
    """
    newest = F.lit(slots.agg(F.max("last")).first()[0]).cast("timestamp")
    until = F.lead("first").over(Window.partitionBy(by).orderBy("first"))
    length = F.unix_micros(F.coalesce("resumed_at", newest)) - F.unix_micros("last")
    return slots.withColumn("resumed_at", until).where(length > F.lit(interval_micros(limit))) \
        .select(by, F.col("last").alias("silent_since"), "resumed_at", F.floor(length / 1000).cast("bigint").alias("silence_ms"))
