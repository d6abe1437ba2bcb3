"""Idempotent appends for micro-batch sinks.

A micro-batch can be delivered again after a failure, and a topic can hold
the same record twice. These helpers append only rows whose key is not in the
target table yet, so replays and copies never land twice. The lookup reads
only the key columns of the rows whose key range overlaps the batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.kafka import RECORD_KEY
from ..sources.tables import path_exists

LEDGER_SCHEMA = "topic string, partition int, offset bigint, batch_id bigint"

# Above this many key groups (e.g. topic partitions) in one batch, the lookup
# uses one overall key range instead of one range per group.
MAX_RANGE_GROUPS = 256


def _existing(batch: DataFrame, table: str, keys: list[str], group_col: str | None, range_col: str,
              partition_by: tuple) -> DataFrame | None:
    """Keys stored in ``table`` that the batch could repeat."""
    spark = batch.sparkSession
    if not path_exists(spark, table):
        return None
    groups = [group_col] if group_col else []
    edges = [f(c).alias(f"{n}_{c}") for c in (range_col, *partition_by) for n, f in (("lo", F.min), ("hi", F.max))]
    bounds = batch.groupBy(*groups).agg(*edges).collect()
    if not bounds:
        return None
    stored = spark.read.schema(batch.schema).parquet(table)     # a partitioned table without rows has no schema of its own
    for c in partition_by:      # a copy lies in the same partition, so others need not be read
        values = [b[f"{n}_{c}"] for b in bounds for n in ("lo", "hi") if b[f"{n}_{c}"] is not None]
        if values:
            stored = stored.filter(F.col(c).isNull() | F.col(c).between(min(values), max(values)))
    stored = stored.select(*keys)
    lo, hi = f"lo_{range_col}", f"hi_{range_col}"
    if len(bounds) > MAX_RANGE_GROUPS:
        # many groups: one overall range keeps the pushed-down filter small
        return stored.filter(F.col(range_col).between(min(b[lo] for b in bounds), max(b[hi] for b in bounds)))
    conds = []
    for b in bounds:
        cond = F.col(range_col).between(b[lo], b[hi])
        if group_col:
            cond = cond & F.col(group_col).eqNullSafe(F.lit(b[group_col]))
        conds.append(cond)
    return stored.filter(reduce(lambda a, c: a | c, conds))


def append_new(batch: DataFrame, table: str, keys: list[str], range_col: str,
               group_col: str | None = None, partition_by: tuple = (), send=None) -> None:
    """Append the rows of ``batch`` whose ``keys`` are not yet in ``table``.

    ``range_col`` (with ``group_col``, e.g. offsets within a topic partition)
    bounds the lookup: one (min, max) pair per group is collected, so the
    lookup reads only the matching slice of the table, and of a partitioned
    table only the batch's partitions. The number of groups is bounded by the
    topic's partition count.

    ``send`` is a second target. It gets exactly the new rows, before they are
    stored: a copy or a replayed batch sends nothing again, and only a failure
    between the two steps repeats a delivery.
    """
    batch = batch.dropDuplicates(keys).persist()
    new = batch
    try:
        existing = _existing(batch, table, keys, group_col, range_col, partition_by)
        if existing is not None:
            new = batch.join(existing, keys, "left_anti")
        if send:
            new = new.persist()
            send(new)
        # few files per partition value; adaptive execution splits a hot value
        out = new.hint("rebalance", *partition_by) if partition_by else new
        writer = out.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(table)
    finally:
        new.unpersist()
        batch.unpersist()


def first_deliveries(records: DataFrame, ledger: str, batch_id: int) -> DataFrame:
    """The records of a micro-batch that no earlier one delivered.

    Keeps the keys of each batch under ``ledger``. A replayed batch looks at
    the others only, so it gets the same records again.
    """
    spark = records.sparkSession
    records = records.dropDuplicates(RECORD_KEY)
    if path_exists(spark, ledger):
        low, high = records.agg(F.min("offset"), F.max("offset")).first()
        before = spark.read.schema(LEDGER_SCHEMA).parquet(ledger) \
            .filter((F.col("batch_id") != batch_id) & F.col("offset").between(low, high))
        records = records.join(before.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    records = records.persist()
    records.select(*RECORD_KEY).write.mode("overwrite").parquet(f"{ledger}/batch_id={batch_id}")
    return records
