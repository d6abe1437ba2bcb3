"""Bucket grids and gap filling for dashboard series.

A grid holds one row per epoch-aligned bucket between two times. It is built
in chunks of ``CHUNK_BUCKETS`` buckets so that no single task generates or
orders a whole long series: chunk rows are spread by hash first, each chunk is
exploded into its buckets, and values are carried forward inside a chunk by a
window partitioned by chunk. What crosses chunk borders goes through a small
table with one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import bucket_index, index_to_time, interval_micros, micros_of

CHUNK_BUCKETS = 1440
# A carry table up to this many rows is broadcast; its size is known from the
# range and interval before the job runs.
BROADCAST_CHUNKS = 200_000


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def grid_bounds(start, end, interval) -> tuple[int, int]:
    """First and last bucket index of the grid from ``start`` to ``end``."""
    step = interval_micros(interval)
    return micros_of(start) // step, micros_of(end) // step


def bucket_grid(anchor: DataFrame, start, end, interval, by: tuple = ()) -> DataFrame:
    """Grid rows ``(*by, _chunk, _bidx)`` for every bucket from start to end.

    With ``by`` the grid repeats for each distinct key of ``anchor``; without,
    it exists only when ``anchor`` has at least one row, so an empty input
    gives an empty series.
    """
    lo, hi = grid_bounds(start, end, interval)
    by = list(by)
    if by:
        seeds = anchor.select(*by).distinct()
    else:
        seeds = anchor.select(F.lit(1).alias("_one")).limit(1)
    if hi < lo:
        seeds = seeds.filter(F.lit(False))
        lo = hi
    chunks = seeds.select(*by, F.explode(F.sequence(_long(lo // CHUNK_BUCKETS),
                                                    _long(hi // CHUNK_BUCKETS))).alias("_chunk"))
    chunks = chunks.repartition(*[F.col(c) for c in by], F.col("_chunk"))
    first = F.greatest(_long(lo), F.col("_chunk") * _long(CHUNK_BUCKETS))
    last = F.least(_long(hi), F.col("_chunk") * _long(CHUNK_BUCKETS) + _long(CHUNK_BUCKETS - 1))
    return chunks.select(*by, "_chunk", F.explode(F.sequence(first, last)).alias("_bidx"))


def _indexed(series: DataFrame, interval, bucket: str) -> DataFrame:
    return series.withColumn("_bidx", bucket_index(F.col(bucket), interval)).drop(bucket)


def fill_previous(series: DataFrame, value_cols: list[str], start, end, interval,
                  by: tuple = (), bucket: str = "bucket", anchor: DataFrame | None = None) -> DataFrame:
    """Complete a series over the grid, carrying the last bucket's values forward.

    ``series`` holds one row per non-empty bucket (and key). Empty buckets take
    the values of the nearest earlier non-empty bucket of the grid, even when
    those values are null; buckets before the first non-empty one stay null.
    Nothing is carried in from before ``start``.
    """
    by = list(by)
    grid = bucket_grid(anchor if anchor is not None else series, start, end, interval, tuple(by))
    data = _indexed(series, interval, bucket).withColumn("_has", F.lit(True))
    joined = grid.join(data, [*by, "_bidx"], "left")
    carried = F.when(F.col("_has"), F.struct(*[F.col(c) for c in value_cols]))
    in_chunk = Window.partitionBy(*by, "_chunk").orderBy("_bidx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = joined.withColumn("_fill", F.last(carried, ignorenulls=True).over(in_chunk))

    tails = (joined.groupBy(*by, "_chunk")
             .agg(F.max_by(F.when(F.col("_has"), F.col("_fill")), F.when(F.col("_has"), F.col("_bidx")))
                  .alias("_tail")))
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*by, "_chunk", F.last("_tail", ignorenulls=True).over(before).alias("_carry"))
    lo, hi = grid_bounds(start, end, interval)
    if not by and (hi - lo) // CHUNK_BUCKETS < BROADCAST_CHUNKS:
        carry = F.broadcast(carry)
    out = joined.join(carry, [*by, "_chunk"], "left")
    value = F.coalesce(F.col("_fill"), F.col("_carry"))
    return out.select(*by, index_to_time(F.col("_bidx"), interval).alias(bucket),
                      *[value[c].alias(c) for c in value_cols])


def fill_constant(series: DataFrame, value_cols: list[str], start, end, interval,
                  by: tuple = (), value=0.0, bucket: str = "bucket",
                  anchor: DataFrame | None = None) -> DataFrame:
    """Complete a series over the grid for each key seen, filling gaps with ``value``."""
    by = list(by)
    grid = bucket_grid(anchor if anchor is not None else series, start, end, interval, tuple(by))
    data = _indexed(series, interval, bucket)
    joined = grid.join(data, [*by, "_bidx"], "left")
    return joined.select(*by, index_to_time(F.col("_bidx"), interval).alias(bucket),
                         *[F.coalesce(F.col(c), F.lit(value)).alias(c) for c in value_cols])


def carried_lag(df: DataFrame, by: list[str], order: str, value: str, out: str,
                chunk_rows: int = 100_000) -> DataFrame:
    """Value of ``value`` in the previous row (by ``order``) of the same ``by`` group.

    Rows are split into chunks of ``chunk_rows`` consecutive ``order`` values,
    so one huge group (a file holding a third of all lines) is spread over many
    tasks; the last value of each chunk is carried into the next non-empty
    chunk through a table with one row per chunk.
    """
    staged = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_rows)))
    w = Window.partitionBy(*by, "_chunk").orderBy(order)
    staged = staged.withColumn("_prev", F.lag(value).over(w))
    tails = staged.groupBy(*by, "_chunk").agg(F.max_by(value, order).alias("_tail"))
    prev_chunk = Window.partitionBy(*by).orderBy("_chunk")
    keys = [*by, "_chunk"]
    carry = tails.select(*[F.col(k).alias(f"_c_{k}") for k in keys],
                         F.lag("_tail").over(prev_chunk).alias("_carry"))
    # A null-safe condition infers no not-null filter on the carry side, so
    # both branches keep the same input plan and share its shuffle.
    cond = [staged[k].eqNullSafe(carry[f"_c_{k}"]) for k in keys]
    joined = staged.join(carry, cond, "left")
    return joined.withColumn(out, F.coalesce(F.col("_prev"), F.col("_carry"))).drop(
        "_chunk", "_prev", "_carry", *[f"_c_{k}" for k in keys])


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Dense 1..n position of each row in a total order, without a single-task sort.

    Rows are range-partitioned on the order, numbered inside each partition,
    and shifted by the row counts of the earlier partitions (a table with one
    row per partition). The numbered rows are checkpointed, so the input is
    computed once.
    """
    from ..session import materialize
    ranged = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
    # Materialised once: the numbering and the partition counts must come
    # from the same range partitioning (a recomputation could sample other bounds).
    local = materialize(ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy("_pid").orderBy(*order))))
    counts = local.groupBy("_pid").agg(F.max("_local").alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_offset"))
