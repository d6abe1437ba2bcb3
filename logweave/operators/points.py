"""Point-store semantics: identity of a point, collision resolution, text protocol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY = ["measurement", "time", "_tagset"]


def _millis(ts: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(ts))


def with_identity(points: DataFrame) -> DataFrame:
    """Add ``_tagset``: the tags as a key-sorted array, so equal tag sets compare equal."""
    return (points.withColumn("time", _millis(F.col("time")))
            .withColumn("_tagset", F.array_sort(F.map_entries("tags"))))


def latest_points(points: DataFrame, order: str = "write_seq") -> DataFrame:
    """One row per point (measurement, millisecond time, tag set), later writes winning.

    Fields merge key by key: each field takes its value from the latest write
    that has it. ``write_seq`` becomes the latest write of the point. Both
    aggregations are partial before their shuffle, so a point written very
    often is combined map-side.
    """
    staged = with_identity(points)
    per_field = (staged.select(*IDENTITY, F.col(order).alias("_seq"),
                               F.explode_outer(F.map_entries("fields")).alias("_f"))
                 .groupBy(*IDENTITY, F.col("_f.key").alias("_fk"))
                 .agg(F.max_by(F.col("_f.value"), F.col("_seq")).alias("_fv"),
                      F.max("_seq").alias("_seq")))
    entry = F.when(F.col("_fk").isNotNull(), F.struct(F.col("_fk").alias("key"), F.col("_fv").alias("value")))
    merged = (per_field.groupBy(*IDENTITY)
              .agg(F.max("_seq").alias(order),
                   F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("fields")))
    return merged.select(order, "measurement", "time",
                         F.map_from_entries("_tagset").alias("tags"), "fields")


def latest_in_batch(points: DataFrame, order: str) -> DataFrame:
    """Keep only the latest write per point within one batch (whole writes)."""
    staged = with_identity(points)
    latest = staged.groupBy(*IDENTITY).agg(F.max_by(F.struct(*[c for c in points.columns]), F.col(order)).alias("_w"))
    return latest.select("_w.*")


def _escape(text: Column, chars: str) -> Column:
    return F.regexp_replace(text, F.lit(f"([{chars}])"), F.lit(r"\\$1"))


def line_protocol(points: DataFrame) -> Column:
    """One line of the store's text protocol for a point write.

    ``measurement[,tag=value...] field=valuei[,...] epoch_millis``: tags and
    fields in ascending key order, empty tag values left out, commas and
    spaces escaped in the measurement, commas, '=' and spaces escaped in keys
    and tag values.
    """
    tags = F.filter(F.array_sort(F.map_entries("tags")),
                    lambda e: e["value"].isNotNull() & (e["value"] != F.lit("")))
    tag_text = F.array_join(F.transform(tags, lambda e: F.concat(
        F.lit(","), _escape(e["key"], ",= "), F.lit("="), _escape(e["value"], ",= "))), "")
    field_text = F.array_join(F.transform(F.array_sort(F.map_entries("fields")), lambda e: F.concat(
        _escape(e["key"], ",= "), F.lit("="), e["value"].cast("string"), F.lit("i"))), ",")
    return F.concat(_escape(F.col("measurement"), ", "), tag_text, F.lit(" "), field_text,
                    F.lit(" "), F.unix_millis("time").cast("string"))
