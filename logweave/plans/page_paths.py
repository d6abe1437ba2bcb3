"""Page sequences that many client sessions follow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.activity import slot, with_stretch
from ..session import materialize
from ..streaming.client_sessions import GAP, slot_requests


def session_steps(access: DataFrame, gap=GAP) -> tuple[DataFrame, int]:
    """``session``, ``place`` and ``uri`` of every request, numbered within its session; and the number of sessions.

    Places are counted within slots of time and then added up over a session's
    slots, so a client that never pauses is not ordered in one task.
    """
    requests = access.dropDuplicates(["request_id"]).withColumn("slot", slot(F.col("received_at"), gap))
    slots = with_stretch(slot_requests(requests, gap), ("client_ip",), F.col("entry.received_at"), F.col("exit.received_at"), gap)
    before = Window.partitionBy("client_ip", "stretch").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = materialize(slots.select("client_ip", "slot", "stretch", F.coalesce(F.sum("request_count").over(before), F.lit(0)).alias("earlier")))
    within = F.row_number().over(Window.partitionBy("client_ip", "slot").orderBy("received_at", "request_id"))
    steps = requests.select("client_ip", "slot", "uri", within.alias("within")).join(slots, ["client_ip", "slot"])
    return steps.select(F.struct("client_ip", "stretch").alias("session"), (F.col("earlier") + F.col("within")).alias("place"), "uri"), \
        slots.select("client_ip", "stretch").distinct().count()


def frequent_paths(access: DataFrame, support: float = 0.002, gap=GAP) -> DataFrame:
    """Every list of two or more pages requested one directly after another in at least ``support`` of all sessions, and in two or more.

    A path can only be frequent if both paths that are one page shorter are. So
    paths grow by a page at a time, and only where two frequent ones follow each
    other; what is rare is dropped early. A session counts once for a path.
    """
    steps, sessions = session_steps(access, gap)
    enough = (F.col("session_count") >= 2) & (F.col("session_count") / F.lit(sessions) >= support)

    def frequent(places: DataFrame, key: list[str]) -> DataFrame:
        counted = places.select("session", *key).distinct().groupBy(*key).agg(F.count("*").alias("session_count")).where(enough)
        return materialize(counted.withColumn("id", F.monotonically_increasing_id()))

    found: list[DataFrame] = []
    paths = frequent(steps, ["uri"]).withColumn("path", F.array("uri"))
    places = materialize(steps.join(paths.select("uri", "id"), "uri").select("session", "place", "id"))
    while not paths.isEmpty():
        follows = places.select("session", (F.col("place") - 1).alias("place"), F.col("id").alias("next"))
        longer = materialize(places.withColumnRenamed("id", "head").join(follows, ["session", "place"]))
        pairs = frequent(longer, ["head", "next"])
        heads, tails = paths.select(F.col("id").alias("head"), "path"), paths.select(F.col("id").alias("next"), F.element_at("path", -1).alias("last"))
        paths = materialize(pairs.join(heads, "head").join(tails, "next").withColumn("path", F.concat("path", F.array("last"))))
        places = longer.join(pairs.select("head", "next", "id"), ["head", "next"]).select("session", "place", "id")
        found.append(paths.select("path", "session_count", (F.col("session_count") / F.lit(sessions)).alias("share")))
    return reduce(DataFrame.unionByName, found) if found else \
        access.sparkSession.createDataFrame([], "path array<string>, session_count bigint, share double")
