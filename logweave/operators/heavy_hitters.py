"""Clients that send an outsized share of the requests."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import bucket_start

TRACKED = 10_000        # clients that a window's sketch counts at a time; its error is a few parts in this many


def heavy_clients(access: DataFrame, share: float = 0.05, size="1 hour") -> DataFrame:
    """The clients with at least ``share`` of a window's requests, give or take half a per cent of them.

    Each window's clients are counted in a frequency sketch of bounded size, which
    is combined before the shuffle, however many clients there are. Repeated
    requests count once. Counts are off by less than 1 % of the window's requests.
    """
    most = ceil(2 / share)
    counted = access.select("request_id", "received_at", "client_ip").dropDuplicates(["request_id"]) \
        .groupBy(bucket_start(F.col("received_at"), size).alias("window_start")) \
        .agg(F.call_function("approx_top_k", F.col("client_ip"), F.lit(most), F.lit(max(TRACKED, most))).alias("top"), F.count("*").alias("window_total"))
    return counted.select("window_start", F.explode("top").alias("top"), "window_total") \
        .where(F.col("top.count") >= (share - 0.005) * F.col("window_total")) \
        .select("window_start", F.col("top.item").alias("client_ip"), F.col("top.count").alias("request_count"), "window_total")
