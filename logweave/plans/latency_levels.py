"""The days on which a page became lastingly slower or faster."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from ..functions.columns import utc_date

PENALTY = 5         # times the series' noise and the logarithm of its length, for every level


def level_starts(values) -> list[int]:
    """Where the levels begin that describe a series best.

    They keep the squared differences from each level's mean small, at a price per
    level that follows the usual change from one value to the next. Of equally good
    answers the one with the fewest levels is taken, then the one whose levels
    begin earliest.
    """
    x = np.asarray(values, np.float64)
    n = len(x)
    noise = float(np.mean(np.diff(x) ** 2)) / 2 if n > 1 else 0.0
    price = PENALTY * noise * log(n) if n else 0.0
    x = x - x.mean() if n else x
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    same = 1e-9 * (squares[-1] + price)             # rounding
    cost, starts = np.zeros(n + 1), [()]
    for end in range(1, n + 1):
        begin = np.arange(end)
        inner = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - begin)
        total = cost[:end] + np.maximum(inner, 0) + price
        cost[end] = total.min()
        starts.append(min((starts[k] + (int(k),) for k in np.flatnonzero(total <= cost[end] + same)), key=lambda s: (len(s), s)))
    return list(starts[n])


def latency_levels(rows: DataFrame) -> DataFrame:
    """Each page's daily median duration, divided into levels: a row per level.

    Rows without a page or duration don't count. Medians are exact and computed
    by Spark; Python only sees a page's short series of days.
    """
    daily = rows.where("page IS NOT NULL AND duration IS NOT NULL").groupBy("page", utc_date(F.col("event_time")).alias("day")) \
        .agg(F.median("duration").alias("median"))

    def of_series(series: pd.Series) -> pd.Series:
        return series.map(level_starts)

    starts = F.pandas_udf(of_series, ArrayType(IntegerType()))
    series = daily.groupBy("page").agg(F.sort_array(F.collect_list(F.struct("day", "median"))).alias("series"))
    found = series.withColumn("starts", starts(F.col("series.median"))).select("page", "series", "starts", F.posexplode("starts").alias("k", "begin"))
    end = F.coalesce(F.get("starts", F.col("k") + 1), F.size("series"))
    part = found.select("page", F.slice("series", F.col("begin") + 1, end - F.col("begin")).alias("part"))
    return part.select("page", F.col("part")[0]["day"].alias("level_start"), F.element_at("part", -1)["day"].alias("level_end"),
                       F.size("part").cast("bigint").alias("day_count"),
                       (F.aggregate("part", F.lit(0.0), lambda total, x: total + x["median"]) / F.size("part")).alias("level"))
