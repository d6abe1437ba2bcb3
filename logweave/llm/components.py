"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.storage import stored


def _checksum(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """The smallest vertex that each linked vertex can reach.

    ``links`` has two columns of vertex ids, in any order; repeated links,
    self links and links with a null end do no harm. Returns ``vertex`` and
    ``root`` for every vertex of a link between two different vertices; each
    root is listed with itself.

    Alternates two steps until nothing changes: every vertex hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Each step
    moves two ids per link, and the number of steps grows with the logarithm
    of the component size, so long chains end quickly.
    """
    a, b = (F.col(c) for c in links.columns)
    now = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                 .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before, sign = None, _checksum(now)
    while sign != before:
        both = now.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            now.select(F.col("b").alias("u"), F.col("a").alias("v")))
        smallest = stored(both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m")), "smallest")
        large = stored(both.where("v > u").join(smallest, "u")
                       .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct(), "links")
        smallest = stored(large.groupBy("a").agg(F.min("b").alias("m")), "smallest")
        now = stored(large.join(smallest, "a")
                     .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
                     .select("l.*").where("a != b").distinct(), "links")
        before, sign = sign, _checksum(now)
    roots = now.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("vertex"), F.col("b").alias("root")).union(roots)
