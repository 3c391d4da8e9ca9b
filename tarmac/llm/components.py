"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the least id it is connected with) of every id in ``links`` (a, b).

    Alternates two steps until nothing changes: each id links its larger neighbours to the
    least one it knows, then its smaller ones.  Chains shrink by half or more each time.
    A null end or a link to itself connects nothing.
    """
    edges = saved(_down(links.select("a", "b")), "links")
    while True:
        both = edges.unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        large = _down(large)
        least = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("_least").alias("b"))
        after = saved(_down(small), "links")
        if _mark(after) == _mark(edges):
            return after.select(F.col("a").alias("id"), F.col("b").alias("root")).unionAll(
                after.select(F.col("b").alias("id"), F.col("b").alias("root"))).distinct()
        edges = after


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _mark(links: DataFrame) -> tuple:
    """A checksum of a set of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())
