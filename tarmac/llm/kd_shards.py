"""K-d tree sharding: near-equal bytes per shard, with similar documents side by side.

The corpus is a cloud of points in metadata space (source, language, length, ...).  A
node that must yield several shards is cut at the byte-weighted quantile of the dimension
in which it is widest, until every leaf is one shard.  A cut is found by weighted
histograms over ever finer digits of the coordinate, so no task or driver ever holds a
node's rows, and a source with a third of all documents is simply cut more often: rows
with equal metadata are told apart by a hash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import hash_bucket, keeps_columns, running_total, saved

_BITS = 21       # of a scaled dimension, and of the hash below it
_STEP = 14       # bits settled by one histogram


def shards_for(total_bytes: int, target_bytes: int) -> int:
    """How many leaves of at most about ``target_bytes`` a corpus needs."""
    return max(1, math.ceil(total_bytes / max(1, target_bytes)))


@keeps_columns()
def shard_documents(docs: DataFrame, size: Column, dimensions: dict[str, Column],
                    shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``size`` is a row's weight in bytes; ``dimensions`` are numeric columns.  Give the
    number of shards, or the bytes that a leaf should hold.  Null coordinates count as the
    dimension's least value, null sizes as 0.  Repeated rows get their own slots.  Columns
    of ``docs`` keep their values, except that ``shard`` and ``slot`` are replaced.  An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")])
    rows = docs.drop("shard", "slot").select(
        "*", F.coalesce(size, F.lit(0)).cast("long").alias("_size"), tie.alias("_tie"),
        *[d.cast("double").alias(f"_d{i}") for i, d in enumerate(dimensions.values())])
    axes = range(len(dimensions))
    bounds = rows.agg(F.sum("_size").alias("bytes"),
                      *[f(f"_d{i}").alias(f"{n}{i}") for i in axes
                        for n, f in (("lo", F.min), ("hi", F.max))]).first()
    shards = shards or shards_for(bounds["bytes"] or 0, target_bytes or 1 << 30)
    scaled = [_scaled(f"_d{i}", bounds[f"lo{i}"], bounds[f"hi{i}"]).alias(f"_d{i}") for i in axes]
    low_tie = F.shiftrightunsigned("_tie", 64 - _BITS)
    points = saved(rows.select("_size", *scaled, low_tie.alias("_low")), "kd-points")

    cuts = []
    nodes = [(0, shards)] if shards > 1 else []
    while nodes:
        level = spark.createDataFrame(_cut_level(_placed(points, cuts), nodes, len(dimensions)),
                                      "_node int, _axis int, _cut long, _right int")
        cuts.append(level)
        nodes = [child for first, n in nodes for child in ((first, n // 2), (first + n // 2, n - n // 2))
                 if child[1] > 1]
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = rows.select(*[F.col(f"`{c}`") for c in kept], "_tie", low_tie.alias("_low"), *scaled)
    placed = _placed(rows, cuts).withColumnRenamed("_node", "shard")
    ranked = running_total(placed, ["shard"], hash_bucket("_tie"), ["_tie"], F.lit(1), "slot")
    return ranked.select(*[F.col(f"`{c}`") for c in kept], "shard", "slot")


def _scaled(name: str, low: float | None, high: float | None) -> Column:
    if low is None or not high > low:
        return F.lit(0).cast("long")
    span = (1 << _BITS) - 1
    return F.coalesce(((F.col(name) - low) * (span / (high - low))).cast("long"), F.lit(0).cast("long"))


def _coordinate(axis: Column, dimensions: int) -> Column:
    """Position along an axis, with the row's hash below it to part equal rows."""
    value = F.element_at(F.array(*[F.col(f"_d{i}") for i in range(dimensions)]), axis + 1)
    return value * (1 << _BITS) + F.col("_low")


def _placed(rows: DataFrame, cuts: list[DataFrame]) -> DataFrame:
    """Send rows down the tree; a level's cuts are at most one row per shard."""
    dimensions = sum(c.startswith("_d") and c[2:].isdigit() for c in rows.columns)
    rows = rows.withColumn("_node", F.lit(0))
    for level in cuts:
        right = _coordinate(F.col("_axis"), dimensions) > F.col("_cut")
        rows = (rows.join(F.broadcast(level), "_node", "left")
                .withColumn("_node", F.when(right, F.col("_right")).otherwise(F.col("_node")))
                .drop("_axis", "_cut", "_right"))
    return rows


def _cut_level(placed: DataFrame, nodes: list[tuple[int, int]], dimensions: int) -> list[tuple]:
    """Cut each node where its left half holds the bytes of its left shards.

    A node is named by its first shard; everything gathered here is one row per node.
    """
    spark = placed.sparkSession
    widths = [(F.max(f"_d{i}") - F.min(f"_d{i}")).alias(f"w{i}") for i in range(dimensions)]
    extent = {r["_node"]: r for r in placed.groupBy("_node").agg(F.sum("_size").alias("bytes"), *widths).collect()}
    state = {}
    for first, leaves in nodes:
        found = extent.get(first)
        axis = max(range(dimensions), key=lambda i: found[f"w{i}"]) if found else 0
        wanted = found["bytes"] * (leaves // 2) / leaves if found else 0.0
        state[first] = (axis, 0, 0, wanted)
    for shift in range(2 * _BITS - _STEP, -1, -_STEP):
        known = spark.createDataFrame([(n, *s) for n, s in state.items()],
                                      "_node int, _axis int, _prefix long, _below long, _wanted double")
        coordinate = _coordinate(F.col("_axis"), dimensions)
        bins = (placed.join(F.broadcast(known), "_node")
                .where(F.shiftright(coordinate, shift + _STEP) == F.col("_prefix"))
                .groupBy("_node", "_below", "_wanted", F.shiftright(coordinate, shift).alias("_bin"))
                .agg(F.sum("_size").alias("_bytes")))
        upto = F.sum("_bytes").over(Window.partitionBy("_node").orderBy("_bin")) + F.col("_below")
        last = F.max("_bin").over(Window.partitionBy("_node"))
        found = (bins.withColumn("_upto", upto).withColumn("_last", last)
                 .where((F.col("_upto") >= F.col("_wanted")) | (F.col("_bin") == F.col("_last")))
                 .groupBy("_node").agg(F.min(F.struct("_bin", "_upto", "_bytes")).alias("b")).collect())
        for r in found:
            axis, _, _, wanted = state[r["_node"]]
            below = r["b"]["_upto"] - r["b"]["_bytes"]
            # In the last round a bin is about one row: it goes to the side it unbalances less.
            before = shift == 0 and wanted - below < r["b"]["_upto"] - wanted
            state[r["_node"]] = (axis, r["b"]["_bin"] - before, below, wanted)
    return [(first, state[first][0], state[first][1], first + leaves // 2) for first, leaves in nodes]
