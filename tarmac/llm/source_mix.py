"""Mixing sources to target weights with a low-discrepancy schedule.

Every source is a line of its documents' words, in shuffled order, cut into blocks of
equal length.  The mix is a sequence of slots.  Slot i has the point frac(i * golden
ratio), and the source whose stretch of the cumulative targets holds that point fills the
slot; these points spread so evenly that every stretch of the mix, not just its whole, has
the wanted proportions.  The r-th slot of a source takes its r-th block, starting again
after the last one.

Everything is DataFrame expressions, and the same rows give the same mix on any cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import attach, hash_bucket, keeps_columns, keys, running_total, saved

#: Points lie on a grid of this many steps; the multiplier is the grid over the golden ratio.
GRID = 1 << 31
GOLDEN = 1327217885
_CELL = 1 << 19


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Words that the mix takes from each source, one row per source.

    ``sizes`` holds ``source`` and ``source_size``.  Sources in code-point order, null last,
    get the weights in turn and part ``share`` times all words by weight.  None gets more
    than ``most`` times its own words; what it can't take is parted again by weight among
    the rest.  That ends where every source has the lesser of its limit and one common level
    times its weight, so the level is found from running sums in the order in which sources
    reach their limits.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("source_no", F.row_number().over(by_name))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("source_no") - 1) % len(weights) + 1)
    limits = (ranked.withColumn("_w", weight)
              .withColumn("_limit", F.col("source_size") * most)
              .withColumn("_total", F.sum("source_size").over(everything) * share))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_w"), "source_no")
    full = F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_w").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("_total") - full) / open_weight
    reached = F.when(level <= F.col("_limit") / F.col("_w"), level)
    leveled = limits.withColumn("_level", reached).withColumn("_level", F.max("_level").over(everything))
    target = F.least(F.col("_limit"), F.coalesce(F.col("_level") * F.col("_w"), F.col("_limit")))
    return leveled.select("source", "source_no", "source_size", target.alias("target"))


def mix_schedule(targets: DataFrame, block: int) -> DataFrame:
    """The mix's slots: ``slot``, ``source_no``, and the ``block`` and ``epoch`` that fill it.

    A source takes no block more often than its target's multiple of its size, rounded up.
    """
    spark = targets.sparkSession
    upto = F.sum("target").over(Window.orderBy("source_no"))
    whole = F.sum("target").over(Window.partitionBy())
    edges = (targets.where("target > 0")
             .withColumn("_to", F.round(upto / whole * GRID).cast("long"))
             .withColumn("_from", F.coalesce(F.lag("_to").over(Window.orderBy("source_no")), F.lit(0)))
             .withColumn("_blocks", F.ceil(F.col("source_size") / block))
             .withColumn("_epochs", F.ceil(F.col("target") / F.col("source_size")))
             .where("_to > _from"))
    cells = edges.withColumn("_cell", F.explode(F.sequence(
        F.expr(f"_from div {_CELL}"), F.expr(f"(_to - 1) div {_CELL}"))))
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = (spark.range(-int(-total // block)).withColumnRenamed("id", "slot")
             .withColumn("_point", F.col("slot") % GRID * GOLDEN % GRID)
             .withColumn("_cell", F.expr(f"_point div {_CELL}")))
    filled = (slots.join(cells, "_cell").where("_point >= _from and _point < _to")
              .select("slot", "source_no", "_blocks", "_epochs"))
    ranked = running_total(filled, ["source_no"], F.shiftright("slot", 14), ["slot"], F.lit(1), "_rank")
    return (ranked.withColumn("block", F.col("_rank") % F.col("_blocks"))
            .withColumn("epoch", F.expr("_rank div _blocks"))
            .where("epoch < _epochs").select("slot", "source_no", "block", "epoch"))


@keeps_columns("source_no")
def mix_sources(docs: DataFrame, size: Column, weights: Sequence[int] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, block: int = 128, seed: int = 17) -> DataFrame:
    """Say how much of each document the mix takes.

    Returns the columns of ``docs`` with ``size``, ``source_size``, ``target`` (its source's),
    ``taken`` (words, repeats counted) and ``copies`` (how often the mix reaches the
    document's first word, for mixes made of whole documents).

    Documents without words have size 0 and give nothing.  A null source is a source.
    Repeated rows are documents of their own.  An empty table gives an empty result.
    Columns with the names of results are replaced.
    """
    results = ("size", "source_size", "target", "taken", "copies")
    kept = [c for c in docs.columns if c not in results]
    order = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in kept])
    rows = saved(docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                             order.alias("_order")), "mix-documents")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sizes, weights, share, most), "mix-targets")
    taken_blocks = mix_schedule(targets, block).groupBy("source_no", "block").agg(F.count("*").alias("_times"))
    times = saved(running_total(taken_blocks, ["source_no"], F.shiftright("block", 10), ["block"],
                                F.col("_times") * block, "_upto"), "mix-blocks")

    named = targets.withColumnRenamed("source", "_source")
    rows = rows.join(named, rows["source"].eqNullSafe(named["_source"])).drop("_source")
    lined = running_total(rows, ["source_no"], hash_bucket("_order"), ["_order"], F.col("size"), "_start")
    lined = (lined.withColumn("_first", F.expr(f"_start div {block}"))
             .withColumn("_last", F.expr(f"(_start + size) div {block}")))
    # The words taken from the line before a position: those of earlier blocks, and the
    # part of its own block.  Blocks that the mix leaves out come after all taken ones.
    first = times.select("source_no", F.col("block").alias("_first"), F.col("_times").alias("_t1"), F.col("_upto").alias("_u1"))
    last = times.select("source_no", F.col("block").alias("_last"), F.col("_times").alias("_t2"), F.col("_upto").alias("_u2"))
    ends = times.groupBy("source_no").agg(F.sum(F.col("_times") * block).alias("_all"))
    joined = (lined.join(first, ["source_no", "_first"], "left").join(last, ["source_no", "_last"], "left")
              .join(ends, "source_no", "left"))

    def before(position: Column, times_: str, upto: str) -> Column:
        inside = F.col(upto) + F.col(times_) * (position % block)
        return F.coalesce(inside, F.col("_all"), F.lit(0))

    taken = before(F.col("_start") + F.col("size"), "_t2", "_u2") - before(F.col("_start"), "_t1", "_u1")
    copies = F.when(F.col("size") > 0, F.coalesce("_t1", F.lit(0))).otherwise(0)
    return joined.select(*[F.col(f"`{c}`") for c in kept], "size", "source_size", "target",
                         taken.cast("long").alias("taken"), copies.cast("int").alias("copies"))


@keeps_columns("source_no")
def draw_documents(docs: DataFrame, size: Column) -> DataFrame:
    """The mix as whole documents: each row as often as the mix reaches its first word.

    Documents without words are never drawn.  Rows that repeat id and text are drawn alike.
    """
    rows = docs.select(*keys(), "source", size.alias("size"))
    drawn = mix_sources(rows, F.col("size")).groupBy("_id", "_hash").agg(F.max("copies").alias("_copies"))
    chosen = attach(docs, saved(drawn.where("_copies > 0"), "drawn-documents"))
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copies", "_copy")
