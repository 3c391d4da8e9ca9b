"""How far the distribution of a variable has moved between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import fresh_folder, materialize


def _value_counts(rows: DataFrame, numbers: Sequence[str], categories: Sequence[str], name: str) -> DataFrame:
    each = [F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("category")) for c in numbers]
    each += [F.struct(F.lit(c).alias("variable"), F.lit(None).cast("double").alias("number"), F.col(c).alias("category")) for c in categories]
    return (rows.select(F.inline(F.array(*each))).where("number is not null or category is not null")
            .groupBy("variable", "number", "category").agg(F.count("*").alias(name)))


def distribution_drift(before: DataFrame, after: DataFrame, numbers: Sequence[str], categories: Sequence[str]) -> DataFrame:
    """``variable, n_before, n_after, drift`` for each column named, drift being 0 to 1.

    For a number, drift is the largest difference between the shares of values up to any
    point; for a category, half the sum of the differences between its values' shares.
    Missing values are left out, and drift is null where a table has no others.

    Both tables are first reduced to counts per distinct value.  Only these pass through the
    running sums over a number's values, which need no more memory for more of them.
    """
    key = ["variable", "number", "category"]
    counts = materialize(
        _value_counts(before, numbers, categories, "b").withColumn("a", F.lit(0).cast("long"))
        .unionByName(_value_counts(after, numbers, categories, "a").withColumn("b", F.lit(0).cast("long")))
        .groupBy(*key).agg(F.sum("b").alias("b"), F.sum("a").alias("a")), fresh_folder(before.sparkSession, "value-counts"))
    totals = counts.groupBy("variable").agg(F.sum("b").alias("n_before"), F.sum("a").alias("n_after"))
    known = counts.join(F.broadcast(totals), "variable").where("n_before > 0 and n_after > 0")   # a row per variable
    up_to = Window.partitionBy("variable").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    by_number = (known.where("number is not null")
                 .withColumn("gap", F.abs(F.sum("b").over(up_to) / F.col("n_before") - F.sum("a").over(up_to) / F.col("n_after")))
                 .groupBy("variable").agg(F.max("gap").alias("drift")))
    by_category = (known.where("category is not null").groupBy("variable")
                   .agg(F.least(F.sum(F.abs(F.col("b") / F.col("n_before") - F.col("a") / F.col("n_after"))) / 2, F.lit(1.0)).alias("drift")))
    every = before.sparkSession.createDataFrame([(c,) for c in (*numbers, *categories)], "variable string")
    return (every.join(totals, "variable", "left").join(by_number.unionByName(by_category), "variable", "left")
            .select("variable", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_before", "n_after")], "drift"))
