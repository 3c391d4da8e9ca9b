"""A hot category holding a third of the rows: exact counts, combined before the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators import encoding


def test_vocabulary_with_hot_value(spark):
    n = 30000
    # Made-up airports: every third row departs from the hub.
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HUB"))
        .otherwise(F.concat(F.lit("A"), (F.col("id") % 50).cast("string"))).alias("Origin"),
        F.lit("DST").alias("Dest"), F.lit("C1").alias("UniqueCarrier"),
        F.lit(None).cast("string").alias("TailNum")).repartition(8)
    vocab = encoding.vocabulary(rows)
    got = {(r.column, r.value): (r.idx, r.n_rows) for r in vocab.collect()}
    assert got[("Origin", "HUB")] == (0, n // 3)
    assert sum(c for (col, _), (_, c) in got.items() if col == "Origin") == n
    assert not any(col == "TailNum" for col, _ in got)
    plan = vocab._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
