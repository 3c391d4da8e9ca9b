"""Hash splits and folds: disjoint, complete, independent of partitioning and label."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators import splitting


def test_split_is_repeatable_and_partition_free(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    a = df.select("k", splitting.split_label("k").alias("s"))
    b = df.repartition(7).orderBy(F.rand(3)).select("k", splitting.split_label("k").alias("s"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.where("s = 'train'").count() / 20000
    assert abs(share - 0.7) <= max(0.01, 3 / 20000 ** 0.5)


def test_split_parts_are_disjoint_and_complete(spark):
    df = spark.range(5000).withColumnRenamed("id", "k").withColumn("y", F.rand(1))
    train, test = splitting.train_test_split(df, "k")
    assert train.count() + test.count() == 5000
    assert train.join(test, "k").count() == 0


def test_folds_balanced(spark):
    df = spark.range(50000).withColumnRenamed("id", "k")
    counts = {r.f: r["count"] for r in df.select(splitting.fold_number("k").alias("f"))
              .groupBy("f").count().collect()}
    assert sorted(counts) == [0, 1, 2, 3, 4]
    for c in counts.values():
        assert abs(c / 50000 - 0.2) <= max(0.01, 3 / 50000 ** 0.5)

