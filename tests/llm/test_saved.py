"""Stored intermediates leave nothing else behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tarmac.llm.common import saved


def shuffle_files(spark) -> set[str]:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (blocks.apply(i).getName() for i in range(blocks.size())) if name.startswith("shuffle_")}


def test_shuffle_files_go_with_the_step_that_wrote_them(spark):
    before = shuffle_files(spark)
    kept = spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count()
    out = saved(kept, "counts")
    until = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < until:
        time.sleep(0.2)
    assert not left
    assert out.count() == 100 and {r["count"] for r in out.collect()} == {10}
