"""Category vocabularies, one-hot blocks and the layout of the feature vector.

Vocabularies are learned with one distributed aggregation: the four category
columns are stacked into ``(column, value)`` pairs and counted with a map-side
partial aggregate, so a hot airport or carrier never concentrates raw rows in one
task.  Only the distinct values (the vocabulary, which the fitted model must hold
anyway) are ranked and brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.spec import FLIGHTS, FeatureSpec


def stack_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One ``(column, value)`` row per input row and category column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def vocabulary(kept: DataFrame, columns: Sequence[str] = FLIGHTS.categorical) -> DataFrame:
    """Distinct non-null values per column ranked by descending count, ties by value.

    Columns: ``column, value, idx, n_rows``.  Ranks start at 0; the ordering of
    strings is Spark's binary (UTF-8 byte) order.
    """
    counts = (stack_categories(kept, columns)
              .where(F.col("value").isNotNull())
              .groupBy("column", "value")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    rank = Window.partitionBy("column").orderBy(F.desc("n_rows"), F.asc("value"))
    return counts.select("column", "value",
                         (F.row_number().over(rank) - 1).cast("int").alias("idx"),
                         "n_rows")


def labels_from_rows(rows, columns: Sequence[str]) -> dict[str, list[str]]:
    """Vocabulary lists per column, in rank order, from ``column, value, idx`` rows."""
    labels: dict[str, list[str]] = {c: [] for c in columns}
    for r in sorted(rows, key=lambda r: (r["column"], r["idx"])):
        labels[r["column"]].append(r["value"])
    return labels


def collect_labels(vocab: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Vocabulary lists per column, in rank order (the fitted indexer's state)."""
    return labels_from_rows(vocab.select("column", "value", "idx").collect(), columns)


def indexer_models(labels: dict[str, list[str]], spec: FeatureSpec = FLIGHTS) -> list:
    """One ``StringIndexerModel`` per category; null and unseen values get index k."""
    return [
        StringIndexerModel.from_labels(labels[c], inputCol=c, outputCol=out,
                                       handleInvalid="keep")
        for c, out in zip(spec.categorical, spec.index_columns)
    ]


def block_offsets(sizes: Sequence[int], n_numeric: int) -> list[int]:
    """First slot of each one-hot block, after the numeric slots."""
    offsets, start = [], n_numeric
    for k in sizes:
        offsets.append(start)
        start += k
    return offsets


def one_hot_entries(indexed: DataFrame, sizes: dict[str, int], key: str,
                    spec: FeatureSpec = FLIGHTS) -> DataFrame:
    """Sparse form of the one-hot blocks: ``key, column, slot, value`` with value 1.0.

    A category of rank r sets slot r of its block; null or unseen (index k) sets
    none.  Computed from the index columns, so no vector is ever densified.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(ix).alias("ix"), F.lit(sizes[c]).alias("k"))
        for c, ix in zip(spec.categorical, spec.index_columns)])
    return (indexed.select(key, F.inline(pairs))
            .where(F.col("ix") < F.col("k"))
            .select(key, "column", F.col("ix").cast("int").alias("slot"),
                    F.lit(1.0).alias("value")))


def feature_entries(indexed: DataFrame, sizes: dict[str, int], key: str,
                    spec: FeatureSpec = FLIGHTS) -> DataFrame:
    """Sparse form of the assembled feature vector: ``key, slot, value``, non-zeros only.

    Slots 0-10 hold the numeric features; block slot r of a category sits at its
    block offset plus r.  A null numeric feature raises, as the assembler does.
    """
    n_num = len(spec.numeric_features)
    numeric = F.array(*[
        F.struct(F.lit(i).alias("slot"),
                 F.coalesce(F.col(c).cast("double"),
                            F.raise_error(F.lit(f"null value in numeric feature {c}"))
                            .cast("double")).alias("value"))
        for i, c in enumerate(spec.numeric_features)])
    offsets = block_offsets([sizes[c] for c in spec.categorical], n_num)
    blocks = F.array(*[
        F.struct(F.when(F.col(ix) < sizes[c], F.col(ix).cast("int") + off).alias("slot"),
                 F.lit(1.0).alias("value"))
        for c, ix, off in zip(spec.categorical, spec.index_columns, offsets)])
    return (indexed.select(key, F.inline(F.concat(numeric, blocks)))
            .where(F.col("slot").isNotNull() & (F.col("value") != 0.0))
            .select(key, F.col("slot").cast("int").alias("slot"), "value"))


def slot_names(vocab: DataFrame, sizes: dict[str, int], spec: FeatureSpec = FLIGHTS) -> DataFrame:
    """Name every slot of the feature vector: ``slot, source, category``."""
    spark = vocab.sparkSession
    numeric = spark.createDataFrame(
        [(i, c) for i, c in enumerate(spec.numeric_features)],
        "slot int, source string").withColumn("category", F.lit(None).cast("string"))
    offsets = dict(zip(spec.categorical,
                       block_offsets([sizes[c] for c in spec.categorical],
                                     len(spec.numeric_features))))
    offset = F.lit(None).cast("int")
    for c, off in offsets.items():
        offset = F.when(F.col("column") == c, F.lit(off)).otherwise(offset)
    blocks = vocab.select((offset + F.col("idx")).cast("int").alias("slot"),
                          F.col("column").alias("source"), F.col("value").alias("category"))
    return numeric.unionByName(blocks)
