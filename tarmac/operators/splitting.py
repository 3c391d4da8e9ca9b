"""Repeatable train/test splits and cross-validation folds.

Assignments come from a hash of the row key and a seed, not from a random
sample, so they do not depend on partitioning, row order or the label, need no
sort or shuffle, and are the same in every engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10000


def hash_bucket(key: str, seed: int = 42, buckets: int = BUCKETS) -> Column:
    """Bucket 0..buckets-1 from the first 32 bits of md5('<seed>:<key>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def split_label(key: str, train_fraction: float = 0.7, seed: int = 42) -> Column:
    """``train`` for buckets below the training share, ``test`` otherwise."""
    cut = int(round(train_fraction * BUCKETS))
    return F.when(hash_bucket(key, seed) < cut, F.lit("train")).otherwise(F.lit("test"))


def fold_number(key: str, n_folds: int = 5, seed: int = 42) -> Column:
    """Fold 0..n_folds-1 of a row, from the same bucket."""
    return (hash_bucket(key, seed) % n_folds).cast("int")


def train_test_split(df: DataFrame, key: str, train_fraction: float = 0.7,
                     seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test rows of ``df``; together they are all of it."""
    labelled = df.withColumn("_split", split_label(key, train_fraction, seed))
    train = labelled.where(F.col("_split") == "train").drop("_split")
    test = labelled.where(F.col("_split") == "test").drop("_split")
    return train, test
