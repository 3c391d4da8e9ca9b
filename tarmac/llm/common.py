"""Helpers shared by the corpus operators: stored intermediates, row keys, running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import fresh_folder

#: Characters that separate words: the space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query in the block as soon as it ends.

    Otherwise they stay on the executors' disks until the driver happens to collect its
    garbage, so that a job of many steps holds the shuffles of all of them at once.
    """
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


def saved(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a new folder below the cluster's shared one and read it back.

    This cuts the lineage, survives the loss of executors, and lets Spark plan later
    joins from the table's real size.  Shuffle files of the steps before it are removed.
    """
    path = fresh_folder(df.sparkSession, "llm", name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keeps_columns(*taken: str):
    """Let an operator on documents bear columns named like those that it works with.

    These are the names that begin with ``_`` and the ones ``taken``.  Such columns have other
    names while the operator works, so expressions given to it can't use them.
    """

    def keeping(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            held = {c: f"kept:{c}" for c in docs.columns if c.startswith("_") or c in taken}
            found = operator(docs.withColumnsRenamed(held), *args, **options)
            return found.withColumnsRenamed({new: c for c, new in held.items()})
        return run

    return keeping


def count_matches(text: Column, pattern: str) -> Column:
    """Number of matches of a pattern in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def text_bytes(text: Column) -> Column:
    """UTF-8 length of a text; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def attach(docs: DataFrame, decisions: DataFrame, how: str = "inner") -> DataFrame:
    """Join per-document columns to the documents by id and text hash.

    ``decisions`` holds ``_id`` and ``_hash`` (see :func:`keys`) once per distinct pair,
    so rows that repeat both the id and the text share one decision and keep their number.
    """
    on = docs["doc_id"].eqNullSafe(decisions["_id"]) & (text_hash(docs["text"]) == decisions["_hash"])
    return docs.join(decisions, on, how).drop("_id", "_hash")


def text_hash(text: Column) -> Column:
    return F.xxhash64(text)


def keys() -> list[Column]:
    """The two columns by which :func:`attach` finds a document again."""
    return [F.col("doc_id").alias("_id"), text_hash(F.col("text")).alias("_hash")]


def running_total(df: DataFrame, groups: list[str], bucket: Column, order: list[str],
                  weight: Column, name: str) -> DataFrame:
    """Add the sum of ``weight`` over the earlier rows of the same group.

    ``bucket`` must rise with the first order column.  Each (group, bucket) is summed on
    its own and only the bucket sums are accumulated over a whole group, so a group that
    holds a third of all rows is still spread over many tasks.  Group columns must not be
    null.  ``df`` is evaluated twice.
    """
    rows = df.withColumn("_bucket", bucket).withColumn("_weight", weight)
    part = [*groups, "_bucket"]
    earlier = (Window.partitionBy(*groups).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (rows.groupBy(*part).agg(F.sum("_weight").alias("_sum"))
               .select(*part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset")))
    within = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_before", F.coalesce(F.sum("_weight").over(within), F.lit(0)))
            .join(offsets, part)
            .withColumn(name, (F.col("_before") + F.col("_offset")).cast("long"))
            .drop("_bucket", "_weight", "_before", "_offset"))


def hash_bucket(hashed: str, bits: int = 10) -> Column:
    """The leading bits of a 64-bit hash, in the order of the hash."""
    return F.shiftright(F.col(hashed), 64 - bits)


#: Bits of a filter of hashes: 16 MB, whatever the number of hashes.
FILTER_BITS = 27


def hash_filter(df: DataFrame, hashed: str) -> np.ndarray:
    """A bit set for each hash in a column, as bytes; its size doesn't grow with the data.

    Readers test a hash by its low bits with :func:`in_filter`.  Other hashes may pass too,
    so a filter only saves work, and an exact join has to follow.
    """
    bit = F.pmod(F.col(hashed), F.lit(1 << FILTER_BITS)) + 1
    maps = (df.select(bit.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("bits")).collect())
    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in maps:
        bits[(row["bucket"] - 1) * 4096:row["bucket"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes a filter lets pass."""
    bit = hashes & ((1 << FILTER_BITS) - 1)
    return bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
