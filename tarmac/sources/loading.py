"""Loading extract files into one flight table, each file once.

A load takes all files that no earlier load took.  It writes their rows, their malformed
lines and a ledger row per file into one new folder, which is then moved into place at once.
So the rows of a file and the note that it is loaded become visible together, and a load
that stops before that leaves nothing behind that counts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import path_exists, publish
from tarmac.sources.delimited import bound_fields, split_fields, unquoted_or_null
from tarmac.spec import EXTRACT_COLUMNS

LEDGER = "file_name string, header_ok boolean, n_lines bigint, n_empty bigint, n_quarantined bigint, n_loaded bigint, load int"


def _loaded(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    loads = os.path.join(store, "loads")
    if not path_exists(spark, loads):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(loads, "*", table))


def ledger(spark: SparkSession, store: str) -> DataFrame:
    """One row per loaded file: whether its header is as expected, what its lines were, and which load took it."""
    return _loaded(spark, store, "files", LEDGER)


def flights(spark: SparkSession, store: str, columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
    """The flight table: ``file_name``, ``line_no`` and the extract columns, all as text."""
    return _loaded(spark, store, "flights", ", ".join(["file_name string", "line_no bigint", *[f"{c} string" for c in columns]]))


def quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Malformed lines with their field count and that of their header (null without one)."""
    return _loaded(spark, store, "quarantine", "file_name string, line_no bigint, line string, n_fields int, n_expected int")


def load_new_files(lines: DataFrame, store: str, columns: Sequence[str] = EXTRACT_COLUMNS) -> bool:
    """Load the files of ``file_name, line_no, line`` rows that ``store`` doesn't hold yet.

    Line 1 of a file is its header.  A data line with as many fields as the header becomes a
    row, also if it repeats the header or another line; any other line that isn't empty goes
    to quarantine, and so do all lines of a file without line 1.  Unknown header names are
    ignored and absent ones give null.  Returns whether there was anything to load.

    If another load commits first, this one starts again without the files that it took.
    """
    spark = lines.sparkSession
    while True:
        known = ledger(spark, store)
        new = lines.join(known.select("file_name"), "file_name", "left_anti")
        if new.isEmpty():
            return False
        number = known.agg(F.coalesce(F.max("load") + 1, F.lit(0))).first()[0]
        staged = os.path.join(store, "staged", uuid.uuid4().hex)
        _write_load(new, staged, number, columns)
        if publish(spark, staged, os.path.join(store, "loads", f"{number:08d}")):
            return True


def _write_load(lines: DataFrame, folder: str, number: int, columns: Sequence[str]) -> None:
    spark = lines.sparkSession
    name = F.transform(split_fields(F.col("line")), unquoted_or_null)
    head = lines.where("line_no = 1").select("file_name", name.alias("names"))
    data = (lines.where("line_no != 1 and line != ''").withColumn("fields", split_fields(F.col("line")))
            .join(head, "file_name", "left")
            .withColumn("n_fields", F.size("fields")).withColumn("n_expected", F.when(F.col("names").isNotNull(), F.size("names"))))
    fits = F.col("n_fields").eqNullSafe(F.col("n_expected"))
    data.where(fits).select("file_name", "line_no", *bound_fields(columns)).write.parquet(os.path.join(folder, "flights"))
    data.where(~fits).select("file_name", "line_no", "line", "n_fields", "n_expected").write.parquet(os.path.join(folder, "quarantine"))

    # Rows are counted where they were written, so the ledger says what the tables hold.
    def written(table: str, count: str) -> DataFrame:
        return spark.read.parquet(os.path.join(folder, table)).groupBy("file_name").agg(F.count("*").alias(count))

    is_data = F.col("line_no") != 1
    expected = F.array_sort(F.array(*[F.lit(c) for c in columns]))
    files = (lines.groupBy("file_name").agg(F.count_if(is_data).alias("n_lines"), F.count_if(is_data & (F.col("line") == "")).alias("n_empty"))
             .join(head.select("file_name", F.array_sort("names").eqNullSafe(expected).alias("header_ok")), "file_name", "left")
             .join(written("quarantine", "n_quarantined"), "file_name", "left").join(written("flights", "n_loaded"), "file_name", "left")
             .withColumn("load", F.lit(number)).fillna(0).fillna(False))
    files.select(*[c.split()[0] for c in LEDGER.split(", ")]).write.parquet(os.path.join(folder, "files"))
