"""Reading the input tables by name from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FLIGHT_RECORDS = "flight_records"
DEPARTURES = "departures"
FLIGHT_CSV_LINES = "flight_csv_lines"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``; scans prune columns and push filters."""
    return spark.read.parquet(table_path(data_dir, name))


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract rows."""
    return read_table(spark, data_dir, FLIGHT_RECORDS)


def departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DEPARTURES)


def flight_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FLIGHT_CSV_LINES)
