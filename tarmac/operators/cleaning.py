"""Cleaning steps of the raw extract: row filter, typing, fills and leakage removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numbers import lenient_float, lenient_int
from tarmac.spec import EXTRACT_COLUMNS, FLIGHTS, FeatureSpec


def filter_not_cancelled(df: DataFrame) -> DataFrame:
    """Keep rows whose raw ``Cancelled`` text is exactly ``0``.

    The comparison is on text before any typing, so ``00``, ``0.00`` and null are
    removed.  As a plain equality it reaches the Parquet scan as a pushed filter.
    """
    return df.where(F.col("Cancelled") == "0")


def cast_numeric(df: DataFrame, spec: FeatureSpec = FLIGHTS) -> DataFrame:
    """Type the integer and float columns by the lenient number rule, in one projection."""
    typed = {c: lenient_int(c) for c in spec.int_columns if c in df.columns}
    typed.update({c: lenient_float(c) for c in spec.float_columns if c in df.columns})
    return df.withColumns(typed)


def fill_null_string(df: DataFrame, fills: dict | None = None) -> DataFrame:
    """Replace nulls in text columns, by default a missing ``TailNum`` with ``Unknown``."""
    return df.fillna(fills if fills is not None else dict(FLIGHTS.string_fills))


def fill_null_numeric(df: DataFrame, columns=FLIGHTS.numeric_fills, value: int = 0) -> DataFrame:
    """Replace nulls in typed numeric columns, by default the label and ``CRSElapsedTime``."""
    return df.fillna(value, subset=list(columns))


def drop_leakage_columns(df: DataFrame, spec: FeatureSpec = FLIGHTS) -> DataFrame:
    """Remove columns unknown at take-off, unused ones, raw categories and their indexes.

    This is a deny-list: any column the spec does not know passes through.
    """
    return df.drop(*spec.drop_columns)


def drop_repeated(df: DataFrame, columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
    """Keep each delivered record once: of rows equal in ``columns`` the one loaded first.

    Nulls are equal to each other, text is compared exactly, and of rows loaded at the same
    time the one with the smallest ``flight_id`` stays, with all its columns.  Copies are
    combined before they are shuffled, however many there are.
    """
    rest = ["loaded_at", "flight_id", *[c for c in df.columns if c not in (*columns, "loaded_at", "flight_id")]]
    first = df.groupBy(*columns).agg(F.min(F.struct(*rest)).alias("_first"))
    return first.select(*columns, "_first.*").select(*df.columns)
