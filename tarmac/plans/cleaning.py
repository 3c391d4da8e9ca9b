"""Cleaning jobs over the raw extract: column operators, typing and fills."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.numbers import has_fraction, lenient_float, lenient_int, plain_decimal
from tarmac.operators import cleaning, columns
from tarmac.plans.sqltext import lenient_float_sql, lenient_int_sql, typed_columns_sql
from tarmac.session import fresh_folder
from tarmac.sources.tables import flight_records
from tarmac.spec import EXTRACT_COLUMNS, FLIGHTS


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract column except the airports removed, plus an absent name."""
    raw = flight_records(spark, data_dir)
    doomed = [c for c in EXTRACT_COLUMNS if c not in ("Origin", "Dest")] + ["Gate"]
    return columns.drop_columns(raw, doomed)


DROP_COLUMNS_SQL = "SELECT flight_id, Origin, Dest, source_file, loaded_at FROM flight_records"


def assign_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered assignments where later ones see earlier results.

    WheelsOffDelay is computed from the typed delays in minutes before DepDelay
    is rescaled to seconds, so the order of the list is the meaning.
    """
    raw = flight_records(spark, data_dir)
    out = columns.assign_columns(raw, [
        ("DepDelay", lenient_int("DepDelay")),
        ("TaxiOut", lenient_int("TaxiOut")),
        ("WheelsOffDelay", F.col("DepDelay") + F.col("TaxiOut")),
        ("DepDelay", F.col("DepDelay") * 60),
    ])
    return out.select("flight_id", "DepDelay", "TaxiOut", "WheelsOffDelay")


ASSIGN_COLUMNS_SQL = f"""
WITH t AS (SELECT flight_id, {lenient_int_sql('DepDelay')} AS d,
                  {lenient_int_sql('TaxiOut')} AS t FROM flight_records)
SELECT flight_id, d * 60 AS DepDelay, t AS TaxiOut, d + t AS WheelsOffDelay FROM t"""


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose registration begins with an upper-case N (null is unknown, so removed)."""
    raw = flight_records(spark, data_dir)
    return columns.filter_rows(raw, F.col("TailNum").startswith("N")).select("flight_id", "TailNum")


FILTER_ROWS_SQL = "SELECT flight_id, TailNum FROM flight_records WHERE starts_with(TailNum, 'N')"


def filter_not_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_not_cancelled(flight_records(spark, data_dir)).select(
        "flight_id", "Cancelled")


FILTER_NOT_CANCELLED_SQL = "SELECT flight_id, Cancelled FROM flight_records WHERE Cancelled = '0'"


TYPED_COLUMNS = ["flight_id", *FLIGHTS.int_columns, *FLIGHTS.float_columns]


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows with the 13 integer columns and Distance typed leniently."""
    return cleaning.cast_numeric(flight_records(spark, data_dir)).select(*TYPED_COLUMNS)


CAST_NUMERIC_SQL = f"SELECT flight_id, {typed_columns_sql()} FROM flight_records"


def fill_null_string(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_null_string(flight_records(spark, data_dir)).select("flight_id", "TailNum")


FILL_NULL_STRING_SQL = "SELECT flight_id, coalesce(TailNum, 'Unknown') AS TailNum FROM flight_records"


def fill_null_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = cleaning.cast_numeric(flight_records(spark, data_dir).select(
        "flight_id", "ArrDelay", "CRSElapsedTime"))
    return cleaning.fill_null_numeric(typed)


FILL_NULL_NUMERIC_SQL = f"""
SELECT flight_id, coalesce({lenient_int_sql('ArrDelay')}, 0) AS ArrDelay,
       coalesce({lenient_int_sql('CRSElapsedTime')}, 0) AS CRSElapsedTime
FROM flight_records"""


def drop_leakage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_leakage_columns(flight_records(spark, data_dir))


DROP_LEAKAGE_COLUMNS_SQL = """
SELECT flight_id, Month, DayofMonth, DayOfWeek, DepTime, CRSDepTime, CRSArrTime, FlightNum,
       CRSElapsedTime, ArrDelay, DepDelay, Distance, TaxiOut, source_file, loaded_at
FROM flight_records"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """The first rows by record id: a repeatable quick look (a top-k, no global sort)."""
    return flight_records(spark, data_dir).orderBy("flight_id").limit(n)


PREVIEW_ROWS_SQL = "SELECT * FROM flight_records ORDER BY flight_id LIMIT 6"


def _report_columns():
    """Per typed column: its raw text and its lenient reading."""
    out = [(c, F.col(c), lenient_int(c), True) for c in FLIGHTS.int_columns]
    out += [(c, F.col(c), lenient_float(c), False) for c in FLIGHTS.float_columns]
    return out


def _cast_counts() -> list[Column]:
    """Aggregates that count, per typed column, what the typing did.

    ``n_unreadable``: not null but not readable (``NA`` included);
    ``n_truncated``: integer values read from text with a non-zero fraction;
    ``n_noncanonical``: readable text that differs from the plain rendering of the
    value read (leading zeros, a sign, white space, a decimal point).
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name, text, value, is_int in _report_columns():
        if is_int:
            rendered = value.cast("string")
        else:
            rendered = plain_decimal(value)
        aggs += [
            F.count_if(text.isNull()).alias(f"{name}__null"),
            F.count_if(text == "NA").alias(f"{name}__na"),
            F.count_if(text.isNotNull() & value.isNull()).alias(f"{name}__unreadable"),
            F.count_if(value.isNotNull() & has_fraction(text)).alias(f"{name}__truncated")
            if is_int else F.lit(0).cast("bigint").alias(f"{name}__truncated"),
            F.count_if(value.isNotNull() & (text != rendered)).alias(f"{name}__noncanonical"),
        ]
    return aggs


def _cast_report(spark: SparkSession, counts: dict) -> DataFrame:
    """The counts as one row per typed column."""
    kinds = ("null", "na", "unreadable", "truncated", "noncanonical")
    rows = [(name, counts["n_rows"], *[counts[f"{name}__{k}"] for k in kinds]) for name, *_ in _report_columns()]
    return spark.createDataFrame(rows, ", ".join(["column string", "n_rows bigint", *[f"n_{k} bigint" for k in kinds]]))


def cast_validation_counts(raw: DataFrame) -> DataFrame:
    """What typing does to each column of raw extract rows, in one pass over them."""
    return _cast_report(raw.sparkSession, raw.agg(*_cast_counts()).first().asDict())


def cast_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the extract, write the typed table and, beside it, the validation report.

    The counts are taken while the table is written, so the extract is read once.
    """
    folder, seen = fresh_folder(spark, "typed"), Observation()
    raw = flight_records(spark, data_dir).observe(seen, *_cast_counts())
    cleaning.cast_numeric(raw).write.parquet(os.path.join(folder, "flights"))
    _cast_report(spark, seen.get).write.parquet(os.path.join(folder, "cast_report"))
    return spark.read.parquet(os.path.join(folder, "cast_report"))


def _cast_report_sql(c: str, is_int: bool) -> str:
    value = lenient_int_sql(c) if is_int else lenient_float_sql(c)
    rendered = (f"CAST({value} AS VARCHAR)" if is_int
                else f"regexp_replace(CAST({value} AS VARCHAR), '\\.0$', '')")
    truncated = (rf"count(*) FILTER (WHERE ({value}) IS NOT NULL AND "
                 rf"regexp_matches(regexp_extract({c}, '\.(\d*)', 1), '[1-9]'))"
                 if is_int else "CAST(0 AS BIGINT)")
    return (f"SELECT '{c}' AS \"column\", count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE {c} = 'NA') AS n_na, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({value}) IS NULL) AS n_unreadable, "
            f"{truncated} AS n_truncated, "
            f"count(*) FILTER (WHERE ({value}) IS NOT NULL AND {c} <> {rendered}) AS n_noncanonical "
            "FROM flight_records")


CAST_VALIDATION_REPORT_SQL = "\nUNION ALL\n".join(
    [_cast_report_sql(c, True) for c in FLIGHTS.int_columns]
    + [_cast_report_sql(c, False) for c in FLIGHTS.float_columns])


def drop_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight records without repeated deliveries."""
    return cleaning.drop_repeated(flight_records(spark, data_dir))


DROP_REPEATED_RECORDS_SQL = f"""
SELECT * FROM flight_records
QUALIFY row_number() OVER (PARTITION BY {', '.join(EXTRACT_COLUMNS)} ORDER BY loaded_at, flight_id) = 1"""
