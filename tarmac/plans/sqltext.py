"""SQL fragments shared by the expected-result SQL texts (DuckDB dialect).

They restate the lenient number rule and the hash bucket so that the SQL texts
next to each job compute the same results independently of Spark.
"""

from __future__ import annotations

_READABLE = r"'\s*[+-]?(\d+\.?\d*|\.\d+)\s*'"


def lenient_int_sql(col: str) -> str:
    """Integer part of readable text, null when unreadable or out of the int range."""
    return (f"CASE WHEN regexp_full_match({col}, {_READABLE}) THEN TRY_CAST("
            rf"regexp_extract({col}, '^\s*([+-]?)', 1) || "
            rf"coalesce(nullif(regexp_extract({col}, '^\s*[+-]?(\d*)', 1), ''), '0')"
            " AS INTEGER) END")


def lenient_float_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, {_READABLE}) THEN "
            rf"TRY_CAST(regexp_replace({col}, '^\s+|\s+$', '', 'g') AS FLOAT) END")


def flight_date_sql(prefix: str = "") -> str:
    """The date of three text fields, null if they give none."""
    year, month, day = (lenient_int_sql(prefix + c) for c in ("Year", "Month", "DayofMonth"))
    return f"TRY_CAST(printf('%04d-%02d-%02d', {year}, {month}, {day}) AS DATE)"


def minute_sql(col: str) -> str:
    """Minutes since midnight of an hhmm text, null if it is no clock time."""
    t = f"({lenient_int_sql(col)})"
    return f"CASE WHEN {t} BETWEEN 0 AND 2400 AND {t} % 100 < 60 THEN {t} // 100 * 60 + {t} % 100 END"


def bucket_sql(key: str, seed: int = 42) -> str:
    return (f"(CAST('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT)"
            " % 10000)")


INT_COLUMNS = ("Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
               "CRSArrTime", "FlightNum", "CRSElapsedTime", "ArrDelay", "DepDelay",
               "TaxiOut", "Cancelled")


def typed_columns_sql(prefix: str = "") -> str:
    """Select list typing the 13 integer columns and Distance."""
    parts = [f"{lenient_int_sql(prefix + c)} AS {c}" for c in INT_COLUMNS]
    parts.append(f"{lenient_float_sql(prefix + 'Distance')} AS Distance")
    return ", ".join(parts)


# Kept, typed and filled flights: the numeric side of the prepared table.
PREPARED_NUMBERS_CTE = f"""prepared AS (
  SELECT flight_id,
         {lenient_int_sql('Month')} AS Month,
         {lenient_int_sql('DayofMonth')} AS DayofMonth,
         {lenient_int_sql('DayOfWeek')} AS DayOfWeek,
         {lenient_int_sql('DepTime')} AS DepTime,
         {lenient_int_sql('CRSDepTime')} AS CRSDepTime,
         {lenient_int_sql('CRSArrTime')} AS CRSArrTime,
         {lenient_int_sql('FlightNum')} AS FlightNum,
         coalesce({lenient_int_sql('CRSElapsedTime')}, 0) AS CRSElapsedTime,
         coalesce({lenient_int_sql('ArrDelay')}, 0) AS ArrDelay,
         {lenient_int_sql('DepDelay')} AS DepDelay,
         {lenient_float_sql('Distance')} AS Distance,
         {lenient_int_sql('TaxiOut')} AS TaxiOut,
         Origin, Dest, UniqueCarrier, TailNum, source_file, loaded_at
  FROM flight_records WHERE Cancelled = '0')"""

# Ranked vocabularies over kept flights.
VOCABULARY_CTE = """stacked AS (
  SELECT 'Origin' AS "column", Origin AS value FROM flight_records WHERE Cancelled = '0'
  UNION ALL SELECT 'Dest', Dest FROM flight_records WHERE Cancelled = '0'
  UNION ALL SELECT 'UniqueCarrier', UniqueCarrier FROM flight_records WHERE Cancelled = '0'
  UNION ALL SELECT 'TailNum', TailNum FROM flight_records WHERE Cancelled = '0'),
counted AS (
  SELECT "column", value, count(*) AS n_rows FROM stacked
  WHERE value IS NOT NULL GROUP BY 1, 2),
vocab AS (
  SELECT "column", value, n_rows,
         CAST(row_number() OVER (PARTITION BY "column"
              ORDER BY n_rows DESC, CAST(value AS BLOB)) - 1 AS INTEGER) AS idx
  FROM counted)"""
