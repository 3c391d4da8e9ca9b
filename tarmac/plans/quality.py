"""Data-quality jobs over the raw extract: repeated deliveries, late records and
delays per route.

Repeated and late records are kept by the preparation (they are real deliveries);
these reports measure them so that a data team can see what each monthly file
brought before training on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.numbers import lenient_int
from tarmac.operators import consistency
from tarmac.plans.sqltext import flight_date_sql, lenient_int_sql, minute_sql
from tarmac.session import fresh_folder
from tarmac.sources.tables import flight_records
from tarmac.spec import EXTRACT_COLUMNS, FLIGHTS

# Monthly extract names: ontime_<year>_<month>.csv.
SOURCE_FILE = r"^ontime_(\d{4})_(\d{2})\.csv$"


def _delivery_order() -> "F.Column":
    """(loaded_at, flight_id) as one exact decimal, so the earliest delivery is a plain
    ``min`` that a hash aggregate can keep in a fixed-width buffer."""
    micros = F.unix_micros("loaded_at").cast("decimal(38,0)")
    ident = F.col("flight_id").cast("decimal(38,0)") + F.lit(str(2 ** 63)).cast("decimal(38,0)")
    return micros * F.lit(str(10 ** 20)).cast("decimal(38,0)") + ident


def repeated_records_counts(raw: DataFrame) -> DataFrame:
    """Per source file: rows, and rows repeating an earlier-loaded row in all 29 columns.

    Rows with equal extract columns (nulls equal) form a group; its first delivery
    (earliest ``loaded_at``, then smallest ``flight_id``) is the original and every
    other row a repeat.  First, copies are counted per group and file with a hash
    aggregate (map-side partial counts, so a group of millions of copies never sits
    in one task).  Then a window over each group, which holds at most one row per
    file, marks the file of the first delivery.  No row is joined back.
    """
    per_file = raw.groupBy(*EXTRACT_COLUMNS, "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min(_delivery_order()).alias("first"))
    group = Window.partitionBy(*EXTRACT_COLUMNS)
    marked = per_file.withColumn("original", (F.col("first") == F.min("first").over(group))
                                 .cast("int"))
    return marked.groupBy("source_file").agg(
        F.sum("n").alias("n_rows"),
        (F.sum("n") - F.sum("original")).alias("n_repeated"))


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_records_counts(flight_records(spark, data_dir))


_COLS = ", ".join(EXTRACT_COLUMNS)

REPEATED_RECORDS_SQL = f"""
WITH g AS (SELECT arg_min(source_file, (loaded_at, flight_id)) AS first_file
           FROM flight_records GROUP BY {_COLS}),
o AS (SELECT first_file AS source_file, count(*) AS n_originals FROM g GROUP BY 1),
r AS (SELECT source_file, count(*) AS n_rows FROM flight_records GROUP BY 1)
SELECT r.source_file, r.n_rows, r.n_rows - coalesce(o.n_originals, 0) AS n_repeated
FROM r LEFT JOIN o USING (source_file)"""


def late_records_counts(raw: DataFrame) -> DataFrame:
    """Per source file: rows, rows delivered after their flight's month, largest lag.

    The delivery month comes from the file name, the flight month from the typed
    Year and Month; the lag is their difference in months (null when either is
    unreadable).
    """
    delivered = (F.regexp_extract("source_file", SOURCE_FILE, 1).try_cast("int") * 12
                 + F.regexp_extract("source_file", SOURCE_FILE, 2).try_cast("int"))
    flown = lenient_int("Year") * 12 + lenient_int("Month")
    lag = (delivered - flown).alias("lag")
    return (raw.select("source_file", lag).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("lag") > 0).alias("n_late"),
        F.max("lag").cast("int").alias("max_lag_months")))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_records_counts(flight_records(spark, data_dir))


LATE_RECORDS_SQL = rf"""
WITH t AS (
  SELECT source_file,
         TRY_CAST(regexp_extract(source_file, '^ontime_(\d{{4}})_(\d{{2}})\.csv$', 1) AS INTEGER) * 12
         + TRY_CAST(regexp_extract(source_file, '^ontime_(\d{{4}})_(\d{{2}})\.csv$', 2) AS INTEGER)
         - ({lenient_int_sql('Year')} * 12 + {lenient_int_sql('Month')}) AS lag
  FROM flight_records)
SELECT source_file, count(*) AS n_rows, count(*) FILTER (WHERE lag > 0) AS n_late,
       CAST(max(lag) AS INTEGER) AS max_lag_months
FROM t GROUP BY source_file"""


def route_delays(raw: DataFrame) -> DataFrame:
    """Per origin-destination pair of flights not cancelled: flights, flights with a
    readable arrival delay, its mean and sample standard deviation, and the mean
    departure delay.  Missing delays are ignored here, not counted as 0."""
    kept = raw.where(F.expr(FLIGHTS.keep_condition))
    arr = lenient_int("ArrDelay").cast("double")
    dep = lenient_int("DepDelay").cast("double")
    return kept.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count(arr).alias("n_delay"),
        F.avg(arr).alias("mean_arr_delay"), F.stddev_samp(arr).alias("stddev_arr_delay"),
        F.avg(dep).alias("mean_dep_delay"))


def delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_delays(flight_records(spark, data_dir))


DELAY_BY_ROUTE_SQL = f"""
WITH t AS (SELECT Origin, Dest, CAST({lenient_int_sql('ArrDelay')} AS DOUBLE) AS arr,
                  CAST({lenient_int_sql('DepDelay')} AS DOUBLE) AS dep
           FROM flight_records WHERE Cancelled = '0')
SELECT Origin, Dest, count(*) AS n_flights, count(arr) AS n_delay, avg(arr) AS mean_arr_delay,
       stddev_samp(arr) AS stddev_arr_delay, avg(dep) AS mean_dep_delay
FROM t GROUP BY Origin, Dest"""


def delay_by_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay per carrier and flight month: the carrier effect and its season.

    Flights whose delay can't be read (diverted ones) count as flights, not as delays.
    """
    kept = flight_records(spark, data_dir).where(F.expr(FLIGHTS.keep_condition))
    rows = kept.select("UniqueCarrier", lenient_int("Year").alias("Year"),
                       lenient_int("Month").alias("Month"), lenient_int("ArrDelay").alias("delay"))
    return rows.groupBy("UniqueCarrier", "Year", "Month").agg(
        F.count(F.lit(1)).alias("n_flights"), F.count("delay").alias("n_delays"),
        F.avg("delay").alias("mean_arr_delay"),
        F.when(F.count("delay") > 1, F.stddev_samp("delay")).alias("stddev_arr_delay"))


DELAY_BY_CARRIER_MONTH_SQL = f"""
WITH rows AS (SELECT UniqueCarrier, {lenient_int_sql('Year')} AS y, {lenient_int_sql('Month')} AS m,
                     {lenient_int_sql('ArrDelay')} AS delay FROM flight_records WHERE Cancelled = '0')
SELECT UniqueCarrier, y AS "Year", m AS "Month", count(*) AS n_flights, count(delay) AS n_delays,
       avg(delay) AS mean_arr_delay, stddev_samp(delay) AS stddev_arr_delay
FROM rows GROUP BY ALL"""


def record_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract file and rule, how many records were checked and how many contradict themselves.

    The contradicting records are written whole, with the rules that they break, in the run's folder.
    """
    records = flight_records(spark, data_dir)
    consistency.broken_rules(records).write.parquet(fresh_folder(spark, "runs", "contradictions"))
    return consistency.rule_counts(records)


def _rule_sql(rule: str, holds: str) -> str:
    readable = " AND ".join(f"{c} IS NOT NULL" for c in consistency.RULES[rule])
    return f"SELECT source_file, '{rule}' AS rule, {readable} AS checked, coalesce({holds}, false) AS holds FROM numbers"


_NUMBERS_SQL = ", ".join(f"CAST({lenient_int_sql(c)} AS BIGINT) AS {c}" for c in sorted({c for columns in consistency.RULES.values() for c in columns}))

RECORD_CONSISTENCY_JOB_SQL = f"""
WITH numbers AS (SELECT source_file, {flight_date_sql()} AS date, {minute_sql('DepTime')} AS left_at, {minute_sql('CRSDepTime')} AS due_at, {_NUMBERS_SQL}
                 FROM flight_records),
checks AS ({" UNION ALL ".join([
    _rule_sql("weekday", "isodow(date) = DayOfWeek"),
    _rule_sql("departure", "(due_at + DepDelay - left_at) % 1440 = 0"),
    _rule_sql("elapsed", "ActualElapsedTime = TaxiOut + AirTime + TaxiIn"),
    _rule_sql("arrival", "ArrDelay - DepDelay = ActualElapsedTime - CRSElapsedTime"),
    _rule_sql("causes", "CarrierDelay + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay = ArrDelay")])})
SELECT source_file, rule, count(*) FILTER (WHERE checked) AS n_checked, count(*) FILTER (WHERE checked AND NOT holds) AS n_broken
FROM checks GROUP BY ALL"""
