"""Profiling jobs: missing values, typing quality, distributions and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import profiling
from tarmac.plans.preparation import prepared_flights, stored_preparation
from tarmac.plans.sqltext import PREPARED_NUMBERS_CTE, VOCABULARY_CTE
from tarmac.sources.tables import departures, flight_records
from tarmac.spec import FLIGHTS

PROFILED = (*FLIGHTS.numeric_features, FLIGHTS.label)
QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per prepared column, vectors included, in one pass."""
    return profiling.null_counts(prepared_flights(spark, data_dir))


_PREPARED = ("flight_id", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
             "CRSArrTime", "FlightNum", "CRSElapsedTime", "ArrDelay", "DepDelay", "Distance",
             "TaxiOut", "source_file", "loaded_at")

# A kept row whose features cannot be assembled fails the job, so no vector is null.
NULL_COUNTS_SQL = (f"WITH {PREPARED_NUMBERS_CTE}\nSELECT "
                   + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _PREPARED)
                   + ", CAST(0 AS BIGINT) AS features FROM prepared")


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, empty or not-a-number values per raw column (``NA`` is not missing)."""
    return profiling.missing_counts(flight_records(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_profile(prepared_flights(spark, data_dir), PROFILED)


NUMERIC_PROFILE_SQL = f"""
WITH {PREPARED_NUMBERS_CTE},
long AS (
  UNPIVOT (SELECT {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in PROFILED)} FROM prepared)
  ON {', '.join(PROFILED)} INTO NAME "column" VALUE x),
names AS (SELECT * FROM (VALUES {', '.join(f"('{c}')" for c in PROFILED)}) AS t("column"))
SELECT n."column", count(x) AS n, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev,
       min(x) AS min_value, max(x) AS max_value
FROM names n LEFT JOIN long l USING ("column") GROUP BY n."column\""""


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, nulls and the most frequent value per category, kept flights only.

    Values are counted before any shuffle; of equally frequent ones the first in byte
    order is the top value.
    """
    kept = flight_records(spark, data_dir).where(F.expr(FLIGHTS.keep_condition))
    values = kept.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in FLIGHTS.categorical])).alias("v")).select("v.*")
    counts = values.where("value IS NOT NULL").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    per_column = counts.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.min(F.struct((-F.col("n_rows")).alias("rank"), "value", "n_rows")).alias("top"))
    nulls = kept.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}__n_null")
                       for c in FLIGHTS.categorical])
    nulls = profiling._unpivot(nulls, FLIGHTS.categorical, ["n_null"])
    return (nulls.join(per_column, "column", "left")
            .select("column", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                    "n_null", F.col("top.value").alias("top_value"),
                    F.col("top.n_rows").alias("top_count")))


CATEGORY_PROFILE_SQL = f"""
WITH {VOCABULARY_CTE},
names AS (SELECT * FROM (VALUES ('Origin'), ('Dest'), ('UniqueCarrier'), ('TailNum')) AS t("column")),
nulls AS (
  SELECT 'Origin' AS "column", count(*) FILTER (WHERE Origin IS NULL) AS n_null
    FROM flight_records WHERE Cancelled = '0'
  UNION ALL SELECT 'Dest', count(*) FILTER (WHERE Dest IS NULL)
    FROM flight_records WHERE Cancelled = '0'
  UNION ALL SELECT 'UniqueCarrier', count(*) FILTER (WHERE UniqueCarrier IS NULL)
    FROM flight_records WHERE Cancelled = '0'
  UNION ALL SELECT 'TailNum', count(*) FILTER (WHERE TailNum IS NULL)
    FROM flight_records WHERE Cancelled = '0')
SELECT n."column", (SELECT count(*) FROM vocab v WHERE v."column" = n."column") AS n_distinct,
       nu.n_null, t.value AS top_value, t.n_rows AS top_count
FROM names n JOIN nulls nu USING ("column")
LEFT JOIN vocab t ON t."column" = n."column" AND t.idx = 0"""


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.label_correlations(prepared_flights(spark, data_dir),
                                        FLIGHTS.numeric_features, FLIGHTS.label)


LABEL_CORRELATIONS_SQL = f"""
WITH {PREPARED_NUMBERS_CTE},
long AS (
  UNPIVOT (SELECT ArrDelay AS y, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in FLIGHTS.numeric_features)}
           FROM prepared)
  ON {', '.join(FLIGHTS.numeric_features)} INTO NAME "column" VALUE x)
SELECT "column", count(x) AS n,
       CASE WHEN count(x) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END
         AS correlation
FROM long GROUP BY "column\""""


def numeric_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of the numeric features and the label, in one pass."""
    return profiling.numeric_quantiles(prepared_flights(spark, data_dir), PROFILED, QUANTILES)


def category_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap estimates of the vocabulary sizes and of the feature width they imply."""
    kept = flight_records(spark, data_dir).where(F.expr(FLIGHTS.keep_condition))
    return profiling.category_cardinality(kept, FLIGHTS.categorical,
                                          len(FLIGHTS.numeric_features))


def unseen_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-off reports whose categories the stored vocabularies have never seen."""
    model = stored_preparation(spark, data_dir)
    reports = model.index_categories(departures(spark, data_dir))
    sizes = model.block_sizes
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), F.col(ix).alias("ix"),
                 F.lit(sizes[c]).alias("k"))
        for c, ix in zip(FLIGHTS.categorical, FLIGHTS.index_columns)])
    stacked = reports.select(F.inline(pairs))
    unseen = F.col("value").isNotNull() & (F.col("ix") >= F.col("k"))
    return stacked.groupBy("column").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(unseen).alias("n_unseen"),
        F.count_distinct(F.when(unseen, F.col("value"))).alias("n_distinct_unseen"))


UNSEEN_CATEGORY_COUNTS_SQL = f"""
WITH {VOCABULARY_CTE},
pairs AS (
  SELECT 'Origin' AS "column", Origin AS value FROM departures
  UNION ALL SELECT 'Dest', Dest FROM departures
  UNION ALL SELECT 'UniqueCarrier', UniqueCarrier FROM departures
  UNION ALL SELECT 'TailNum', TailNum FROM departures),
marked AS (
  SELECT p."column", p.value, p.value IS NOT NULL AND v.value IS NULL AS unseen
  FROM pairs p LEFT JOIN vocab v ON v."column" = p."column" AND v.value = p.value)
SELECT "column", count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE unseen) AS n_unseen,
       count(DISTINCT value) FILTER (WHERE unseen) AS n_distinct_unseen
FROM marked GROUP BY "column\""""


MISSING_COUNTS_COLUMNS = ("flight_id", "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime",
                          "CRSDepTime", "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum",
                          "TailNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay",
                          "DepDelay", "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut",
                          "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
                          "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
                          "source_file", "loaded_at")
_NON_TEXT = ("flight_id", "loaded_at")

MISSING_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" if c in _NON_TEXT else
    f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '' OR "
    rf"regexp_full_match({c}, '(?i)\s*[+-]?nan\s*')) AS {c}"
    for c in MISSING_COUNTS_COLUMNS) + " FROM flight_records"
