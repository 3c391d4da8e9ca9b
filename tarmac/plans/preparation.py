"""Preparation jobs: vocabularies, indexes, one-hot blocks, features and splits."""

from __future__ import annotations

import os


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import encoding, splitting
from tarmac.operators.preparation import PreparationModel, fit_preparation
from tarmac.plans.sqltext import PREPARED_NUMBERS_CTE, VOCABULARY_CTE, bucket_sql
from tarmac.session import file_stamp, fingerprint, job_folder, stored_once
from tarmac.sources.tables import FLIGHT_RECORDS, departures, flight_records, table_path
from tarmac.spec import FLIGHTS

KEY = "flight_id"


# Bumped whenever stored fitted state would change meaning, so old state is not reused.
STATE_VERSION = 3


def history_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Identity of a data folder's flight records, for naming state fitted on them.

    Take-off reports and delimited lines are no part of it: nothing is fitted on them.
    """
    return fingerprint(STATE_VERSION, data_dir.rstrip("/"), file_stamp(spark, table_path(data_dir, FLIGHT_RECORDS)))


def stored_preparation_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the preparation fitted on a data set's flight records, fitting and
    storing it the first time: the pipeline and, beside it, the vocabulary table."""
    folder = job_folder(spark, "preparation", history_fingerprint(spark, data_dir))

    def fit_and_save(path: str) -> None:
        model, vocab = fit_preparation(flight_records(spark, data_dir))
        model.save(path, vocab)

    return stored_once(spark, folder, fit_and_save)


def stored_preparation(spark: SparkSession, data_dir: str) -> PreparationModel:
    """The preparation fitted on a data set's flight records, stored once and then loaded."""
    return PreparationModel.load(spark, stored_preparation_path(spark, data_dir))


def prepared_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight records prepared with the stored preparation of their data set.

    Jobs that only read prepared rows use this instead of refitting, which saves
    the vocabulary scan and guarantees they all see one fit.
    """
    return stored_preparation(spark, data_dir).transform(flight_records(spark, data_dir))


def preprocess_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared table: kept, typed, filled flights with their feature vectors.

    The fitted preparation is stored (once per data set) for reuse on new data.
    """
    return prepared_flights(spark, data_dir)


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept flight's four category indexes (k, the vocabulary size, for null)."""
    raw = flight_records(spark, data_dir)
    model = stored_preparation(spark, data_dir)
    return model.indexed(raw).select(KEY, *FLIGHTS.index_columns)


STRING_INDEX_SQL = f"""
WITH {VOCABULARY_CTE},
sizes AS (SELECT "column", count(*) AS k FROM vocab GROUP BY 1),
kept AS (SELECT * FROM flight_records WHERE Cancelled = '0')
SELECT f.flight_id,
  CAST(coalesce(o.idx, (SELECT k FROM sizes WHERE "column" = 'Origin')) AS DOUBLE) AS IndexOrigin,
  CAST(coalesce(d.idx, (SELECT k FROM sizes WHERE "column" = 'Dest')) AS DOUBLE) AS IndexDest,
  CAST(coalesce(c.idx, (SELECT k FROM sizes WHERE "column" = 'UniqueCarrier')) AS DOUBLE)
    AS IndexUniqueCarrier,
  CAST(coalesce(t.idx, (SELECT k FROM sizes WHERE "column" = 'TailNum')) AS DOUBLE) AS IndexTailNum
FROM kept f
LEFT JOIN vocab o ON o."column" = 'Origin' AND o.value = f.Origin
LEFT JOIN vocab d ON d."column" = 'Dest' AND d.value = f.Dest
LEFT JOIN vocab c ON c."column" = 'UniqueCarrier' AND c.value = f.UniqueCarrier
LEFT JOIN vocab t ON t."column" = 'TailNum' AND t.value = f.TailNum"""


def string_index_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four vocabularies with ranks and counts: the table stored beside the fitted
    preparation, which scoring jobs read to rebuild their indexers."""
    path = stored_preparation_path(spark, data_dir)
    return spark.read.parquet(os.path.join(path, "vocabulary"))


STRING_INDEX_VOCABULARY_SQL = f"""
WITH {VOCABULARY_CTE}
SELECT "column", value, idx, n_rows FROM vocab"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse one-hot blocks: one row per kept flight and known category."""
    raw = flight_records(spark, data_dir)
    model = stored_preparation(spark, data_dir)
    return encoding.one_hot_entries(model.indexed(raw), model.block_sizes, KEY)


ONE_HOT_ENCODE_SQL = f"""
WITH {VOCABULARY_CTE},
kept AS (SELECT * FROM flight_records WHERE Cancelled = '0'),
pairs AS (
  SELECT flight_id, 'Origin' AS "column", Origin AS value FROM kept
  UNION ALL SELECT flight_id, 'Dest', Dest FROM kept
  UNION ALL SELECT flight_id, 'UniqueCarrier', UniqueCarrier FROM kept
  UNION ALL SELECT flight_id, 'TailNum', TailNum FROM kept)
SELECT p.flight_id, p."column", v.idx AS slot, 1.0::DOUBLE AS value
FROM pairs p JOIN vocab v ON v."column" = p."column" AND v.value = p.value"""


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse feature vectors: one row per kept flight and non-zero slot."""
    raw = flight_records(spark, data_dir)
    model = stored_preparation(spark, data_dir)
    return encoding.feature_entries(model.indexed(raw), model.block_sizes, KEY)


ASSEMBLE_FEATURES_SQL = f"""
WITH {VOCABULARY_CTE},
{PREPARED_NUMBERS_CTE},
sizes AS (SELECT "column", count(*) AS k FROM vocab GROUP BY 1),
offsets AS (
  SELECT 'Origin' AS "column", 11 AS off
  UNION ALL SELECT 'Dest', 11 + (SELECT k FROM sizes WHERE "column" = 'Origin')
  UNION ALL SELECT 'UniqueCarrier', 11 + (SELECT sum(k) FROM sizes
                                          WHERE "column" IN ('Origin', 'Dest'))
  UNION ALL SELECT 'TailNum', 11 + (SELECT sum(k) FROM sizes
                                    WHERE "column" IN ('Origin', 'Dest', 'UniqueCarrier'))),
numbers AS (
  SELECT flight_id, 0 AS slot, CAST(Month AS DOUBLE) AS value FROM prepared
  UNION ALL SELECT flight_id, 1, DayofMonth FROM prepared
  UNION ALL SELECT flight_id, 2, DayOfWeek FROM prepared
  UNION ALL SELECT flight_id, 3, DepTime FROM prepared
  UNION ALL SELECT flight_id, 4, CRSDepTime FROM prepared
  UNION ALL SELECT flight_id, 5, CRSArrTime FROM prepared
  UNION ALL SELECT flight_id, 6, FlightNum FROM prepared
  UNION ALL SELECT flight_id, 7, CRSElapsedTime FROM prepared
  UNION ALL SELECT flight_id, 8, DepDelay FROM prepared
  UNION ALL SELECT flight_id, 9, Distance FROM prepared
  UNION ALL SELECT flight_id, 10, TaxiOut FROM prepared),
pairs AS (
  SELECT flight_id, 'Origin' AS "column", Origin AS value FROM prepared
  UNION ALL SELECT flight_id, 'Dest', Dest FROM prepared
  UNION ALL SELECT flight_id, 'UniqueCarrier', UniqueCarrier FROM prepared
  UNION ALL SELECT flight_id, 'TailNum', TailNum FROM prepared)
SELECT flight_id, CAST(slot AS INTEGER) AS slot, value FROM numbers WHERE value <> 0
UNION ALL
SELECT p.flight_id, CAST(o.off + v.idx AS INTEGER), 1.0::DOUBLE
FROM pairs p JOIN vocab v ON v."column" = p."column" AND v.value = p.value
JOIN offsets o ON o."column" = p."column\""""


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name of every feature slot: numeric column, or category column and value."""
    model = stored_preparation(spark, data_dir)
    return encoding.slot_names(model.vocabulary_frame(spark), model.block_sizes)


FEATURE_SLOT_NAMES_SQL = f"""
WITH {VOCABULARY_CTE},
sizes AS (SELECT "column", count(*) AS k FROM vocab GROUP BY 1),
offsets AS (
  SELECT 'Origin' AS "column", 11 AS off
  UNION ALL SELECT 'Dest', 11 + (SELECT k FROM sizes WHERE "column" = 'Origin')
  UNION ALL SELECT 'UniqueCarrier', 11 + (SELECT sum(k) FROM sizes
                                          WHERE "column" IN ('Origin', 'Dest'))
  UNION ALL SELECT 'TailNum', 11 + (SELECT sum(k) FROM sizes
                                    WHERE "column" IN ('Origin', 'Dest', 'UniqueCarrier')))
SELECT * FROM (VALUES (0, 'Month'), (1, 'DayofMonth'), (2, 'DayOfWeek'), (3, 'DepTime'),
  (4, 'CRSDepTime'), (5, 'CRSArrTime'), (6, 'FlightNum'), (7, 'CRSElapsedTime'),
  (8, 'DepDelay'), (9, 'Distance'), (10, 'TaxiOut')) AS n(slot, source)
  CROSS JOIN (SELECT CAST(NULL AS VARCHAR) AS category)
UNION ALL
SELECT CAST(o.off + v.idx AS INTEGER), v."column", v.value
FROM vocab v JOIN offsets o USING ("column")"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared flight's split, train (about 70%) or test, from a hash of its id."""
    prepared = prepared_flights(spark, data_dir)
    return prepared.select(KEY, splitting.split_label(KEY).alias("split"))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT flight_id, CASE WHEN {bucket_sql('flight_id')} < 7000 THEN 'train' ELSE 'test' END AS split
FROM flight_records WHERE Cancelled = '0'"""


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared flight's cross-validation fold 0-4, from the same hash."""
    prepared = prepared_flights(spark, data_dir)
    return prepared.select(KEY, splitting.fold_number(KEY).alias("fold"))


CV_FOLD_ASSIGNMENT_SQL = f"""
SELECT flight_id, CAST({bucket_sql('flight_id')} % 5 AS INTEGER) AS fold
FROM flight_records WHERE Cancelled = '0'"""


def prepare_fit_on_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies learned from training rows only, applied unchanged to both splits."""
    raw = flight_records(spark, data_dir).withColumn("split", splitting.split_label(KEY))
    kept_train = raw.where(F.expr(FLIGHTS.keep_condition) & (F.col("split") == "train"))
    model, _ = fit_preparation(raw, vocab_rows=kept_train)
    return model.transform(raw).select(KEY, "split", FLIGHTS.label, FLIGHTS.features_col)


def apply_preparation_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-off reports prepared with the stored preparation of the flight records."""
    model = stored_preparation(spark, data_dir)
    reports = model.prepare_for_scoring(departures(spark, data_dir))
    return reports.select("departure_id", "reported_at", FLIGHTS.features_col)
