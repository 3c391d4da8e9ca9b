"""Streaming jobs over the input tables, run until the available data is consumed.

Each job keeps its table and checkpoint in a folder named after its source's path, so
running it again, also after more files have landed, reads only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans.models import stored_fm
from tarmac.plans.preparation import stored_preparation
from tarmac.plans.sqltext import flight_date_sql, lenient_int_sql
from tarmac.session import fingerprint, job_folder, read_latest
from tarmac.sources.tables import DEPARTURES, FLIGHT_RECORDS, table_path
from tarmac.streaming import jobs


#: Files that one micro-batch reads at most.
MAX_FILES = 1000


def _folder(spark: SparkSession, job: str, data_dir: str, table: str) -> str:
    return job_folder(spark, "streams", job, fingerprint(table_path(data_dir.rstrip("/"), table)))


def clean_flights_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned flights appended as records land; the table read back."""
    table, checkpoint = jobs.stream_folders(
        _folder(spark, "clean_flights", data_dir, FLIGHT_RECORDS))
    records = jobs.file_stream(spark, table_path(data_dir, FLIGHT_RECORDS), MAX_FILES)
    jobs.run_to_end(jobs.start_clean_flights(records, table, checkpoint))
    return spark.read.parquet(table)


def missing_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running missing-value counts per raw column; the totals table read back."""
    table, checkpoint = jobs.stream_folders(
        _folder(spark, "missing_totals", data_dir, FLIGHT_RECORDS))
    records = jobs.file_stream(spark, table_path(data_dir, FLIGHT_RECORDS), MAX_FILES)
    jobs.run_to_end(jobs.start_missing_counts(records, table, checkpoint))
    return read_latest(spark, table)


def airport_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights and departure delays per airport and day, each flight once; the table read back."""
    table, checkpoint = jobs.stream_folders(_folder(spark, "airport_delays", data_dir, DEPARTURES))
    reports = jobs.file_stream(spark, table_path(data_dir, DEPARTURES), MAX_FILES)
    jobs.run_to_end(jobs.start_airport_delays(reports, table, checkpoint))
    return jobs.airport_delays(spark, table)


AIRPORT_DELAY_STREAM_SQL = f"""
WITH reports AS (SELECT DISTINCT * EXCLUDE (departure_id, reported_at) FROM departures),
flights AS (SELECT Origin, {flight_date_sql()} AS flight_date, {lenient_int_sql('DepDelay')} AS delay FROM reports)
SELECT Origin, flight_date, count(*) AS n_flights, count(delay) AS n_delays, avg(delay) AS mean_dep_delay
FROM flights WHERE flight_date IS NOT NULL GROUP BY 1, 2"""


def score_departures_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take-off reports scored as they arrive with the stored preparation and model.

    Each fitted model has a table of its own, so predictions of different models never mix.
    """
    prep = stored_preparation(spark, data_dir)
    model, path = stored_fm(spark, data_dir)
    table, checkpoint = jobs.stream_folders(
        _folder(spark, f"score_departures-{fingerprint(path)}", data_dir, DEPARTURES))
    reports = jobs.file_stream(spark, table_path(data_dir, DEPARTURES), MAX_FILES)
    jobs.run_to_end(jobs.start_scoring(reports, prep, model, table, checkpoint))
    return spark.read.parquet(table)
