"""Stored models and streams depend on what they were made from, and on nothing else."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators import models as regressors
from tarmac.operators.preparation import fit_preparation
from tarmac.plans import cleaning, models, streams
from tarmac.session import rows_to_fit

TABLES = ("flight_records", "departures", "flight_csv_lines")


@pytest.fixture
def data_copy(spark, sf0001, tmp_path):
    """A data folder whose tables are folders, so that files can land in them."""
    for name in TABLES:
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_same_rows_give_the_same_trees(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "flight_records.parquet"))
    prepared = fit_preparation(raw)[0].transform(raw)
    trees = [regressors.gbt_regressor().fit(rows_to_fit(prepared.repartition(n))).toDebugString.split("\n", 1)[1]
             for n in (2, 8)]
    assert trees[0] == trees[1]


def test_new_reports_refit_nothing_and_settings_do(spark, data_copy):
    folder = models.model_folder(spark, data_copy, "fm", regressors.fm_regressor())
    reports = os.path.join(data_copy, "departures.parquet")
    more = spark.read.parquet(reports).limit(5).withColumn("departure_id", F.col("departure_id") + 10**9)
    more.write.mode("append").parquet(reports)
    assert models.model_folder(spark, data_copy, "fm", regressors.fm_regressor()) == folder
    assert models.model_folder(spark, data_copy, "fm", regressors.fm_regressor().setStepSize(0.5)) != folder


def test_registered_stream_reads_only_new_files(spark, data_copy):
    records = os.path.join(data_copy, "flight_records.parquet")
    first = streams.clean_flights_stream(spark, data_copy).count()
    more = spark.read.parquet(records).where("Cancelled = '0'").limit(7).withColumn("flight_id", F.col("flight_id") + 10**9)
    more.coalesce(1).write.mode("append").parquet(records)
    out = streams.clean_flights_stream(spark, data_copy)
    assert out.count() == first + 7
    assert out.select("flight_id").distinct().count() == first + 7


def test_large_plain_numbers_are_canonical(spark, sf0001):
    raw = spark.read.parquet(os.path.join(sf0001, "flight_records.parquet")).limit(1)
    rows = raw.withColumn("Distance", F.explode(F.array(*map(F.lit, ("12345678", "100", "12.5", "0100", "7.0")))))
    report = {r["column"]: r for r in cleaning.cast_validation_counts(rows).collect()}
    assert report["Distance"].n_noncanonical == 2
