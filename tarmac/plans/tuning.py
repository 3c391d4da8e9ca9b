"""Tuning jobs: cross-validated grid search of the elastic net, and the refit."""

from __future__ import annotations

import os

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import models, splitting, tuning
from tarmac.plans.preparation import history_fingerprint, stored_preparation
from tarmac.session import fingerprint, fresh_folder, job_folder, stored_once
from tarmac.sources.tables import departures, flight_records

KEY = "flight_id"


def _grid_folder(spark: SparkSession, data_dir: str) -> str:
    """State of the grid searches over one data set: rows, fold scores, grids, refits."""
    return job_folder(spark, "tuning", fingerprint(history_fingerprint(spark, data_dir), "folds=5"))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = stored_preparation(spark, data_dir).transform(flight_records(spark, data_dir))
    return prepared.withColumn("fold", splitting.fold_number(KEY))


def _grid(spark: SparkSession, data_dir: str, settings) -> DataFrame:
    return tuning.cross_validate(_rows(spark, data_dir), settings, _grid_folder(spark, data_dir))


def cv_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold RMSE of the elastic net over 5 penalties × 7 mixing weights."""
    return _grid(spark, data_dir, tuning.grid()).select(
        "reg_param", "elastic_net", "avg_rmse", "std_rmse", "is_best")


def cv_grid_search_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same grid, each setting with and without feature standardization."""
    settings = tuning.grid(standardization=(True, False))
    return _grid(spark, data_dir, settings).select(
        "reg_param", "elastic_net", "standardization", "avg_rmse", "std_rmse", "is_best")


def best_model(spark: SparkSession, data_dir: str) -> tuple[LinearRegressionModel, dict]:
    """Refit the best cross-validated setting on all prepared flights (stored)."""
    settings = tuning.grid()
    best = _grid(spark, data_dir, settings).where("is_best").first().asDict()

    def fit(path: str) -> None:
        estimator = models.linear_regression(best["reg_param"], best["elastic_net"], 100, best["standardization"])
        sums = tuning.stored_sums(_rows(spark, data_dir), _grid_folder(spark, data_dir))
        width = stored_preparation(spark, data_dir).feature_width
        tuning.fit_from_sums(estimator, sums, width).write().save(path)

    name = f"best_model-{best['reg_param']}-{best['elastic_net']}-{best['standardization']}"
    folder = stored_once(spark, os.path.join(_grid_folder(spark, data_dir), name), fit)
    return LinearRegressionModel.load(folder), best


def cv_best_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the take-off reports with the refitted best setting; written as a table."""
    model, _ = best_model(spark, data_dir)
    prep = stored_preparation(spark, data_dir)
    reports = prep.prepare_for_scoring(departures(spark, data_dir), keep_col=models.SCORING_VECTOR)
    scored = models.score_nullable(model, reports).select("departure_id", "prediction")
    target = fresh_folder(spark, "scores", "cv_best")
    scored.write.parquet(target)
    return spark.read.parquet(target)


def delay_cv_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, refit the best setting on all prepared flights, and score the reports."""
    grid = cv_grid_search(spark, data_dir)
    n_settings = grid.count()
    best = grid.where("is_best").first()
    scored = cv_best_predict(spark, data_dir)
    return scored.agg(F.count(F.lit(1)).alias("n_scored")).select(
        F.lit(best["reg_param"]).cast("double").alias("best_reg_param"),
        F.lit(best["elastic_net"]).cast("double").alias("best_elastic_net"),
        F.lit(best["avg_rmse"]).cast("double").alias("best_avg_rmse"),
        F.lit(n_settings).cast("int").alias("n_settings"),
        "n_scored")
