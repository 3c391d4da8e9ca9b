"""Model jobs: fit, describe, score and evaluate the delay regressors.

Fitted models are stored under the job state folder, keyed by the identity of
the data folder, and loaded by every job that needs "the" model.  So the
coefficients, residuals, report and scores of one model always agree, and
scoring jobs never refit.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import FMRegressionModel, GBTRegressionModel, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import evaluation, models, splitting
from tarmac.operators.boosted_trees import fit_boosted_trees
from tarmac.operators.factorization import fit_factorization_machine
from tarmac.operators.refresh import RefreshedModel
from tarmac.plans.preparation import history_fingerprint, prepared_flights, stored_preparation
from tarmac.plans.sqltext import PREPARED_NUMBERS_CTE, bucket_sql
from tarmac.session import fingerprint, fresh_folder, job_folder, persisted, rows_to_fit, stored_once
from tarmac.sources.tables import FLIGHT_RECORDS, departures, flight_records, table_path
from tarmac.spec import FLIGHTS

KEY = "flight_id"
LABEL = FLIGHTS.label


def prepared_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared flights (stored preparation) with their train/test assignment."""
    return prepared_flights(spark, data_dir).withColumn("split", splitting.split_label(KEY))


def model_folder(spark: SparkSession, data_dir: str, name: str, estimator) -> str:
    """Where a model lives: named by its flight records and by every setting of its fit."""
    stages = estimator.getStages() if isinstance(estimator, Pipeline) else [estimator]
    settings = [sorted((p.name, str(v)) for p, v in s.extractParamMap().items()) for s in stages]
    return job_folder(spark, "models", name, history_fingerprint(spark, data_dir), fingerprint(*settings))


def stored_linear(spark: SparkSession, data_dir: str,
                  prepared: DataFrame | None = None) -> tuple[LinearRegressionModel, str]:
    """Elastic net (0.3, 0.8, at most 10 iterations) on all prepared flights, stored
    with its objective history."""
    estimator = models.linear_regression()

    def fit(path: str) -> None:
        rows = prepared if prepared is not None else prepared_with_split(spark, data_dir)
        with persisted(rows_to_fit(rows.select(KEY, LABEL, FLIGHTS.features_col))) as cached:
            fitted = estimator.fit(cached)
        fitted.write().save(os.path.join(path, "model"))
        models.objective_history(spark, fitted).write.parquet(os.path.join(path, "history"))

    folder = stored_once(spark, model_folder(spark, data_dir, "linear", estimator), fit)
    return LinearRegressionModel.load(os.path.join(folder, "model")), folder


def stored_gbt(spark: SparkSession, data_dir: str,
               prepared: DataFrame | None = None) -> tuple[GBTRegressionModel, str]:
    """Five boosted trees fitted on the training split, stored for reuse."""
    estimator = models.gbt_regressor()

    def fit(path: str) -> None:
        rows = prepared if prepared is not None else prepared_with_split(spark, data_dir)
        width = stored_preparation(spark, data_dir).feature_width
        fit_boosted_trees(estimator, rows.where(F.col("split") == "train"), width).write().save(path)

    path = stored_once(spark, model_folder(spark, data_dir, "gbt", estimator), fit)
    return GBTRegressionModel.load(path), path


def stored_fm(spark: SparkSession, data_dir: str,
              prepared: DataFrame | None = None) -> tuple[FMRegressionModel, str]:
    """The factorization machine fitted on the training split, stored for reuse."""
    estimator = models.fm_regressor()

    def fit(path: str) -> None:
        rows = prepared if prepared is not None else prepared_with_split(spark, data_dir)
        width = stored_preparation(spark, data_dir).feature_width
        fit_factorization_machine(estimator, rows.where(F.col("split") == "train"), width).write().save(path)

    path = stored_once(spark, model_folder(spark, data_dir, "fm", estimator), fit)
    return FMRegressionModel.load(path), path


# Linear model on all prepared rows.

def linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients per slot and the intercept (slot -1) of the stored elastic net."""
    model, _ = stored_linear(spark, data_dir)
    return models.linear_coefficients(spark, model)


def linear_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The elastic net after taking up each extract file that is new, in the form of ``linear_fit``."""
    folder = job_folder(spark, "refresh", fingerprint(table_path(data_dir.rstrip("/"), FLIGHT_RECORDS)))
    return RefreshedModel(spark, folder).refresh(flight_records(spark, data_dir)).select("slot", "coefficient")


def linear_objective_history(spark: SparkSession, data_dir: str) -> DataFrame:
    _, folder = stored_linear(spark, data_dir)
    return spark.read.parquet(os.path.join(folder, "history"))


def linear_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label minus prediction for every prepared flight under the stored elastic net."""
    model, _ = stored_linear(spark, data_dir)
    scored = model.transform(prepared_with_split(spark, data_dir))
    return scored.select(KEY, LABEL, "prediction",
                         (F.col(LABEL) - F.col("prediction")).alias("residual"))


def linear_training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and R² of the stored elastic net on its own training rows."""
    model, _ = stored_linear(spark, data_dir)
    scored = model.transform(prepared_with_split(spark, data_dir))
    return evaluation.regression_metrics(scored, LABEL).select("n", "rmse", "r2")


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The elastic net's report as ``item, slot, value`` rows, each value once."""
    model, folder = stored_linear(spark, data_dir)
    coef = models.linear_coefficients(spark, model)
    history = spark.read.parquet(os.path.join(folder, "history"))
    metrics = linear_training_metrics(spark, data_dir)
    return (coef.where("slot >= 0").select(F.lit("coefficient").alias("item"), "slot",
                                           F.col("coefficient").alias("value"))
            .unionByName(coef.where("slot = -1").select(
                F.lit("intercept").alias("item"), F.lit(None).cast("int").alias("slot"),
                F.col("coefficient").alias("value")))
            .unionByName(history.agg(F.max("iteration").cast("double").alias("value")).select(
                F.lit("total_iterations").alias("item"), F.lit(None).cast("int").alias("slot"),
                "value"))
            .unionByName(history.select(F.lit("objective").alias("item"),
                                        F.col("iteration").alias("slot"),
                                        F.col("objective").alias("value")))
            .unionByName(metrics.selectExpr(
                "stack(2, 'rmse', CAST(NULL AS INT), rmse, 'r2', CAST(NULL AS INT), r2) "
                "AS (item, slot, value)")))


def model_report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report table and read it back.

    A rerun replaces the report of the same data rather than adding to it; the
    folder is this library's own report location under the state root.
    """
    target = job_folder(spark, "reports", "linear", history_fingerprint(spark, data_dir))
    model_report(spark, data_dir).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def stored_split_linear(spark: SparkSession, data_dir: str) -> LinearRegressionModel:
    """The elastic net fitted on the training split only, stored for reuse."""
    estimator = models.linear_regression()

    def fit(path: str) -> None:
        train = prepared_with_split(spark, data_dir).where(F.col("split") == "train")
        with persisted(rows_to_fit(train.select(KEY, LABEL, FLIGHTS.features_col))) as cached:
            estimator.fit(cached).write().save(path)

    return LinearRegressionModel.load(stored_once(spark, model_folder(spark, data_dir, "split_linear", estimator), fit))


def linear_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net fitted on the training split only, predicting the test split."""
    test = prepared_with_split(spark, data_dir).where(F.col("split") == "test")
    return stored_split_linear(spark, data_dir).transform(test).select(KEY, LABEL, "prediction")


# Boosted trees and factorization machine on the training split.

def gbt_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = stored_gbt(spark, data_dir)
    test = prepared_with_split(spark, data_dir).where(F.col("split") == "test")
    return model.transform(test).select(KEY, LABEL, "prediction")


def gbt_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    model, path = stored_gbt(spark, data_dir)
    return models.gbt_nodes(spark, model, path)


def fm_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = stored_fm(spark, data_dir)
    test = prepared_with_split(spark, data_dir).where(F.col("split") == "test")
    return model.transform(test).select(KEY, LABEL, "prediction")


def stored_scaled_fm(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The factorization machine on standardized numbers, stored with its scaling."""
    prepared = prepared_with_split(spark, data_dir)
    width = stored_preparation(spark, data_dir).feature_width
    estimator = models.scaled_fm_regressor(width)

    def fit(path: str) -> None:
        *scaling, machine = estimator.getStages()
        with persisted(rows_to_fit(prepared.where(F.col("split") == "train").select(KEY, LABEL, FLIGHTS.features_col))) as train:
            scaled = Pipeline(stages=scaling).fit(train)
            fitted = fit_factorization_machine(machine, scaled.transform(train), width)
        PipelineModel([*scaled.stages, fitted]).write().save(path)

    return PipelineModel.load(stored_once(spark, model_folder(spark, data_dir, "scaled_fm", estimator), fit))


def fm_scaled_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of the factorization machine on standardized numeric features."""
    test = prepared_with_split(spark, data_dir).where(F.col("split") == "test")
    return stored_scaled_fm(spark, data_dir).transform(test).select(KEY, LABEL, "prediction")


def fm_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept, linear weights and factors of the stored factorization machine."""
    _, path = stored_fm(spark, data_dir)
    return models.fm_parameters_from_saved(spark, path)


def score_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict arrival delay for take-off reports with the stored preparation and FM.

    Reports with a null feature vector get a null prediction.  Predictions are
    written as a table and read back.
    """
    prep = stored_preparation(spark, data_dir)
    model, _ = stored_fm(spark, data_dir)
    reports = prep.prepare_for_scoring(departures(spark, data_dir), keep_col=models.SCORING_VECTOR)
    scored = models.score_nullable(model, reports).select("departure_id", "reported_at", "prediction")
    target = fresh_folder(spark, "scores", "departures")
    scored.write.parquet(target)
    return spark.read.parquet(target)


# Evaluation of scored tables.

def regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the naive forecast ArrDelay = DepDelay over the prepared flights."""
    prepared = prepared_flights(spark, data_dir)
    return evaluation.rmse(prepared.withColumn("naive", F.col("DepDelay").cast("double")),
                           LABEL, "naive")


REGRESSION_RMSE_SQL = f"""
WITH {PREPARED_NUMBERS_CTE}
SELECT count(*) AS n, sqrt(avg(power(ArrDelay - DepDelay, 2))) AS rmse
FROM prepared WHERE DepDelay IS NOT NULL"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = prepared_flights(spark, data_dir)
    return evaluation.regression_metrics(
        prepared.withColumn("naive", F.col("DepDelay").cast("double")), LABEL, "naive")


REGRESSION_METRICS_SQL = f"""
WITH {PREPARED_NUMBERS_CTE},
s AS (SELECT CAST(ArrDelay AS DOUBLE) AS y, CAST(DepDelay AS DOUBLE) AS p FROM prepared
      WHERE DepDelay IS NOT NULL)
SELECT count(*) AS n, sqrt(avg(power(y - p, 2))) AS rmse, avg(power(y - p, 2)) AS mse,
       avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum(power(y - p, 2)) / (var_pop(y) * count(*)) END AS r2
FROM s"""


def baseline_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of predicting the training mean of the label."""
    prepared = prepared_with_split(spark, data_dir).select(KEY, LABEL, "split")
    return evaluation.mean_baseline(prepared.where(F.col("split") == "train"),
                                    prepared.where(F.col("split") == "test"), LABEL)


BASELINE_MEAN_RMSE_SQL = f"""
WITH {PREPARED_NUMBERS_CTE},
s AS (SELECT CAST(ArrDelay AS DOUBLE) AS y, {bucket_sql('flight_id')} < 7000 AS is_train
      FROM prepared),
m AS (SELECT count(*) AS n_train, avg(y) AS train_mean FROM s WHERE is_train)
SELECT m.n_train, (SELECT count(*) FROM s WHERE NOT is_train) AS n_test, m.train_mean,
       (SELECT sqrt(avg(power(y - m.train_mean, 2))) FROM s WHERE NOT is_train) AS rmse
FROM m"""
