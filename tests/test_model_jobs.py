"""Laws that the model jobs' results obey, over the smallest data folder."""

from __future__ import annotations

import math

import pytest

from tarmac.plans import models, tuning


def _rmse(rows) -> float:
    return math.sqrt(sum((r.ArrDelay - r.prediction) ** 2 for r in rows) / len(rows))


@pytest.fixture(scope="module")
def mean_rmse(spark, sf0001):
    return models.baseline_mean_rmse(spark, sf0001).first().rmse


def test_linear_report_residuals_and_metrics_agree(spark, sf0001):
    residuals = models.linear_residuals(spark, sf0001).collect()
    assert all(abs(r.ArrDelay - r.prediction - r.residual) < 1e-9 for r in residuals)
    metrics = models.linear_training_metrics(spark, sf0001).first()
    assert metrics.n == len(residuals)
    assert abs(metrics.rmse - _rmse(residuals)) < 1e-6
    report = models.model_report_sink(spark, sf0001)
    n_items = report.count()
    values = {r["item"]: r.value for r in report.where("item IN ('rmse', 'r2', 'intercept')").collect()}
    assert abs(values["rmse"] - metrics.rmse) < 1e-9 and abs(values["r2"] - metrics.r2) < 1e-9
    assert models.model_report_sink(spark, sf0001).count() == n_items


def test_test_split_predictions_beat_the_mean(spark, sf0001, mean_rmse):
    linear = models.linear_fit_predict(spark, sf0001).collect()
    scaled = models.fm_scaled_fit_predict(spark, sf0001).collect()
    assert {r.flight_id for r in linear} == {r.flight_id for r in scaled}
    assert _rmse(linear) < mean_rmse and _rmse(scaled) < mean_rmse


def test_tuning_serves_the_best_setting(spark, sf0001):
    job = tuning.delay_cv_tuning_job(spark, sf0001).first()
    best = tuning.cv_grid_search(spark, sf0001).where("is_best").first()
    assert (job.best_reg_param, job.best_elastic_net, job.n_settings) == (best.reg_param, best.elastic_net, 35)
    assert tuning.cv_best_predict(spark, sf0001).count() == job.n_scored
