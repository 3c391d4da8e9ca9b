"""Model laws: converged objective, exported parameters reproduce predictions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.stat import Summarizer
from pyspark.sql import functions as F

from tarmac.operators import models, splitting
from tarmac.operators.preparation import fit_preparation
from tarmac.sources.tables import flight_records


@pytest.fixture(scope="module")
def prepared(spark, sf0001):
    raw = flight_records(spark, sf0001)
    model, _ = fit_preparation(raw)
    df = model.transform(raw).withColumn("split", splitting.split_label("flight_id"))
    return df.cache()


def _objective(df, fitted, lam, alpha):
    n = df.count()
    stats = df.select(Summarizer.metrics("variance").summary(F.col("features")).alias("s"),
                      F.var_pop("ArrDelay").alias("vy")).first()
    sd = np.sqrt(stats.s.variance.toArray() * (n - 1) / n)
    sy = np.sqrt(stats.vy)
    sse = fitted.transform(df).select(F.sum((F.col("ArrDelay") - F.col("prediction")) ** 2)).first()[0]
    beta = fitted.coefficients.toArray() * sd / sy
    return sse / (2 * n) / sy ** 2 + lam / sy * (alpha * np.abs(beta).sum()
                                                  + (1 - alpha) / 2 * (beta ** 2).sum())


def test_linear_fit_is_converged_and_history_ends_at_objective(prepared):
    fitted = models.linear_regression().fit(prepared)
    tight = models.linear_regression(max_iter=500).setTol(1e-12).fit(prepared)
    got, best = _objective(prepared, fitted, 0.3, 0.8), _objective(prepared, tight, 0.3, 0.8)
    assert got <= best * (1 + 1e-3)
    history = fitted.summary.objectiveHistory
    assert len(history) <= 11
    assert abs(history[-1] - got) <= 1e-6 * abs(got)


def test_fm_parameters_reproduce_predictions(spark, prepared, tmp_path):
    train = prepared.where("split = 'train'")
    fm = models.fm_regressor().setMaxIter(5).fit(train)
    fm.write().save(str(tmp_path / "fm"))
    params = models.fm_parameters_from_saved(spark, str(tmp_path / "fm"))
    factors = fm.factors.toArray()
    expected = {("intercept", None, None): fm.intercept}
    expected.update({("linear", i, None): w for i, w in enumerate(fm.linear.toArray())})
    expected.update({("factor", i, k): factors[i, k]
                     for i in range(factors.shape[0]) for k in range(factors.shape[1])})
    assert {(r.kind, r.slot, r.factor): r.value for r in params.collect()} == expected
    b = params.where("kind = 'intercept'").first().value
    width = fm.numFeatures
    w = np.zeros(width)
    v = np.zeros((width, 8))
    for r in params.where("kind != 'intercept'").collect():
        if r.kind == "linear":
            w[r.slot] = r.value
        else:
            v[r.slot, r.factor] = r.value
    assert params.count() == 1 + 9 * width
    for r in fm.transform(prepared.where("split = 'test'")).limit(50).collect():
        x = r.features.toArray()
        xv = x @ v
        want = b + w @ x + 0.5 * float(((xv ** 2) - ((v ** 2).T @ (x ** 2))).sum())
        assert abs(r.prediction - want) <= 1e-6 * max(1.0, abs(want))


def test_gbt_node_table_reproduces_predictions(spark, prepared, tmp_path):
    gbt = models.gbt_regressor().fit(prepared.where("split = 'train'"))
    path = str(tmp_path / "gbt")
    gbt.write().save(path)
    nodes = models.gbt_nodes(spark, gbt, path).collect()
    assert {n.tree for n in nodes} == set(range(5))
    assert max(n.depth for n in nodes) <= 5
    by = {(n.tree, n.node_id): n for n in nodes}
    for r in gbt.transform(prepared.where("split = 'test'")).limit(50).collect():
        x = r.features.toArray()
        total = 0.0
        for t in range(5):
            node = by[(t, 0)]
            while node.slot is not None:
                node = by[(t, node.left_child if x[node.slot] <= node.threshold else node.right_child)]
            total += node.weight * node.prediction
        assert abs(total - r.prediction) <= 1e-9 * max(1.0, abs(total))


def test_scoring_nulls_only_rows_without_features(spark):
    from tarmac.operators.models import SCORING_VECTOR, score_nullable
    from tests.flights import edge_rows

    raw = edge_rows(spark)
    prep, _ = fit_preparation(raw)
    fm = models.fm_regressor().setMaxIter(3).fit(prep.transform(raw))
    reports = edge_rows(spark, {"TaxiOut": "NA"}).drop("Cancelled")
    scored = {r.flight_id: r.prediction for r in score_nullable(
        fm, prep.prepare_for_scoring(reports, keep_col=SCORING_VECTOR)).collect()}
    assert scored[1] is None and scored[3] is None
    assert all(scored[i] is not None for i in (2, 4, 5, 6))
    direct = {r.flight_id: r.prediction for r in fm.transform(prep.transform(raw)).collect()}
    for i in (2, 4, 5):
        assert abs(direct[i] - scored[i]) < 1e-9
