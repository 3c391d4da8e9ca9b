"""Backtests, accuracy after the fact, and the importance of variables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tarmac.operators import importance
from tarmac.operators.drift import distribution_drift


@pytest.mark.parametrize("group_rows", [100_000, 7])
def test_donors_are_a_permutation(spark, monkeypatch, group_rows):
    monkeypatch.setattr(importance, "GROUP_ROWS", group_rows)
    rows = spark.range(500).select(F.col("id").alias("flight_id"), (F.col("id") * 3).alias("v"))
    got = {r.flight_id: r.donor.v for r in importance.with_donor(rows, ["v"], "flight_id").collect()}
    assert Counter(got.values()) == Counter(range(0, 1500, 3))
    assert sum(v == 3 * k for k, v in got.items()) < 10
    again = importance.with_donor(rows.repartition(7), ["v"], "flight_id").collect()
    assert {r.flight_id: r.donor.v for r in again} == got


def test_drift_of_small_tables(spark):
    before = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (None, None)], "x int, s string")
    after = spark.createDataFrame([(3, "b"), (3, "B")], "x int, s string")

    def drift(a, b):
        return {r.variable: tuple(r)[1:] for r in distribution_drift(a, b, ["x"], ["s"]).collect()}

    assert drift(before, after) == {"x": (3, 2, pytest.approx(2 / 3)), "s": (3, 2, pytest.approx(2 / 3))}
    assert drift(before, before.union(before)) == {"x": (3, 6, 0.0), "s": (3, 6, 0.0)}
    assert drift(before, after.limit(0)) == {"x": (3, 0, None), "s": (3, 0, None)}
    assert drift(before.limit(0), after.limit(0)) == {"x": (0, 0, None), "s": (0, 0, None)}
