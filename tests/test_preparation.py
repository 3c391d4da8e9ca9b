"""The preparation on hand-written edge rows, and its plan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.operators import encoding
from tarmac.operators.preparation import PreparationModel, fit_preparation
from tests.flights import edge_rows


def test_vocabularies_and_width(spark):
    model, vocab = fit_preparation(edge_rows(spark))
    assert model.labels == {"Origin": ["ATL", "ORD"], "Dest": ["ORD", "ATL", "DEN"],
                            "UniqueCarrier": ["AA", "DL", "UA"], "TailNum": ["N1", "N2"]}
    assert model.feature_width == 21
    counts = {(r.column, r.value): r.n_rows for r in vocab.collect()}
    assert counts[("TailNum", "N1")] == 2 and ("TailNum", "N9") not in counts


def test_prepared_rows(spark):
    raw = edge_rows(spark)
    model, _ = fit_preparation(raw)
    rows = {r.flight_id: r for r in model.transform(raw).collect()}
    assert sorted(rows) == [1, 2, 4, 5]  # cancelled and '0.00' rows removed
    blocks = {i: [int(s) for s in r.features.toArray().nonzero()[0] if s >= 11]
              for i, r in rows.items()}
    assert blocks == {1: [12, 14, 16, 19], 2: [11, 13, 16, 19], 4: [12, 15, 18, 20],
                      5: [11, 13, 17]}
    assert rows[2].DepTime == 5 and rows[2].ArrDelay == -5
    assert rows[4].ArrDelay == 0 and rows[5].CRSElapsedTime == 0
    assert "TailNum" not in model.transform(raw).columns


def test_sparse_entries_match_vectors(spark):
    raw = edge_rows(spark)
    model, _ = fit_preparation(raw)
    entries = encoding.feature_entries(model.indexed(raw), model.block_sizes, "flight_id")
    listed = {(r.flight_id, r.slot, r.value) for r in entries.collect()}
    from_vectors = set()
    for r in model.transform(raw).collect():
        arr = r.features.toArray()
        from_vectors |= {(r.flight_id, int(i), float(arr[i])) for i in arr.nonzero()[0]}
    assert listed == from_vectors


def test_null_numeric_feature_fails(spark):
    raw = edge_rows(spark, {"TaxiOut": "NA"})
    model, _ = fit_preparation(raw)
    with pytest.raises(Exception):
        model.transform(raw).collect()


def test_forbidden_columns_never_change_features(spark):
    raw = edge_rows(spark)
    model, _ = fit_preparation(raw)
    changed = raw.withColumn("ArrTime", F.lit("1")).withColumn("CarrierDelay", F.lit("99"))
    a = {r.flight_id: r.features for r in model.transform(raw).collect()}
    b = {r.flight_id: r.features for r in model.transform(changed).collect()}
    assert a == b


def test_scoring_gives_null_features_instead_of_failing(spark, tmp_path):
    raw = edge_rows(spark)
    model, vocab = fit_preparation(raw)
    model.save(str(tmp_path / "prep"), vocab)
    loaded = PreparationModel.load(spark, str(tmp_path / "prep"))
    reports = edge_rows(spark, {"TaxiOut": "NA", "Origin": "XXX"}).drop("Cancelled")
    out = {r.flight_id: r.features for r in loaded.prepare_for_scoring(reports).collect()}
    assert len(out) == 6 and out[1] is None
    assert out[3] is None  # its delays are NA
    assert out[6] is not None and out[6].size == 21


def test_preparation_plan_is_one_stage_without_python(spark, sf001):
    from tarmac.sources.tables import read_table

    raw = read_table(spark, sf001, "flight_records")
    model, _ = fit_preparation(raw)
    plan = model.transform(raw)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(Cancelled), EqualTo(Cancelled,0)]" in plan


def test_one_hot_blocks_sum_to_zero_or_one(spark, sf0001):
    from tarmac.sources.tables import flight_records

    raw = flight_records(spark, sf0001)
    model, _ = fit_preparation(raw)
    sizes = [model.block_sizes[c] for c in model.spec.categorical]
    bounds = encoding.block_offsets(sizes, len(model.spec.numeric_features))
    for r in model.transform(raw).select("features").collect():
        x = r.features.toArray()
        for start, k in zip(bounds, sizes):
            assert x[start:start + k].sum() in (0.0, 1.0)
