"""Job-level laws at the smallest scale: round trips, refusals and stored-model scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.plans import models, preparation
from tarmac.sources.tables import departures, flight_records


def _rows(df):
    return sorted(tuple(r) for r in df.select(
        *[c for c in df.columns if c != "features"],
        F.to_json(F.struct("features")).alias("f")).collect())


def test_score_departures_follows_fm_formula(spark, sf0001):
    scored = {r.departure_id: r.prediction for r in models.score_departures(spark, sf0001).collect()}
    params = models.fm_parameters(spark, sf0001).collect()
    b = [p.value for p in params if p.kind == "intercept"][0]
    width = max(p.slot for p in params if p.kind == "linear") + 1
    w, v = np.zeros(width), np.zeros((width, 8))
    for p in params:
        if p.kind == "linear":
            w[p.slot] = p.value
        elif p.kind == "factor":
            v[p.slot, p.factor] = p.value
    prepared = preparation.apply_preparation_departures(spark, sf0001).collect()
    assert len(scored) == len(prepared) == departures(spark, sf0001).count()
    for r in prepared:
        if r.features is None:
            assert scored[r.departure_id] is None
            continue
        x = r.features.toArray()
        xv = x @ v
        want = b + w @ x + 0.5 * float((xv ** 2 - (v ** 2).T @ (x ** 2)).sum())
        assert abs(scored[r.departure_id] - want) <= 1e-6 * max(1.0, abs(want))


def test_fit_on_train_ignores_test_categories(spark, sf0001):
    out = preparation.prepare_fit_on_train(spark, sf0001)
    raw = flight_records(spark, sf0001).where("Cancelled = '0'")
    split = preparation.train_test_split(spark, sf0001)
    train_tails = {r.TailNum for r in raw.join(split, "flight_id").where("split = 'train'")
                   .select("TailNum").distinct().collect()} - {None}
    test_only = raw.join(split, "flight_id").where("split = 'test'") \
        .where(~F.col("TailNum").isin(list(train_tails)))
    ids = [r.flight_id for r in test_only.select("flight_id").collect()]
    width = 11 + sum(
        raw.join(split, "flight_id").where("split = 'train'").agg(
            *[F.count_distinct(c).alias(c) for c in ("Origin", "Dest", "UniqueCarrier", "TailNum")]
        ).first())
    rows = {r.flight_id: r for r in out.collect()}
    assert {r.features.size for r in rows.values()} == {width}
    tail_start = width - len(train_tails)
    for i in ids:
        vec = rows[i].features.toArray()
        assert not vec[tail_start:].any()


def test_stream_scoring_equals_batch(spark, sf0001):
    from tarmac.plans import streams

    batch = models.score_departures(spark, sf0001)
    stream = streams.score_departures_stream(spark, sf0001)
    again = streams.score_departures_stream(spark, sf0001)
    assert again.count() == stream.count() == batch.count()
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_clean_stream_equals_batch_cleaning(spark, sf0001):
    from tarmac.plans import streams
    from tarmac.streaming.jobs import clean_flights

    stream = streams.clean_flights_stream(spark, sf0001)
    batch = clean_flights(flight_records(spark, sf0001))
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0
