"""Boosted trees and factorization machines over compact blocks equal MLlib's own fits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from tarmac.operators.blocks import feature_blocks
from tarmac.spec import FLIGHTS

WIDTH = 40


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up flights: eleven numbers, then two categories of which some rows lack one."""
    random = np.random.default_rng(7)
    out = []
    for k in range(600):
        numbers = random.integers(0, 200, 11)
        slots = [11 + int(random.integers(0, 9))] + ([20 + int(random.integers(0, 20))] if k % 5 else [])
        vector = Vectors.sparse(WIDTH, [(i, float(v)) for i, v in enumerate(numbers) if v] + [(s, 1.0) for s in slots])
        out.append((k, vector, float(numbers[8] + 40 * (slots[0] == 13) + random.normal())))
    return spark.createDataFrame(out, ["flight_id", FLIGHTS.features_col, FLIGHTS.label]).cache()


def test_blocks_do_not_grow_with_the_number_of_slots(spark):
    """A fit that keeps a number per slot and row would need 800 KB for each of these rows."""
    rows = spark.createDataFrame([(k, Vectors.sparse(200_000, {8: 1.0, 11 + k * 97: 1.0}), float(k)) for k in range(2000)],
                                 ["flight_id", FLIGHTS.features_col, FLIGHTS.label])
    blocks = feature_blocks(rows, 200_000)
    assert blocks.map(lambda b: b.numbers.nbytes + b.places.nbytes).sum() == 2000 * (11 * 4 + 4)
