"""Approximate profiles stay within their stated error of the exact values."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tarmac.plans import profiling
from tarmac.sources.tables import flight_records


def test_quantiles_within_rank_tolerance(spark, sf001):
    approx = profiling.numeric_quantiles_approx(spark, sf001).collect()
    prepared = profiling.prepared_flights(spark, sf001)
    values = {c: np.sort(np.array([r[0] for r in prepared.select(F.col(c).cast("double"))
                                   .where(F.col(c).isNotNull()).collect()]))
              for c in profiling.PROFILED}
    by_col: dict[str, list] = {}
    for r in approx:
        v = values[r.column]
        n = len(v)
        lo, hi = np.searchsorted(v, r.value, "left"), np.searchsorted(v, r.value, "right")
        target = r.q * n
        assert r.value in v
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
        by_col.setdefault(r.column, []).append((r.q, r.value))
    for pairs in by_col.values():
        ordered = [v for _, v in sorted(pairs)]
        assert ordered == sorted(ordered)


def test_cardinality_within_tolerance(spark, sf001):
    approx = {r.column: r for r in profiling.category_cardinality_approx(spark, sf001).collect()}
    kept = flight_records(spark, sf001).where("Cancelled = '0'")
    exact = kept.agg(*[F.count_distinct(c).alias(c) for c in approx]).first().asDict()
    for c, r in approx.items():
        bound = 1 if exact[c] < 20 else 0.05 * exact[c]
        assert abs(r.approx_distinct - exact[c]) <= bound
    widths = {r.estimated_width for r in approx.values()}
    assert widths == {11 + sum(r.approx_distinct for r in approx.values())}
