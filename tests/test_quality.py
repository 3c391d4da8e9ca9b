"""Data-quality jobs against brute-force counts on small made-up rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tarmac.operators import consistency
from tarmac.plans.quality import late_records_counts, repeated_records_counts, route_delays
from tarmac.spec import EXTRACT_COLUMNS
from tests.flights import edge_rows


def _delivered(spark):
    """Edge rows delivered in January, then partly again in February and March:
    flight 1 three times in all (a group of copies), flight 5 (null TailNum) twice."""
    base = edge_rows(spark)
    jan = base.withColumn("source_file", F.lit("ontime_2008_01.csv")).withColumn(
        "loaded_at", F.lit("2008-02-01 00:00:00").cast("timestamp"))
    feb = base.where("flight_id IN (1, 5)").withColumn("flight_id", F.col("flight_id") + 100) \
        .withColumn("source_file", F.lit("ontime_2008_02.csv")) \
        .withColumn("loaded_at", F.lit("2008-03-01 00:00:00").cast("timestamp"))
    mar = base.where("flight_id = 1").withColumn("flight_id", F.lit(300).cast("bigint")) \
        .withColumn("source_file", F.lit("ontime_2008_03.csv")) \
        .withColumn("loaded_at", F.lit("2008-04-01 00:00:00").cast("timestamp"))
    return jan.unionByName(feb).unionByName(mar)


def _brute_repeats(rows):
    seen, out = set(), Counter()
    totals = Counter(r.source_file for r in rows)
    for r in sorted(rows, key=lambda r: (r.loaded_at, r.flight_id)):
        key = tuple(r[c] for c in EXTRACT_COLUMNS)
        if key in seen:
            out[r.source_file] += 1
        seen.add(key)
    return {f: (totals[f], out[f]) for f in totals}


def test_repeated_records(spark):
    raw = _delivered(spark)
    got = {r.source_file: (r.n_rows, r.n_repeated) for r in repeated_records_counts(raw).collect()}
    assert got == _brute_repeats(raw.collect())
    assert got == {"ontime_2008_01.csv": (6, 0), "ontime_2008_02.csv": (2, 2),
                   "ontime_2008_03.csv": (1, 1)}


def test_late_records(spark):
    got = {r.source_file: (r.n_rows, r.n_late, r.max_lag_months)
           for r in late_records_counts(_delivered(spark)).collect()}
    assert got == {"ontime_2008_01.csv": (6, 0, 0), "ontime_2008_02.csv": (2, 2, 1),
                   "ontime_2008_03.csv": (1, 1, 2)}


def test_route_delays_ignore_missing(spark):
    rows = {(r.Origin, r.Dest): r for r in route_delays(edge_rows(spark)).collect()}
    assert set(rows) == {("ORD", "ATL"), ("ATL", "ORD"), ("ORD", "DEN")}
    atl_ord = rows[("ATL", "ORD")]
    assert atl_ord.n_flights == 2 and atl_ord.n_delay == 2 and atl_ord.mean_arr_delay == -1.5
    ord_den = rows[("ORD", "DEN")]
    assert ord_den.n_flights == 1 and ord_den.n_delay == 0 and ord_den.mean_arr_delay is None
    assert ord_den.mean_dep_delay == 40.0


def test_contradicting_records(spark):
    """Made-up changes to one record, each with the rules that it breaks."""
    def broken(**replace):
        found = consistency.broken_rules(edge_rows(spark, replace)).where("flight_id = 1").collect()
        return set(found[0].broken) if found else set()

    assert broken() == set() and broken(DepTime="0905.0", DayOfWeek=" 1 ") == set()
    assert broken(DayofMonth="8") == broken(Month="13") == {"weekday"}
    assert broken(DepTime="2405") == broken(DepTime="865") == {"departure"}
    assert broken(DepTime="2400", CRSDepTime="2355") == set()
    assert broken(TaxiIn="6") == {"elapsed"} and broken(TaxiIn="NA") == set()
    assert broken(ArrDelay="11") == {"arrival"}
    causes = dict(CarrierDelay="4", WeatherDelay="0", NASDelay="6", SecurityDelay="0", LateAircraftDelay="0")
    assert broken(**causes) == set() and broken(**causes | {"NASDelay": "5"}) == {"causes"}
    counts = {r.rule: (r.n_checked, r.n_broken) for r in consistency.rule_counts(edge_rows(spark, causes)).collect()}
    assert set(counts) == set(consistency.RULES) and counts["causes"] == (1, 0) and counts["weekday"] == (6, 0)
    assert consistency.rule_counts(edge_rows(spark).limit(0)).count() == 0
