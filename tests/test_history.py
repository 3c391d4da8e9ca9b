"""Recent delays, and the flight that brought an aircraft, against searches over all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarmac.operators import history
from tarmac.plans import history as jobs
from tests.compare import assert_same_rows
from tests.flights import edge_rows


def test_recent_delays_equal_sql(spark, sf001):
    assert_same_rows(jobs.recent_delay_features(spark, sf001), sf001, jobs.RECENT_DELAY_FEATURES_SQL)


def test_recent_delays_ignore_the_day_itself_and_later_ones(spark):
    rows = edge_rows(spark)
    got = {r.flight_id: tuple(r)[1:] for r in history.recent_delays(rows).collect()}
    assert got == {1: (None, None, None), 2: (None, None, 10.0), 4: (10.0, None, None), 5: (-5.0, -5.0, None)}
    later = rows.withColumn("ArrDelay", F.when(F.col("flight_id") >= 4, "999").otherwise(F.col("ArrDelay")))
    changed = {r.flight_id: tuple(r)[1:] for r in history.recent_delays(later).collect()}
    assert {k: changed[k] for k in (1, 2, 4)} == {k: got[k] for k in (1, 2, 4)}
    no_date = rows.withColumn("DayofMonth", F.when(F.col("flight_id") == 1, "32").otherwise(F.col("DayofMonth")))
    without = {r.flight_id: tuple(r)[1:] for r in history.recent_delays(no_date).collect()}
    assert without == {1: (None,) * 3, 2: (None,) * 3, 4: (None,) * 3, 5: (-5.0, -5.0, None)}


def test_inbound_flights_equal_sql(spark, sf001):
    assert_same_rows(jobs.inbound_flight_delay(spark, sf001), sf001, jobs.INBOUND_FLIGHT_DELAY_SQL)


def test_inbound_flights_around_midnight_ties_and_round_trips(spark):
    """Made-up flights of one aircraft."""
    given = [  # id, tail, day, origin, dest, scheduled, departure delay, elapsed, arrival, arrival delay
        (1, "n7", 1, "A", "B", "2330", "10", "60", "40", "5"),      # lands at 0:40 on day 2
        (2, " N7 ", 1, "A", "B", "2330", "10", "60", "0040", "6"),  # lands at the same minute
        (3, "N7", 2, "B", "B", "40", "0", "0", "40", "7"),          # would bring itself
        (4, "N7", 2, "B", "C", "39", "0", "60", "140", "8"),        # a minute too early for all
        (5, "N7", 2, "B", "C", "2400", "NA", "60", "140", "9"),     # departure unknown
        (6, "N7", 3, "C", "B", "100", "0", "60", "200", "NA"),      # brought by 4, as 5 never landed
        (7, "000", 3, "B", "C", "300", "0", "60", "400", "0"),
        (8, "N7", 3, "B", "A", "201", "0", "60", "300", "0"),
    ]
    names = ["flight_id", "TailNum", "DayofMonth", "Origin", "Dest", "CRSDepTime", "DepDelay", "ActualElapsedTime", "ArrTime", "ArrDelay"]
    rows = (spark.createDataFrame(given, names).withColumn("DayofMonth", F.col("DayofMonth").cast("string"))
            .withColumns({"Year": F.lit("2008"), "Month": F.lit("5"), "Cancelled": F.lit("0")}))
    got = {r[0]: tuple(r)[1:] for r in history.inbound_flights(rows).collect()}
    none = (None, None, None)
    assert got == {1: none, 2: none, 3: (1, 5, 0), 4: none, 5: none, 6: (4, 8, 1400), 7: none, 8: (6, None, 1)}
