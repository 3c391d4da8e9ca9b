"""What was known of earlier flights when a flight took off, as inputs for delay models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.dates import flight_date, minute_of_day
from tarmac.functions.numbers import lenient_int
from tarmac.operators.cleaning import filter_not_cancelled
from tarmac.session import fresh_folder, materialize

#: Columns by which recent delays are averaged, and the names of the results.
RECENT = {"Origin": "origin_delay", "Dest": "dest_delay", "UniqueCarrier": "carrier_delay"}


def recent_delays(records: DataFrame, groups: Mapping[str, str] = RECENT, days: int = 7) -> DataFrame:
    """``flight_id`` and, per group, the mean arrival delay on the ``days`` days before a flight.

    Delays are first summed per group and day, which combines a hub's flights before they are
    shuffled; only these sums, a row per group and day, are read over time.  Flights that were
    cancelled have no row.  A mean over no readable delay is null, and so are all means of a
    flight without a calendar date, which counts for no other flight either.
    """
    flights = filter_not_cancelled(records).select("flight_id", *groups, flight_date().alias("date"), lenient_int("ArrDelay").alias("delay"))
    keys = F.array(*[F.struct(F.lit(out).alias("name"), F.col(c).alias("code")) for c, out in groups.items()])
    daily = (flights.where("date is not null").select("date", "delay", F.inline(keys))
             .groupBy("name", "code", "date").agg(F.sum("delay").alias("total"), F.count("delay").alias("n")))
    before = Window.partitionBy("name", "code").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    means = materialize(daily.select("name", "code", "date", (F.sum("total").over(before) / F.sum("n").over(before)).alias("mean"))
                        .where("mean is not null"), fresh_folder(records.sparkSession, "recent-delays"))
    out = flights.drop("delay")
    for c, name in groups.items():
        found = means.where(F.col("name") == name).select(F.col("code").alias(c), "date", F.col("mean").alias(name))
        out = out.join(found, [c, "date"], "left")
    return out.select("flight_id", *groups.values())


def with_moments(flights: DataFrame) -> DataFrame:
    """Add ``departed`` and ``landed``, in minutes since 1970 by the local clock.

    Only the clock time of a landing is recorded.  Its day is the one that brings it closest
    to the departure plus the elapsed time, or the earlier of two that are equally close.
    """
    departed = F.unix_date(flight_date()).cast("long") * 1440 + minute_of_day("CRSDepTime") + lenient_int("DepDelay")
    expected = F.col("departed") + lenient_int("ActualElapsedTime")
    late = F.pmod(minute_of_day("ArrTime") - expected + 720, F.lit(1440)) - 720
    return flights.withColumn("departed", departed).withColumn("landed", expected + late)


def inbound_flights(records: DataFrame) -> DataFrame:
    """``flight_id, inbound_id, inbound_delay, ground_minutes``: the flight that brought the aircraft.

    That is the latest of the aircraft's other flights to land at the airport by the time of
    departure, and of several at once the one with the smallest id.  Landings and departures
    of an aircraft at an airport are read once, in order of time, so no pairs are formed.

    Aircraft are compared without case and outer white space.  Flights without a registration
    (null, empty or zeros) or a known departure have nulls; cancelled ones have no row.
    """
    tail = F.upper(F.regexp_replace("TailNum", r"^\s+|\s+$", ""))
    flights = with_moments(filter_not_cancelled(records)).select(
        "flight_id", "Origin", "Dest", F.when(~tail.rlike("^0*$"), tail).alias("tail"), "departed", "landed", lenient_int("ArrDelay").alias("delay"))
    landing = F.struct(F.col("flight_id").alias("id"), "delay", F.col("landed").alias("at"))
    known = F.col("tail").isNotNull() & F.col("departed").isNotNull()
    landings = (flights.where("tail is not null and landed is not null and Dest is not null")
                .select("tail", F.col("Dest").alias("airport"), F.col("landed").alias("at"), F.lit(0).alias("kind"), "flight_id", landing.alias("landing")))
    departures = (flights.where(known & F.col("Origin").isNotNull())
                  .select("tail", F.col("Origin").alias("airport"), F.col("departed").alias("at"), F.lit(1).alias("kind"), "flight_id",
                          F.lit(None).cast(landings.schema["landing"].dataType).alias("landing")))
    order = Window.partitionBy("tail", "airport").orderBy("at", "kind", F.desc("flight_id"))
    last = F.last("landing", ignorenulls=True)
    seen = (landings.unionByName(departures)
            .withColumn("before", last.over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("latest", F.last(F.when(F.col("kind") == 0, F.struct("landing", "before")), ignorenulls=True)
                        .over(order.rowsBetween(Window.unboundedPreceding, 0))).where("kind = 1"))
    inbound = F.when(F.col("latest.landing.id") == F.col("flight_id"), F.col("latest.before")).otherwise(F.col("latest.landing"))
    found = seen.withColumn("inbound", inbound).select(
        "flight_id", F.col("inbound.id").alias("inbound_id"), F.col("inbound.delay").alias("inbound_delay"),
        (F.col("at") - F.col("inbound.at")).alias("ground_minutes"))
    none = [F.lit(None).cast(t).alias(c) for c, t in found.dtypes[1:]]
    return found.unionByName(flights.where(~known | F.col("Origin").isNull()).select("flight_id", *none))
