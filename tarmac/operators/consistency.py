"""Rules that the fields of one flight record must keep among themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.dates import flight_date, minute_of_day
from tarmac.functions.numbers import lenient_int

#: Each rule with the columns that it needs.
RULES = {
    "weekday": ("Year", "Month", "DayofMonth", "DayOfWeek"),
    "departure": ("DepTime", "CRSDepTime", "DepDelay"),
    "elapsed": ("ActualElapsedTime", "TaxiOut", "AirTime", "TaxiIn"),
    "arrival": ("ArrDelay", "DepDelay", "ActualElapsedTime", "CRSElapsedTime"),
    "causes": ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay", "ArrDelay"),
}


def _number(column: str) -> Column:
    return lenient_int(column).cast("long")


def _sum(*columns: str) -> Column:
    return sum((_number(c) for c in columns[1:]), _number(columns[0]))


def rule_results() -> dict[str, Column]:
    """Per rule, whether a record keeps it; null where one of its columns can't be read.

    Clock times are compared within a day, whatever the date.  Numbers that give no calendar
    date or clock time break the rule that reads them.
    """
    holds = {
        "weekday": F.weekday(flight_date()) + 1 == _number("DayOfWeek"),
        "departure": F.pmod(minute_of_day("CRSDepTime") + _number("DepDelay") - minute_of_day("DepTime"), F.lit(1440)) == 0,
        "elapsed": _number("ActualElapsedTime") == _sum("TaxiOut", "AirTime", "TaxiIn"),
        "arrival": _number("ArrDelay") - _number("DepDelay") == _number("ActualElapsedTime") - _number("CRSElapsedTime"),
        "causes": _sum(*RULES["causes"][:-1]) == _number("ArrDelay"),
    }
    readable = {rule: ~F.greatest(*[_number(c).isNull() for c in columns]) for rule, columns in RULES.items()}
    return {rule: F.when(readable[rule], F.coalesce(holds[rule], F.lit(False))) for rule in RULES}


def broken_rules(records: DataFrame) -> DataFrame:
    """The records that break a rule, with the names of those rules in ``broken``."""
    names = [F.when(~kept, F.lit(rule)) for rule, kept in rule_results().items()]
    return records.withColumn("broken", F.array_compact(F.array(*names))).where(F.size("broken") > 0)


def rule_counts(records: DataFrame) -> DataFrame:
    """``source_file, rule, n_checked, n_broken``: one row per extract file and rule."""
    results = records.select("source_file", *[kept.alias(rule) for rule, kept in rule_results().items()])
    counts = results.groupBy("source_file").agg(*[
        F.struct(F.lit(rule).alias("rule"), F.count(rule).alias("n_checked"), F.count_if(~F.col(rule)).alias("n_broken")).alias(rule) for rule in RULES])
    return counts.select("source_file", F.inline(F.array(*RULES)))
