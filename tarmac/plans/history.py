"""Jobs that give flights what was known of earlier flights at take-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import history
from tarmac.plans.sqltext import flight_date_sql, lenient_int_sql, minute_sql
from tarmac.sources.tables import flight_records


def recent_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept flight, the mean delay of its airports and carrier in the week before its date."""
    return history.recent_delays(flight_records(spark, data_dir))


def _recent_sql(column: str, name: str) -> str:
    return (f"(SELECT sum(d.total) / sum(d.n) FROM (SELECT {column} AS code, date, sum(delay) AS total, count(delay) AS n "
            f"FROM flights GROUP BY 1, 2) d WHERE d.code = f.{column} AND d.date BETWEEN f.date - 7 AND f.date - 1) AS {name}")


RECENT_DELAY_FEATURES_SQL = f"""
WITH flights AS (
  SELECT flight_id, Origin, Dest, UniqueCarrier, {flight_date_sql()} AS date, {lenient_int_sql('ArrDelay')} AS delay
  FROM flight_records WHERE Cancelled = '0')
SELECT flight_id, {', '.join(_recent_sql(c, n) for c, n in history.RECENT.items())}
FROM flights f"""


def inbound_flight_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept flight, the arrival delay of the flight that brought its aircraft."""
    return history.inbound_flights(flight_records(spark, data_dir))


INBOUND_FLIGHT_DELAY_SQL = rf"""
WITH kept AS (
  SELECT flight_id, Origin, Dest, nullif(ltrim(upper(regexp_replace(TailNum, '^\s+|\s+$', '', 'g')), '0'), '') AS used,
         upper(regexp_replace(TailNum, '^\s+|\s+$', '', 'g')) AS tail, {lenient_int_sql('ArrDelay')} AS delay,
         date_diff('day', DATE '1970-01-01', {flight_date_sql()}) * 1440 + {minute_sql('CRSDepTime')} + {lenient_int_sql('DepDelay')} AS departed,
         {lenient_int_sql('ActualElapsedTime')} AS elapsed, {minute_sql('ArrTime')} AS clock
  FROM flight_records WHERE Cancelled = '0'),
days AS (SELECT *, unnest([-1, 0, 1]) + (departed + elapsed) // 1440 AS day FROM kept WHERE used IS NOT NULL),
landings AS (
  SELECT flight_id, tail, Dest, delay,
         arg_min(day * 1440 + clock, abs(day * 1440 + clock - departed - elapsed) * 10 + day - (departed + elapsed) // 1440) AS landed
  FROM days GROUP BY ALL),
pairs AS (
  SELECT d.flight_id, l.flight_id AS inbound_id, l.delay AS inbound_delay, d.departed - l.landed AS ground_minutes,
         row_number() OVER (PARTITION BY d.flight_id ORDER BY l.landed DESC, l.flight_id) AS place
  FROM kept d JOIN landings l ON l.tail = d.tail AND l.Dest = d.Origin AND l.landed <= d.departed AND l.flight_id <> d.flight_id)
SELECT k.flight_id, inbound_id, inbound_delay, ground_minutes FROM kept k LEFT JOIN pairs p ON p.flight_id = k.flight_id AND place = 1"""
