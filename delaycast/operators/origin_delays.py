"""How late an origin runs in the hours before each flight, as a feature for a delay model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.operators.weather_join import clock_minutes
from delaycast.plans.features import DELAY_THRESHOLD
from delaycast.sources.lines import SCAN_FLIGHTS_SQL

LOOKBACK_MINUTES = 180


def recent_origin_delays(flights: DataFrame, lookback_minutes: int = LOOKBACK_MINUTES,
                         threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Departures and late departures at each flight's origin earlier on its day.

    Only flights scheduled more than ``threshold`` minutes before count: whether they left that late
    is known by then, so a flight's own delay never enters its row. Flights are counted per origin,
    day and minute first; the window then passes over at most 1,440 rows of an origin's day, however
    busy the airport is. A departure that is no clock time gets zero counts and counts for nobody.
    """
    time = F.col("scheduled_departure_time")
    is_clock = time.between(0, 2359) & (F.pmod(time, F.lit(100)) < 60)
    timed = flights.select(
        F.col("line_id").alias("flight_line_id"), "origin", "day_of_month",
        F.when(is_clock, clock_minutes(time)).alias("minute"),
        (F.col("departure_delay_minutes") > threshold).alias("late"))
    place = ["origin", "day_of_month", "minute"]
    before = (Window.partitionBy(*place[:2]).orderBy("minute")
              .rangeBetween(-lookback_minutes, -threshold - 1))
    counts = timed.filter("minute IS NOT NULL").groupBy(*place).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if("late").alias("late_flights")).select(
        *place, F.sum("flights").over(before).alias("prior_departures"),
        F.sum("late_flights").over(before).alias("prior_delayed"))
    return timed.join(counts, place, "left").fillna(0, ["prior_departures", "prior_delayed"]).select(
        "flight_line_id", "prior_departures", "prior_delayed",
        F.try_divide("prior_delayed", "prior_departures").alias("prior_delay_share"))


# DuckDB statement of the same result, used by the tests; it reads the raw flight_csv table.
RECENT_ORIGIN_DELAYS_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN scheduled_departure_time BETWEEN 0 AND 2359 AND scheduled_departure_time % 100 < 60
                 THEN scheduled_departure_time // 100 * 60 + scheduled_departure_time % 100 END AS m
  FROM ({SCAN_FLIGHTS_SQL}) WHERE accepted)
SELECT f.line_id AS flight_line_id, count(p.line_id) AS prior_departures,
       count(p.line_id) FILTER (p.departure_delay_minutes > {DELAY_THRESHOLD}) AS prior_delayed,
       CASE WHEN count(p.line_id) > 0 THEN
         count(p.line_id) FILTER (p.departure_delay_minutes > {DELAY_THRESHOLD}) / count(p.line_id)
       END AS prior_delay_share
FROM f LEFT JOIN f p ON p.origin = f.origin AND p.day_of_month = f.day_of_month
                    AND p.m BETWEEN f.m - {LOOKBACK_MINUTES} AND f.m - {DELAY_THRESHOLD + 1}
GROUP BY f.line_id
"""
