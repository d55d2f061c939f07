"""What flights did after all: delays by carrier against their peers, and answers against the truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions.text import clean, parse_int
from delaycast.operators.feed import SUBMITTED
from delaycast.plans.features import DELAY_THRESHOLD
from delaycast.plans.flight_store import LOAD_FLIGHTS_SQL
from delaycast.schemas import PREDICTION_COLUMNS

_LATE = f"departure_delay_minutes > {DELAY_THRESHOLD}"


def carrier_excess_delays(records: DataFrame) -> DataFrame:
    """Late flights of each carrier and origin, and how many its peers' share of delays would give.

    Peers are all flights from the origin in the same hour of the same day: they share airport, weather
    and traffic, so a ``ratio`` above 1 is the carrier's own. Flights are counted by carrier, origin, day
    and hour before anything else, so a hub's rows never meet in one task.
    """
    time = F.col("scheduled_departure_time")
    timed = records.filter(time.between(0, 2359) & (time % 100 < 60))
    cells = timed.groupBy("carrier", "origin", "day_of_month", F.floor(time / 100).alias("hour")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(F.expr(_LATE)).alias("delayed"))
    peers = Window.partitionBy("origin", "day_of_month", "hour")
    share = F.sum("delayed").over(peers) / F.sum("flights").over(peers)
    totals = cells.withColumn("expected", F.col("flights") * share).groupBy("carrier", "origin").agg(
        F.sum("flights").alias("flights"), F.sum("delayed").alias("delayed"),
        F.sum("expected").alias("expected_delayed"))
    return totals.withColumn("ratio", F.try_divide("delayed", "expected_delayed"))


_FLIGHT = ["day_of_month", "carrier", "origin", "destination", "scheduled_departure_time"]


def submission_outcomes(predictions: DataFrame, records: DataFrame) -> DataFrame:
    """The prediction told for each submitted flight beside the delay of the flights it can mean.

    A submission names no flight number. ``true_label`` is known only if all ``matching_flights`` left
    late or none did.
    """
    told = predictions.filter(F.col("streamed") == SUBMITTED).select(*PREDICTION_COLUMNS).distinct()
    numbers = ("day_of_month", "scheduled_departure_time")
    keyed = told.withColumns({f"_{c}": parse_int(clean(c)) if c in numbers else clean(c) for c in _FLIGHT})
    truth = records.groupBy(*[F.col(c).alias(f"_{c}") for c in _FLIGHT]).agg(
        F.count(F.lit(1)).alias("_flights"), F.count_if(F.expr(_LATE)).alias("_late"))
    label = (F.when(F.col("_late") == F.col("_flights"), 1.0).when(F.col("_late") == 0, 0.0))
    return keyed.join(truth, [f"_{c}" for c in _FLIGHT], "left").withColumn("true_label", label).select(
        "row_id", *_FLIGHT[:4], "scheduled_departure_time", "prediction",
        F.coalesce("_flights", F.lit(0)).alias("matching_flights"), "true_label",
        F.when(F.col("prediction") == F.col("true_label"), "Correct")
        .when(F.col("prediction") != F.col("true_label"), "Incorrect").alias("verdict"))


# DuckDB statements of the same results, used by the tests.
CARRIER_EXCESS_DELAYS_SQL = f"""
WITH r AS (SELECT *, scheduled_departure_time // 100 AS hour,
                  coalesce(departure_delay_minutes > {DELAY_THRESHOLD}, false)::INT AS late
           FROM ({LOAD_FLIGHTS_SQL})
           WHERE scheduled_departure_time BETWEEN 0 AND 2359 AND scheduled_departure_time % 100 < 60),
p AS (SELECT *, avg(late) OVER (PARTITION BY origin, day_of_month, hour) AS share FROM r)
SELECT carrier, origin, count(*) AS flights, CAST(sum(late) AS BIGINT) AS delayed,
       sum(share) AS expected_delayed,
       CASE WHEN sum(share) > 0 THEN sum(late) / sum(share) END AS ratio
FROM p GROUP BY carrier, origin
"""

_TRIMMED = "trim({0}, chr(32) || chr(9) || chr(10) || chr(13) || chr(160))"
_NUMBER = f"CASE WHEN regexp_full_match({_TRIMMED}, '-?[0-9]+') THEN TRY_CAST({_TRIMMED} AS INTEGER) END"

SUBMISSION_OUTCOMES_SQL = f"""
WITH told AS (SELECT DISTINCT {", ".join(PREDICTION_COLUMNS)} FROM prediction_log WHERE streamed = '0'),
r AS ({LOAD_FLIGHTS_SQL}),
t AS (SELECT told.*, (SELECT count(*) FROM r WHERE {" AND ".join(
    f"r.{c} = " + (_NUMBER if c in ("day_of_month", "scheduled_departure_time") else _TRIMMED).format("told." + c)
    for c in _FLIGHT)}) AS n,
      (SELECT count(*) FROM r WHERE r.departure_delay_minutes > {DELAY_THRESHOLD} AND {" AND ".join(
    f"r.{c} = " + (_NUMBER if c in ("day_of_month", "scheduled_departure_time") else _TRIMMED).format("told." + c)
    for c in _FLIGHT)}) AS late FROM told),
l AS (SELECT *, CASE WHEN n = 0 THEN NULL WHEN late = n THEN 1.0::DOUBLE WHEN late = 0 THEN 0.0::DOUBLE END
             AS true_label FROM t)
SELECT row_id, day_of_month, carrier, origin, destination, scheduled_departure_time, prediction,
       n AS matching_flights, true_label,
       CASE WHEN prediction = true_label THEN 'Correct' WHEN prediction <> true_label THEN 'Incorrect' END
         AS verdict
FROM l
"""
