"""How far the flights being scored have moved from the flights that the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.operators.numbering import running_totals, stored
from delaycast.plans.features import TRAIN_TEST_SPLIT_SQL, WIND_DEFAULT, imputed_wind
from delaycast.sources.lines import DECODE_EVENTS_SQL, SCAN_FLIGHTS_SQL, SCAN_WEATHER_SQL

CATEGORIES = ["day_of_month", "day_of_week", "carrier", "origin", "destination"]
ORDERED = ["scheduled_departure_time", "scheduled_arrival_time", "crs_elapsed_flight_minutes",
           "wind_speed"]


def _value_counts(rows: DataFrame, side: str) -> DataFrame:
    """Rows per feature and value; ordered features have a number, the others a text."""
    none = F.lit(None)
    texts = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("text"),
                      none.cast("double").alias("number")) for c in CATEGORIES]
    numbers = [F.struct(F.lit(c).alias("feature"), none.cast("string").alias("text"),
                        (imputed_wind() if c == "wind_speed" else F.col(c)).cast("double")
                        .alias("number")) for c in ORDERED]
    return (rows.select(F.inline(F.array(*texts, *numbers))).groupBy("feature", "text", "number")
            .agg(F.count(F.lit(1)).alias(side)))


def feature_drift(training: DataFrame, live: DataFrame) -> DataFrame:
    """One row per model feature with its ``drift`` between 0 and 1 and the rows of both sides.

    Categories: half the sum of the differences between the shares of each value. Ordered features:
    the largest difference between the shares of rows up to any value. Rows are counted per value
    first, so what is compared does not grow with repeated values. NULL when a side has no rows.
    """
    counts = stored(
        _value_counts(training, "t").join(
            _value_counts(live, "l").select("feature", F.col("text").alias("_text"),
                                            F.col("number").alias("_number"), "l")
            .withColumnRenamed("feature", "_feature"),
            (F.col("feature") == F.col("_feature")) & F.col("text").eqNullSafe(F.col("_text"))
            & F.col("number").eqNullSafe(F.col("_number")), "full").select(
            F.coalesce("feature", "_feature").alias("feature"),
            F.coalesce("text", "_text").alias("text"), F.coalesce("number", "_number").alias("number"),
            F.coalesce("t", F.lit(0)).alias("t"), F.coalesce("l", F.lit(0)).alias("l")))
    sides = counts.groupBy("feature").agg(F.sum("t").alias("training_rows"), F.sum("l").alias("live_rows"))
    gap = F.abs(F.try_divide("t", "training_rows") - F.try_divide("l", "live_rows"))
    drift = counts.filter("number IS NULL").join(sides, "feature").groupBy("feature").agg(
        (F.sum(gap) / 2).alias("drift"))
    for name in ORDERED:
        totals = running_totals(counts.filter(F.col("feature") == name), "number", ("t", "l"))
        between = F.abs(F.try_divide("cum_t", "total_t") - F.try_divide("cum_l", "total_l"))
        drift = drift.union(totals.groupBy("feature").agg(F.max(between).alias("drift")))
    features = counts.sparkSession.createDataFrame([(c,) for c in CATEGORIES + ORDERED], "feature string")
    return features.join(sides, "feature", "left").join(drift, "feature", "left").fillna(
        0, ["training_rows", "live_rows"]).select("feature", "training_rows", "live_rows", "drift")


_SIDES = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c if c in ORDERED else 'NULL'}::DOUBLE AS number, "
    f"{'NULL' if c in ORDERED else c}::VARCHAR AS text, live FROM both_sides"
    for c in CATEGORIES + ORDERED)

# DuckDB statement of the same result, used by the tests; it reads the raw tables.
FEATURE_DRIFT_SQL = f"""
WITH split AS ({TRAIN_TEST_SPLIT_SQL}), scanned AS ({SCAN_FLIGHTS_SQL}), seen AS ({SCAN_WEATHER_SQL}),
decoded AS ({DECODE_EVENTS_SQL}),
both_sides AS (
  SELECT {", ".join(CATEGORIES + ORDERED[:3])}, coalesce(wind_speed, {WIND_DEFAULT}) AS wind_speed,
         false AS live
  FROM split JOIN scanned ON scanned.line_id = flight_line_id JOIN seen ON seen.line_id = weather_line_id
  WHERE is_training
  UNION ALL
  SELECT {", ".join(CATEGORIES + ORDERED[:3])}, coalesce(wind_speed, {WIND_DEFAULT}), true
  FROM decoded WHERE accepted),
long AS ({_SIDES}),
per_value AS (
  SELECT feature, text, number, count(*) FILTER (NOT live) AS t, count(*) FILTER (live) AS l
  FROM long GROUP BY ALL),
shares AS (
  SELECT *, sum(t) OVER f AS ts, sum(l) OVER f AS ls,
         sum(t) OVER (PARTITION BY feature ORDER BY number) AS ct,
         sum(l) OVER (PARTITION BY feature ORDER BY number) AS cl
  FROM per_value WINDOW f AS (PARTITION BY feature))
SELECT feature, any_value(ts)::BIGINT AS training_rows, any_value(ls)::BIGINT AS live_rows,
       CASE WHEN any_value(number) IS NULL THEN sum(abs(t / ts - l / ls)) / 2
            ELSE max(abs(ct / ts - cl / ls)) END AS drift
FROM shares GROUP BY feature
"""
