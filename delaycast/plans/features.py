"""From joined flights to model inputs: split, features and label.

* The split hashes a flight key (day, carrier, flight number, origin, departure) with a seed, so
  copies of one flight always land on the same side and the result does not depend on
  partitioning or order, unlike a seeded ``randomSplit``.
* The nine feature slots: day of month and day of week (zero-based, categorical), scheduled
  departure and arrival as HHMM numbers, carrier index, scheduled elapsed minutes, origin index,
  destination index (its own dictionary) and wind, which is 13.6 when missing.
* The label is 1.0 when the departure delay is over 40 minutes (40 itself is on time).

Dictionary lookups are plain equi-joins against the (feature, key, integer_value) table; adaptive
execution measures that table at run time and broadcasts it when it is small, falling back to a
shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.operators.categories import CATEGORY_DICTIONARIES_SQL
from delaycast.operators.weather_join import FLIGHT_WEATHER_JOIN_SQL

SPLIT_SEED = 42
TRAINING_PERCENT = 70
DELAY_THRESHOLD = 40
WIND_DEFAULT = 13.6
FEATURE_COLUMNS = [f"f{i}" for i in range(9)]
DAY_OF_MONTH_VALUES = 31
DAY_OF_WEEK_VALUES = 7


def flight_key() -> Column:
    """day|carrier|flight_number|origin|departure, with an empty flight number when missing."""
    return F.concat_ws("|", F.col("day_of_month").cast("string"), F.col("carrier"),
                       F.coalesce(F.col("flight_number"), F.lit("")), F.col("origin"),
                       F.col("scheduled_departure_time").cast("string"))


def split_bucket(seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:' + key) as an unsigned number, modulo 100."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), flight_key()))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def train_test_split(joined: DataFrame, seed: int = SPLIT_SEED,
                     training_percent: int = TRAINING_PERCENT) -> DataFrame:
    """Add ``is_training``: true for about ``training_percent`` % of flight keys."""
    return joined.withColumn("is_training", split_bucket(seed) < training_percent)


def delay_label(threshold: int = DELAY_THRESHOLD) -> Column:
    return (F.col("departure_delay_minutes") > threshold).cast("double")


def imputed_wind(default: float = WIND_DEFAULT) -> Column:
    w = F.col("wind_speed")
    return F.when(w.isNull() | F.isnan(w), F.lit(default)).otherwise(w)


def _lookup(df: DataFrame, dictionaries: DataFrame, feature: str, out: str) -> DataFrame:
    d = dictionaries.filter(F.col("feature") == feature).select(
        F.col("key").alias(f"_{out}_key"), F.col("integer_value").alias(f"_{out}_index"))
    return df.join(d, df[feature] == d[f"_{out}_key"], "left").drop(f"_{out}_key")


def assemble_features(joined: DataFrame, dictionaries: DataFrame,
                      threshold: int = DELAY_THRESHOLD, wind_default: float = WIND_DEFAULT,
                      keys: tuple[str, ...] = ("flight_line_id", "weather_line_id")) -> DataFrame:
    """The nine feature slots and the label for each joined row, keyed by ``keys``."""
    looked = _lookup(joined, dictionaries, "carrier", "f4")
    looked = _lookup(looked, dictionaries, "origin", "f6")
    looked = _lookup(looked, dictionaries, "destination", "f7")
    slots = [
        (F.col("day_of_month") - 1),
        (F.col("day_of_week") - 1),
        F.col("scheduled_departure_time"),
        F.col("scheduled_arrival_time"),
        F.col("_f4_index"),
        F.col("crs_elapsed_flight_minutes"),
        F.col("_f6_index"),
        F.col("_f7_index"),
        imputed_wind(wind_default),
    ]
    typed = [s.cast("double").alias(n) for s, n in zip(slots, FEATURE_COLUMNS)]
    return looked.select(*keys, *typed, delay_label(threshold).alias("label"))


def label_balance(labelled_split: DataFrame) -> DataFrame:
    """Rows and delayed rows on each side of the split (``is_training`` and ``label``)."""
    return (labelled_split.groupBy("is_training").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("label") == 1.0, 1)).alias("delayed"))
        .withColumn("delayed_share", (F.col("delayed") / F.col("rows")).cast("double")))


# DuckDB statements of the same results, used by the tests; they read the raw flight_csv and
# weather_csv tables.
TRAIN_TEST_SPLIT_SQL = f"""
WITH j AS ({FLIGHT_WEATHER_JOIN_SQL})
SELECT flight_line_id, weather_line_id,
       CAST(concat('0x', substr(md5(concat('42:', concat_ws('|', CAST(day_of_month AS VARCHAR),
            carrier, coalesce(flight_number, ''), origin,
            CAST(scheduled_departure_time AS VARCHAR)))), 1, 8)) AS BIGINT) % 100 < 70
         AS is_training
FROM j
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH j AS ({FLIGHT_WEATHER_JOIN_SQL}),
d AS ({CATEGORY_DICTIONARIES_SQL})
SELECT flight_line_id, weather_line_id,
       CAST(day_of_month - 1 AS DOUBLE) AS f0, CAST(day_of_week - 1 AS DOUBLE) AS f1,
       CAST(scheduled_departure_time AS DOUBLE) AS f2, CAST(scheduled_arrival_time AS DOUBLE) AS f3,
       CAST(dc.integer_value AS DOUBLE) AS f4, crs_elapsed_flight_minutes AS f5,
       CAST(dor.integer_value AS DOUBLE) AS f6, CAST(dd.integer_value AS DOUBLE) AS f7,
       CASE WHEN wind_speed IS NULL OR isnan(wind_speed) THEN 13.6 ELSE wind_speed END AS f8,
       CASE WHEN departure_delay_minutes > 40 THEN 1.0 ELSE 0.0 END AS label
FROM j
LEFT JOIN d dc ON dc.feature = 'carrier' AND dc.key = j.carrier
LEFT JOIN d dor ON dor.feature = 'origin' AND dor.key = j.origin
LEFT JOIN d dd ON dd.feature = 'destination' AND dd.key = j.destination
"""

LABEL_BALANCE_SQL = f"""
WITH s AS ({TRAIN_TEST_SPLIT_SQL}), a AS ({ASSEMBLE_FEATURES_SQL})
SELECT s.is_training, count(*) AS rows, count(*) FILTER (WHERE a.label = 1.0) AS delayed,
       CAST(count(*) FILTER (WHERE a.label = 1.0) AS DOUBLE) / count(*) AS delayed_share
FROM s JOIN a USING (flight_line_id, weather_line_id)
GROUP BY s.is_training
"""
