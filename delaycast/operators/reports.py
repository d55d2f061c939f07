"""Reports over stored predictions and readable flights.

Prediction reports read the predictions table (``prediction_log`` layout: 20 event fields as text,
``actual`` and ``prediction``). Accuracy alone flatters a model on rarely delayed flights, so the
reports put error, recall and the always-on-time baseline side by side, and judge replayed flights
(channel ``1``, true labels) apart from submissions (channel ``0``, whose ``actual`` is always 0).

All reports are single group-bys with map-side partial aggregation; none sorts or collects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions.text import clean, parse_int
from delaycast.schemas import PREDICTION_COLUMNS
from delaycast.sources.lines import SCAN_FLIGHTS_SQL

REPLAYED = "1"
SUBMITTED = "0"


def _verdict(prediction, actual):
    return F.when(prediction == actual, F.lit("Correct")).otherwise(F.lit("Incorrect"))


def _labelled(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("actual").isNotNull() & F.col("prediction").isNotNull())


def _channel(predictions: DataFrame, channel: str | None) -> DataFrame:
    return predictions if channel is None else predictions.filter(F.col("streamed") == channel)


def confusion_counts(predictions: DataFrame, channel: str | None = None) -> DataFrame:
    """The notebook's ratio query: rows per (prediction, actual) cell, labelled by verdict.

    Only ``predicted`` and ``count`` are returned, so 'Incorrect' can appear twice. Submissions
    are stored with ``actual`` 0.0 although their delay is unknown; pass ``channel="1"`` to judge
    replayed flights only.
    """
    cells = _labelled(_channel(predictions, channel)).groupBy("prediction", "actual").agg(
        F.count("prediction").alias("count"))
    return cells.select(_verdict(F.col("prediction"), F.col("actual")).alias("predicted"), "count")


def accuracy_ratio(predictions: DataFrame, channel: str | None = None) -> DataFrame:
    """Rows per verdict and each verdict's share of all labelled predictions (of one channel
    when ``channel`` is given)."""
    per_verdict = (_labelled(_channel(predictions, channel))
                   .groupBy(_verdict(F.col("prediction"), F.col("actual")).alias("predicted"))
                   .agg(F.count(F.lit(1)).alias("count")))
    # At most two verdict rows, so the un-partitioned window sums a tiny table.
    total = F.sum("count").over(Window.partitionBy())
    return per_verdict.select("predicted", "count", (F.col("count") / total).alias("share"))


def prediction_detail(predictions: DataFrame) -> DataFrame:
    """The notebook's detail listing: day, route, distance, carrier, delay and the verdict."""
    verdict = F.when(F.col("prediction") == F.col("actual"), F.lit("Correct")).otherwise(
        F.lit("Incorrect"))
    return predictions.select(
        F.col("day_of_month").alias("day"), "origin", "destination", "distance", "carrier",
        F.col("departure_delay_minutes").alias("actual_delay_minutes"),
        verdict.alias("prediction"))


def prediction_error_rate(predictions: DataFrame) -> DataFrame:
    """Share of labelled predictions that miss, per channel."""
    labelled = predictions.withColumn(
        "_ok", F.col("actual").isNotNull() & F.col("prediction").isNotNull())
    return (labelled.groupBy("streamed").agg(
        F.count(F.when(F.col("_ok"), 1)).alias("rows"),
        F.count(F.when(F.col("_ok") & (F.col("prediction") != F.col("actual")), 1)).alias("errors"))
        .withColumn("error_rate", F.try_divide(F.col("errors"), F.col("rows")).cast("double")))


def delay_recall(predictions: DataFrame) -> DataFrame:
    """Truly delayed replayed flights and how many of them the model caught."""
    delayed = predictions.filter((F.col("streamed") == REPLAYED) & (F.col("actual") == 1.0))
    return delayed.agg(
        F.count(F.lit(1)).alias("delayed"),
        F.count(F.when(F.col("prediction") == 1.0, 1)).alias("caught"),
    ).withColumn("recall", F.try_divide(F.col("caught"), F.col("delayed")).cast("double"))


def baseline_error(predictions: DataFrame) -> DataFrame:
    """Model error beside the error of always predicting 'on time', on replayed flights."""
    rows = _labelled(predictions).filter(F.col("streamed") == REPLAYED)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("prediction") != F.col("actual"), 1)).alias("model_errors"),
        F.count(F.when(F.col("actual") == 1.0, 1)).alias("baseline_errors"),
    ).select("rows", "model_errors", "baseline_errors",
             F.try_divide(F.col("model_errors"), F.col("rows")).cast("double")
             .alias("model_error_rate"),
             F.try_divide(F.col("baseline_errors"), F.col("rows")).cast("double")
             .alias("baseline_error_rate"))


def confusion_by_carrier(predictions: DataFrame) -> DataFrame:
    """Confusion cells of replayed flights per carrier (carrier as stored)."""
    rows = _labelled(predictions).filter(F.col("streamed") == REPLAYED)
    return rows.groupBy("carrier", "actual", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def daily_accuracy(predictions: DataFrame) -> DataFrame:
    """Accuracy of replayed-flight predictions per day of month, to watch the model age."""
    rows = (_labelled(predictions).filter(F.col("streamed") == REPLAYED)
            .withColumn("day", parse_int(clean("day_of_month")))
            .filter(F.col("day").isNotNull()))
    return (rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("prediction") == F.col("actual"), 1)).alias("correct"))
        .withColumn("accuracy", (F.col("correct") / F.col("rows")).cast("double")))


def prediction_duplicates(predictions: DataFrame) -> DataFrame:
    """Prediction records stored more than once (all 22 columns equal, NULLs equal)."""
    return (predictions.groupBy(*PREDICTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .filter("copies > 1"))


def flight_reject_summary(scanned: DataFrame) -> DataFrame:
    """Lines read, accepted and rejected per source file, to spot broken deliveries.

    ``scanned`` is a line scan (flights or weather) carrying ``file_name``.
    """
    return (scanned.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected")))


def delay_rate_by_carrier(flights: DataFrame, threshold: int = 40) -> DataFrame:
    """Share of readable flights per carrier that left more than ``threshold`` minutes late."""
    return (flights.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("departure_delay_minutes") > threshold, 1)).alias("delayed"))
        .withColumn("delayed_share", (F.col("delayed") / F.col("flights")).cast("double")))


def approx_delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per carrier.

    ``percentile_approx`` keeps a mergeable summary per task, so a carrier holding a large share
    of flights is summarised in parallel and never gathered in one place. The rank error is at
    most ``rows / accuracy``.
    """
    return (flights.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("departure_delay_minutes", [0.5, 0.9], accuracy).alias("_q"))
        .select("carrier", "rows", F.col("_q")[0].cast("double").alias("p50"),
                F.col("_q")[1].cast("double").alias("p90")))


# DuckDB statements of the same results, used by the tests; they read the raw prediction_log and
# flight_csv tables.
_LABELLED = "SELECT * FROM prediction_log WHERE actual IS NOT NULL AND prediction IS NOT NULL"

CONFUSION_COUNTS_SQL = f"""
SELECT CASE WHEN prediction = actual THEN 'Correct' ELSE 'Incorrect' END AS predicted,
       count(prediction) AS count
FROM ({_LABELLED}) GROUP BY prediction, actual
"""

ACCURACY_RATIO_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT predicted, CAST(sum(count) AS BIGINT) AS count,
       sum(count) / (SELECT sum(count) FROM c) AS share
FROM c GROUP BY predicted
"""

PREDICTION_DETAIL_SQL = """
SELECT day_of_month AS day, origin, destination, distance, carrier,
       departure_delay_minutes AS actual_delay_minutes,
       CASE WHEN prediction = actual THEN 'Correct' ELSE 'Incorrect' END AS prediction
FROM prediction_log
"""

PREDICTION_ERROR_RATE_SQL = """
SELECT streamed,
       count(*) FILTER (WHERE actual IS NOT NULL AND prediction IS NOT NULL) AS rows,
       count(*) FILTER (WHERE prediction <> actual) AS errors,
       CAST(count(*) FILTER (WHERE prediction <> actual) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE actual IS NOT NULL AND prediction IS NOT NULL), 0)
         AS error_rate
FROM prediction_log GROUP BY streamed
"""

DELAY_RECALL_SQL = """
SELECT count(*) AS delayed, count(*) FILTER (WHERE prediction = 1.0) AS caught,
       CAST(count(*) FILTER (WHERE prediction = 1.0) AS DOUBLE) / nullif(count(*), 0) AS recall
FROM prediction_log WHERE streamed = '1' AND actual = 1.0
"""

BASELINE_ERROR_SQL = f"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE prediction <> actual) AS model_errors,
       count(*) FILTER (WHERE actual = 1.0) AS baseline_errors,
       CAST(count(*) FILTER (WHERE prediction <> actual) AS DOUBLE) / nullif(count(*), 0)
         AS model_error_rate,
       CAST(count(*) FILTER (WHERE actual = 1.0) AS DOUBLE) / nullif(count(*), 0)
         AS baseline_error_rate
FROM ({_LABELLED}) WHERE streamed = '1'
"""

CONFUSION_BY_CARRIER_SQL = f"""
SELECT carrier, actual, prediction, count(*) AS rows
FROM ({_LABELLED}) WHERE streamed = '1' GROUP BY carrier, actual, prediction
"""

DAILY_ACCURACY_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(trim(day_of_month), '-?[0-9]+')
                 THEN TRY_CAST(trim(day_of_month) AS INTEGER) END AS day
  FROM ({_LABELLED}) WHERE streamed = '1'
)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE prediction = actual) AS correct,
       CAST(count(*) FILTER (WHERE prediction = actual) AS DOUBLE) / count(*) AS accuracy
FROM r WHERE day IS NOT NULL GROUP BY day
"""

PREDICTION_DUPLICATES_SQL = f"""
SELECT {", ".join(PREDICTION_COLUMNS)}, count(*) AS copies
FROM prediction_log GROUP BY ALL HAVING count(*) > 1
"""

_ACCEPTED_FLIGHTS = f"WITH scan_flights AS ({SCAN_FLIGHTS_SQL})"

FLIGHT_REJECT_SUMMARY_SQL = f"""
{_ACCEPTED_FLIGHTS}
SELECT c.file_name, count(*) AS lines, count(*) FILTER (WHERE s.accepted) AS accepted,
       count(*) FILTER (WHERE NOT s.accepted) AS rejected
FROM scan_flights s JOIN flight_csv c USING (line_id) GROUP BY c.file_name
"""

DELAY_RATE_BY_CARRIER_SQL = f"""
{_ACCEPTED_FLIGHTS}
SELECT carrier, count(*) AS flights, count(*) FILTER (WHERE departure_delay_minutes > 40) AS delayed,
       CAST(count(*) FILTER (WHERE departure_delay_minutes > 40) AS DOUBLE) / count(*)
         AS delayed_share
FROM scan_flights WHERE accepted GROUP BY carrier
"""
