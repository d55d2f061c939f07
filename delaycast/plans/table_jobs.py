"""Batch jobs over the input tables of one folder.

Each function takes a session and the folder holding the tables (``flight_csv``, ``weather_csv``,
``flight_topic``, ``submissions``, ``prediction_log``) and returns the job's result as a lazy
DataFrame. They are thin compositions of the operators; jobs that must write (dictionaries,
exports, state) take an output folder and default to a fresh folder under the session's shared
work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators import (categories, drift, events, feed, origin_delays, outcomes,
                                 reports, scoring_log, topic_checks, weather_join)
from delaycast.operators.numbering import stored
from delaycast.plans import features, flight_store
from delaycast.schemas import FEED_FIELDS, FLIGHT_FIELDS
from delaycast.session import checkpoint, join_path, run_folder
from delaycast.sources import lines, submissions
from delaycast.sources.tables import read_table


# ---- scans ------------------------------------------------------------------------------------

def scan_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight line typed, or rejected with a reason (all 17 fields NULL)."""
    return lines.scan_flights(read_table(spark, folder, "flight_csv"))


def scan_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Every weather line typed (station, date, time, wind, record type), or rejected with a
    reason.
    """
    return lines.scan_weather(read_table(spark, folder, "weather_csv"))


def accepted_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Readable flights only, without the verdict columns."""
    return lines.accepted_rows(scan_flights(spark, folder))


def accepted_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Readable observations only, without the verdict columns."""
    return lines.accepted_rows(scan_weather(spark, folder))


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message decoded into row id, channel and the 18 flight fields, or rejected."""
    return lines.decode_events(read_table(spark, folder, "flight_topic"))


def accepted_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted decoded messages with their original ``value``."""
    decoded = lines.decode_events(read_table(spark, folder, "flight_topic"), keep=("value",))
    return lines.accepted_rows(decoded)


def validate_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Every posted submission judged: the nine values when accepted, the first error otherwise."""
    return submissions.validate_submissions(read_table(spark, folder, "submissions"))


def accepted_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted submissions with their nine values."""
    return submissions.accepted_submissions(validate_submissions(spark, folder))


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The stored prediction records."""
    return read_table(spark, folder, "prediction_log")


# ---- joins and categories ---------------------------------------------------------------------

def flight_weather_join(spark: SparkSession, folder: str) -> DataFrame:
    """Readable flights with the wind of every observation at their origin, day and minute."""
    return weather_join.flight_weather_join(accepted_flights(spark, folder),
                                            accepted_weather(spark, folder))


def asof_weather_join(spark: SparkSession, folder: str, max_gap_minutes: int = 60) -> DataFrame:
    """Each readable flight with the latest observation at most an hour before departure."""
    return weather_join.asof_weather_join(accepted_flights(spark, folder),
                                          accepted_weather(spark, folder), max_gap_minutes)


def dated_weather_join(spark: SparkSession, folder: str) -> DataFrame:
    """Readable flights joined to weather by full date, so that files may span several months."""
    flights = lines.scan_flights(read_table(spark, folder, "flight_csv"), keep=("file_name",))
    return weather_join.dated_weather_join(lines.accepted_rows(flights),
                                           accepted_weather(spark, folder))


def recent_origin_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Share of late departures at each flight's origin in the three hours before."""
    return origin_delays.recent_origin_delays(stored(accepted_flights(spark, folder)))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of each model feature from the training rows to the readable topic messages."""
    joined = features.train_test_split(flight_weather_join(spark, folder))
    return drift.feature_drift(joined.filter("is_training"), accepted_events(spark, folder))


def unmatched_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Readable flights that the exact weather join drops."""
    return weather_join.unmatched_flights(accepted_flights(spark, folder),
                                          accepted_weather(spark, folder))


def join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Flights that the exact weather join multiplies, with their number of matches."""
    return weather_join.join_fanout(accepted_flights(spark, folder),
                                    accepted_weather(spark, folder))


def weather_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Weather join keys held by several observations, with distinct wind values."""
    return weather_join.weather_duplicate_keys(accepted_weather(spark, folder))


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct carriers, origins and destinations of all readable flights."""
    return categories.distinct_categories(accepted_flights(spark, folder))


def category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Number of codes per category: the arities of the model's category slots."""
    return categories.category_cardinality(accepted_flights(spark, folder))


def approx_category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of codes per category, for very large inputs."""
    return categories.approx_category_cardinality(accepted_flights(spark, folder))


def category_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Code-to-index dictionaries of carriers, origins and destinations."""
    return categories.category_dictionaries(accepted_flights(spark, folder))


def build_and_save_dictionaries(spark: SparkSession, folder: str,
                                out_folder: str | None = None) -> DataFrame:
    """Build the dictionaries, write one table per feature, and return them read back."""
    out = out_folder or run_folder(spark, "dictionaries")
    categories.save_dictionaries(category_dictionaries(spark, folder), out)
    return categories.load_dictionaries(spark, out)


# ---- features ---------------------------------------------------------------------------------

def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Training or hold-out side of each joined row, by a seeded hash of the flight key."""
    return features.train_test_split(flight_weather_join(spark, folder)).select(
        "flight_line_id", "weather_line_id", "is_training")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features of the joined rows; the parsed flights feed both the dictionaries and the join,
    so they are stored once instead of parsed twice."""
    flights = stored(accepted_flights(spark, folder))
    joined = weather_join.flight_weather_join(flights, accepted_weather(spark, folder))
    return features.assemble_features(joined, categories.category_dictionaries(flights))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed and on-time joined rows on each side of the split."""
    joined = features.train_test_split(flight_weather_join(spark, folder))
    labelled = joined.withColumn("label", features.delay_label())
    return features.label_balance(labelled)


def holdout_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows on the hold-out side of the split."""
    split = features.train_test_split(flight_weather_join(spark, folder))
    return split.filter(~F.col("is_training")).drop("is_training")


def holdout_export(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows as 18-field CSV lines for replay."""
    return events.holdout_lines(holdout_rows(spark, folder))


# ---- events -----------------------------------------------------------------------------------

def number_submissions(spark: SparkSession, folder: str, last_id: int = 0) -> DataFrame:
    """Consecutive ids for accepted submissions, after ``last_id``."""
    return events.number_submissions(accepted_submissions(spark, folder), last_id).select(
        "request_id", "row_id")


def submit_flights(spark: SparkSession, folder: str, last_id: int = 0) -> DataFrame:
    """Accepted submissions numbered after ``last_id`` and encoded as channel-0 event lines."""
    return events.submit_flights(accepted_submissions(spark, folder), last_id)


def replay_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out lines numbered 1..n and encoded as channel-1 event lines."""
    return events.replay_holdout(holdout_export(spark, folder))


def merge_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Replayed and submitted event lines together, duplicates kept."""
    return events.merge_channels(replay_holdout(spark, folder), submit_flights(spark, folder))


# ---- outcomes: jobs over the flight store -----------------------------------------------------

def carrier_excess_delays(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Late departures of each carrier and origin against all flights there in the same hours.

    ``store`` is the flight store to load new files into and to read, a fresh one by default.
    """
    return outcomes.carrier_excess_delays(flight_store.load_flights(spark, folder, store))


def submission_outcomes(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """What users were told about submitted flights, and what the flights of ``store`` then did."""
    return outcomes.submission_outcomes(predictions(spark, folder),
                                        flight_store.load_flights(spark, folder, store))


# ---- topic checks -----------------------------------------------------------------------------

def topic_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Event lines delivered more than once, with copies and time span."""
    return topic_checks.topic_redeliveries(read_table(spark, folder, "flight_topic"))


def dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct event line once: its earliest copy and how many copies arrived."""
    return topic_checks.first_copies(read_table(spark, folder, "flight_topic"))


def row_id_restarts(spark: SparkSession, folder: str) -> DataFrame:
    """Channel row ids that carry different event lines (restarted counters)."""
    return topic_checks.row_id_restarts(accepted_events(spark, folder))


def channel_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of row ids missing in each channel."""
    return topic_checks.channel_id_gaps(accepted_events(spark, folder))


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Codes in readable events that the training dictionaries lack, with message counts."""
    return topic_checks.unseen_categories(accepted_events(spark, folder),
                                          distinct_categories(spark, folder))


def submission_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected submissions per logging day and error, to spot client bugs and bad releases."""
    requests = read_table(spark, folder, "submissions")
    judged = submissions.validate_submissions(requests, keep=("received_at",))
    return (judged.filter(~F.col("accepted"))
            .groupBy(F.to_date("received_at").alias("day"), "error")
            .agg(F.count(F.lit(1)).alias("requests")))


def asof_coverage(spark: SparkSession, folder: str, max_gap_minutes: int = 60) -> DataFrame:
    """Per origin airport: readable flights, flights the exact weather join matches, and flights
    the as-of join matches, to judge how much wind the as-of feature recovers."""
    flights = stored(accepted_flights(spark, folder))
    weather = accepted_weather(spark, folder)
    exact = (weather_join.flight_weather_join(flights, weather)
             .select("flight_line_id").distinct().withColumn("_exact", F.lit(True)))
    asof = (weather_join.asof_weather_join(flights, weather, max_gap_minutes)
            .select("flight_line_id", F.col("weather_line_id").isNotNull().alias("_asof")))
    per_flight = (flights.select(F.col("line_id").alias("flight_line_id"), "origin_id")
                  .join(exact, "flight_line_id", "left").join(asof, "flight_line_id", "left"))
    return (per_flight.groupBy("origin_id").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("_exact"), 1)).alias("exact_matched"),
        F.count(F.when(F.col("_asof"), 1)).alias("asof_matched")))


# ---- flight reports ---------------------------------------------------------------------------

def flight_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Flight lines read, accepted and rejected per source file."""
    scanned = lines.scan_flights(read_table(spark, folder, "flight_csv"), keep=("file_name",))
    return reports.flight_reject_summary(scanned)


def weather_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Observation lines read, accepted and rejected per weather file."""
    scanned = lines.scan_weather(read_table(spark, folder, "weather_csv"), keep=("file_name",))
    return reports.flight_reject_summary(scanned)


def delay_rate_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Share of readable flights per carrier that left more than 40 minutes late."""
    return reports.delay_rate_by_carrier(accepted_flights(spark, folder))


def approx_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per carrier."""
    return reports.approx_delay_quantiles(accepted_flights(spark, folder))


# ---- prediction reports -----------------------------------------------------------------------

def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook's ratio query: rows per (prediction, actual) cell with the verdict."""
    return reports.confusion_counts(predictions(spark, folder))


def accuracy_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share per verdict, Correct or Incorrect."""
    return reports.accuracy_ratio(predictions(spark, folder))


def prediction_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The notebook's detail listing with a Correct/Incorrect verdict per record."""
    return reports.prediction_detail(predictions(spark, folder))


def prediction_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of labelled predictions that miss, per channel."""
    return reports.prediction_error_rate(predictions(spark, folder))


def delay_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Delayed replayed flights and how many the stored predictions caught."""
    return reports.delay_recall(predictions(spark, folder))


def baseline_error(spark: SparkSession, folder: str) -> DataFrame:
    """Model error beside the error of always predicting on time, on replayed flights."""
    return reports.baseline_error(predictions(spark, folder))


def confusion_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion cells of replayed flights per carrier."""
    return reports.confusion_by_carrier(predictions(spark, folder))


def daily_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of replayed-flight predictions per day of month."""
    return reports.daily_accuracy(predictions(spark, folder))


def prediction_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction records stored more than once."""
    return reports.prediction_duplicates(predictions(spark, folder))


# ---- feed and boards --------------------------------------------------------------------------

def changes_since(spark: SparkSession, folder: str, streamed_cursor: int = 0,
                  submitted_cursor: int = 0) -> DataFrame:
    """Stored predictions past the two channel cursors."""
    return feed.changes_since(predictions(spark, folder), streamed_cursor, submitted_cursor)


def flight_feed_poll(spark: SparkSession, folder: str, streamed_cursor: int = 0,
                     submitted_cursor: int = 0) -> DataFrame:
    """One feed poll: stored predictions past the cursors as 13-field feed rows."""
    return feed.flight_feed_poll(predictions(spark, folder), streamed_cursor, submitted_cursor)


def feed_json(spark: SparkSession, folder: str, streamed_cursor: int = 0,
              submitted_cursor: int = 0) -> DataFrame:
    """Feed rows past the cursors as JSON objects."""
    return feed.feed_json(flight_feed_poll(spark, folder, streamed_cursor, submitted_cursor))


def channel_cursors(spark: SparkSession, folder: str, streamed_cursor: int = 0,
                    submitted_cursor: int = 0) -> DataFrame:
    """Next cursors: the highest row id per channel, never below the previous cursors."""
    return feed.channel_cursors(predictions(spark, folder), streamed_cursor, submitted_cursor)


def channel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored records per channel."""
    return feed.channel_counts(predictions(spark, folder))


def streamed_board(spark: SparkSession, folder: str) -> DataFrame:
    """Board of replayed flights with clock times and a verdict from the raw delay."""
    return feed.streamed_board(predictions(spark, folder))


def submission_status(spark: SparkSession, folder: str) -> DataFrame:
    """Pending, On time or Delay for each accepted submission."""
    numbered = events.number_submissions(accepted_submissions(spark, folder), 0)
    return feed.submission_status(numbered, predictions(spark, folder))


def board_order(spark: SparkSession, folder: str) -> DataFrame:
    """Board positions: replayed flights by id, submissions newest first."""
    return feed.board_order(predictions(spark, folder))


# ---- DuckDB statements of the composed jobs above, used by the tests ----------------------

def _holdout_line_sql() -> str:
    parts = []
    for name, kind in FLIGHT_FIELDS + [("wind_speed", "double")]:
        parts.append(f"coalesce(CAST({name} AS VARCHAR), '')")
    return " || ',' || ".join(parts)


HOLDOUT_EXPORT_SQL = f"""
WITH j AS ({weather_join.FLIGHT_WEATHER_JOIN_SQL}),
s AS ({features.TRAIN_TEST_SPLIT_SQL})
SELECT j.flight_line_id, j.weather_line_id, {_holdout_line_sql()} AS line
FROM j JOIN s USING (flight_line_id, weather_line_id) WHERE NOT s.is_training
"""

REPLAY_HOLDOUT_SQL = f"""
WITH h AS ({HOLDOUT_EXPORT_SQL}),
n AS (SELECT *, CAST(row_number() OVER (ORDER BY flight_line_id, weather_line_id) AS BIGINT)
                AS row_id FROM h)
SELECT row_id, flight_line_id, weather_line_id, CAST(row_id AS VARCHAR) || ',1,' || line AS value
FROM n
"""

MERGE_CHANNELS_SQL = f"""
SELECT '1' AS streamed, row_id, value FROM ({REPLAY_HOLDOUT_SQL})
UNION ALL
SELECT '0' AS streamed, row_id, value FROM ({events.SUBMIT_FLIGHTS_SQL})
"""

SUBMISSION_STATUS_SQL = f"""
WITH v AS ({submissions.VALIDATE_SUBMISSIONS_SQL}),
n AS (SELECT *, CAST(row_number() OVER (ORDER BY request_id) AS BIGINT) AS row_id
      FROM v WHERE accepted),
p AS (SELECT row_id, max(CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END) AS delayed
      FROM prediction_log WHERE streamed = '0' GROUP BY row_id)
SELECT n.request_id, n.row_id, n.carrier, n.origin, n.destination,
       CASE WHEN p.row_id IS NULL THEN 'Pending...' WHEN p.delayed = 1 THEN 'Delay'
            ELSE 'On time' END AS status
FROM n LEFT JOIN p ON p.row_id = n.row_id
"""


def _feed_json_sql() -> str:
    members = ", ".join(f"""CASE WHEN {src} IS NOT NULL THEN '"{name}":' || to_json({src}) END"""
                        for src, name in FEED_FIELDS)
    return f"'{{' || concat_ws(',', {members}) || '}}'"


WEATHER_REJECT_SUMMARY_SQL = f"""
WITH scan_weather AS ({lines.SCAN_WEATHER_SQL})
SELECT c.file_name, count(*) AS lines, count(*) FILTER (WHERE s.accepted) AS accepted,
       count(*) FILTER (WHERE NOT s.accepted) AS rejected
FROM scan_weather s JOIN weather_csv c USING (line_id) GROUP BY c.file_name
"""

SUBMISSION_REJECT_SUMMARY_SQL = f"""
WITH v AS ({submissions.VALIDATE_SUBMISSIONS_SQL})
SELECT CAST(s.received_at AS DATE) AS day, v.error, count(*) AS requests
FROM v JOIN submissions s USING (request_id) WHERE NOT v.accepted
GROUP BY CAST(s.received_at AS DATE), v.error
"""

ASOF_COVERAGE_SQL = f"""
WITH j AS ({weather_join.FLIGHT_WEATHER_JOIN_SQL}),
a AS ({weather_join.ASOF_WEATHER_JOIN_SQL}),
scan_flights AS ({lines.SCAN_FLIGHTS_SQL}),
f AS (SELECT line_id, origin_id FROM scan_flights WHERE accepted)
SELECT f.origin_id, count(*) AS flights,
       count(*) FILTER (WHERE f.line_id IN (SELECT flight_line_id FROM j)) AS exact_matched,
       count(*) FILTER (WHERE f.line_id IN (SELECT flight_line_id FROM a
                                            WHERE weather_line_id IS NOT NULL)) AS asof_matched
FROM f GROUP BY f.origin_id
"""

FEED_JSON_SQL = f"""
SELECT row_id, streamed, {_feed_json_sql()} AS json
FROM ({feed.CHANGES_SINCE_SQL})
"""


def scoring_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from a message's publication to its stored prediction, per micro-batch."""
    return scoring_log.scoring_latency(read_table(spark, folder, "flight_topic"),
                                       read_table(spark, folder, "scoring_log"))


def model_version_report(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of each model version that the scoring job used, on replayed flights."""
    return scoring_log.model_version_report(
        lines.decode_events(read_table(spark, folder, "flight_topic")),
        read_table(spark, folder, "scoring_log"))
