"""The submission endpoint as a job: every posted request is judged, numbered and published once.

The ids of a load are stored, as one batch with the event lines, before anything is published. What
follows (publishing, scoring) works through the stored batches that it has not done yet. A job that
runs again, also after a stop halfway, therefore gives no request a second id and publishes none
twice; new requests continue from the highest id. Kafka cannot be part of such a record: if a job stops
between sending a batch and listing it, its lines are sent again, with the same ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators import categories, events
from delaycast.plans import features, model, training
from delaycast.session import checkpoint, join_path, run_folder
from delaycast.sources import lines, versions
from delaycast.sources.submissions import accepted_submissions, validate_submissions
from delaycast.sources.tables import read_table
from delaycast.streaming import topic

REQUESTS = "request_id BIGINT, accepted BOOLEAN, error STRING, row_id BIGINT, value STRING"
ANSWERS = "request_id BIGINT, row_id BIGINT, scorable BOOLEAN, status STRING, error STRING"
STATUS = {0.0: "On time", 1.0: "Delay"}


def take_in(requests: DataFrame, state: str) -> DataFrame:
    """Judge and number the requests that ``state`` does not have yet; return all it has."""
    spark, path = requests.sparkSession, join_path(state, "requests")
    known = versions.read(spark, path, REQUESTS)
    new = requests.join(known.select("request_id"), "request_id", "left_anti")
    judged = checkpoint(validate_submissions(new))
    if not judged.isEmpty():
        last = known.agg(F.max("row_id")).first()[0] or 0
        numbered = events.submit_flights(accepted_submissions(judged), last)
        versions.append(judged.select("request_id", "accepted", "error").join(
            numbered, "request_id", "left"), path, uuid.uuid4().hex)
    return versions.read(spark, path, REQUESTS)


def open_batches(spark: SparkSession, state: str, done: str) -> Iterator[tuple[str, DataFrame]]:
    """The stored batches of requests, oldest first, that the table ``done`` does not list."""
    listed = set(versions.batches(spark, done))
    for batch in versions.batches(spark, join_path(state, "requests")):
        if batch not in listed:
            yield batch, versions.read(spark, join_path(state, "requests"), REQUESTS, batch)


def publish(spark: SparkSession, state: str, kafka: dict[str, str] | None = None) -> None:
    """Send the event lines of accepted requests to the ``flights`` topic.

    Without the options of a Kafka topic the lines go to the text table ``<state>/topic``.
    """
    sent = join_path(state, "topic")
    for batch, rows in open_batches(spark, state, sent):
        ordered = rows.filter("accepted").repartitionByRange("row_id").sortWithinPartitions("row_id")
        if kafka:
            events.publish_events(ordered.withColumn("streamed", F.lit(events.SUBMITTED)), kafka)
            ordered = ordered.limit(0)
        versions.append(ordered.select("value"), sent, batch, "text")


def submit_flights(spark: SparkSession, folder: str, state_folder: str | None = None,
                   kafka: dict[str, str] | None = None) -> DataFrame:
    """Take in and publish the submissions of ``folder``; return the ids and lines of accepted ones."""
    state = state_folder or run_folder(spark, "submissions")
    requests = read_table(spark, folder, "submissions")
    taken = take_in(requests, state)
    publish(spark, state, kafka)
    return taken.filter("accepted").join(requests.select("request_id"), "request_id", "left_semi").select(
        "request_id", "row_id", "value")


def number_submissions(spark: SparkSession, folder: str, state_folder: str | None = None) -> DataFrame:
    """Take in the submissions of ``folder`` and return the ids of accepted ones."""
    requests = read_table(spark, folder, "submissions")
    taken = take_in(requests, state_folder or run_folder(spark, "submission-ids"))
    return taken.filter("accepted").join(requests.select("request_id"), "request_id", "left_semi").select(
        "request_id", "row_id")


def answer_submissions(spark: SparkSession, folder: str, state_folder: str | None = None,
                       registry: str | None = None, kafka: dict[str, str] | None = None) -> DataFrame:
    """Answer every posted flight: whether to expect a delay, or why that cannot be told.

    Takes in and publishes the submissions of ``folder``, then scores each new batch with the model
    published last (see ``training.current_model``). Prediction records are added to
    ``<state_folder>/predictions``, answers to ``<state_folder>/answers``; rejected requests stay there
    with their errors. Returns the answers of all requests so far.
    """
    state = state_folder or run_folder(spark, "answers")
    take_in(read_table(spark, folder, "submissions"), state)
    publish(spark, state, kafka)
    answers = join_path(state, "answers")
    for batch, rows in open_batches(spark, state, answers):
        published = training.current_model(spark, folder, registry)
        decoded = lines.decode_events(rows.filter("accepted"), keys=("request_id",), keep=("value",))
        checked = topic.with_dictionary_check(
            decoded, categories.load_dictionaries(spark, published.dictionaries_path))
        good = checked.filter("accepted AND NOT unseen").withColumn("actual", features.delay_label())
        scored = checkpoint(model.load_model(published.model_path).transform(good).select(
            "request_id", "value", "actual", "prediction"))
        versions.append(topic.event_texts(scored, "actual", "prediction"),
                        join_path(state, "predictions"), batch)
        unscored = topic.rejected_messages(checked, ("request_id",)).select("request_id", "reject_reason")
        versions.append(_answers(rows, scored, unscored), answers, batch)
    return versions.read(spark, answers, ANSWERS)


def _answers(rows: DataFrame, scored: DataFrame, unscored: DataFrame) -> DataFrame:
    status = F.when(~F.col("accepted"), "Rejected").when(F.col("prediction").isNull(), "Pending...")
    for prediction, text in STATUS.items():
        status = status.when(F.col("prediction") == prediction, text)
    return rows.join(scored.select("request_id", "prediction"), "request_id", "left").join(
        unscored, "request_id", "left").select(
        "request_id", "row_id", F.col("prediction").isNotNull().alias("scorable"), status.alias("status"),
        F.coalesce("error", "reject_reason").alias("error"))
