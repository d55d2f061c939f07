"""A delay model for each week, and a stream that scores every message with the latest one.

Every Monday that follows a week with flights gets a model of all flights before it. Model and
dictionaries are published together in the shared registry, with the Monday from which they are valid. A
training that fails publishes nothing, so the model before it stays in use.

The stream looks into the registry at every micro-batch. A message is scored by the latest model whose
Monday is not after the message's publication, so a backlog of several weeks gets the predictions that it
would have got in time. Messages older than every model are scored by the first one.
"""

from __future__ import annotations

import datetime
import functools

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators import categories, weather_join
from delaycast.plans import model, model_names
from delaycast.schemas import FLIGHT_COLUMNS
from delaycast.session import join_path, run_folder
from delaycast.sources import lines, versions
from delaycast.sources.tables import read_table, stream_table
from delaycast.streaming import runner, topic

WEEKLY_MODEL = "weekly-delay"
PREDICTIONS = "topic_partition INT, msg_offset BIGINT, model_date DATE, prediction DOUBLE"


def train_weekly_models(spark: SparkSession, folder: str, registry: str,
                        out_folder: str | None = None) -> list[datetime.date]:
    """Train and publish a model for each Monday that has none yet; returns these Mondays.

    A scheduler runs this once a week and so fits one tree each time. The first run over old files fits
    one for each of their weeks.
    """
    out = out_folder or run_folder(spark, "weekly-models")
    run = join_path(out, f"run-{datetime.datetime.now(datetime.UTC):%Y%m%dT%H%M%S%f}")
    flights = lines.accepted_rows(lines.scan_flights(read_table(spark, folder, "flight_csv"),
                                                     keep=("file_name",)))
    weather = lines.accepted_rows(lines.scan_weather(read_table(spark, folder, "weather_csv")))
    joined = weather_join.dated_weather_join(flights, weather, keep=tuple(FLIGHT_COLUMNS))
    monday = F.next_day("flight_date", "Mon")
    model.with_label(joined).withColumn("monday", monday).write.parquet(join_path(run, "joined"))
    joined = spark.read.parquet(join_path(run, "joined"))
    mondays = [r["monday"] for r in joined.select("monday").distinct().orderBy("monday").collect()]
    published = model_names.dated_models(spark, registry, WEEKLY_MODEL)
    missing = [m for m in mondays if m not in published]
    if missing:
        dictionaries = join_path(run, "dictionaries")
        categories.save_dictionaries(categories.category_dictionaries(flights), dictionaries)
        labels = categories.dictionary_labels(categories.load_dictionaries(spark, dictionaries))
    for monday in missing:
        fitted = model.fit_tree(joined.filter(F.col("monday") <= F.lit(monday)), labels)
        path = join_path(run, f"model-{monday}")
        model.save_model(fitted, path)
        model_names.publish_model(spark, registry, path, dictionaries, WEEKLY_MODEL, monday)
    return missing


def _valid_model(published_at: Column, mondays: list[datetime.date]) -> Column:
    """The latest of ``mondays`` (oldest first, 00:00 UTC) not after ``published_at``, or the first."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(published_at) / 86_400_000_000).cast("int"))
    started = F.array_max(F.filter(F.array(*[F.lit(m) for m in mondays]), lambda m: m <= day))
    return F.coalesce(started, F.lit(mondays[0]))


def score_with_latest(messages: DataFrame, registry: str, out_folder: str,
                      trigger: dict | None = None):
    """Start the stream: predictions and rejects are appended to two tables under ``out_folder``."""
    load = functools.lru_cache(maxsize=64)(PipelineModel.load)

    def score(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        models = model_names.dated_models(spark, registry, WEEKLY_MODEL)
        dated = batch.withColumn("model_date", _valid_model(F.col("published_at"), list(models)))
        decoded = lines.decode_events(dated, keep=("value", "model_date")).persist()
        try:
            predictions, rejects = [spark.createDataFrame([], PREDICTIONS)], []
            days = [r["model_date"] for r in decoded.select("model_date").distinct().collect()]
            for day in days or [max(models)]:
                # Each model knows the codes of its own dictionaries.
                checked = topic.with_dictionary_check(
                    decoded.filter(F.col("model_date") == F.lit(day)),
                    categories.load_dictionaries(spark, models[day].dictionaries_path))
                predictions.append(load(models[day].model_path).transform(
                    checked.filter("accepted AND NOT unseen")).select(*predictions[0].columns))
                rejects.append(topic.rejected_messages(checked))
            for name, parts in (("predictions", predictions), ("rejects", rejects)):
                versions.append(functools.reduce(DataFrame.unionByName, parts),
                                join_path(out_folder, name), str(batch_id))
        finally:
            decoded.unpersist()

    return runner.to_batches(messages, score, join_path(out_folder, "_checkpoints"), trigger=trigger)


def score_with_latest_model(spark: SparkSession, folder: str, out_folder: str | None = None,
                            registry: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Train the weekly models that are due, then score the topic with them; returns all predictions.

    Where no flight could be joined yet, there is no model: messages wait in the topic, and the next run
    into the same ``out_folder`` scores them. A repeated run adds only new messages.
    """
    registry = registry or model_names.registry_of(spark, folder)
    out = out_folder or run_folder(spark, "latest-model-stream")
    train_weekly_models(spark, folder, registry)
    if model_names.dated_models(spark, registry, WEEKLY_MODEL):
        runner.finish(score_with_latest(stream_table(spark, folder, "flight_topic"), registry, out, trigger))
    return versions.read(spark, join_path(out, "predictions"), PREDICTIONS)
