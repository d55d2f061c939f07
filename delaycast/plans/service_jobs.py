"""Jobs with side effects: they write their outputs, then return what they wrote.

These wrap the lazy jobs of :mod:`delaycast.plans.table_jobs` with the steps a deployment needs:
accepted and rejected rows in separate outputs, dictionaries saved per feature, hold-out exports
written as text, event lines published, the last issued id persisted, the notebook's view
registered. Each takes an ``out_folder`` (default: a fresh folder under the session's shared work
root); the topic is a text folder unless Kafka options are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.functions.text import clean, parse_decimal
from delaycast.operators import categories, events, feed, reports
from delaycast.operators.numbering import consecutive_ids
from delaycast.plans import features, model, model_names, stump, table_jobs, training
from delaycast.schemas import FLIGHT_FIELDS
from delaycast.session import checkpoint, join_path, run_folder
from delaycast.sources import lines
from delaycast.sources.tables import stream_table
from delaycast.streaming import runner, topic


def _out(spark: SparkSession, out_folder: str | None, name: str) -> str:
    return out_folder or run_folder(spark, name)


def _split_by_verdict(spark: SparkSession, judged: DataFrame, path: str, flag: str) -> DataFrame:
    """Write accepted and rejected rows to separate folders (one write, partitioned by the flag)
    under a new ``path`` and return them read back in the original column order."""
    judged.write.mode("errorifexists").partitionBy(flag).parquet(path)
    return spark.read.schema(judged.schema).parquet(path).select(*judged.columns)


# ---- scans and validation ---------------------------------------------------------------------

def scan_flights(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Scan flight lines; accepted and rejected rows land in ``accepted=true|false`` folders."""
    out = _out(spark, out_folder, "flight-scan")
    return _split_by_verdict(spark, table_jobs.scan_flights(spark, folder), out, "accepted")


def scan_weather(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Scan weather lines; accepted and rejected rows land in separate folders."""
    out = _out(spark, out_folder, "weather-scan")
    return _split_by_verdict(spark, table_jobs.scan_weather(spark, folder), out, "accepted")


def validate_submissions(spark: SparkSession, folder: str,
                         out_folder: str | None = None) -> DataFrame:
    """Judge submissions; accepted and rejected requests land in separate folders."""
    out = _out(spark, out_folder, "submission-check")
    return _split_by_verdict(spark, table_jobs.validate_submissions(spark, folder), out, "accepted")


def category_dictionaries(spark: SparkSession, folder: str,
                          out_folder: str | None = None) -> DataFrame:
    """Build the dictionaries, save one table per feature, return them read back."""
    return table_jobs.build_and_save_dictionaries(spark, folder,
                                                  _out(spark, out_folder, "dictionaries"))


# ---- events -----------------------------------------------------------------------------------

def holdout_export(spark: SparkSession, folder: str, out_folder: str | None = None,
                   single_file: bool = False) -> DataFrame:
    """Write the hold-out lines as text, in place of the previous export, and return them."""
    lines_df = checkpoint(table_jobs.holdout_export(spark, folder))
    events.write_lines(lines_df, _out(spark, out_folder, "holdout"), single_file)
    return lines_df


def _publish(events_df: DataFrame, out: str, publish_options: dict[str, str] | None) -> None:
    ordered = events_df.repartitionByRange("streamed", "row_id")
    if publish_options and "topic" in publish_options:
        events.publish_events(ordered, publish_options, "kafka")
    else:
        events.publish_events(ordered, {"path": join_path(out, "topic")}, "text")


def replay_holdout(spark: SparkSession, folder: str, out_folder: str | None = None,
                   publish_options: dict[str, str] | None = None) -> DataFrame:
    """Number the hold-out lines and publish them as channel-1 events in row id order."""
    replayed = checkpoint(table_jobs.replay_holdout(spark, folder))
    _publish(replayed.withColumn("streamed", F.lit(events.REPLAYED)),
             _out(spark, out_folder, "replay"), publish_options)
    return replayed


def merge_channels(spark: SparkSession, folder: str, out_folder: str | None = None,
                   publish_options: dict[str, str] | None = None) -> DataFrame:
    """Publish replayed and submitted event lines to one topic, duplicates kept."""
    merged = checkpoint(table_jobs.merge_channels(spark, folder))
    _publish(merged, _out(spark, out_folder, "merged"), publish_options)
    return merged


# ---- feed -------------------------------------------------------------------------------------

def feed_json(spark: SparkSession, folder: str, out_folder: str | None = None,
              streamed_cursor: int = 0, submitted_cursor: int = 0) -> DataFrame:
    """Serialise the feed rows past the cursors and write them as JSON lines."""
    objects = checkpoint(table_jobs.feed_json(spark, folder, streamed_cursor, submitted_cursor))
    feed.write_feed_json(objects, _out(spark, out_folder, "feed"))
    return objects


def flight_feed_poll(spark: SparkSession, folder: str, out_folder: str | None = None,
                     streamed_cursor: int = 0, submitted_cursor: int = 0) -> DataFrame:
    """One poll: new feed rows as JSON lines plus the next cursors, both written; rows returned."""
    out = _out(spark, out_folder, "poll")
    rows = checkpoint(
        table_jobs.flight_feed_poll(spark, folder, streamed_cursor, submitted_cursor))
    feed.write_feed_json(feed.feed_json(rows), join_path(out, "rows"))
    # From the rows returned: what is stored meanwhile is left for the next poll.
    (feed.channel_cursors(rows.withColumnRenamed("rowId", "row_id"), streamed_cursor, submitted_cursor)
     .write.mode("errorifexists").parquet(join_path(out, "cursors")))
    return rows


# ---- notebook and boards ----------------------------------------------------------------------

NOTEBOOK_VIEW = "flight_predictions"

NOTEBOOK_RATIO_SQL = f"""
SELECT CASE WHEN prediction = actual THEN 'Correct' ELSE 'Incorrect' END AS predicted,
       count(prediction) AS count
FROM {NOTEBOOK_VIEW}
WHERE prediction IS NOT NULL AND actual IS NOT NULL
GROUP BY prediction, actual
"""

NOTEBOOK_DETAIL_SQL = f"""
SELECT day_of_month AS day, origin, destination, distance, carrier,
       departure_delay_minutes AS actual_delay_minutes,
       CASE WHEN prediction = actual THEN 'Correct' ELSE 'Incorrect' END AS prediction
FROM {NOTEBOOK_VIEW}
"""


def register_predictions(spark: SparkSession, folder: str, view: str = NOTEBOOK_VIEW) -> None:
    """Expose the stored predictions to ad-hoc SQL under ``view``."""
    table_jobs.predictions(spark, folder).createOrReplaceTempView(view)


def prediction_notebook(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Register the predictions for SQL, run the notebook's two statements and store their results.

    The correct/incorrect ratio goes to ``ratio`` under ``out_folder`` and the detail listing to
    ``detail``. Returns the listing, each row with its verdict's share of all rows listed.
    """
    out = _out(spark, out_folder, "notebook")
    register_predictions(spark, folder)
    for name, statement in (("ratio", NOTEBOOK_RATIO_SQL), ("detail", NOTEBOOK_DETAIL_SQL)):
        spark.sql(statement).write.mode("errorifexists").parquet(join_path(out, name))
    listing = spark.read.parquet(join_path(out, "detail"))
    verdicts = listing.groupBy("prediction").count()
    share = verdicts.join(listing.agg(F.count(F.lit(1)).alias("total"))).select(
        "prediction", (F.col("count") / F.col("total")).alias("verdict_share"))
    return listing.join(share, "prediction").select(*listing.columns, "verdict_share")


def status_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Both browser boards in one table, in board order, with the channel counters.

    Replayed flights (channel 1) carry their verdict; accepted submissions (channel 0) carry
    their status, newest first. ``channel_rows`` is the board counter for the row's channel;
    pending submissions count.
    """
    stored = table_jobs.predictions(spark, folder)
    replayed = feed.streamed_board(stored)
    positions = feed.board_order(stored).filter(F.col("streamed") == feed.REPLAYED)
    replayed_rows = replayed.join(positions.drop("streamed"), "row_id", "inner").select(
        F.lit(feed.REPLAYED).alias("streamed"), "position", "row_id", "date", "carrier", "origin",
        "destination", "departure", "arrival", F.col("verdict").alias("status"))
    accepted = table_jobs.accepted_submissions(spark, folder)
    numbered = events.number_submissions(accepted, 0)
    status = feed.submission_status(numbered, stored).select("request_id", "status")
    submitted = (numbered.join(status, "request_id", "inner")
                 .select("row_id", "status", "carrier", "origin", "destination",
                         F.concat(F.lit("Jan "), F.col("dayOfMonth")).alias("date"),
                         feed.clock_text(F.col("scheduledDepartureTime")).alias("departure"),
                         feed.clock_text(F.col("scheduledArrivalTime")).alias("arrival")))
    submitted_rows = consecutive_ids(submitted, key="row_id", name="position",
                                     descending=True).select(
        F.lit(feed.SUBMITTED).alias("streamed"), "position", "row_id", "date", "carrier", "origin",
        "destination", "departure", "arrival", "status")
    submissions = numbered.agg(F.lit(feed.SUBMITTED).alias("streamed"), F.count("*").alias("rows"))
    counts = (feed.channel_counts(stored).filter(F.col("streamed") != feed.SUBMITTED)
              .unionByName(submissions).withColumnRenamed("rows", "channel_rows"))
    boards = replayed_rows.unionByName(submitted_rows)
    # One row per channel value present; adaptive execution broadcasts it once measured small.
    return boards.join(counts, "streamed", "left")


def wind_stump(spark: SparkSession, folder: str) -> DataFrame:
    """The depth-one wind tree over all joined rows (see ``plans.stump``)."""
    return stump.wind_stump(table_jobs.flight_weather_join(spark, folder).select(
        features.imputed_wind().alias("f8"), features.delay_label().alias("label")))


def holdout_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Train, score the hold-out, and count predictions per (prediction, actual) verdict cell."""
    return reports.confusion_counts(training.batch_score_flights(spark, folder))


# ---- model upkeep -----------------------------------------------------------------------------

def stored_flights(predictions: DataFrame) -> DataFrame:
    """Typed, labelled flights from stored replayed predictions (channel 1 has true delays).

    The stored text fields are parsed with the flight-line rules; unreadable records are skipped.
    """
    replayed = predictions.filter(F.col("streamed") == feed.REPLAYED)
    enriched = [name for name, _ in FLIGHT_FIELDS] + ["wind_speed"]
    as_line = replayed.select(F.col("row_id").alias("line_id"),
                              F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in enriched])
                              .alias("line"),
                              F.col("wind_speed").alias("_wind"))
    parsed = lines.accepted_rows(lines.scan_flights(as_line, keep=("_wind",)))
    typed = parsed.withColumn("wind_speed", parse_decimal(clean("_wind"))).drop("_wind")
    return model.with_label(typed)


def periodic_retrain(spark: SparkSession, folder: str, out_folder: str | None = None,
                     registry: str | None = None) -> DataFrame:
    """One retraining run: the original training rows plus the stored replayed flights.

    Fits a new tree with the production settings, scores it and the current model on the same
    hold-out, writes the new version and a report under ``out_folder`` and, unless it is worse,
    publishes it in ``registry`` (by default that of the input ``folder``). Streams and backfills find
    it there, in this process or another; a scheduler runs this job periodically.
    """
    registry = registry or model_names.registry_of(spark, folder)
    run = training.trained_run(spark, folder)
    out = _out(spark, out_folder, "retrain")
    joined = spark.read.parquet(run.joined_path)
    holdout = joined.filter(~F.col("is_training"))
    columns = [name for name, _ in FLIGHT_FIELDS] + ["wind_speed", "label"]
    labels = training.dictionary_labels(spark, run)
    incoming = stored_flights(table_jobs.predictions(spark, folder))
    codes = categories.load_dictionaries(spark, run.dictionaries_path)
    for feature in labels:
        keys = codes.filter(F.col("feature") == feature).select(F.col("key").alias(feature))
        incoming = incoming.join(keys, feature, "left_semi")
    # Replayed flights come from the hold-out: those on its side of the split stay out.
    incoming = features.train_test_split(incoming).filter("is_training")
    rows = joined.filter("is_training").select(*columns).unionByName(incoming.select(*columns))
    current_path = training.current_model(spark, folder, registry).model_path
    current = model.load_model(current_path)
    refit = model.fit_tree(rows, labels)
    new_path = join_path(out, "model")
    model.save_model(refit, new_path)
    current_error = model.error_summary(current.transform(holdout)).first()["test_error"]
    new_summary = model.error_summary(refit.transform(holdout)).first()
    keep_new = (new_summary["test_error"] is not None
                and (current_error is None or new_summary["test_error"] <= current_error))
    if keep_new:
        model_names.publish_model(spark, registry, new_path, run.dictionaries_path)
    report = spark.createDataFrame(
        [(new_path, rows.count(), new_summary["rows"], current_error, new_summary["test_error"],
          new_path if keep_new else current_path)],
        "new_model STRING, training_rows BIGINT, holdout_rows BIGINT, current_error DOUBLE, "
        "new_error DOUBLE, model_in_use STRING")
    report.write.mode("errorifexists").parquet(join_path(out, "pointer"))
    return spark.read.parquet(join_path(out, "pointer"))


def incremental_model_update(spark: SparkSession, folder: str, out_folder: str | None = None,
                             registry: str | None = None) -> DataFrame:
    """Update the tree's leaf predictions from labelled replayed flights as they arrive.

    The tree's structure stays; each leaf keeps counts of on-time and delayed rows. A streaming
    aggregation adds the replayed flights of the topic (channel 1, readable, known codes) to their
    leaves, and each leaf then predicts the majority of its training plus new rows. The updated model
    is saved under ``out_folder``, and published if a ``registry`` is given. Returns one row per leaf with
    the counts and the old and updated predictions.
    """
    run = training.trained_run(spark, folder)
    out = _out(spark, out_folder, "leaf-update")
    fitted = model.load_model(run.model_path)
    fitted.stages[-1].setLeafCol("leaf")
    joined = spark.read.parquet(run.joined_path).filter("is_training")
    base = (fitted.transform(joined).groupBy("leaf")
            .agg(F.count(F.lit(1)).alias("training_rows"),
                 F.sum("label").cast("bigint").alias("training_delayed"),
                 F.first("prediction").alias("old_prediction")))
    messages = stream_table(spark, folder, "flight_topic")
    decoded = lines.decode_events(messages, keep=("value",))
    checked = topic.with_dictionary_check(
        decoded, categories.load_dictionaries(spark, run.dictionaries_path))
    replayed = checked.filter(F.col("accepted") & ~F.col("unseen")
                              & (F.col("streamed") == events.REPLAYED))
    leaves = (fitted.transform(model.with_label(replayed)).groupBy("leaf")
              .agg(F.count(F.lit(1)).alias("new_rows"),
                   F.sum("label").cast("bigint").alias("new_delayed")))
    counts_path = join_path(out, "new_counts")

    runner.finish(runner.to_batches(leaves, runner.write_batch(counts_path),
                                    join_path(out, "_checkpoints"), "complete"))
    new = runner.latest_batch(spark, counts_path)
    merged = base.join(new, "leaf", "left").fillna(0, ["new_rows", "new_delayed"])
    delayed = F.col("training_delayed") + F.col("new_delayed")
    total = F.col("training_rows") + F.col("new_rows")
    report = checkpoint(merged.select(
        "leaf", "training_rows", "training_delayed", "new_rows", "new_delayed", "old_prediction",
        F.when(delayed * 2 > total, 1.0).otherwise(0.0).alias("new_prediction")))
    new_path = join_path(out, "model")
    model.save_with_leaves(fitted, new_path, report.select(
        "leaf", (total - delayed).alias("on_time"), delayed.alias("delayed")))
    if registry:
        model_names.publish_model(spark, registry, new_path, run.dictionaries_path)
    return report
