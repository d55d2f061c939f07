"""Choosing how to use the delay model: its features, when to retrain it, from which probability to warn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators import origin_delays, weather_join
from delaycast.plans import features, model, training
from delaycast.session import checkpoint, join_path, run_folder


def _prepared(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, list[str]]]:
    run = training.TrainingRun(run_folder(spark, "evaluation"))
    joined = training.prepare_training_data(spark, folder, run)
    return joined, training.dictionary_labels(spark, run)


def delay_threshold_report(spark: SparkSession, folder: str, step: int = 5) -> DataFrame:
    """Hold-out delays caught and false alarms if flights are flagged from each probability on.

    A flight's probability is the share of delayed training flights in its leaf. The thresholds are
    0 to 100 percent in steps of ``step``.
    """
    joined, labels = _prepared(spark, folder)
    fitted = model.fit_tree(joined.filter("is_training"), labels, shares=True)
    leaves = fitted.transform(joined.filter("NOT is_training")).groupBy("prediction").agg(
        F.count_if(F.col("label") == 1.0).alias("caught"),
        F.count_if(F.col("label") == 0.0).alias("false_alarms"))
    thresholds = F.sequence(F.lit(0), F.lit(100), F.lit(step))
    flagged = leaves.select("caught", "false_alarms", F.explode(F.filter(
        thresholds, lambda t: F.col("prediction") >= t / 100)).alias("threshold_percent"))
    counts = flagged.groupBy("threshold_percent").agg(
        F.sum("caught").alias("caught"), F.sum("false_alarms").alias("false_alarms"))
    every = spark.range(1).select(F.explode(thresholds).alias("threshold_percent"))
    return every.join(counts, "threshold_percent", "left").fillna(0)


def retraining_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Score each week with a model of all earlier weeks, and with the first such model.

    A month has at most five weeks, so at most four trees are fitted, each a distributed job.
    """
    joined, labels = _prepared(spark, folder)
    joined = joined.withColumn("week", F.floor((F.col("day_of_month") - 1) / 7).cast("int"))
    sizes = sorted((r["week"], r["count"]) for r in joined.groupBy("week").count().collect())
    first, earlier, report = None, 0, []
    for position, (week, size) in enumerate(sizes):
        if position:
            current = model.fit_tree(joined.filter(F.col("week") < week), labels)
            first = first or current
            rows = joined.filter(F.col("week") == week)
            found = model.error_summary(current.transform(rows)).first()
            unchanged = (found if first is current
                         else model.error_summary(first.transform(rows)).first())
            report.append((week, earlier, size, found["delayed"], found["errors"], unchanged["errors"]))
        earlier += size
    return spark.createDataFrame(report, "week INT, training_rows BIGINT, scored_rows BIGINT, "
                                         "delayed BIGINT, current_errors BIGINT, first_errors BIGINT")


def feature_trial(spark: SparkSession, folder: str) -> DataFrame:
    """Three delay models judged on the same hold-out flights, one row each.

    ``exact`` learns from flights with an observation at their minute of departure, ``asof`` from all
    training flights with the latest wind before it, and ``asof_recent`` also from the share of late
    departures at the origin in the hours before (-1 where none is known).
    """
    run = training.TrainingRun(run_folder(spark, "feature-trial"))
    joined = training.prepare_training_data(spark, folder, run)
    labels = training.dictionary_labels(spark, run)
    flights, weather = (spark.read.parquet(join_path(run.scans_path, name)).filter("accepted = 'true'")
                        for name in ("flights", "weather"))
    recent = checkpoint(origin_delays.recent_origin_delays(flights).select(
        "flight_line_id", F.coalesce("prior_delay_share", F.lit(-1.0)).alias("prior_delay_share")))
    ours = features.train_test_split(flights.withColumnRenamed("line_id", "flight_line_id"))
    winds = weather_join.asof_weather_join(flights, weather).drop("weather_line_id")
    asof = checkpoint(model.with_label(ours.filter("is_training")).join(winds, "flight_line_id")
                      .join(recent, "flight_line_id"))
    holdout = checkpoint(joined.filter("NOT is_training").join(recent, "flight_line_id"))
    late, flagged = F.col("label") == 1.0, F.col("prediction") > 0.5
    report = []
    for variant, rows, more in (("exact", joined.filter("is_training"), ()), ("asof", asof, ()),
                                ("asof_recent", asof, ("prior_delay_share",))):
        scored = model.fit_tree(rows, labels, shares=True, more=more).transform(holdout)
        found = scored.agg(F.count(F.lit(1)), F.count_if(late), F.count_if(late != flagged),
                           F.avg(F.pow(F.col("label") - F.col("prediction"), F.lit(2)))).first()
        report.append((variant, rows.count(), *found))
    return spark.createDataFrame(report, "variant STRING, training_rows BIGINT, holdout_rows BIGINT, "
                                         "delayed BIGINT, errors BIGINT, probability_error DOUBLE")
