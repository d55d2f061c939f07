"""By when travellers can count on arriving: the delay that nine in ten flights like theirs do not exceed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.plans import features, model, model_names, training
from delaycast.session import run_folder

ARRIVAL_MODEL = "arrival-promise"
#: Few, large groups of flights: a high quantile needs many rows to be reliable.
SETTINGS = model.TreeSettings(max_depth=6, min_instances_per_node=300)
_GROUPING_SEED = 7


def arrival_promise(spark: SparkSession, folder: str, registry: str | None = None, share: float = 0.9,
                    settings: model.TreeSettings = SETTINGS) -> DataFrame:
    """The promised arrival delay of each hold-out flight with a known one, beside its own delay.

    A regression tree groups flights by their usual arrival delay. The promise of a group is the smallest
    delay that ``share`` of its training flights do not exceed. It is taken from the half of the training
    flights that did not shape the tree, else it would be too hopeful. The saved tree predicts the promise
    itself, and is published in ``registry`` under a name of its own.
    """
    run = training.TrainingRun(run_folder(spark, "arrival-promise"))
    known = training.prepare_training_data(spark, folder, run).filter("arrival_delay_minutes IS NOT NULL")
    rows = known.filter("is_training").withColumn(
        "label", F.col("arrival_delay_minutes").cast("double")).withColumn(
        "_grouping", features.split_bucket(_GROUPING_SEED) < 50)
    grouping = rows.filter("_grouping")
    fitted = model.fit_tree(rows if grouping.isEmpty() else grouping,
                            training.dictionary_labels(spark, run), settings, shares=True)
    fitted.stages[-1].setLeafCol("leaf")
    quantile = "percentile_disc({}) WITHIN GROUP (ORDER BY {})"
    promises = fitted.transform(rows).groupBy("leaf").agg(F.coalesce(
        F.expr(quantile.format(share, "CASE WHEN NOT _grouping THEN label END")),
        F.expr(quantile.format(share, "label"))).alias("promise"))
    model.save_with_leaf_values(fitted, run.model_path, promises, {"prediction": F.col("promise")})
    model_names.publish_model(spark, registry or model_names.registry_of(spark, folder), run.model_path,
                              run.dictionaries_path, ARRIVAL_MODEL)
    return model.load_model(run.model_path).transform(known.filter("NOT is_training")).select(
        "flight_line_id", "weather_line_id", "arrival_delay_minutes",
        F.col("prediction").alias("promised_delay_minutes"))
