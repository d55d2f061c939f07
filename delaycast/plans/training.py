"""The training job and the jobs that reuse its model.

``train_delay_model`` reads the raw flight and weather lines, writes unreadable lines aside with
their reasons, builds and saves the category dictionaries, joins flights to weather, splits by a
seeded hash of the flight key, fits the delay tree on the training side, saves the pipeline
(dictionaries included) under one path, evaluates it on the hold-out side and exports the hold-out
as CSV lines for replay.

Each input is parsed once and stored (accepted and rejected rows apart); the dictionaries and
the join read the stored rows. The joined and split table is also written once and read back, so
the fit, the evaluation and the export start from stored rows instead of re-parsing the inputs
(and an executor lost late in the job does not send Spark back to the raw lines).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators import categories, events, weather_join
from delaycast.plans import features, model, model_names
from delaycast.session import checkpoint, join_path, run_folder
from delaycast.sources import lines
from delaycast.sources.tables import read_table


@dataclass(frozen=True)
class TrainingRun:
    """Where one training run put its outputs."""

    folder: str

    @property
    def model_path(self) -> str:
        return join_path(self.folder, "model")

    @property
    def dictionaries_path(self) -> str:
        return join_path(self.folder, "dictionaries")

    @property
    def joined_path(self) -> str:
        return join_path(self.folder, "joined")

    @property
    def holdout_path(self) -> str:
        return join_path(self.folder, "holdout")

    @property
    def scans_path(self) -> str:
        """Parsed inputs; rejected lines are under ``<table>/accepted=false``."""
        return join_path(self.folder, "scans")


def store_scan(spark: SparkSession, scanned: DataFrame, path: str) -> DataFrame:
    """Write a scan once, split into ``accepted=true|false`` folders, and return the accepted
    rows read back. Rejected rows keep their original text and reason for inspection."""
    judged = scanned.withColumn("line", F.when(~F.col("accepted"), F.col("line")))
    judged.write.mode("errorifexists").partitionBy("accepted").parquet(path)
    stored = spark.read.schema(judged.schema).parquet(path)
    return stored.filter(F.col("accepted") == F.lit(True)).drop("accepted", "reject_reason", "line")


def scan_inputs(spark: SparkSession, folder: str, run: TrainingRun) -> tuple[DataFrame, DataFrame]:
    """Parse flight and weather lines once each; store accepted and rejected rows apart."""
    flights = lines.scan_flights(read_table(spark, folder, "flight_csv"), keep=("line",))
    weather = lines.scan_weather(read_table(spark, folder, "weather_csv"), keep=("line",))
    return (store_scan(spark, flights, join_path(run.scans_path, "flights")),
            store_scan(spark, weather, join_path(run.scans_path, "weather")))


def prepare_training_data(spark: SparkSession, folder: str, run: TrainingRun) -> DataFrame:
    """Scan, save dictionaries, join, split and label; write the result and read it back."""
    flights, weather = scan_inputs(spark, folder, run)
    categories.save_dictionaries(categories.category_dictionaries(flights), run.dictionaries_path)
    joined = features.train_test_split(weather_join.flight_weather_join(flights, weather))
    model.with_label(joined).write.mode("errorifexists").parquet(run.joined_path)
    return spark.read.parquet(run.joined_path)


def dictionary_labels(spark: SparkSession, run: TrainingRun) -> dict[str, list[str]]:
    """The run's dictionary codes in index order, per feature."""
    return categories.dictionary_labels(categories.load_dictionaries(spark, run.dictionaries_path))


def train_delay_model(spark: SparkSession, folder: str, out_folder: str | None = None,
                      settings: model.TreeSettings = model.TreeSettings(),
                      registry: str | None = None) -> DataFrame:
    """Run the whole training job and return its one-row report.

    Columns: training_rows, holdout_rows, holdout_delayed, holdout_caught (delays predicted as
    such) and test_error (NULL when the hold-out is empty). Every run writes to a folder of its own under
    ``out_folder`` (see :class:`TrainingRun`) and then publishes model and dictionaries in ``registry``,
    by default that of the input ``folder``: a second run takes effect, a failed one changes nothing.
    """
    run = TrainingRun(join_path(out_folder, f"run-{uuid.uuid4().hex[:12]}") if out_folder
                      else run_folder(spark, "training"))
    fitted = _train(spark, folder, run, settings, registry)
    _TRAINED[(folder, settings)] = run
    return _report(spark, run, fitted)


def _train(spark: SparkSession, folder: str, run: TrainingRun,
           settings: model.TreeSettings, registry: str | None = None) -> PipelineModel:
    joined = prepare_training_data(spark, folder, run)
    training = joined.filter("is_training")
    if training.isEmpty():
        raise ValueError(f"no joined flights on the training side in {folder}")
    fitted = model.fit_tree(training, dictionary_labels(spark, run), settings)
    model.save_model(fitted, run.model_path)
    events.write_lines(events.holdout_lines(joined.filter(~F.col("is_training"))), run.holdout_path)
    model_names.publish_model(spark, registry or model_names.registry_of(spark, folder), run.model_path,
                              run.dictionaries_path)
    return fitted


def _report(spark: SparkSession, run: TrainingRun, fitted: PipelineModel) -> DataFrame:
    joined = spark.read.parquet(run.joined_path)
    scored = fitted.transform(joined)
    hold = ~F.col("is_training")
    return scored.agg(
        F.count(F.when(F.col("is_training"), 1)).alias("training_rows"),
        F.count(F.when(hold, 1)).alias("holdout_rows"),
        F.count(F.when(hold & (F.col("label") == 1.0), 1)).alias("holdout_delayed"),
        F.count(F.when(hold & (F.col("label") == 1.0) & (F.col("prediction") == 1.0), 1))
        .alias("holdout_caught"),
        F.count(F.when(hold & (F.col("prediction") != F.col("label")), 1)).alias("_errors"),
    ).select("training_rows", "holdout_rows", "holdout_delayed", "holdout_caught",
             F.try_divide(F.col("_errors"), F.col("holdout_rows")).cast("double")
             .alias("test_error"))


_TRAINED: dict[tuple[str, model.TreeSettings], TrainingRun] = {}


def trained_run(spark: SparkSession, folder: str,
                settings: model.TreeSettings = model.TreeSettings()) -> TrainingRun:
    """A training run over ``folder``, reusing one made earlier in this process."""
    key = (folder, settings)
    if key not in _TRAINED:
        run = TrainingRun(run_folder(spark, "training"))
        _train(spark, folder, run, settings)
        _TRAINED[key] = run
    return _TRAINED[key]


def current_model(spark: SparkSession, folder: str, registry: str | None = None) -> model_names.Published:
    """The model to use for the tables of ``folder``, whichever process trained it.

    If there is none yet, one is trained and published.
    """
    registry = registry or model_names.registry_of(spark, folder)
    try:
        return model_names.current_model(spark, registry)
    except LookupError:
        _train(spark, folder, TrainingRun(run_folder(spark, "training")), model.TreeSettings(), registry)
        return model_names.current_model(spark, registry)


def batch_score_flights(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Score the hold-out rows with the saved model and append them to a batch predictions table.

    Returns this run's (flight_line_id, weather_line_id, actual, prediction) rows; ``out_path``
    is the batch predictions table (kept apart from the stream's), a fresh one by default.
    """
    run = trained_run(spark, folder)
    fitted = model.load_model(run.model_path)
    holdout = spark.read.parquet(run.joined_path).filter(~F.col("is_training"))
    scored = fitted.transform(holdout).select(
        "flight_line_id", "weather_line_id", F.col("label").alias("actual"), "prediction")
    scored = checkpoint(scored)
    scored.write.mode("append").parquet(out_path or run_folder(spark, "batch-predictions"))
    return scored


def train_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the production tree and report its size and training fit."""
    run = trained_run(spark, folder)
    fitted = model.load_model(run.model_path)
    tree = fitted.stages[-1]
    training = spark.read.parquet(run.joined_path).filter("is_training")
    summary = model.error_summary(fitted.transform(training))
    return summary.select(
        F.lit(tree.numNodes).alias("nodes"), F.lit(tree.depth).alias("depth"),
        F.col("rows").alias("training_rows"), F.col("test_error").alias("training_error"),
        F.col("caught").alias("delays_caught"), F.col("delayed").alias("delayed_rows"))


def tree_structure_export(spark: SparkSession, folder: str) -> DataFrame:
    """The production tree as a node table (see :func:`model.tree_nodes`)."""
    run = trained_run(spark, folder)
    return model.tree_nodes(spark, model.load_model(run.model_path), run.model_path)


def tune_tree_params(spark: SparkSession, folder: str,
                     depths: tuple[int, ...] = (5, 9, 12),
                     bins: tuple[int, ...] = (64, 7000),
                     impurities: tuple[str, ...] = ("gini", "entropy")) -> DataFrame:
    """Fit one tree per setting on the training side and score each on the hold-out.

    Each fit is a distributed job over the stored training rows; only the settings loop runs on
    the driver. A tree needs a bin for every category, so ``bins`` below the size of the largest
    dictionary are raised to it; settings that then agree are tried once. Returns one row per setting
    tried with hold-out error, delays caught and the always-on-time error for comparison.
    """
    run = trained_run(spark, folder)
    joined = spark.read.parquet(run.joined_path)
    training, holdout = joined.filter("is_training"), joined.filter(~F.col("is_training"))
    labels = dictionary_labels(spark, run)
    bins = tuple(dict.fromkeys(max(b, model.most_categories(labels)) for b in bins))
    grid = [(impurity, depth, max_bins)
            for depth in depths for max_bins in bins for impurity in impurities]

    def fit_and_score(setting: tuple[str, int, int]) -> DataFrame:
        impurity, depth, max_bins = setting
        settings = model.TreeSettings(impurity=impurity, max_depth=depth, max_bins=max_bins)
        fitted = model.fit_tree(training, labels, settings)
        return checkpoint(_holdout_report(fitted.transform(holdout), impurity, depth, max_bins))

    # Independent fits run side by side from a few driver threads.
    with ThreadPoolExecutor(max_workers=4) as pool:
        reports = list(pool.map(fit_and_score, grid))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _holdout_report(scored: DataFrame, impurity: str, depth: int, max_bins: int,
                    name: str = "tree") -> DataFrame:
    return model.error_summary(scored).select(
        F.lit(name).alias("model"), F.lit(impurity).alias("impurity"),
        F.lit(depth).alias("max_depth"), F.lit(max_bins).alias("max_bins"),
        F.col("rows").alias("holdout_rows"), F.col("test_error"),
        F.col("caught").alias("delays_caught"), F.col("delayed").alias("holdout_delayed"),
        F.try_divide(F.col("delayed"), F.col("rows")).cast("double").alias("baseline_error"))


def train_forest_model(spark: SparkSession, folder: str, trees: int = 20) -> DataFrame:
    """Train a random forest on the same features and compare its hold-out error with the tree."""
    run = trained_run(spark, folder)
    joined = spark.read.parquet(run.joined_path)
    training, holdout = joined.filter("is_training"), joined.filter(~F.col("is_training"))
    settings = model.TreeSettings()
    forest = model.forest_pipeline(dictionary_labels(spark, run), settings, trees).fit(training)
    tree = model.load_model(run.model_path)
    return (_holdout_report(tree.transform(holdout), settings.impurity, settings.max_depth,
                            settings.max_bins, "tree")
            .unionByName(_holdout_report(forest.transform(holdout), settings.impurity,
                                         settings.max_depth, settings.max_bins,
                                         f"forest of {trees}")))
