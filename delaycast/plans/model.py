"""The delay model: one ``PipelineModel`` from typed flight columns to a 0/1 prediction.

Stages:

1. a SQL stage that derives the numeric slots (departure, arrival, elapsed minutes, imputed wind)
   and the text forms of the two day fields;
2. ``StringIndexerModel`` stages built from the category dictionaries, plus fixed label lists
   for day of month (1..31) and day of week (1..7), so slots 0, 1, 4, 6 and 7 carry nominal
   metadata with their arities and the tree splits them by category subsets;
3. a ``VectorAssembler`` for the nine slots;
4. a Gini decision tree (depth 9, up to 7000 bins by default).

Because the dictionaries live inside the fitted pipeline, saving it stores model and
dictionaries under one name, and scoring a table or a stream is ``model.transform``. The tree needs
a bin for every category: a dictionary with more codes than ``max_bins`` stops the fit with an error.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaycast.plans.features import (
    DAY_OF_MONTH_VALUES,
    DAY_OF_WEEK_VALUES,
    DELAY_THRESHOLD,
    FEATURE_COLUMNS,
    WIND_DEFAULT,
)
from delaycast.schemas import CATEGORY_FEATURES
from delaycast.session import checkpoint


@dataclass(frozen=True)
class TreeSettings:
    """Tree settings; the defaults are the service's production settings."""

    impurity: str = "gini"
    max_depth: int = 9
    max_bins: int = 7000
    seed: int = 42
    min_instances_per_node: int = 1


PREP_STATEMENT = f"""
SELECT *,
       CAST(day_of_month AS STRING) AS _dom_text,
       CAST(day_of_week AS STRING) AS _dow_text,
       CAST(scheduled_departure_time AS DOUBLE) AS f2,
       CAST(scheduled_arrival_time AS DOUBLE) AS f3,
       CAST(crs_elapsed_flight_minutes AS DOUBLE) AS f5,
       CASE WHEN wind_speed IS NULL OR isnan(wind_speed) THEN {WIND_DEFAULT}
            ELSE CAST(wind_speed AS DOUBLE) END AS f8
FROM __THIS__
"""

_INDEXED_SLOTS = {"carrier": "f4", "origin": "f6", "destination": "f7"}


def feature_stages(labels: dict[str, list[str]], max_bins: int, more: tuple[str, ...] = ()) -> list:
    """The stages that turn typed flight columns, and ``more`` numeric ones, into ``features``."""
    day_labels = [str(d) for d in range(1, DAY_OF_MONTH_VALUES + 1)]
    week_labels = [str(d) for d in range(1, DAY_OF_WEEK_VALUES + 1)]
    # (labels, input column, slot) of the five categorical slots.
    specs = [(day_labels, "_dom_text", "f0"), (week_labels, "_dow_text", "f1"),
             *[(labels[c], c, _INDEXED_SLOTS[c]) for c in CATEGORY_FEATURES]]
    for values, src, slot in specs:
        if len(values) > max_bins:
            raise ValueError(f"slot {slot} ({src.strip('_')}) has {len(values)} categories; "
                             f"max_bins must be at least that, not {max_bins}")
    # One indexer per slot: a multi-column indexer built from label lists of different lengths
    # pads them to one length, which would misstate each slot's number of categories.
    indexers = [StringIndexerModel.from_labels(
        values, inputCol=src, outputCol=slot, handleInvalid="error") for values, src, slot in specs]
    return [SQLTransformer(statement=PREP_STATEMENT), *indexers,
            VectorAssembler(inputCols=[*FEATURE_COLUMNS, *more], outputCol="features")]


def with_label(df: DataFrame, threshold: int = DELAY_THRESHOLD) -> DataFrame:
    return df.withColumn("label", (F.col("departure_delay_minutes") > threshold).cast("double"))


def tree_pipeline(labels: dict[str, list[str]],
                  settings: TreeSettings = TreeSettings()) -> Pipeline:
    tree = DecisionTreeClassifier(
        featuresCol="features", labelCol="label", predictionCol="prediction",
        impurity=settings.impurity, maxDepth=settings.max_depth, maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_instances_per_node, seed=settings.seed)
    return Pipeline(stages=[*feature_stages(labels, settings.max_bins), tree])


def share_pipeline(labels: dict[str, list[str]], settings: TreeSettings = TreeSettings(),
                   more: tuple[str, ...] = ()) -> Pipeline:
    """A tree that predicts the share of delayed training rows in a row's leaf.

    For labels 0 and 1 variance is half the Gini impurity, so the splits are those of the delay
    tree; leaves of the same class stay apart.
    """
    tree = DecisionTreeRegressor(
        featuresCol="features", labelCol="label", predictionCol="prediction",
        maxDepth=settings.max_depth, maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_instances_per_node, seed=settings.seed)
    return Pipeline(stages=[*feature_stages(labels, settings.max_bins, more), tree])


def forest_pipeline(labels: dict[str, list[str]], settings: TreeSettings = TreeSettings(),
                    trees: int = 20) -> Pipeline:
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", predictionCol="prediction",
        impurity=settings.impurity, maxDepth=settings.max_depth, maxBins=settings.max_bins,
        numTrees=trees, seed=settings.seed)
    return Pipeline(stages=[*feature_stages(labels, settings.max_bins), forest])


def most_categories(labels: dict[str, list[str]]) -> int:
    """The number of categories of the slot that has most, the least ``max_bins`` of a tree."""
    return max(DAY_OF_MONTH_VALUES, *map(len, labels.values()))


def fit_tree(training: DataFrame, labels: dict[str, list[str]],
             settings: TreeSettings = TreeSettings(), shares: bool = False,
             more: tuple[str, ...] = ()) -> PipelineModel:
    """Fit the delay tree on typed, labelled training rows; with ``shares``, one that predicts the
    mean label of a leaf (the share of delays) and may use ``more`` numeric columns.

    Spark uses at most one bin per training row. Where a slot has more categories than there are
    rows, every row is used several times and the minimum node size grows alike, which leaves the
    tree as it is and the slot categorical.
    """
    widest = most_categories(labels)
    copies = -(-widest // max(1, training.limit(widest).count()))
    if copies > 1:
        training = training.withColumn(
            "_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_copy")
        settings = replace(settings, min_instances_per_node=copies * settings.min_instances_per_node)
    pipeline = share_pipeline(labels, settings, more) if shares else tree_pipeline(labels, settings)
    return pipeline.fit(training)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def save_with_leaves(model: PipelineModel, path: str, leaves: DataFrame) -> None:
    """Save ``model`` with new row counts in the leaves of its tree, which then predict by them.

    ``leaves`` has ``leaf`` (as the tree's leaf column numbers them), ``on_time`` and ``delayed``. The splits
    stay.
    """
    on_time, delayed = F.col("on_time").cast("double"), F.col("delayed").cast("double")
    save_with_leaf_values(model, path, leaves, {
        "prediction": (delayed > on_time).cast("double"), "impurityStats": F.array(on_time, delayed),
        "rawCount": (on_time + delayed).cast("long")})


def save_with_leaf_values(model: PipelineModel, path: str, leaves: DataFrame,
                          values: dict[str, Column]) -> None:
    """Save ``model`` with other ``values`` of its tree's leaves, computed from the row in ``leaves``.

    A leaf without a row stays as it is. A tree has at most two to the power of its depth leaves.
    """
    save_model(model, path)
    data = _tree_data(model, path)
    nodes = checkpoint(leaves.sparkSession.read.parquet(data))
    numbers = nodes.filter("leftChild < 0").select(
        "id", (F.row_number().over(Window.orderBy("id")) - 1).cast("double").alias("leaf"))
    changed = nodes.join(numbers.join(leaves, "leaf"), "id", "left").withColumns({
        name: F.when(F.col("leaf").isNull(), F.col(name)).otherwise(value)
        for name, value in values.items()})
    # The files replaced here were written a moment ago by this function.
    changed.select(*nodes.columns).coalesce(1).write.mode("overwrite").parquet(data)


def _tree_data(model: PipelineModel, path: str) -> str:
    """The node table of the tree, the last stage of the pipeline saved at ``path``."""
    return f"{path.rstrip('/')}/stages/{len(model.stages) - 1}_{model.stages[-1].uid}/data"


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def error_summary(scored: DataFrame) -> DataFrame:
    """Rows, delayed rows, errors, test error and delays caught for scored, labelled rows."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("label") == 1.0, 1)).alias("delayed"),
        F.count(F.when(F.col("prediction") != F.col("label"), 1)).alias("errors"),
        F.count(F.when((F.col("label") == 1.0) & (F.col("prediction") == 1.0), 1)).alias("caught"),
    ).withColumn("test_error", F.try_divide(F.col("errors"), F.col("rows")).cast("double"))


def tree_nodes(spark: SparkSession, model: PipelineModel, model_path: str) -> DataFrame:
    """The fitted tree of a saved pipeline as a node table, read from the model's data files.

    Columns: ``id``, ``prediction``, ``impurity``, ``gain``, ``left_child``, ``right_child``
    (-1 for leaves), ``feature`` (slot index, -1 for leaves), ``threshold`` (continuous splits:
    values at or below go left) and ``left_categories`` (category splits: these values go left),
    enough to score a row without Spark ML.
    """
    nodes = spark.read.parquet(_tree_data(model, model_path))
    split = F.col("split")
    is_leaf = F.col("leftChild") < 0
    return nodes.select(
        "id", "prediction", "impurity", "gain",
        F.col("leftChild").alias("left_child"), F.col("rightChild").alias("right_child"),
        F.when(is_leaf, F.lit(-1)).otherwise(split.featureIndex).alias("feature"),
        F.when(~is_leaf & (split.numCategories < 0), split.leftCategoriesOrThreshold[0])
        .alias("threshold"),
        F.when(~is_leaf & (split.numCategories >= 0), split.leftCategoriesOrThreshold)
        .alias("left_categories"),
    )
