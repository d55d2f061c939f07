"""Models under a name: publishing a version makes it the one that jobs load from then on.

A registry is an append-only table of models with their dictionaries. It lies in a shared place that
outlives the process, so a stream or backfill in another process finds what a training job published.
Nothing is replaced: a stream that is scoring keeps its model until it looks again, and a version can
be brought back by publishing it again.
"""

from __future__ import annotations

import datetime
import hashlib
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from delaycast.session import join_path, work_root
from delaycast.sources.versions import read_existing

DELAY_MODEL = "delay"
#: The session setting that names the shared folder of registries.
MODELS_SETTING = "spark.delaycast.models"
_SCHEMA = ("name STRING, model_path STRING, dictionaries_path STRING, published_at TIMESTAMP, "
           "valid_from DATE")


class Published(NamedTuple):
    """A published model and the category dictionaries that it was trained with."""

    model_path: str
    dictionaries_path: str


def registry_of(spark: SparkSession, folder: str) -> str:
    """The registry of the models trained on the tables of ``folder``.

    It lies in the folder that ``spark.delaycast.models`` names, or else in the shared work folder.
    """
    root = spark.conf.get(MODELS_SETTING, None) or join_path(work_root(spark), "models")
    return join_path(root, hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16])


def publish_model(spark: SparkSession, registry: str, model_path: str, dictionaries_path: str,
                  name: str = DELAY_MODEL, valid_from: datetime.date | None = None) -> None:
    """Make the saved model the current one of its name, together with its dictionaries.

    With ``valid_from``, it is the one for that day and later (see :func:`dated_models`).
    """
    row = spark.range(1).select(
        F.lit(name).alias("name"), F.lit(model_path).alias("model_path"),
        F.lit(dictionaries_path).alias("dictionaries_path"), F.current_timestamp().alias("published_at"),
        F.lit(valid_from).cast("date").alias("valid_from"))
    row.write.mode("append").parquet(registry)


def current_model(spark: SparkSession, registry: str, name: str = DELAY_MODEL) -> Published:
    """The model published last under ``name``."""
    versions = read_existing(spark, _SCHEMA, registry).filter(F.col("name") == name)
    latest = versions.agg(F.max_by(F.struct("model_path", "dictionaries_path"), "published_at")).first()[0]
    if latest is None:
        raise LookupError(f"no model named {name} in {registry}")
    return Published(*latest)


def dated_models(spark: SparkSession, registry: str, name: str) -> dict[datetime.date, Published]:
    """The models of ``name`` by the day from which each is valid, oldest first.

    Of several for one day, the one published last counts.
    """
    versions = read_existing(spark, _SCHEMA, registry).filter(
        (F.col("name") == name) & F.col("valid_from").isNotNull())
    latest = versions.groupBy("valid_from").agg(
        F.max_by(F.struct("model_path", "dictionaries_path"), "published_at").alias("model"))
    return {r["valid_from"]: Published(*r["model"]) for r in latest.orderBy("valid_from").collect()}
