"""Stored predictions in few large files, laid out so that a feed poll opens only recent ones.

The scoring stream appends a small file per micro-batch, and a batch stored twice leaves every record
twice. A compaction takes the files that the store does not have yet, merges equal records and writes
one file for each channel and range of ids. Readers see a load as a whole or not at all, and files that
arrive during a run are left for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.operators.feed import REPLAYED, SUBMITTED, changes_since
from delaycast.schemas import PREDICTION_COLUMNS, PREDICTION_LOG_SCHEMA
from delaycast.session import join_path, run_folder
from delaycast.sources import versions
from delaycast.sources.tables import read_table

#: Ids in one folder; at some 100 bytes a record its file is well over 100 MB when full.
IDS_PER_RANGE = 2_000_000
_SOURCES = "file STRING, load STRING"


def _merged(records: DataFrame, copies: Column) -> DataFrame:
    return records.groupBy(*PREDICTION_COLUMNS).agg(F.sum(copies).alias("copies"))


def compact_predictions(spark: SparkSession, folder: str, store: str | None = None,
                        ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """Add the files of ``prediction_log`` that ``store`` lacks; return its distinct predictions.

    Records are the same when all columns are equal; ``copies`` tells how often one was stored. A store
    keeps the ``ids_per_range`` that it began with.
    """
    store = store or run_folder(spark, "prediction-store")
    log = read_table(spark, folder, "prediction_log")
    records, sources = join_path(store, "records"), join_path(store, "sources")
    done = versions.read(spark, sources, _SOURCES).filter(F.col("load").isin(versions.batches(spark, records)))
    new = sorted(set(log.inputFiles()) - {r["file"] for r in done.collect()})
    if new:
        load = uuid.uuid4().hex
        versions.append(spark.createDataFrame([(f, load) for f in new], _SOURCES), sources, load)
        placed = _merged(spark.read.schema(log.schema).parquet(*new), F.lit(1)).withColumns({
            "channel": F.col("streamed"), "id_range": F.floor(F.col("row_id") / ids_per_range)})
        versions.append(placed.repartition("channel", "id_range").sortWithinPartitions("row_id"), records, load,
                        partition_by=("channel", "id_range"))
    return stored_predictions(spark, store)


def _records(spark: SparkSession, store: str) -> DataFrame:
    return versions.read(spark, join_path(store, "records"), T.StructType(
        [*PREDICTION_LOG_SCHEMA, T.StructField("copies", T.LongType()), T.StructField("channel", T.StringType()),
         T.StructField("id_range", T.LongType())]))


def stored_predictions(spark: SparkSession, store: str) -> DataFrame:
    """All predictions of a store with their ``copies``."""
    return _merged(_records(spark, store), F.col("copies"))


def new_predictions(spark: SparkSession, store: str, streamed_cursor: int = 0, submitted_cursor: int = 0,
                    ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """A feed poll: the predictions past each channel's cursor, from files that can hold such ids."""
    recent = F.lit(False)
    for channel, cursor in ((REPLAYED, streamed_cursor), (SUBMITTED, submitted_cursor)):
        recent = recent | ((F.col("channel") == channel) & (F.col("id_range") >= cursor // ids_per_range))
    return _merged(changes_since(_records(spark, store).filter(recent), streamed_cursor, submitted_cursor),
                   F.col("copies"))


# DuckDB statement of the compacted table, used by the tests.
COMPACT_PREDICTIONS_SQL = f"""
SELECT {", ".join(PREDICTION_COLUMNS)}, count(*) AS copies
FROM prediction_log GROUP BY {", ".join(PREDICTION_COLUMNS)}
"""
