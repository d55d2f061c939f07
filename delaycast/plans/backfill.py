"""Scoring the messages that the prediction stream lost, for instance with a failed micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators import categories
from delaycast.plans import features, model, training
from delaycast.session import join_path, run_folder
from delaycast.sources import lines
from delaycast.sources.tables import read_table
from delaycast.streaming import topic

MESSAGE = ["topic_partition", "msg_offset"]
_BACKFILLED = ("topic_partition INT, msg_offset BIGINT, row_id BIGINT, streamed STRING, actual DOUBLE, "
               "prediction DOUBLE, value STRING, model_path STRING, scored_at TIMESTAMP")


def backfill_missed_predictions(spark: SparkSession, folder: str,
                                out_folder: str | None = None,
                                registry: str | None = None) -> DataFrame:
    """Score readable messages without a row in ``scoring_log`` and return the new predictions.

    The model is the one published last, by whichever process (see ``training.current_model``).
    They are appended to one table under ``out_folder``. It holds the predictions and is the log of
    the messages scored, so both appear together, and a second run into that folder adds nothing.
    """
    model_path, dictionaries_path = training.current_model(spark, folder, registry)
    path = join_path(out_folder or run_folder(spark, "backfill"), "predictions")
    spark.createDataFrame([], _BACKFILLED).write.mode("append").parquet(path)
    earlier = spark.read.schema(_BACKFILLED).parquet(path)
    started = spark.sql("SELECT current_timestamp()").first()[0]
    done = read_table(spark, folder, "scoring_log").select(*MESSAGE).union(earlier.select(*MESSAGE))
    lost = read_table(spark, folder, "flight_topic").join(done, MESSAGE, "left_anti")
    checked = topic.with_dictionary_check(
        lines.decode_events(lost, keep=("value",)),
        categories.load_dictionaries(spark, dictionaries_path)).filter("accepted AND NOT unseen")
    scored = model.load_model(model_path).transform(
        checked.withColumn("actual", features.delay_label()))
    scored.select(*MESSAGE, "row_id", "streamed", "actual", "prediction", "value",
                  F.lit(model_path).alias("model_path"), F.lit(started).alias("scored_at")
                  ).write.mode("append").parquet(path)
    return spark.read.schema(_BACKFILLED).parquet(path).filter(F.col("scored_at") == started).select(
        *MESSAGE, "row_id", "streamed", "actual", "prediction")
