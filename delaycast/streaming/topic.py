"""Streams over the ``flights`` topic: decoding, de-duplication, scoring and rejects.

The topic arrives as a stream of messages with ``value`` (a 20-field event line) and its position.
In production the source is Kafka (:func:`kafka_messages`); a folder of Parquet broker dumps is
read the same way with a declared schema. Decoding is the batch decoder applied per micro-batch,
so stream and batch agree row for row.

The scoring job scores every readable message whose codes are in the dictionaries, appends prediction
records to the predictions table, and sends every other message with its reason to a separate table
of rejects. Each micro-batch is read and decoded once for both. They list the batches that they have
(see ``sources.versions``), so a batch that Spark repeats after a stop adds no rows. The model is loaded
when the stream starts, and again only when a newer one has been published.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delaycast.functions.text import field, split_fields, trim_fields
from delaycast.operators import categories
from delaycast.plans.features import DELAY_THRESHOLD
from delaycast.plans.model_names import Published
from delaycast.schemas import CATEGORY_FEATURES, EVENT_COLUMNS
from delaycast.session import join_path
from delaycast.sources import lines, versions
from delaycast.streaming import runner

DICTIONARY_BROADCAST_ROWS = 1_000_000


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str = "flights",
                   starting_offsets: str = "earliest") -> DataFrame:
    """The topic as a stream with the columns of a broker dump (requires the Kafka connector)."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("published_at"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))


def decode_stream(messages: DataFrame, out_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Decode every message and append the decoded rows (accepted or not) to ``out_path``."""
    return runner.to_files(lines.decode_events(messages), out_path, checkpoint, trigger=trigger)


def dedup_stream(messages: DataFrame, out_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep the earliest copy of each distinct event line, with the number of copies seen.

    A streaming aggregation keyed by the line holds one small state row per distinct line in
    the checkpointed state store; each micro-batch writes only the lines it changed, under its
    batch id. :func:`read_dedup` resolves the latest version of each line.
    """
    first = F.min(F.struct("published_at", "topic_partition", "msg_offset"))
    state = messages.groupBy("value").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
    changed = state.select("value", "_first.topic_partition", "_first.msg_offset",
                           "_first.published_at", "copies")

    return runner.to_batches(changed, runner.write_batch(out_path), checkpoint,
                             output_mode="update", trigger=trigger)


def read_dedup(spark: SparkSession, out_path: str) -> DataFrame:
    """The current de-duplicated lines: the latest written version of each line."""
    versions = spark.read.parquet(out_path)
    latest = F.max_by(F.struct("topic_partition", "msg_offset", "published_at", "copies"),
                      F.col("batch_id"))
    return (versions.groupBy("value").agg(latest.alias("_v"))
            .select("value", "_v.topic_partition", "_v.msg_offset", "_v.published_at",
                    "_v.copies"))


def event_texts(scored: DataFrame, *keep: str) -> DataFrame:
    """The 20 event fields as the text of ``value`` carried them, then the columns in ``keep``.

    Fields are trimmed, empty ones NULL, and row_id is a number. Each message is trimmed and split once.
    """
    parts = scored.select(split_fields(trim_fields("value")).alias("_parts"), *keep)
    texts = {name: F.nullif(field(F.col("_parts"), i), F.lit("")) for i, name in enumerate(EVENT_COLUMNS)}
    texts["row_id"] = texts["row_id"].cast("bigint")
    return parts.select(*[text.alias(name) for name, text in texts.items()], *keep)


def with_dictionary_check(decoded: DataFrame, dictionaries: DataFrame,
                          max_broadcast_rows: int = DICTIONARY_BROADCAST_ROWS) -> DataFrame:
    """Add ``unseen``: an accepted message whose carrier, origin or destination has no index.

    The dictionaries are a stored table; they are broadcast when their row count is within
    ``max_broadcast_rows`` and joined by shuffle otherwise.
    """
    small = dictionaries.count() <= max_broadcast_rows
    out = decoded
    for feature in CATEGORY_FEATURES:
        d = dictionaries.filter(F.col("feature") == feature).select(
            F.col("key").alias(f"_{feature}_key"), F.lit(True).alias(f"_{feature}_known"))
        d = F.broadcast(d) if small else d
        out = out.join(d, out[feature] == d[f"_{feature}_key"], "left").drop(f"_{feature}_key")
    known = F.lit(True)
    for feature in CATEGORY_FEATURES:
        known = known & F.coalesce(F.col(f"_{feature}_known"), F.lit(False))
    return out.withColumn("unseen", F.col("accepted") & ~known).drop(
        *[f"_{f}_known" for f in CATEGORY_FEATURES])


@dataclass(frozen=True)
class ScoringOutputs:
    predictions_path: str
    rejects_path: str
    checkpoint_path: str


def scored_predictions(checked: DataFrame, fitted: PipelineModel,
                       threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Prediction records for accepted, known messages: 20 event fields, actual, prediction."""
    good = checked.filter(F.col("accepted") & ~F.col("unseen"))
    labelled = good.withColumn("actual",
                               (F.col("departure_delay_minutes") > threshold).cast("double"))
    scored = fitted.transform(labelled)
    return event_texts(scored, "actual", "prediction")


def rejected_messages(checked: DataFrame,
                      keys: tuple[str, ...] = ("topic_partition", "msg_offset")) -> DataFrame:
    """Messages that cannot be scored, with the reason."""
    bad = checked.filter(~F.col("accepted") | F.col("unseen"))
    reason = F.coalesce(F.col("reject_reason"),
                        F.lit("carrier, origin or destination not in the dictionaries"))
    return bad.select(*keys, "value", F.col("unseen"),
                      reason.alias("reject_reason"))


def start_scoring(messages: DataFrame, current: Callable[[], Published], outputs: ScoringOutputs,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start scoring with the model that ``current`` returns, asked at every micro-batch."""
    loaded: dict[Published, tuple[PipelineModel, DataFrame]] = {}

    def score(batch: DataFrame, batch_id: int) -> None:
        published = current()
        if published not in loaded:
            loaded.clear()
            loaded[published] = (PipelineModel.load(published.model_path), categories.load_dictionaries(
                batch.sparkSession, published.dictionaries_path))
        fitted, dictionaries = loaded[published]
        checked = with_dictionary_check(lines.decode_events(batch, keep=("value",)), dictionaries).persist()
        try:
            versions.append(scored_predictions(checked, fitted), outputs.predictions_path, str(batch_id))
            versions.append(rejected_messages(checked), outputs.rejects_path, str(batch_id))
        finally:
            checked.unpersist()

    return runner.to_batches(messages, score, outputs.checkpoint_path, trigger=trigger)
