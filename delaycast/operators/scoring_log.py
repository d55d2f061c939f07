"""Reports on what the scoring job logged: latency per micro-batch, and model versions compared.

``scoring_log`` has one row per stored prediction: ``batch_id``, the message's ``topic_partition`` and
``msg_offset``, ``model_version``, ``scored_at`` and ``prediction``. A batch may have been stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.operators.numbering import stored
from delaycast.plans.features import DELAY_THRESHOLD
from delaycast.sources.lines import DECODE_EVENTS_SQL

MESSAGE = ["topic_partition", "msg_offset"]


def scoring_latency(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Seconds from publication to the first stored prediction, per micro-batch.

    Quantiles are values that occur: the smallest latency that enough messages do not exceed. Messages are
    counted per second of latency first. Only those of the seconds that hold a quantile are then ranked,
    so a catch-up batch of any size is never sorted as a whole.
    """
    first = log.groupBy("batch_id", *MESSAGE).agg(F.min("scored_at").alias("scored_at"))
    micros = F.unix_micros("scored_at") - F.unix_micros("published_at")
    late = stored(first.join(messages.select(*MESSAGE, "published_at"), MESSAGE).select(
        "batch_id", micros.alias("micros"), F.floor(micros / 1_000_000).alias("second")))
    seconds = late.groupBy("batch_id", "second").agg(
        F.count(F.lit(1)).alias("rows"), F.max("micros").alias("slowest"))
    batch = Window.partitionBy("batch_id")
    upto = F.sum("rows").over(batch.orderBy("second"))
    total = F.sum("rows").over(batch)
    placed = seconds.select("batch_id", "second", "rows", "slowest", (upto - F.col("rows")).alias("before"),
                            total.alias("messages"))
    ranks = {name: F.floor((F.col("messages") * percent + 99) / 100)
             for name, percent in (("median", 50), ("p95", 95))}
    holds = [rank.between(F.col("before") + 1, F.col("before") + F.col("rows")) for rank in ranks.values()]
    within = Window.partitionBy("batch_id", "second").orderBy("micros")
    ranked = late.join(placed.filter(holds[0] | holds[1]), ["batch_id", "second"]).withColumn(
        "rank", F.col("before") + F.row_number().over(within))
    quantiles = ranked.groupBy("batch_id").agg(*[
        (F.max(F.when(F.col("rank") == rank, F.col("micros"))) / 1_000_000).alias(f"{name}_seconds")
        for name, rank in ranks.items()])
    whole = seconds.groupBy("batch_id").agg(F.sum("rows").alias("messages"),
                                            (F.max("slowest") / 1_000_000).alias("max_seconds"))
    return whole.join(quantiles, "batch_id").select(
        "batch_id", "messages", "median_seconds", "p95_seconds", "max_seconds")


def model_version_report(decoded: DataFrame, log: DataFrame,
                         threshold: int = DELAY_THRESHOLD) -> DataFrame:
    """Errors of each model version on replayed flights, beside those of always "on time".

    A message counts once per version, with the prediction stored last.
    """
    replayed = decoded.filter("accepted AND streamed = '1'").select(
        *MESSAGE, (F.col("departure_delay_minutes") > threshold).alias("late"))
    last = log.groupBy("model_version", *MESSAGE).agg(
        F.max(F.struct("scored_at", "batch_id", "prediction"))["prediction"].alias("prediction"))
    alarm = F.col("prediction") == 1.0
    counts = last.join(replayed, MESSAGE).groupBy("model_version").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("late").alias("delayed"),
        F.count_if(F.col("late") & alarm).alias("caught"),
        F.count_if(~F.col("late") & alarm).alias("false_alarms"))
    wrong = F.col("delayed") - F.col("caught") + F.col("false_alarms")
    return counts.withColumns({"error_rate": wrong / F.col("messages"),
                               "baseline_error_rate": F.col("delayed") / F.col("messages")})


# DuckDB statements of the same results, used by the tests.
SCORING_LATENCY_SQL = """
WITH first AS (
  SELECT batch_id, topic_partition, msg_offset, min(scored_at) AS scored_at
  FROM scoring_log GROUP BY ALL),
late AS (
  SELECT batch_id, (epoch_us(scored_at) - epoch_us(published_at)) / 1000000 AS seconds
  FROM first JOIN flight_topic USING (topic_partition, msg_offset))
SELECT batch_id, count(*) AS messages, quantile_disc(seconds, 0.5) AS median_seconds,
       quantile_disc(seconds, 0.95) AS p95_seconds, max(seconds) AS max_seconds
FROM late GROUP BY batch_id
"""

MODEL_VERSION_REPORT_SQL = f"""
WITH decoded AS ({DECODE_EVENTS_SQL}),
last AS (
  SELECT DISTINCT ON (model_version, topic_partition, msg_offset) *
  FROM scoring_log
  ORDER BY model_version, topic_partition, msg_offset, scored_at DESC, batch_id DESC),
judged AS (
  SELECT model_version, prediction, departure_delay_minutes > {DELAY_THRESHOLD} AS late
  FROM last JOIN decoded USING (topic_partition, msg_offset) WHERE accepted AND streamed = '1')
SELECT model_version, count(*) AS messages, count(*) FILTER (late) AS delayed,
       count(*) FILTER (late AND prediction = 1) AS caught,
       count(*) FILTER (NOT late AND prediction = 1) AS false_alarms,
       count(*) FILTER (late <> (prediction = 1)) / count(*) AS error_rate,
       count(*) FILTER (late) / count(*) AS baseline_error_rate
FROM judged GROUP BY model_version
"""
