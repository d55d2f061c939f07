"""The prediction service: scoring the live ``flights`` topic.

``start_prediction_service`` is what a deployment runs: it reads the topic from Kafka and scores it
with the model published last, on a 3-second micro-batch trigger. Empty micro-batches are skipped by
Spark (a stateless query runs no batch without new data). The query keeps running until stopped;
restarting it with the same ``out_folder`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from delaycast.plans.model_names import current_model
from delaycast.session import join_path
from delaycast.streaming import runner, topic


def start_prediction_service(spark: SparkSession, bootstrap_servers: str, registry: str,
                             out_folder: str, topic_name: str = "flights",
                             trigger: dict | None = None) -> StreamingQuery:
    """Start scoring the topic with the models published in ``registry``; newer ones are taken over.

    Predictions and rejects go to tables under ``out_folder`` (see ``sources.versions``).
    """
    messages = topic.kafka_messages(spark, bootstrap_servers, topic_name)
    outputs = topic.ScoringOutputs(join_path(out_folder, "predictions"),
                                   join_path(out_folder, "rejects"),
                                   join_path(out_folder, "_checkpoints"))
    return topic.start_scoring(messages, lambda: current_model(spark, registry), outputs,
                               trigger or runner.SERVICE_TRIGGER)
