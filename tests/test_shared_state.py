"""State that jobs hand over to each other: models, replaced tables, scored batches."""

from __future__ import annotations

import collections
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from delaycast.plans import model_names, service_jobs, submission_intake, table_jobs, training
from delaycast.sources import versions

TRAIN = """
import sys
from delaycast.plans import training
from delaycast.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=2)
training.train_delay_model(spark, *sys.argv[1:3], registry=sys.argv[3])
"""


@pytest.fixture(scope="module")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _retrain(folder: str, out: str, registry: str) -> None:
    """Train and publish in a process of its own."""
    subprocess.run([sys.executable, "-c", TRAIN, folder, out, registry], check=True, timeout=300)


def test_tables_are_replaced_as_a_whole(spark, tmp_path):
    path = str(tmp_path / "table")

    def rows():
        return sorted(r[0] for r in versions.read(spark, path, "id BIGINT").collect())

    assert rows() == []
    versions.append(spark.range(3), path, "a")
    assert rows() == [0, 1, 2] and not versions.append(spark.range(9), path, "a") and rows() == [0, 1, 2]
    versions.replace(spark.range(5, 6), path)
    versions.append(spark.range(7, 8), path, "b")
    assert rows() == [5, 7] and versions.batches(spark, path)[0] == "a"
    broken = spark.range(4).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        versions.replace(broken, path)
    assert rows() == [5, 7]


def test_dictionaries_and_exports_can_be_written_again(spark, sf0001, odd, tmp_path):
    out = str(tmp_path / "dictionaries")
    service_jobs.category_dictionaries(spark, odd, out)
    again = service_jobs.category_dictionaries(spark, sf0001, out)
    want = table_jobs.category_dictionaries(spark, sf0001)
    assert sorted(again.collect()) == sorted(want.collect())
    export = str(tmp_path / "holdout")
    for _ in range(2):
        lines = service_jobs.holdout_export(spark, sf0001, export)
    (folder,) = versions.folders(spark, export)
    assert collections.Counter(r[0] for r in spark.read.text(folder).collect()) == collections.Counter(
        r["line"] for r in lines.collect())


def test_every_request_is_answered(spark, sf0001, tmp_path):
    registry, state = model_names.registry_of(spark, sf0001), str(tmp_path / "state")
    answers = submission_intake.answer_submissions(spark, sf0001, state, registry)
    rows = {r["request_id"]: r for r in answers.collect()}
    judged = {r["request_id"]: r["accepted"] for r in table_jobs.validate_submissions(spark, sf0001).collect()}
    ids = {r["request_id"]: r["row_id"] for r in table_jobs.number_submissions(spark, sf0001).collect()}
    assert rows.keys() == judged.keys() and answers.count() == len(rows)
    for request, r in rows.items():
        assert r["row_id"] == ids.get(request) and r["scorable"] == (r["error"] is None)
        assert r["status"] in (("On time", "Delay") if r["scorable"] else
                               ("Pending...",) if judged[request] else ("Rejected",))
    assert {r["status"] for r in rows.values()} >= {"On time", "Rejected", "Pending..."}
    stored = versions.read(spark, f"{state}/predictions", "row_id BIGINT, prediction DOUBLE")
    assert stored.count() == sum(r["scorable"] for r in rows.values())
    assert sorted(submission_intake.answer_submissions(spark, sf0001, state, registry).collect()) == sorted(
        answers.collect())
    assert stored.count() == versions.read(spark, f"{state}/predictions", "row_id BIGINT").count()
