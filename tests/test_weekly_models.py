"""Models by week, promised arrivals, trials of features and latencies."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from delaycast.operators.scoring_log import scoring_latency
from delaycast.plans import arrivals, evaluation, model, model_names, weekly_models
from delaycast.sources import versions
from delaycast.sources.tables import read_table


@pytest.fixture(scope="module")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def test_each_message_is_scored_by_the_latest_model_of_its_time(spark, sf0001, tmp_path):
    registry, out = str(tmp_path / "registry"), str(tmp_path / "out")
    first = weekly_models.score_with_latest_model(spark, sf0001, out, registry)
    rows = first.collect()
    mondays = list(model_names.dated_models(spark, registry, weekly_models.WEEKLY_MODEL))
    assert rows and mondays == sorted(mondays) and all(m.weekday() == 0 for m in mondays)
    published = {(r["topic_partition"], r["msg_offset"]): r["published_at"]
                 for r in read_table(spark, sf0001, "flight_topic").collect()}
    for r in rows:
        day = published[r["topic_partition"], r["msg_offset"]].date()
        assert r["model_date"] == max([m for m in mondays if m <= day], default=mondays[0])
    rejects = versions.read(spark, f"{out}/rejects", "topic_partition INT, reject_reason STRING")
    assert len(rows) + rejects.count() == len(published) and rejects.filter("reject_reason IS NULL").isEmpty()
    # Another run trains nothing anew and adds no rows.
    assert weekly_models.train_weekly_models(spark, sf0001, registry) == []
    assert sorted(weekly_models.score_with_latest_model(spark, sf0001, out, registry).collect()) == sorted(rows)


def test_the_model_published_last_for_a_day_counts(spark, tmp_path):
    registry, day = str(tmp_path), datetime.date(2025, 1, 6)
    for path, start in (("old", day), ("undated", None), ("new", day), ("later", day + datetime.timedelta(7))):
        model_names.publish_model(spark, registry, path, "codes", "weekly", start)
    found = model_names.dated_models(spark, registry, "weekly")
    assert [m.model_path for m in found.values()] == ["new", "later"]


def test_promised_arrivals_come_from_the_saved_model(spark, sf001, tmp_path):
    settings = model.TreeSettings(max_depth=3, min_instances_per_node=40)
    rows = arrivals.arrival_promise(spark, sf001, str(tmp_path), settings=settings).collect()
    kept = [r["arrival_delay_minutes"] <= r["promised_delay_minutes"] for r in rows]
    assert 0.8 < sum(kept) / len(kept) < 0.97
    saved = model.load_model(model_names.current_model(spark, str(tmp_path), arrivals.ARRIVAL_MODEL).model_path)
    assert len({r["promised_delay_minutes"] for r in rows}) > 1 and saved.stages[-1].depth > 0


def test_variants_are_judged_on_the_same_flights(spark, sf001):
    rows = {r["variant"]: r for r in evaluation.feature_trial(spark, sf001).collect()}
    assert list(rows) == ["exact", "asof", "asof_recent"]
    assert len({(r["holdout_rows"], r["delayed"]) for r in rows.values()}) == 1
    assert rows["exact"]["training_rows"] < rows["asof"]["training_rows"] == rows["asof_recent"]["training_rows"]
    assert all(0 < r["probability_error"] < 1 and r["errors"] < r["holdout_rows"] for r in rows.values())


def test_latency_quantiles_of_a_batch_are_exact(spark):
    # Made-up latencies in microseconds: many within one second, some negative.
    micros = [-1_500_000, -1, 0, *range(5_000_001, 5_000_090), 7_000_000]
    start = F.timestamp_micros(F.lit(1_700_000_000_000_000))
    base = spark.createDataFrame([(0, i, m) for i, m in enumerate(micros)],
                                 "topic_partition INT, msg_offset BIGINT, late BIGINT")
    messages = base.select("topic_partition", "msg_offset", start.alias("published_at"))
    log = base.select(F.lit(3).cast("long").alias("batch_id"), "topic_partition", "msg_offset",
                      F.timestamp_micros(F.unix_micros(start) + F.col("late")).alias("scored_at"))
    (row,) = scoring_latency(messages, log.union(log)).collect()
    ranked = sorted(micros)
    want = [ranked[-(-len(ranked) * q // 100) - 1] / 1e6 for q in (50, 95, 100)]
    assert tuple(row) == (3, len(micros), *want)
