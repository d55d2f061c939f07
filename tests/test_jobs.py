"""Jobs without a DuckDB statement, checked by brute force, round trips or held-out figures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from delaycast.operators import categories, events
from delaycast.plans import model, service_jobs, table_jobs, training
from delaycast.sources import lines
from delaycast.sources.tables import read_table
from delaycast.streaming import topic
from tests.conftest import rows_of


def test_batch_scoring_covers_the_holdout_and_repeats_itself(spark, sf001):
    first = training.batch_score_flights(spark, sf001)
    second = training.batch_score_flights(spark, sf001)
    split = table_jobs.train_test_split(spark, sf001).filter(~F.col("is_training"))
    assert rows_of(first.select("flight_line_id", "weather_line_id")) == \
        rows_of(split.select("flight_line_id", "weather_line_id"))
    assert rows_of(first) == rows_of(second)
    labels = table_jobs.assemble_features(spark, sf001).select(
        "flight_line_id", "weather_line_id", F.col("label").alias("actual"))
    assert rows_of(first.select("flight_line_id", "weather_line_id", "actual")) == \
        rows_of(labels.join(split.select("flight_line_id", "weather_line_id"),
                            ["flight_line_id", "weather_line_id"]))


def test_approximate_cardinality_is_within_five_percent(spark, sf001):
    exact = {r["feature"]: r["values"] for r in table_jobs.category_cardinality(spark, sf001).collect()}
    approx = {r["feature"]: r["approx_values"]
              for r in table_jobs.approx_category_cardinality(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for feature, n in exact.items():
        assert abs(approx[feature] - n) <= 0.05 * n


def test_tuning_and_forest_reports_are_held_out_figures(spark, sf001):
    tuned = training.tune_tree_params(spark, sf001, depths=(3, 9), bins=(64,),
                                      impurities=("gini",)).collect()
    holdout = table_jobs.train_test_split(spark, sf001).filter(~F.col("is_training")).count()
    assert len(tuned) == 2
    for r in tuned:
        assert r["holdout_rows"] == holdout and 0.0 <= r["test_error"] <= 1.0
        assert r["delays_caught"] <= r["holdout_delayed"]
    forest = {r["model"]: r for r in training.train_forest_model(spark, sf001, trees=5).collect()}
    assert len(forest) == 2
    assert len({r["baseline_error"] for r in forest.values()}) == 1


def test_tuning_tries_at_least_a_bin_for_every_category(spark, sf001):
    most = max(31, *(r["values"] for r in table_jobs.category_cardinality(spark, sf001).collect()))
    tuned = training.tune_tree_params(spark, sf001, depths=(2,), bins=(2, 3, most + 1),
                                      impurities=("gini",)).collect()
    assert sorted(r["max_bins"] for r in tuned) == [most, most + 1]


def test_retraining_writes_a_pointer_to_the_better_model(spark, sf001, tmp_path):
    report = service_jobs.periodic_retrain(spark, sf001, str(tmp_path / "retrain")).first()
    assert report["model_in_use"] in (report["new_model"], training.trained_run(spark, sf001).model_path)
    assert training.current_model(spark, sf001).model_path == report["model_in_use"]
    if report["model_in_use"] == report["new_model"]:
        assert report["new_error"] <= report["current_error"]
    stored = service_jobs.stored_flights(table_jobs.predictions(spark, sf001))
    base = table_jobs.train_test_split(spark, sf001).filter("is_training").count()
    assert report["training_rows"] >= base and report["training_rows"] <= base + stored.count()


def test_leaf_update_counts_every_labelled_replayed_message(spark, sf001, tmp_path):
    leaves = service_jobs.incremental_model_update(spark, sf001, str(tmp_path / "leaves")).collect()
    run = training.trained_run(spark, sf001)
    decoded = lines.decode_events(read_table(spark, sf001, "flight_topic"))
    checked = topic.with_dictionary_check(decoded,
                                          categories.load_dictionaries(spark, run.dictionaries_path))
    expected = checked.filter(F.col("accepted") & ~F.col("unseen")
                              & (F.col("streamed") == events.REPLAYED)).count()
    assert sum(r["new_rows"] for r in leaves) == expected
    training_rows = table_jobs.train_test_split(spark, sf001).filter("is_training").count()
    assert sum(r["training_rows"] for r in leaves) == training_rows
    for r in leaves:
        delayed, total = r["training_delayed"] + r["new_delayed"], r["training_rows"] + r["new_rows"]
        assert r["new_prediction"] == (1.0 if 2 * delayed > total else 0.0)
    # The saved model predicts what the report says.
    updated = model.load_model(str(tmp_path / "leaves" / "model"))
    told = updated.transform(spark.read.parquet(run.joined_path)).select("leaf", "prediction").distinct()
    new = {r["leaf"]: r["new_prediction"] for r in leaves}
    found = {r["leaf"]: r["prediction"] for r in told.collect()}
    assert len(found) == told.count() and found.items() <= new.items()


def test_status_boards_number_each_channel_and_carry_its_counter(spark, sf001):
    boards = service_jobs.status_boards(spark, sf001).collect()
    counts = {r["streamed"]: r["rows"] for r in table_jobs.channel_counts(spark, sf001).collect()}
    counts["0"] = table_jobs.accepted_submissions(spark, sf001).count()
    for channel in ("1", "0"):
        rows = [r for r in boards if r["streamed"] == channel]
        assert sorted(r["position"] for r in rows) == list(range(1, len(rows) + 1))
        assert {r["channel_rows"] for r in rows} <= {counts.get(channel)}
    submitted = sorted((r["position"], r["row_id"]) for r in boards if r["streamed"] == "0")
    assert [rid for _, rid in submitted] == sorted((rid for _, rid in submitted), reverse=True)
    assert {r["status"] for r in boards if r["streamed"] == "0"} <= {"Pending...", "On time", "Delay"}


def test_notebook_ratio_and_listing_match_the_reports(spark, sf001, tmp_path):
    listing = service_jobs.prediction_notebook(spark, sf001, str(tmp_path / "notebook"))
    ratio = spark.read.parquet(str(tmp_path / "notebook" / "ratio"))
    assert rows_of(ratio.select("predicted", "count")) == rows_of(table_jobs.confusion_counts(spark, sf001))
    assert rows_of(listing.drop("verdict_share")) == rows_of(table_jobs.prediction_detail(spark, sf001))
    shares = dict(listing.select("prediction", "verdict_share").distinct().collect())
    assert sum(shares.values()) == pytest.approx(1.0)
    assert spark.sql(f"SELECT count(*) FROM {service_jobs.NOTEBOOK_VIEW}").first()[0] == \
        table_jobs.predictions(spark, sf001).count()
