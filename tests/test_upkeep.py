"""Jobs around the model and the stored flights: loading, backfill, backtest, thresholds, names."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from delaycast.operators.drift import feature_drift
from delaycast.operators.weather_join import flight_dates
from delaycast.plans import backfill, evaluation, flight_store, model_names
from tests.conftest import rows_of


def test_loading_the_same_files_again_changes_nothing(spark, sf001, tmp_path):
    first = rows_of(flight_store.load_flights(spark, sf001, str(tmp_path)))
    assert first and rows_of(flight_store.load_flights(spark, sf001, str(tmp_path))) == first


def test_files_loaded_one_after_the_other_equal_one_load(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/flight_csv.parquet")
    early = F.col("file_name") < "ontime_2025_01_15"
    for name, part in (("a", lines.filter(early)), ("b", lines)):
        part.write.parquet(f"{tmp_path}/{name}/flight_csv.parquet")
    store = f"{tmp_path}/store"
    flight_store.load_flights(spark, f"{tmp_path}/a", store)
    assert (rows_of(flight_store.load_flights(spark, f"{tmp_path}/b", store))
            == rows_of(flight_store.load_flights(spark, sf001)))


def test_a_load_without_its_file_list_is_ignored_and_repeated(spark, sf001, tmp_path):
    whole = rows_of(flight_store.load_flights(spark, sf001, f"{tmp_path}/whole"))
    broken = f"{tmp_path}/broken"
    (spark.read.parquet(f"{tmp_path}/whole/flights").withColumn("load", F.lit("load-lost"))
     .write.partitionBy("day_of_month", "load").parquet(f"{broken}/flights"))
    assert flight_store.stored_flights(spark, broken).isEmpty()
    assert rows_of(flight_store.load_flights(spark, sf001, broken)) == whole


@pytest.mark.parametrize("file_name, day, expected", [
    ("ontime_2025_03_15_b1.csv", 15, "2025-03-15"), ("ontime_2025_03_15_b1.csv", 16, "2025-02-16"),
    ("ontime_2025_03_15_b1.csv", 31, "2025-01-31"), ("ontime_2024_03_01_b1.csv", 29, "2024-02-29"),
    ("ontime_2025_01_02_b1.csv", 31, "2024-12-31"), ("ontime_2025_02_30_b1.csv", 1, None),
    ("ontime.csv", 1, None), (None, 1, None)])
def test_flight_dates_reach_back_over_months(spark, file_name, day, expected):
    rows = flight_dates(spark.createDataFrame([(file_name, day)], "file_name STRING, day_of_month INT"))
    assert [r["flight_date"] for r in rows.collect()] == (
        [datetime.date.fromisoformat(expected)] if expected else [])


def test_a_second_backfill_adds_nothing(spark, sf001, tmp_path):
    found = backfill.backfill_missed_predictions(spark, sf001, str(tmp_path))
    log = spark.read.parquet(f"{sf001}/scoring_log.parquet")
    keys = ["topic_partition", "msg_offset"]
    assert found.count() == found.select(*keys).distinct().count() > 0
    assert found.join(log, keys, "left_semi").isEmpty()
    assert backfill.backfill_missed_predictions(spark, sf001, str(tmp_path)).isEmpty()


def test_backtest_weeks_build_on_each_other(spark, sf001):
    weeks = sorted(evaluation.retraining_backtest(spark, sf001).collect())
    assert len(weeks) == 4 and weeks[0]["current_errors"] == weeks[0]["first_errors"]
    for week, following in zip(weeks, weeks[1:]):
        assert week["training_rows"] + week["scored_rows"] == following["training_rows"]


def test_higher_thresholds_flag_fewer_flights(spark, sf001):
    report = sorted(evaluation.delay_threshold_report(spark, sf001).collect())
    assert [r["threshold_percent"] for r in report] == list(range(0, 101, 5))
    for low, high in zip(report, report[1:]):
        assert low["caught"] >= high["caught"] and low["false_alarms"] >= high["false_alarms"]


def test_the_model_published_last_is_current(spark, tmp_path):
    registry = str(tmp_path / "names")
    for path in ("one", "two", "one"):
        model_names.publish_model(spark, registry, path, "codes")
        assert model_names.current_model(spark, registry) == (path, "codes")
    with pytest.raises(LookupError, match="other"):
        model_names.current_model(spark, registry, "other")


def test_drift_of_a_missing_side_is_unknown(spark, sf001):
    live = spark.createDataFrame([(1, 2, "AA", "JFK", "LAX", 900, 1200, 60.0, None)],
                                 "day_of_month INT, day_of_week INT, carrier STRING, origin STRING, "
                                 "destination STRING, scheduled_departure_time INT, "
                                 "scheduled_arrival_time INT, crs_elapsed_flight_minutes DOUBLE, "
                                 "wind_speed DOUBLE")
    rows = feature_drift(live.limit(0), live).collect()
    assert len(rows) == 9
    assert {(r["training_rows"], r["live_rows"], r["drift"]) for r in rows} == {(0, 1, None)}
    assert {r["drift"] for r in feature_drift(live, live).collect()} == {0.0}
