"""Tables stored as folders, empty tables, extreme decimals and single-object bodies."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from delaycast.operators import scoring_log
from delaycast.operators.events import decimal_text
from delaycast.plans import service_jobs, table_jobs
from delaycast.schemas import TABLE_SCHEMAS
from delaycast.sources.submissions import validate_submissions
from tests.conftest import assert_same_as_sql


@pytest.fixture(scope="module")
def parts(spark, sf001, tmp_path_factory):
    """The sf0.01 tables as folders of three part files each."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in TABLE_SCHEMAS:
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(
            f"{folder}/{name}.parquet")
    return folder


def test_empty_tables_give_empty_scans(spark, tmp_path):
    for name in ("flight_csv", "weather_csv", "submissions"):
        spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (service_jobs.scan_flights, service_jobs.scan_weather,
                service_jobs.validate_submissions):
        assert job(spark, str(tmp_path)).count() == 0


def test_decimals_survive_a_round_trip(spark):
    values = [1.2345678901234568e-05, 1e27, -3.5e-9, 1.5e10, 123456789.125, -1e7, 0.0, 330.0, 12.5]
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", decimal_text(F.col("v")))
    for value, text in df.collect():
        assert "E" not in text and "." in text and math.isclose(float(text), value, rel_tol=0), text


def test_a_body_is_exactly_one_object(spark):
    # Made-up requests: one valid object, then the same with something after it.
    fields = ("dayOfMonth dayOfWeek carrier origin destination scheduledDepartureTime "
              "scheduledArrivalTime crsElapsedFlightMinutes windSpeed").split()
    body = "{" + ", ".join(f'"{f}": "1"' for f in fields) + "}"
    bodies = [body, f" {body} ", body + body, body + " junk }", f"{body},{body}", f"[{body}]", ""]
    rows = spark.createDataFrame([(i, "application/json", b) for i, b in enumerate(bodies)],
                                 "request_id long, content_type string, body string")
    accepted = validate_submissions(rows).filter("accepted").collect()
    assert sorted(r["request_id"] for r in accepted) == [0, 1]


def test_next_cursors_come_from_the_rows_of_the_poll(spark, sf001, tmp_path):
    rows = service_jobs.flight_feed_poll(spark, sf001, str(tmp_path / "poll"))
    cursors = {r["streamed"]: r["cursor"]
               for r in spark.read.parquet(str(tmp_path / "poll" / "cursors")).collect()}
    for channel, cursor in cursors.items():
        assert cursor == rows.filter(F.col("streamed") == channel).agg(F.max("rowId")).first()[0]


@pytest.mark.parametrize("job, sql", [
    (table_jobs.scoring_latency, scoring_log.SCORING_LATENCY_SQL),
    (table_jobs.model_version_report, scoring_log.MODEL_VERSION_REPORT_SQL)])
def test_scoring_log_reports_match_sql(spark, sf001, job, sql):
    assert_same_as_sql(job(spark, sf001), sf001, sql)
