"""Reports on hand-built prediction tables, including the notebook's saved result."""

from __future__ import annotations

import math
import random


from delaycast.operators import reports
from delaycast.schemas import PREDICTION_LOG_SCHEMA


def _record(rid, streamed, delay, actual, prediction, carrier="AA", day="5"):
    return (rid, streamed, day, "4", carrier, None, None, None, "LAX", None, "JFK", "900", None,
            str(delay), "1200", None, None, "120", None, "12.0", actual, prediction)


def test_notebook_result(spark):
    rows = [_record(i, "1", 10, 0.0, 0.0) for i in range(125)]
    rows += [_record(200 + i, "1", 90, 1.0, 0.0) for i in range(12)]
    rows += [_record(1, "0", -1, 0.0, 1.0)]
    stored = spark.createDataFrame(rows, PREDICTION_LOG_SCHEMA)
    cells = sorted(tuple(r) for r in reports.confusion_counts(stored).collect())
    assert cells == [("Correct", 125), ("Incorrect", 1), ("Incorrect", 12)]
    ratio = {r["predicted"]: (r["count"], r["share"]) for r in reports.accuracy_ratio(stored).collect()}
    assert ratio["Correct"][0] == 125 and ratio["Incorrect"][0] == 13
    assert math.isclose(ratio["Incorrect"][1], 13 / 138)
    errors = {r["streamed"]: r for r in reports.prediction_error_rate(stored).collect()}
    assert errors["1"]["errors"] == 12 and errors["0"]["error_rate"] == 1.0
    recall = reports.delay_recall(stored).first()
    assert (recall["delayed"], recall["caught"], recall["recall"]) == (12, 0, 0.0)
    base = reports.baseline_error(stored).first()
    assert base["model_errors"] == base["baseline_errors"] == 12


def test_null_labels_count_in_no_cell(spark):
    rows = [_record(1, "1", 10, None, 0.0), _record(2, "1", 10, 0.0, None), _record(3, "1", 10, 0.0, 0.0)]
    stored = spark.createDataFrame(rows, PREDICTION_LOG_SCHEMA)
    assert [tuple(r) for r in reports.confusion_counts(stored).collect()] == [("Correct", 1)]
    detail = sorted(r["prediction"] for r in reports.prediction_detail(stored).collect())
    assert detail == ["Correct", "Incorrect", "Incorrect"]
    empty = reports.delay_recall(stored.filter("false")).first()
    assert empty["delayed"] == 0 and empty["recall"] is None


def test_duplicates_and_daily_accuracy(spark):
    a = _record(1, "1", 10, 0.0, 0.0)
    b = _record(1, "1", 10, 0.0, 1.0)          # same id, other prediction: a different record
    c = _record(2, "1", 10, 0.0, 0.0, day=" 7")
    d = _record(3, "1", 10, 0.0, 0.0, day="x")
    stored = spark.createDataFrame([a, a, b, c, d], PREDICTION_LOG_SCHEMA)
    dups = reports.prediction_duplicates(stored).collect()
    assert len(dups) == 1 and dups[0]["copies"] == 2 and dups[0]["prediction"] == 0.0
    days = {r["day"]: (r["rows"], r["correct"]) for r in reports.daily_accuracy(stored).collect()}
    assert days == {5: (3, 2), 7: (1, 1)}


def test_approx_quantiles_stay_within_the_rank_bound(spark):
    rng = random.Random(1)
    rows = [("AA" if i % 3 else "aa", rng.randrange(-12, 1000)) for i in range(5000)]
    df = spark.createDataFrame(rows, "carrier STRING, departure_delay_minutes INT")
    for r in reports.approx_delay_quantiles(df).collect():
        values = sorted(v for c, v in rows if c == r["carrier"])
        assert r["rows"] == len(values)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, got
            slack = max(1, 0.01 * len(values))
            assert min(abs(rank - target) for rank in ranks) <= slack


def test_delay_rate_and_reject_summary(spark):
    flights = spark.createDataFrame([("AA", 41), ("AA", 40), ("aa", 100)],
                                    "carrier STRING, departure_delay_minutes INT")
    rates = {r["carrier"]: (r["flights"], r["delayed"]) for r in
             reports.delay_rate_by_carrier(flights).collect()}
    assert rates == {"AA": (2, 1), "aa": (1, 1)}
    scanned = spark.createDataFrame([("f1", True), ("f1", False), ("f2", False)],
                                    "file_name STRING, accepted BOOLEAN")
    summary = {r["file_name"]: tuple(r)[1:] for r in reports.flight_reject_summary(scanned).collect()}
    assert summary == {"f1": (2, 1, 1), "f2": (1, 0, 1)}


def test_channel_filter_leaves_submissions_out(spark):
    rows = [_record(1, "1", 10, 0.0, 0.0), _record(2, "1", 90, 1.0, 0.0), _record(1, "0", -1, 0.0, 1.0)]
    stored = spark.createDataFrame(rows, PREDICTION_LOG_SCHEMA)
    replayed = sorted(tuple(r) for r in reports.confusion_counts(stored, channel="1").collect())
    assert replayed == [("Correct", 1), ("Incorrect", 1)]
    shares = {r["predicted"]: r["share"] for r in reports.accuracy_ratio(stored, "1").collect()}
    assert shares == {"Correct": 0.5, "Incorrect": 0.5}
