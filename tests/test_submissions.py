"""Submission validation, numbering and encoding on hand-written requests (made up for the test)."""

from __future__ import annotations

import json

from delaycast.operators import events
from delaycast.plans import submission_intake
from delaycast.schemas import SUBMISSIONS_SCHEMA
from delaycast.sources import submissions, versions

FIELDS = {"dayOfMonth": "1", "dayOfWeek": "3", "carrier": "AA", "origin": "JFK",
          "destination": "DAL", "scheduledDepartureTime": "900", "scheduledArrivalTime": "1200",
          "crsElapsedFlightMinutes": "120", "windSpeed": "15"}


def _judge(spark, bodies, content_type="application/json"):
    rows = [(i + 1, content_type if isinstance(b, str) else b[1], b if isinstance(b, str) else b[0])
            for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "request_id BIGINT, content_type STRING, body STRING")
    return {r["request_id"]: r for r in submissions.validate_submissions(df).collect()}


def test_accepts_complete_string_objects(spark):
    extra = dict(FIELDS, note="x")
    spaced = json.dumps(FIELDS, indent=1)
    reordered = json.dumps(dict(reversed(list(FIELDS.items()))))
    empty_value = json.dumps(dict(FIELDS, dayOfMonth=""))
    rows = _judge(spark, [json.dumps(FIELDS), json.dumps(extra), spaced, reordered, empty_value,
                          (json.dumps(FIELDS), "Application/JSON; charset=UTF-8"),
                          (json.dumps(FIELDS), "text/json")])
    assert all(r["accepted"] and r["error"] is None for r in rows.values())
    assert rows[5]["dayOfMonth"] == ""
    assert rows[1]["carrier"] == "AA"


def test_rejects_with_an_error(spark):
    missing = dict(FIELDS)
    del missing["windSpeed"]
    bodies = [
        json.dumps(missing),
        json.dumps(dict(FIELDS, windSpeed=None)),
        json.dumps(dict(FIELDS, windSpeed=15)),
        json.dumps(FIELDS)[:-5],
        "",
        json.dumps([FIELDS]),
        json.dumps(dict(FIELDS, carrier="A,A")),
        json.dumps(dict(FIELDS, origin="J\nFK")),
        (json.dumps(FIELDS), "text/plain"),
        (json.dumps(FIELDS), "application/x-www-form-urlencoded"),
    ]
    rows = _judge(spark, bodies)
    for i in range(1, len(bodies) + 1):
        assert not rows[i]["accepted"] and rows[i]["error"], bodies[i - 1]
        assert rows[i]["carrier"] is None


def test_values_are_not_trimmed_or_folded(spark):
    rows = _judge(spark, [json.dumps(dict(FIELDS, carrier=" aa "))])
    assert rows[1]["accepted"] and rows[1]["carrier"] == " aa "


def test_numbering_continues_and_skips_rejects(spark):
    bodies = [json.dumps(FIELDS), "{", json.dumps(FIELDS), json.dumps(FIELDS)]
    df = spark.createDataFrame([(10 * (i + 1), "application/json", b) for i, b in enumerate(bodies)],
                               "request_id BIGINT, content_type STRING, body STRING")
    accepted = submissions.accepted_submissions(submissions.validate_submissions(df))
    one_load = {r["request_id"]: r["row_id"] for r in events.number_submissions(accepted, 5).collect()}
    assert one_load == {10: 6, 30: 7, 40: 8}
    first = events.number_submissions(accepted.filter("request_id <= 30"), 5)
    last = first.agg({"row_id": "max"}).first()[0]
    second = events.number_submissions(accepted.filter("request_id > 30"), last)
    two_loads = {r["request_id"]: r["row_id"] for r in first.unionByName(second).collect()}
    assert two_loads == one_load


def test_submission_line_layout(spark):
    df = spark.createDataFrame([(1, "application/json", json.dumps(FIELDS))],
                               "request_id BIGINT, content_type STRING, body STRING")
    accepted = submissions.accepted_submissions(submissions.validate_submissions(df))
    line = events.submit_flights(accepted, 0).first()["value"]
    assert line == "1,0,1,3,AA,,,,JFK,,DAL,900,,-1,1200,,,120,,15"


def test_extra_fields_may_repeat_but_bodies_may_not(spark):
    body = json.dumps(FIELDS)
    good = [body[:-1] + ', "note": 1, "note": {"a": [2, 2]}, "note": null}', " \n" + body + "\t"]
    bad = [body + body, f"{body}, {body}", f"{body}]", f'{body}, "x": {body}', f'{body}}}, "x": {{"y": {body}',
           "1", '"text"', "null", "true", "{", body.replace('"AA"', "'AA'"), body.replace('"15"', "NaN"), (None, "application/json")]
    rows = _judge(spark, good + bad)
    assert [rows[i + 1]["accepted"] for i in range(len(good + bad))] == [True] * 2 + [False] * len(bad)
    assert rows[1]["carrier"] == "AA"


def _posted(spark, folder, ids):
    """Made-up requests; every third one is unreadable."""
    rows = [(i, None, "application/json", "{" if i % 3 == 0 else json.dumps(FIELDS)) for i in ids]
    spark.createDataFrame(rows, SUBMISSIONS_SCHEMA).write.mode("append").parquet(f"{folder}/submissions.parquet")


def test_each_request_is_numbered_and_published_once(spark, tmp_path):
    folder, state = str(tmp_path), str(tmp_path / "state")

    def published():
        return sorted(int(r["value"].split(",")[0]) for f in versions.folders(spark, f"{state}/topic")
                      for r in spark.read.text(f).collect())

    _posted(spark, folder, range(1, 8))
    first = sorted(submission_intake.submit_flights(spark, folder, state).collect())
    assert [(r["request_id"], r["row_id"]) for r in first] == [(1, 1), (2, 2), (4, 3), (5, 4), (7, 5)]
    assert sorted(submission_intake.submit_flights(spark, folder, state).collect()) == first
    # A run that stopped after storing the ids is finished by the next one.
    _posted(spark, folder, range(8, 12))
    submission_intake.take_in(spark.read.parquet(f"{folder}/submissions.parquet"), state)
    assert published() == [1, 2, 3, 4, 5]
    second = submission_intake.submit_flights(spark, folder, state).collect()
    assert sorted((r["request_id"], r["row_id"]) for r in second)[5:] == [(8, 6), (10, 7), (11, 8)]
    assert published() == list(range(1, 9))
    numbered = submission_intake.number_submissions(spark, folder, state).collect()
    assert len(numbered) == 8 and published() == list(range(1, 9))
