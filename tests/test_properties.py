"""Property tests on generated records: round trips, completeness of scans, and feed polling."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from delaycast.operators import events
from delaycast.schemas import FLIGHT_FIELDS
from delaycast.sources import lines

CODE = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZabc0123456789", min_size=1, max_size=4)
CLOCK = st.integers(min_value=0, max_value=2359)
SMALL = st.integers(min_value=-50, max_value=3000)

RECORD = st.tuples(
    st.integers(1, 31), st.integers(1, 7), CODE, st.one_of(st.none(), CODE),
    st.one_of(st.none(), st.integers(1, 9999).map(str)), st.one_of(st.none(), st.integers(10000, 99999)),
    CODE, st.one_of(st.none(), st.integers(10000, 99999)), CODE, CLOCK, st.one_of(st.none(), CLOCK),
    SMALL, CLOCK, st.one_of(st.none(), CLOCK), st.one_of(st.none(), SMALL),
    st.floats(min_value=0, max_value=2000, allow_nan=False).map(lambda x: round(x, 2)),
    st.one_of(st.none(), st.integers(0, 5000)),
    st.one_of(st.none(), st.floats(min_value=0, max_value=99, allow_nan=False).map(lambda x: round(x, 1))),
)

SCHEMA = ("flight_line_id BIGINT, weather_line_id BIGINT, "
          + ", ".join(f"{n} {'INT' if k == 'int' else 'STRING' if k == 'str' else 'DOUBLE'}"
                      for n, k in FLIGHT_FIELDS)
          + ", wind_speed DOUBLE")

SLOW = settings(max_examples=5, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@SLOW
@given(st.lists(RECORD, min_size=1, max_size=40))
def test_decoding_undoes_encoding(spark, records):
    rows = [(i, i, *r) for i, r in enumerate(records)]
    hold = spark.createDataFrame(rows, SCHEMA)
    replayed = events.replay_holdout(events.holdout_lines(hold)).select(
        F.lit(0).alias("topic_partition"), F.col("row_id").alias("msg_offset"), "value",
        "flight_line_id")
    decoded = lines.decode_events(replayed, keep=("flight_line_id",)).collect()
    assert all(r["accepted"] for r in decoded)
    original = {r[0]: r for r in rows}
    names = [n for n, _ in FLIGHT_FIELDS] + ["wind_speed"]
    for r in decoded:
        expected = original[r["flight_line_id"]]
        assert [r[n] for n in names] == list(expected[2:])


@SLOW
@given(st.lists(st.text(alphabet="0123456789,.- abcAB\r ", max_size=60), max_size=60))
def test_every_line_is_accepted_or_rejected_once(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id BIGINT, line STRING")
    scanned = lines.scan_flights(df).collect()
    assert sorted(r["line_id"] for r in scanned) == list(range(len(texts)))
    for r in scanned:
        assert r["accepted"] == (r["reject_reason"] is None)
        if not r["accepted"]:
            assert all(r[n] is None for n, _ in FLIGHT_FIELDS)


def _record(rid, channel):
    return (rid, channel) + ("1",) * 18 + (0.0, 0.0)
