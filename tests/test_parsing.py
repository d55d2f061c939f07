"""Line parsing rules on hand-written flight, weather and event lines (all made up for the test)."""

from __future__ import annotations

import random
import re

from delaycast.functions.text import UNICODE_WHITESPACE, split_fields, trim_fields
from delaycast.sources import lines
from delaycast.sources.tables import read_table
from delaycast.streaming import topic

GOOD = "5,7,AA,N100,1,10005,LAX,10004,JFK,900,955,55,1730,1820,50,330,2475"


def _scan(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id BIGINT, line STRING")
    return {r["line_id"]: r for r in lines.scan_flights(df).collect()}


def test_valid_flight_line_is_typed(spark):
    row = _scan(spark, [GOOD])[0]
    assert row["accepted"] and row["reject_reason"] is None
    assert (row["day_of_month"], row["day_of_week"], row["carrier"], row["origin_id"]) == (5, 7, "AA", 10005)
    assert row["crs_elapsed_flight_minutes"] == 330.0 and row["distance"] == 2475


def test_rejects_keep_their_id_and_null_fields(spark):
    bad = [
        GOOD.replace(",55,", ",12.00,"),             # delay with decimals
        GOOD.replace(",55,", ",,"),                  # empty delay
        "DAY_OF_MONTH,DAY_OF_WEEK,CARRIER",          # header
        ",".join(GOOD.split(",")[:16]),              # 16 fields
        "0" + GOOD[1:],                              # day 0 is out of range
        GOOD.replace("5,7,", "32,7,", 1),            # day 32
        GOOD.replace("5,7,", "5,8,", 1),             # weekday 8
        GOOD.replace("5,7,", "1st,7,", 1),
        "",
    ]
    rows = _scan(spark, bad)
    for i in range(len(bad)):
        r = rows[i]
        assert not r["accepted"] and r["reject_reason"], bad[i]
        assert r["day_of_month"] is None and r["carrier"] is None and r["distance"] is None


def test_tolerated_variations(spark):
    texts = [
        GOOD + ",",                                  # an 18th empty field
        GOOD + ",extra",                             # an 18th field with text
        GOOD + "\r",                                 # carriage return at the end
        GOOD.replace(",900,", ",0900,"),             # zero-padded clock time
        GOOD.replace(",LAX,", ",LAX ,"),        # no-break space after a code
        GOOD.replace(",330,", ",330.00,"),
        GOOD.replace(",55,", ",-1,"),
        GOOD.replace(",AA,", ",aa,"),                # case is kept
        GOOD.replace(",955,", ",,"),                 # cancelled: empty actual time
    ]
    rows = _scan(spark, texts)
    assert all(rows[i]["accepted"] for i in range(len(texts)))
    assert rows[3]["scheduled_departure_time"] == 900
    assert rows[4]["origin"] == "LAX"
    assert rows[5]["crs_elapsed_flight_minutes"] == 330.0
    assert rows[6]["departure_delay_minutes"] == -1
    assert rows[7]["carrier"] == "aa"
    assert rows[8]["actual_departure_time"] is None


def test_repeated_lines_stay_separate(spark):
    rows = _scan(spark, [GOOD, GOOD])
    assert len(rows) == 2 and all(r["accepted"] for r in rows.values())


def test_optional_integer_that_does_not_parse_is_null(spark):
    rows = _scan(spark, [GOOD.replace(",2475", ",n/a")])
    assert rows[0]["accepted"] and rows[0]["distance"] is None


def test_weather_wind_variants(spark):
    base = ["10005", "2025", "1", "5", "900"] + [""] * 21
    texts = []
    for wind in ["12", " 8", "M", "", "NaN", "12.5", "1e3"]:
        f = list(base)
        f[16] = wind
        texts.append(",".join(f))
    padded = list(base)
    padded[4] = "0900"
    texts.append(",".join(padded))
    texts.append(",".join(base[:22]))                 # short line
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id BIGINT, line STRING")
    rows = {r["line_id"]: r for r in lines.scan_weather(df).collect()}
    winds = [rows[i]["wind_speed"] for i in range(7)]
    assert winds == [12.0, 8.0, None, None, None, 12.5, None]
    assert all(rows[i]["accepted"] for i in range(8))
    assert rows[7]["time"] == 900
    assert not rows[8]["accepted"] and rows[8]["airport_id"] is None


def test_event_decoder(spark):
    submitted = "1,0,1,3,AA,,,,JFK,,DAL,900,,-1,1200,,,120,,15"
    replayed = "1,1,5,7,AA,N100,1,10005,LAX,10004,JFK,900,955,55,1730,1820,50,330.0,2475,12.0"
    object_text = "7,1,<flight object at 0x7f00>"  # made up: an unreadable object description
    texts = [submitted, replayed, object_text, "", replayed.replace(",AA,", ",A,A,"),
             replayed.replace(",1,5,", ",2,5,", 1), replayed.replace("12.0", "")]
    df = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)],
                               "topic_partition INT, msg_offset BIGINT, value STRING")
    rows = {r["msg_offset"]: r for r in lines.decode_events(df).collect()}
    assert rows[0]["accepted"] and rows[0]["departure_delay_minutes"] == -1
    assert rows[0]["tail_number"] is None and rows[0]["wind_speed"] == 15.0
    assert rows[1]["accepted"] and rows[1]["row_id"] == 1 and rows[1]["streamed"] == "1"
    for i in (2, 3, 4, 5):
        assert not rows[i]["accepted"] and rows[i]["reject_reason"] and rows[i]["row_id"] is None
    assert rows[6]["accepted"] and rows[6]["wind_speed"] is None


def test_fields_are_trimmed_once_per_line(spark):
    rng = random.Random(3)
    # Made-up lines: separators, letters and every kind of white space in any order.
    signs = [",", ",", "a", "é", "7", *UNICODE_WHITESPACE]
    rows = ["", ",", " ", " , ", "a b,\n", *("".join(rng.choices(signs, k=rng.randint(0, 30))) for _ in range(500))]
    got = spark.createDataFrame([(r,) for r in rows], "line string").select(
        "line", split_fields(trim_fields("line")).alias("fields")).collect()
    assert [r["fields"] for r in got] == [[f.strip(UNICODE_WHITESPACE) for f in r["line"].split(",")] for r in got]
    flights = spark.createDataFrame([], "line_id long, line string")
    plan = lines.scan_flights(flights)._jdf.queryExecution().optimizedPlan().toString()
    assert "trim(" not in plan.lower()


def test_decoding_is_short_enough_to_be_compiled(spark, sf001, capsys):
    messages = read_table(spark, sf001, "flight_topic")
    lines.decode_events(messages, keep=("value",)).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods


def test_event_texts_are_trimmed_and_otherwise_unchanged(spark):
    value = " 7 ,1,05,7,AA,,\u00a0N 1\u3000," + ",".join("abcdefghijkl") + ", 4.50"
    messages = spark.createDataFrame([(value, 0.0), (None, 1.0)], "value STRING, actual DOUBLE")
    first, missing = sorted(topic.event_texts(messages, "actual").collect(), key=lambda r: r["actual"])
    assert list(first) == [7, "1", "05", "7", "AA", None, "N 1", *"abcdefghijkl", "4.50", 0.0]
    assert list(missing) == [None] * 20 + [1.0]
