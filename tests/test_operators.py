"""Operators without a SQL statement, checked against brute force on small hand-built rows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from delaycast.operators import events, numbering, topic_checks, weather_join
from delaycast.plans import features


def test_consecutive_ids_equal_a_global_row_number(spark):
    rng = random.Random(7)
    keys = [(rng.randrange(0, 500), rng.randrange(0, 3)) for _ in range(800)]
    df = spark.createDataFrame(keys, "k BIGINT, t BIGINT")
    got = numbering.consecutive_ids(df, key="k", name="n", start=11, tie_breakers=("t",),
                                    buckets=7)
    expected = df.withColumn("n", F.row_number().over(Window.orderBy("k", "t")) + 10)
    assert sorted(r["n"] for r in got.collect()) == list(range(11, 811))
    got_pairs = sorted((r["k"], r["t"], r["n"]) for r in got.collect())
    exp_pairs = sorted((r["k"], r["t"], r["n"]) for r in expected.collect())
    # Ties in (k, t) may swap numbers; the multiset of (k, t) per number must agree.
    assert [p[:2] for p in sorted(got_pairs, key=lambda p: p[2])] == \
           [p[:2] for p in sorted(exp_pairs, key=lambda p: p[2])]


def test_descending_grouped_numbering(spark):
    df = spark.createDataFrame([("a", i) for i in range(1, 50)] + [("b", i) for i in range(5, 9)],
                               "g STRING, k BIGINT")
    got = {(r["g"], r["k"]): r["n"] for r in numbering.consecutive_ids(
        df, key="k", name="n", descending=True, groups=("g",), buckets=4).collect()}
    assert got[("a", 49)] == 1 and got[("a", 1)] == 49
    assert got[("b", 8)] == 1 and got[("b", 5)] == 4


def test_next_in_order_and_gaps(spark):
    ids = [1, 2, 3, 7, 8, 10, 11, 12, 20]
    df = spark.createDataFrame([("1", i) for i in ids] + [("0", 1), ("0", 2), ("0", 2), ("0", 5)]
                               + [("1", 3)],  # repeated id
                               "streamed STRING, row_id BIGINT")
    gaps = sorted(tuple(r) for r in topic_checks.channel_id_gaps(df).collect())
    assert gaps == [("0", 3, 4), ("1", 4, 6), ("1", 9, 9), ("1", 13, 19)]


def _brute_asof(flights, obs, gap=60):
    out = {}
    for fid, origin, day, dep in flights:
        d = dep // 100 * 60 + dep % 100
        best = None
        for wid, airport, wday, t, wind in obs:
            m = t // 100 * 60 + t % 100
            if airport == origin and wday == day and d - gap <= m <= d:
                if best is None or (m, -wid) > (best[0], -best[1]):
                    best = (m, wid, wind)
        out[fid] = (best[1], best[2]) if best else (None, None)
    return out


def test_asof_join_equals_brute_force(spark):
    rng = random.Random(3)
    flights = [(i, rng.choice([1, 2, None]), rng.randrange(1, 3),
                rng.choice([0, 5, 59, 100, 130, 159, 200, 1230, 2359])) for i in range(60)]
    obs = [(1000 + i, rng.choice([1, 2]), rng.randrange(1, 3),
            rng.choice([0, 30, 100, 130, 200, 1200, 1230, 2330]), float(rng.randrange(0, 30)))
           for i in range(40)]
    f = spark.createDataFrame(flights, "line_id BIGINT, origin_id INT, day_of_month INT, "
                                       "scheduled_departure_time INT")
    w = spark.createDataFrame(obs, "line_id BIGINT, airport_id INT, day INT, time INT, "
                                   "wind_speed DOUBLE")
    got = {r["flight_line_id"]: (r["weather_line_id"], r["wind_speed"])
           for r in weather_join.asof_weather_join(f, w).collect()}
    assert got == _brute_asof(flights, obs)


def test_exact_join_cases(spark):
    flight = [(1, 5, 10005, 900)]
    obs = [(11, 10005, 5, 900, 12.0), (12, 10005, 5, 900, 13.0), (13, 10005, 5, 856, 1.0),
           (14, 10006, 5, 900, 2.0)]
    f = spark.createDataFrame(flight, "line_id BIGINT, day_of_month INT, origin_id INT, "
                                      "scheduled_departure_time INT")
    for name in ("day_of_week", "carrier", "tail_number", "flight_number", "origin",
                 "destination_id", "destination", "actual_departure_time",
                 "departure_delay_minutes", "scheduled_arrival_time", "actual_arrival_time",
                 "arrival_delay_minutes", "crs_elapsed_flight_minutes", "distance"):
        f = f.withColumn(name, F.lit(None).cast("string"))
    w = spark.createDataFrame(obs, "line_id BIGINT, airport_id INT, day INT, time INT, "
                                   "wind_speed DOUBLE")
    joined = weather_join.flight_weather_join(f, w)
    assert sorted(r["weather_line_id"] for r in joined.collect()) == [11, 12]
    fan = weather_join.join_fanout(f, w).collect()
    assert [(r["flight_line_id"], r["matches"]) for r in fan] == [(1, 2)]


def test_split_is_stable_and_keeps_copies_together(spark):
    rows = [(i, i % 28 + 1, "AA", str(i % 50), "LAX", 900 + i % 3) for i in range(300)]
    rows += [(1000 + i, *r[1:]) for i, r in enumerate(rows[:40])]  # copies under new ids
    df = spark.createDataFrame(rows, "line_id BIGINT, day_of_month INT, carrier STRING, "
                                     "flight_number STRING, origin STRING, "
                                     "scheduled_departure_time INT")
    one = {r["line_id"]: r["is_training"] for r in features.train_test_split(df).collect()}
    two = {r["line_id"]: r["is_training"]
           for r in features.train_test_split(df.repartition(7)).collect()}
    assert one == two
    for i in range(40):
        assert one[i] == one[1000 + i]
    share = sum(one.values()) / len(one)
    assert 0.55 < share < 0.85


def test_holdout_line_round_trips_through_the_decoder(spark):
    from delaycast.sources import lines

    rows = [(1, 2, 5, 7, "AA", "N100", "1", 10005, "LAX", 10004, "JFK", 900, 955, 55, 1730, 1820,
             50, 330.0, 2475, 12.0),
            (3, 4, 9, 2, "bw", None, None, None, "YSS", None, "CPK", 5, None, -3, 45, None, None,
             62.5, None, None)]
    schema = ("flight_line_id BIGINT, weather_line_id BIGINT, day_of_month INT, day_of_week INT, "
              "carrier STRING, tail_number STRING, flight_number STRING, origin_id INT, "
              "origin STRING, destination_id INT, destination STRING, "
              "scheduled_departure_time INT, actual_departure_time INT, "
              "departure_delay_minutes INT, scheduled_arrival_time INT, actual_arrival_time INT, "
              "arrival_delay_minutes INT, crs_elapsed_flight_minutes DOUBLE, distance INT, "
              "wind_speed DOUBLE")
    hold = spark.createDataFrame(rows, schema)
    exported = events.holdout_lines(hold)
    assert exported.filter("flight_line_id = 1").first()["line"] == \
        "5,7,AA,N100,1,10005,LAX,10004,JFK,900,955,55,1730,1820,50,330.0,2475,12.0"
    replayed = events.replay_holdout(exported).select(
        F.lit(0).alias("topic_partition"), F.col("row_id").alias("msg_offset"), "value")
    decoded = lines.accepted_rows(lines.decode_events(replayed))
    assert decoded.count() == 2
    back = {r["msg_offset"]: r for r in decoded.collect()}
    original = {i + 1: r for i, r in enumerate(sorted(hold.collect(), key=lambda r: r[0]))}
    for rid, r in back.items():
        for name in hold.columns[2:]:
            assert r[name] == original[rid][name], name


def test_ordered_ids_number_strings_in_code_point_order(spark):
    rng = random.Random(9)
    alphabet = "ABCabcXYZxyz019é"
    keys = {(g, "".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 4))))
            for g in ("carrier", "origin", "destination") for _ in range(60)}
    df = spark.createDataFrame(sorted(keys), "feature STRING, key STRING")
    got = {(r["feature"], r["key"]): r["integer_value"] for r in numbering.ordered_ids(
        df, order=("key",), name="integer_value", groups=("feature",), partitions=5).collect()}
    for feature in ("carrier", "origin", "destination"):
        ordered = sorted(k for f, k in keys if f == feature)
        assert [got[(feature, k)] for k in ordered] == list(range(len(ordered)))
