"""The delay model: categorical metadata, save and reload, the node table and the stump."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from delaycast.plans import model, stump, training
from delaycast.schemas import FLIGHT_FIELDS

LABELS = {"carrier": ["AA", "BW", "aa"], "origin": ["JFK", "LAX", "YSS"],
          "destination": ["CPK", "JFK", "LAX"]}


def _flights(spark, n=400, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        carrier = rng.choice(LABELS["carrier"])
        wind = rng.choice([None, float(rng.randrange(0, 40))])
        delay = rng.randrange(-10, 30) + (60 if (wind or 13.6) > 25 and carrier != "aa" else 0)
        rows.append((i, rng.randrange(1, 32), rng.randrange(1, 8), carrier, None, str(i), None,
                     rng.choice(LABELS["origin"]), None, rng.choice(LABELS["destination"]),
                     rng.choice([600, 900, 1830]), None, delay, 1200, None, None, 60.0 + i % 5,
                     None, wind))
    schema = "line_id BIGINT, " + ", ".join(
        f"{n} {'INT' if k == 'int' else 'STRING' if k == 'str' else 'DOUBLE'}"
        for n, k in FLIGHT_FIELDS) + ", wind_speed DOUBLE"
    return model.with_label(spark.createDataFrame(rows, schema))


def test_feature_vector_and_metadata(spark):
    df = _flights(spark)
    stages = model.feature_stages(LABELS, 7000)
    out = df
    for st in stages:
        out = st.transform(out) if not hasattr(st, "fit") else st.fit(out).transform(out)
    attrs = out.schema["features"].metadata["ml_attr"]["attrs"]
    nominal = {a["idx"]: len(a.get("vals", [])) for a in attrs.get("nominal", [])}
    assert nominal == {0: 31, 1: 7, 4: 3, 6: 3, 7: 3}
    row = out.filter("line_id = 0").select(vector_to_array("features").alias("v"), "day_of_month",
                                          "day_of_week", "carrier", "wind_speed").first()
    assert row["v"][0] == row["day_of_month"] - 1 and row["v"][1] == row["day_of_week"] - 1
    assert row["v"][4] == LABELS["carrier"].index(row["carrier"])
    assert row["v"][8] == (row["wind_speed"] if row["wind_speed"] is not None else 13.6)


def test_too_few_bins_for_a_dictionary_is_an_error(spark):
    wide = dict(LABELS, origin=[f"A{i:03d}" for i in range(50)])
    with pytest.raises(ValueError, match="f6 .*50"):
        model.feature_stages(wide, 40)


def test_fewer_rows_than_categories_keep_the_slot_categorical(spark):
    wide = dict(LABELS, origin=LABELS["origin"] + [f"A{i:03d}" for i in range(900)])
    df = _flights(spark, n=300)
    settings = model.TreeSettings(max_depth=4, min_instances_per_node=5)
    plain = model.fit_tree(df, LABELS, settings).stages[-1].toDebugString
    many = model.fit_tree(df, wide, settings)
    assert many.stages[-1].toDebugString.split("\n")[1:] == plain.split("\n")[1:]


def test_saved_model_predicts_the_same_and_node_table_scores_alike(spark, tmp_path):
    df = _flights(spark)
    fitted = model.fit_tree(df, LABELS, model.TreeSettings(max_depth=4, max_bins=64))
    path = str(tmp_path / "model")
    model.save_model(fitted, path)
    reloaded = model.load_model(path)
    a = {r["line_id"]: r["prediction"] for r in fitted.transform(df).collect()}
    b = {r["line_id"]: r["prediction"] for r in reloaded.transform(df).collect()}
    assert a == b
    nodes = {r["id"]: r for r in model.tree_nodes(spark, reloaded, path).collect()}
    vectors = reloaded.transform(df).select("line_id", vector_to_array("features").alias("v"),
                                            "prediction").collect()
    for r in vectors:
        node = nodes[0]
        while node["left_child"] >= 0:
            x = r["v"][node["feature"]]
            if node["threshold"] is not None:
                go_left = x <= node["threshold"]
            else:
                go_left = x in node["left_categories"]
            node = nodes[node["left_child"] if go_left else node["right_child"]]
        assert node["prediction"] == r["prediction"]


def test_stump_equals_brute_force(spark):
    rng = random.Random(11)
    rows = [(float(rng.randrange(0, 12)), float(rng.random() < 0.3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "f8 DOUBLE, label DOUBLE")
    got = stump.wind_stump(df).first()
    values = sorted({v for v, _ in rows})
    best = None
    for lo, hi in zip(values, values[1:]):
        t = (lo + hi) / 2
        left = [y for v, y in rows if v <= t]
        right = [y for v, y in rows if v > t]

        def gini(ys):
            p1 = sum(ys) / len(ys)
            return 1 - p1 * p1 - (1 - p1) * (1 - p1)
        g = (len(left) * gini(left) + len(right) * gini(right)) / len(rows)
        if best is None or g < best[0] - 1e-12:
            best = (g, t, len(left), len(right))
    assert got["threshold"] == best[1] and got["left_rows"] == best[2]
    assert got["gini"] == pytest.approx(best[0])
    single = spark.createDataFrame([(1.0, 0.0), (1.0, 1.0)], "f8 DOUBLE, label DOUBLE")
    assert stump.wind_stump(single).count() == 0


def test_training_job_reports_its_holdout(spark, sf001):
    report = training.train_delay_model(spark, sf001).first()
    assert report["training_rows"] > 0
    assert 0 < report["holdout_caught"] <= report["holdout_delayed"] < report["holdout_rows"]
    assert training.train_tree(spark, sf001).first()["nodes"] > 1


def test_learnable_delays_are_caught_on_unseen_flights(spark):
    flights = _flights(spark, n=4000)
    fitted = model.fit_tree(flights.filter("line_id % 4 <> 0"), LABELS)
    unseen = model.error_summary(fitted.transform(flights.filter("line_id % 4 = 0"))).first()
    assert unseen["caught"] > 0.9 * unseen["delayed"]
    assert unseen["errors"] < 0.2 * unseen["delayed"]


def test_leaf_shares_agree_with_the_predicted_class(spark):
    flights = _flights(spark, n=4000)
    classes, shares = (model.fit_tree(flights, LABELS, shares=flag).transform(flights).select(
        "line_id", F.col("prediction").alias(name)) for flag, name in ((False, "class"), (True, "share")))
    both = classes.join(shares, "line_id")
    assert both.filter("share NOT BETWEEN 0 AND 1").isEmpty()
    assert both.filter("(share > 0.5) = (class = 1.0)").count() > 0.99 * both.count()


def test_stump_agrees_with_a_depth_one_spark_tree(spark):
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import VectorAssembler

    rng = random.Random(2)
    rows = [(float(rng.randrange(0, 30)), 0.0) for _ in range(300)]
    rows = [(v, float(v > 21 and rng.random() < 0.8 or rng.random() < 0.1)) for v, _ in rows]
    df = spark.createDataFrame(rows, "f8 DOUBLE, label DOUBLE")
    assembled = VectorAssembler(inputCols=["f8"], outputCol="features").transform(df)
    tree = DecisionTreeClassifier(maxDepth=1, maxBins=64, impurity="gini").fit(assembled)
    ours = stump.wind_stump(df).first()
    assert tree._call_java("rootNode").split().threshold() == ours["threshold"]


def test_tiny_inputs_can_be_fitted(spark):
    tiny = _flights(spark, n=3)
    assert model.fit_tree(tiny, LABELS, model.TreeSettings(max_bins=64)).transform(tiny).count() == 3
