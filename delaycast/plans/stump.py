"""A depth-one delay tree on imputed wind: an exactly checkable baseline model.

Candidate thresholds are midpoints between consecutive distinct wind values; rows at or below a
threshold go left. The chosen threshold minimises the weighted Gini impurity
``(n_left * gini_left + n_right * gini_right) / n`` with ``gini = 1 - p0^2 - p1^2``; ties go to
the smallest threshold, and each side predicts its majority label (0.0 on ties).

Everything is an aggregate: label counts per distinct wind value, running totals and the next
distinct value over the sorted values (one range-partitioned pass, see ``running_totals``), and
a final minimum. No step gathers the rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.operators.numbering import running_totals
from delaycast.plans.features import ASSEMBLE_FEATURES_SQL


def _gini(zeros: Column, ones: Column) -> Column:
    n = zeros + ones
    return 1.0 - (zeros / n) * (zeros / n) - (ones / n) * (ones / n)


def wind_stump(features: DataFrame, value: str = "f8", label: str = "label") -> DataFrame:
    """One row: threshold, left_rows, right_rows, left_prediction, right_prediction, gini.

    No row when the value column has a single distinct value.
    """
    per_value = features.groupBy(F.col(value).alias("v")).agg(
        F.count(F.when(F.col(label) == 0.0, 1)).alias("n0"),
        F.count(F.when(F.col(label) == 1.0, 1)).alias("n1"))
    totals = running_totals(per_value, "v", ("n0", "n1"), next_key="next_v")
    cands = totals.filter(F.col("next_v").isNotNull())
    l0, l1 = F.col("cum_n0"), F.col("cum_n1")
    r0, r1 = F.col("total_n0") - l0, F.col("total_n1") - l1
    n_left, n_right = l0 + l1, r0 + r1
    gini = (n_left * _gini(l0, l1) + n_right * _gini(r0, r1)) / (n_left + n_right)
    scored = cands.select(
        ((F.col("v") + F.col("next_v")) / 2.0).alias("threshold"),
        n_left.alias("left_rows"), n_right.alias("right_rows"),
        F.when(l1 > l0, 1.0).otherwise(0.0).alias("left_prediction"),
        F.when(r1 > r0, 1.0).otherwise(0.0).alias("right_prediction"),
        gini.alias("gini"))
    best = scored.agg(F.min(F.struct("gini", "threshold", "left_rows", "right_rows",
                                     "left_prediction", "right_prediction")).alias("b"))
    return best.filter(F.col("b").isNotNull()).select(
        "b.threshold", F.col("b.left_rows").cast("bigint").alias("left_rows"),
        F.col("b.right_rows").cast("bigint").alias("right_rows"),
        "b.left_prediction", "b.right_prediction", "b.gini")


# DuckDB statements of the same results, used by the tests; they read the raw flight_csv and
# weather_csv tables.
WIND_STUMP_SQL = f"""
WITH a AS ({ASSEMBLE_FEATURES_SQL}),
pv AS (SELECT f8 AS v, count(*) FILTER (WHERE label = 0.0) AS n0,
              count(*) FILTER (WHERE label = 1.0) AS n1 FROM a GROUP BY f8),
c AS (SELECT v, lead(v) OVER (ORDER BY v) AS next_v,
             sum(n0) OVER (ORDER BY v) AS l0, sum(n1) OVER (ORDER BY v) AS l1,
             sum(n0) OVER () AS t0, sum(n1) OVER () AS t1 FROM pv),
s AS (SELECT (v + next_v) / 2.0 AS threshold, l0, l1, t0 - l0 AS r0, t1 - l1 AS r1 FROM c
      WHERE next_v IS NOT NULL),
g AS (SELECT threshold, CAST(l0 + l1 AS BIGINT) AS left_rows, CAST(r0 + r1 AS BIGINT) AS right_rows,
             CASE WHEN l1 > l0 THEN 1.0 ELSE 0.0 END AS left_prediction,
             CASE WHEN r1 > r0 THEN 1.0 ELSE 0.0 END AS right_prediction,
             ((l0 + l1) * (1.0 - (l0 / (l0 + l1)) * (l0 / (l0 + l1)) - (l1 / (l0 + l1)) * (l1 / (l0 + l1)))
              + (r0 + r1) * (1.0 - (r0 / (r0 + r1)) * (r0 / (r0 + r1)) - (r1 / (r0 + r1)) * (r1 / (r0 + r1))))
             / (l0 + l1 + r0 + r1) AS gini
      FROM s)
SELECT threshold, left_rows, right_rows, left_prediction, right_prediction, gini
FROM g ORDER BY gini, threshold LIMIT 1
"""
