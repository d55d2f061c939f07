"""Category dictionaries for the carrier, origin and destination slots of the model.

Each dictionary maps a code to a dense index 0, 1, 2, ... in ascending Unicode code-point order of
the code (Spark compares strings by UTF-8 bytes, which is the same order). Dictionaries are built
from all readable flights, before the weather join and the split, so a code seen only in hold-out
rows still has an index.

The distinct step aggregates map-side, so the shuffle carries at most one row per code per task;
the numbering then runs over the distinct codes only, range-partitioned so no task sorts a whole
dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.operators.numbering import ordered_ids
from delaycast.schemas import CATEGORY_FEATURES
from delaycast.sources import versions
from delaycast.sources.lines import SCAN_FLIGHTS_SQL


def category_values(flights: DataFrame, features: list[str] = CATEGORY_FEATURES) -> DataFrame:
    """One (feature, key) row per flight and category column, before de-duplication."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("key"))
                      for c in features])
    return flights.select(F.inline(pairs))


def distinct_categories(flights: DataFrame) -> DataFrame:
    """Distinct (feature, key) pairs over accepted flights; comparison is exact."""
    return category_values(flights).distinct()


def category_cardinality(flights: DataFrame) -> DataFrame:
    """Number of distinct keys per feature: the arity of each categorical slot."""
    return (distinct_categories(flights).groupBy("feature")
            .agg(F.count(F.lit(1)).alias("values")))


def approx_category_cardinality(flights: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct keys per feature, for inputs too large to de-dup.

    With the default relative standard deviation of 1% the estimate is well inside 5% of the
    exact count.
    """
    return (category_values(flights).groupBy("feature")
            .agg(F.approx_count_distinct("key", rsd=relative_sd).cast("double")
                 .alias("approx_values")))


def category_dictionaries(flights: DataFrame) -> DataFrame:
    """(feature, key, integer_value) with keys of each feature numbered 0.. in code-point order.

    The distinct codes are range-partitioned and numbered per range (see ``ordered_ids``), so
    even a dictionary with very many airports is not sorted in one task.
    """
    return ordered_ids(distinct_categories(flights), order=("key",), name="integer_value",
                       start=0, groups=("feature",)).select("feature", "key", "integer_value")


def save_dictionaries(dictionaries: DataFrame, folder: str) -> None:
    """Make these the dictionaries of ``folder``, one table per feature (``key``, ``integer_value``).

    The three tables take effect together; readers never see codes of different builds.
    """
    versions.replace(dictionaries.select("feature", "key", "integer_value").repartition("feature"), folder,
                     partition_by=("feature",))


def load_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the three dictionary tables back into one (feature, key, integer_value) table."""
    return versions.read(spark, folder, "feature STRING, key STRING, integer_value BIGINT").select(
        "feature", "key", "integer_value")


def dictionary_labels(dictionaries: DataFrame) -> dict[str, list[str]]:
    """Keys of each dictionary in index order, for building indexer stages.

    Dictionaries hold one row per code (carriers and airports), so this is a small collect.
    """
    rows = dictionaries.select("feature", "key", "integer_value").collect()
    labels: dict[str, list[str]] = {f: [] for f in CATEGORY_FEATURES}
    for r in sorted(rows, key=lambda r: (r["feature"], r["integer_value"])):
        labels[r["feature"]].append(r["key"])
    return labels


# DuckDB statements of the same results, used by the tests; they read the raw flight_csv table.
DISTINCT_CATEGORIES_SQL = f"""
WITH scan_flights AS ({SCAN_FLIGHTS_SQL}),
f AS (SELECT * FROM scan_flights WHERE accepted)
SELECT DISTINCT 'carrier' AS feature, carrier AS key FROM f
UNION SELECT DISTINCT 'origin', origin FROM f
UNION SELECT DISTINCT 'destination', destination FROM f
"""

CATEGORY_CARDINALITY_SQL = f"""
WITH d AS ({DISTINCT_CATEGORIES_SQL})
SELECT feature, count(*) AS "values" FROM d GROUP BY feature
"""

CATEGORY_DICTIONARIES_SQL = f"""
WITH d AS ({DISTINCT_CATEGORIES_SQL})
SELECT feature, key,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY key COLLATE "C") - 1 AS BIGINT)
         AS integer_value
FROM d
"""
