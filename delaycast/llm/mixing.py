"""Mixing sources to target weights by exponential sampling keys.

Each source gets a target number of words. Whole epochs come first: every document of the source is
taken as often as the target holds the source. The rest is a weighted sample without replacement
(Efraimidis and Spirakis): a document's key is an exponential variable divided by its quality
weight, and documents are taken in order of their keys until the budget is used up.

The order within a source is found without sorting the source in one task: keys fall into many
ranges, sizes are summed per range, and only documents of the same range are sorted together. The
ranges hold similar numbers of documents, whatever the weights: how many keys lie below a value follows
from how many documents have each weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.tables import stored
from delaycast.llm.text import WORD, row_key


def quality_weight(text: str = "text") -> Column:
    """Between 0.1 and 1: the share of letters among the characters that are not white space."""
    solid = F.length(F.regexp_replace(text, r"\s+", ""))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return F.when(solid > 0, F.greatest(F.lit(0.1), letters / solid)).otherwise(0.1)


_WEIGHT_STEPS = 10


def _weight_counts() -> Column:
    """How many documents have a weight of 0.1, 0.2 and so on up to 1, rounded down."""
    step = F.floor(F.col("weight") * _WEIGHT_STEPS)
    return F.array(*[F.count_if(step == n) for n in range(1, _WEIGHT_STEPS + 1)])


def _expected_share_below(key: Column, weight_counts: Column) -> Column:
    """About the share of a source's keys below ``key``; it never falls as ``key`` rises.

    Weights count as rounded down, by less than half, so equal steps of the share hold at most twice
    their part of the keys, also at the far end.
    """
    rows = F.aggregate(weight_counts, F.lit(0).cast("long"), lambda total, n: total + n)
    return sum(F.get(weight_counts, F.lit(n - 1)) * (1 - F.exp(-key * (n / _WEIGHT_STEPS)))
               for n in range(1, _WEIGHT_STEPS + 1)) / rows


def source_targets(sizes: DataFrame, max_epochs: int = 3) -> DataFrame:
    """``sizes`` (source, source_size and any other columns) with the ``target`` words of each source.

    Sources in code-point order, a missing one last, weigh 1, 2, 3 and so on in turn. All words are
    shared by weight; a target stops at ``max_epochs`` times its source and the excess is shared
    again. Sorted by the weight at which they stop, the first sources stop and the others share what
    is left, so one pass over the table of sources finds the result.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weighted = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn(
        "cap", F.col("source_size").cast("double") * max_epochs)
    by_stop = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_stop.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything)
             - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(onwards)
    level = weighted.withColumn("share", share).withColumn(
        "stops", F.col("cap") <= F.col("share") * F.col("weight"))
    free = F.max(F.when(~F.col("stops"), F.col("share"))).over(everything)
    return level.withColumn("free", free).select(
        *sizes.columns, F.when(F.col("stops") | F.col("free").isNull(), F.col("cap"))
        .otherwise(F.least("cap", F.col("free") * F.col("weight"))).alias("target"))


def mixed(documents: DataFrame, seed: int = 17, max_epochs: int = 3,
          range_rows: int = 20_000) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words taken, repeats counted), ``weight`` and ``row_key`` (a hash of id and text). The document at the end of a budget is
    taken in part, so each source meets its target to a word. Keys depend on seed, id and text only:
    reruns agree. A missing text has no words; a missing source is a source of its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", "source", text.alias("text")).select(
        "doc_id", "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"),
        quality_weight().alias("weight"), row_key().alias("row_key"))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "row_key"), F.lit(2**52)) + 0.5) / 2**52
    rows = stored(rows.withColumn("key", -F.log(uniform) / F.col("weight")), "sampling-keys")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                       _weight_counts().alias("weight_counts"))
    targets = stored(source_targets(sizes, max_epochs), "source-targets")

    ranges = 16 + rows.count() // range_rows * 16
    named = targets.withColumnRenamed("source", "_name")
    ranged = rows.join(named, rows["source"].eqNullSafe(named["_name"])).withColumn(
        "range", F.floor(_expected_share_below(F.col("key"), F.col("weight_counts")) * ranges))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("source", "range").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("_source"), F.col("range").alias("_range"),
        F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "row_key").rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("earlier", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = local.join(offsets, local["source"].eqNullSafe(offsets["_source"])
                        & (local["range"] == offsets["_range"]))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    left = budget - epochs * F.col("source_size") - F.col("offset") - F.col("earlier")
    part = F.greatest(F.lit(0), F.least("size", left))
    return placed.select("doc_id", "size", "source_size", "target",
                         (epochs * F.col("size") + part).alias("taken"), "weight", "row_key")
