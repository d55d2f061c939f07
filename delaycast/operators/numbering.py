"""Gap-free numbering and "next value" lookups without a single-partition window.

A window ordered over a whole table (``row_number().over(Window.orderBy(...))``) moves every row
into one task. Here the order key is cut into ranges at approximate quantiles, each range is
numbered by its own task, and a small table of per-range counts turns local numbers into global
ones. The range table has at most ``buckets`` rows per group, so broadcasting it is bounded by
construction, and the result equals the global numbering exactly.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions.text import col_of
from delaycast.session import run_folder

BUCKET = "_range_bucket"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table under the session's shared work root; read it back.

    The range helpers read their input several times (quantiles, per-range counts, the
    numbering itself); storing it once keeps Spark from recomputing the upstream plan for each
    pass, and an executor lost later re-reads stored rows instead of the raw inputs.
    """
    path = run_folder(df.sparkSession, "ranged-input")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def default_buckets(df: DataFrame) -> int:
    """One range per shuffle partition, at least one."""
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def range_bucket(df: DataFrame, key: str, buckets: int | None = None,
                 relative_error: float = 0.001) -> DataFrame:
    """Add ``_range_bucket``: the index of the quantile range of numeric column ``key``.

    Equal keys always share a bucket. The boundaries come from one distributed
    ``approxQuantile`` pass that returns ``buckets - 1`` numbers to the driver.
    """
    n = buckets or default_buckets(df)
    bounds: list[float] = []
    if n > 1:
        probs = [i / n for i in range(1, n)]
        bounds = sorted({b for b in df.approxQuantile(key, probs, relative_error) if b is not None})
    if not bounds:
        return df.withColumn(BUCKET, F.lit(0))
    # Bucketizer puts a value v into range i when splits[i] <= v < splits[i + 1] (binary search).
    splitter = Bucketizer(splits=[float("-inf"), *bounds, float("inf")],
                          inputCol="_range_key", outputCol=BUCKET, handleInvalid="keep")
    keyed = df.withColumn("_range_key", F.col(key).cast("double"))
    return (splitter.transform(keyed).withColumn(BUCKET, F.col(BUCKET).cast("int"))
            .drop("_range_key"))


def consecutive_ids(df: DataFrame, key: str, name: str, start: int | Column = 1,
                    tie_breakers: tuple[str | Column, ...] = (), descending: bool = False,
                    groups: tuple[str, ...] = (), buckets: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in order of ``key`` (then ``tie_breakers``).

    With ``groups`` the numbering restarts within each group; groups are meant to be few (such
    as the two channels), since the per-range offset table has one row per group and range and
    is broadcast. ``descending`` numbers the largest key first. Every row gets a distinct number;
    the numbering has no gaps.
    """
    ordered_key = F.col(key).desc() if descending else F.col(key).asc()
    order = [ordered_key, *[col_of(t) for t in tie_breakers]]
    sorted_bucket = F.col(BUCKET).desc() if descending else F.col(BUCKET).asc()
    ranged = range_bucket(stored(df), key, buckets)
    local = ranged.withColumn(
        "_local_n", F.row_number().over(Window.partitionBy(*groups, BUCKET).orderBy(*order)))
    counts = ranged.groupBy(*groups, BUCKET).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*groups).orderBy(sorted_bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, BUCKET,
                            F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0))
                            .alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = local.join(F.broadcast(offsets), [*groups, BUCKET], "inner")
    return numbered.withColumn(name, (start_col + F.col("_offset") + F.col("_local_n") - 1)
                               .cast("bigint")).drop(BUCKET, "_local_n", "_offset")


def next_in_order(df: DataFrame, key: str, name: str, groups: tuple[str, ...] = (),
                  buckets: int | None = None) -> DataFrame:
    """Add ``name``: the next larger-or-equal-ordered ``key`` in the same group (NULL for the last).

    Each range finds successors locally; the last row of a range takes the smallest key of the
    next non-empty range from a table with one row per range.
    """
    ranged = range_bucket(stored(df), key, buckets)
    w = Window.partitionBy(*groups, BUCKET).orderBy(F.col(key))
    local = ranged.withColumn("_local_next", F.lead(key).over(w))
    firsts = ranged.groupBy(*groups, BUCKET).agg(F.min(key).alias("_first"))
    following = (Window.partitionBy(*groups).orderBy(BUCKET)
                 .rowsBetween(1, Window.unboundedFollowing))
    heads = firsts.select(*groups, BUCKET, F.min("_first").over(following).alias("_next_range"))
    joined = local.join(F.broadcast(heads), [*groups, BUCKET], "inner")
    return joined.withColumn(name, F.coalesce("_local_next", "_next_range")).drop(
        BUCKET, "_local_next", "_next_range")


def running_totals(df: DataFrame, key: str, columns: tuple[str, ...],
                   next_key: str | None = None, buckets: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` (sum of ``c`` over rows with key <= this row's key) and ``total_<c>``.

    ``key`` must be unique per row (aggregate first). Ranges sum locally; a table with one row per
    range supplies what came before and the grand totals. With ``next_key`` the next larger key
    is added under that name in the same pass (NULL for the largest).
    """
    ranged = range_bucket(stored(df), key, buckets)
    upto = Window.partitionBy(BUCKET).orderBy(F.col(key)).rowsBetween(Window.unboundedPreceding, 0)
    extra = [F.lead(key).over(Window.partitionBy(BUCKET).orderBy(F.col(key))).alias("_local_next")]
    local = ranged.select("*", *[F.sum(c).over(upto).alias(f"_local_{c}") for c in columns],
                          *(extra if next_key else []))
    sums = ranged.groupBy(BUCKET).agg(F.min(key).alias("_first"),
                                      *[F.sum(c).alias(f"_range_{c}") for c in columns])
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    following = Window.orderBy(BUCKET).rowsBetween(1, Window.unboundedFollowing)
    everything = Window.partitionBy()
    offsets = sums.select(
        BUCKET,
        F.min("_first").over(following).alias("_next_range"),
        *[F.coalesce(F.sum(f"_range_{c}").over(before), F.lit(0)).alias(f"_before_{c}")
          for c in columns],
        *[F.sum(f"_range_{c}").over(everything).alias(f"total_{c}") for c in columns])
    joined = local.join(F.broadcast(offsets), [BUCKET], "inner")
    nxt = [F.coalesce("_local_next", "_next_range").alias(next_key)] if next_key else []
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_before_{c}") + F.col(f"_local_{c}")).alias(f"cum_{c}") for c in columns],
        *[F.col(f"total_{c}") for c in columns], *nxt)


def ordered_ids(df: DataFrame, order: tuple[str, ...], name: str, start: int = 0,
                groups: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` within each group in ascending ``order``.

    Works for any sortable key, strings included: the rows are range-partitioned on
    (groups, order) and stored once, so the partition index is a fixed range id; each range is
    numbered in its own task and per-range offsets come from a table with one row per
    (group, range).
    """
    n = partitions or default_buckets(df)
    ranged = stored(df.repartitionByRange(n, *groups, *order)
                    .withColumn(BUCKET, F.spark_partition_id()))
    w = Window.partitionBy(*groups, BUCKET).orderBy(*[F.col(c) for c in order])
    local = ranged.withColumn("_local_n", F.row_number().over(w))
    counts = ranged.groupBy(*groups, BUCKET).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = Window.partitionBy(*groups).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, BUCKET,
                            F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0))
                            .alias("_offset"))
    numbered = local.join(F.broadcast(offsets), [*groups, BUCKET], "inner")
    return numbered.withColumn(name, (F.lit(start) + F.col("_offset") + F.col("_local_n") - 1)
                               .cast("bigint")).drop(BUCKET, "_local_n", "_offset")
