"""Stored intermediate tables and connected components, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: later steps see fixed rows."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_buckets(documents: DataFrame, bucket_bytes: int) -> int:
    """How many buckets of about ``bucket_bytes`` of text the table makes."""
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + total // bucket_bytes


def components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node``, ``root`` (its smallest node).

    ``links`` has the columns ``a`` and ``b``. Each round hangs every node's larger neighbours,
    then the node and its smaller neighbours, on its smallest neighbour; the number of rounds
    grows with the logarithm of the longest chain, and the links never outnumber the input's.
    """
    def hung(pairs: DataFrame) -> DataFrame:
        """``pairs`` (u, v) with the smallest of u and its neighbours as m."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select(
            "u", F.least("u", "m").alias("m"))
        return pairs.join(stored(least, "least-neighbours"), "u")

    def downward(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a <> b").select(
            F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()

    tree, state = stored(downward(links), "links"), None
    while True:
        now = tree.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            roots = tree.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            return tree.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
        state = now
        both = tree.union(tree.select("v", "u"))
        tree = stored(downward(hung(both).filter("v > u").select(
            F.col("v").alias("a"), F.col("m").alias("b"))), "links")
        small = hung(tree)
        tree = stored(downward(small.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            small.select("u", "m"))), "links")
