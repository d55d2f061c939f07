"""Exact deduplication by deterministic block naming.

A text is cut into blocks of fixed size. Equal blocks at the same place of equally long texts get
the same integer name: the distinct blocks are sorted and numbered. Adjacent names are then paired
and the pairs named in the same way, until each text has one name. Two texts have the same name
exactly when all their bytes agree, so no hash can merge different texts.

A block that only one text has needs no name: that text equals no other and leaves the process.
What remains after the first level is therefore as large as the repeated part of the corpus. All
steps are DataFrame operations; names are stored before use, so a lost executor cannot renumber
them, and joins on blocks are plain joins whose skewed partitions Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.tables import stored
from delaycast.llm.text import SPACE_RUN, with_text

#: What the query returns, as one statement over the table ``documents``.
EXACT_COPIES_SQL = r"""
WITH hashed AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept,
       text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""


#: Blocks that agree in this many first bytes are named by one task.
_RANGE_BYTES = 32


def _named(df: DataFrame, place: list[str], content: list[str]) -> DataFrame:
    """Replace ``content`` by an integer ``name``; rows whose content is unique at its place go."""
    keys = [*place, *content]
    # Ranges are cut by the first bytes: Spark samples their keys to the driver.
    start = [F.substring(c, 1, _RANGE_BYTES) for c in content]
    names = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
             .repartitionByRange(*place, *start).sortWithinPartitions(*keys)
             .withColumn("name", F.monotonically_increasing_id()))
    return df.join(stored(names, "block-names"), keys).drop(*content)


def exact_groups(documents: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Groups of texts that are equal once each run of ASCII white space is one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id of the group),
    ``group_size``, ``kept`` and ``text_sha256``. A missing text is empty; empty texts form one
    group. Ids may repeat: of several rows with the smallest id one is kept. A missing id sorts
    last. Other columns are ignored.
    """
    plain = with_text(documents.select("doc_id", "text")).select(
        "doc_id", F.regexp_replace("text", SPACE_RUN, " ").cast("binary").alias("bytes"))
    plain = plain.withColumn("text_sha256", F.sha2("bytes", 256))
    # Rows that repeat both id and text are counted here and spread out again at the end.
    rows = plain.groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("copies"))

    size = F.octet_length("bytes")
    last = F.floor(F.greatest(size - 1, F.lit(0)) / block_bytes).cast("int")
    blocks = plain.select(
        "doc_id", "text_sha256", size.alias("size"), last.alias("last"),
        F.posexplode(F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(
            F.col("bytes"), i * block_bytes + 1, F.lit(block_bytes)))).alias("place", "block"))
    level = stored(_named(blocks, ["size", "place"], ["block"]), "named-blocks")
    text_key = ["doc_id", "text_sha256", "size"]
    # A text that lost a block to uniqueness is unique itself.
    whole = level.groupBy(*text_key, "last").agg(F.count_distinct("place").alias("_n")) \
        .filter("_n = last + 1").select(*text_key)
    level = level.join(whole, _same(level, whole, text_key), "left_semi")
    longest = level.agg(F.max("last")).first()[0] or 0
    while longest > 0:
        half = F.floor(F.col("place") / 2).cast("int")
        pairs = level.groupBy(*text_key, half.alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1))
            .alias("right"))
        longest //= 2
        level = stored(_renamed(pairs, text_key), "named-pairs")
    names = level.select("doc_id", "text_sha256", "size", "name").distinct()
    return _groups(rows, names)


def _same(a: DataFrame, b: DataFrame, keys: list[str]):
    """Null-safe equality of ``keys`` in two tables."""
    same = F.lit(True)
    for k in keys:
        same = same & a[k].eqNullSafe(b[k])
    return same


def _renamed(pairs: DataFrame, text_key: list[str]) -> DataFrame:
    """Name pairs of names. All pairs are kept: a text without a partner ends with its own name."""
    keys = ["size", "place", "left", "right"]
    names = (pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).drop("_n")
             .orderBy(*keys).withColumn("name", F.monotonically_increasing_id()))
    return pairs.join(stored(names, "pair-names"), keys).select(*text_key, "place", "name")


def _groups(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Size and surviving id of each identity, joined back to the rows."""
    key = ["doc_id", "text_sha256"]
    found = rows.join(names, _same(rows, names, key), "left").select(
        rows["doc_id"], rows["text_sha256"], rows["copies"], names["size"], names["name"])
    found = stored(found, "identities")
    shared = found.filter("name IS NOT NULL").groupBy("size", "name").agg(
        F.min("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"),
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_sha256"))
        .alias("first"))
    shared = stored(shared, "copy-groups")
    # Unique texts have no name; a join would send them all to the partition of the missing key.
    alone = found.filter("name IS NULL").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        F.lit(True).alias("first"), "copies", "text_sha256")
    together = found.join(shared, ["size", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("first.doc_id")),
        "copies", "text_sha256")
    spread = alone.union(together).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return spread.select("doc_id", "keep_id", "group_size",
                         (F.col("first") & (F.col("copy") == 1)).alias("kept"), "text_sha256")


def drop_exact_copies(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``groups`` keeps, with all their columns.

    The rows that go are listed first, so a short list reaches the documents as a broadcast and no
    text is moved. Of rows that repeat both id and text one stays.
    """
    seen = groups.groupBy(F.col("doc_id").alias("_id"), F.xxhash64("text_sha256").alias("_text")).agg(
        F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_n"))
    marked = stored(seen.filter("NOT _kept OR _n > 1").drop("_n"), "exact-copies")
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_RUN, " ")
    keyed = documents.withColumns({"_own_id": F.col("doc_id"), "_own_text": F.xxhash64(F.sha2(text, 256))})

    def joined(rows: DataFrame, how: str) -> DataFrame:
        return keyed.join(rows, keyed["_own_id"].eqNullSafe(rows["_id"]) & (
            keyed["_own_text"] == rows["_text"]), how)

    rows, repeated = joined(marked, "left_anti"), marked.filter("_kept")
    if not repeated.isEmpty():
        rows = rows.unionByName(joined(repeated, "left_semi").dropDuplicates(["_own_id", "_own_text"]))
    return rows.select(*[F.col(f"`{c}`") for c in documents.columns])
