"""A Merkle manifest of a corpus: one root digest that proves every document.

The documents of a source, in order of their ids, are the leaves of a tree in which 16 consecutive
nodes become one; the roots of all sources, in order of their names, form one more tree. Whoever
knows the root can check a document from its siblings alone, without the rest of the corpus.

Leaves are placed without sorting them. The ids of a source are merged into a compressed bitmap,
one 64-bit word for each 64 neighbouring ids that occur. A directory of bit counts says how many ids
come before each word, and the bits below an id's own say the rest. From there on a node's key is
its place: each level gathers 16 slots by key and leaves a sixteenth of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.tables import stored
from delaycast.operators.numbering import ordered_ids

#: Nodes that share a parent.
RUN = 16
#: Each directory level covers this many bits of a word's number, so a window has few rows.
_DIGIT = 16
_WORD_BITS = 59
#: The place of an id in its word, and the bits of the smaller ids there.
_BIT = "CAST(coalesce(doc_id, 0) & 63 AS INT)"
_SMALLER = f"shiftrightunsigned(shiftrightunsigned(-1L, 63 - {_BIT}), 1)"


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(text: Column | None = None) -> Column:
    """The digest of a document; ``text`` replaces its text.

    Every field stands with its length in bytes, a missing one as ``-``, so no two different
    documents run together into the same input.
    """
    fields = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"),
              F.col("text") if text is None else text]
    values = [f.cast("string") for f in fields]
    return digest(*[F.when(v.isNull(), "-").otherwise(
        F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values])


def folded(path: Column, leaf: Column) -> Column:
    """The root that ``leaf`` leads to along the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, s: digest(s["left"], node, s["right"]))


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings of ``path``, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to the rows of ``leaves``.

    ``leaves`` has ``doc_id``, ``source`` and ``leaf`` (a digest); other columns are kept. ``path``
    lists the siblings to the left and right on each level, from the leaf to the root. A missing
    source is a source of its own and comes first. Rows that repeat an id are leaves next to each
    other, in order of their digests, and rows without an id come last in their source. An empty
    table has no rows.
    """
    payload = F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("payload")
    # '' is a missing source, '=x' the source x: plain joins work and the order stays the same.
    part = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    rows = stored(leaves.select(part.alias("part"), "doc_id", F.col("leaf").alias("digest"), payload),
                  "manifest-leaves")
    words = stored(_bitmap_words(rows), "manifest-bitmaps")
    sizes = stored(words.groupBy("part").agg(F.sum("rows").alias("size")), "manifest-sources")
    sources, longest = sizes.agg(F.count(F.lit(1)), F.max("size")).first()
    alone = rows.join(sizes.filter("size = 1"), "part")
    levels = _reduced(_placed(rows, words).join(sizes, "part"), longest or 0)
    subroots = alone.select("part", "digest")
    for level in levels:
        subroots = subroots.union(level.filter("size = 1").select("part", "digest"))
    ordered = ordered_ids(subroots, order=("part",), name="place").select(
        F.lit("").alias("part"), "place", F.lit(sources).alias("size"), "digest",
        F.struct("part").alias("payload"))
    ordered = stored(ordered, "manifest-subroots")
    upper = _proved(ordered.filter("size = 1"), _reduced(ordered, sources)).select(
        F.col("payload.part").alias("part"), F.col("path").alias("upper"), F.col("top").alias("root"))
    proved = _proved(alone, levels).join(stored(upper, "manifest-roots"), "part")
    return proved.select("payload.*", F.col("top").alias("subroot"), "root",
                         F.concat("path", "upper").alias("path"))


def _bitmap_words(rows: DataFrame) -> DataFrame:
    """The bitmap of each part's ids: non-empty words with their number of rows."""
    return rows.groupBy("part", _word().alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, {_BIT})")).alias("bits"), F.count(F.lit(1)).alias("rows"))


def _word() -> Column:
    return F.coalesce(F.shiftright("doc_id", 6), F.lit(2 ** (_WORD_BITS - 2)))


def _directory(counts: DataFrame, bits: int) -> DataFrame:
    """Add ``before``: the rows of the part in smaller words.

    Words are summed within blocks, blocks within larger blocks and so on: no window holds more
    than 65,536 rows, however many ids a part has and however far apart they lie.
    """
    last = bits <= _DIGIT
    block = F.lit(0) if last else F.shiftright("word", _DIGIT)
    before = Window.partitionBy("part", "block").orderBy("word").rowsBetween(
        Window.unboundedPreceding, -1)
    blocked = counts.withColumn("block", block)
    local = blocked.withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    if last:
        return local.drop("block")
    blocks = _directory(blocked.groupBy("part", F.col("block").alias("word")).agg(
        F.sum("rows").alias("rows")), bits - _DIGIT).select(
        "part", F.col("word").alias("block"), F.col("before").alias("earlier"))
    return local.join(blocks, ["part", "block"]).withColumn(
        "before", F.col("before") + F.col("earlier")).drop("block", "earlier")


def _placed(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``place``, counted from 0 within each part."""
    if not words.filter("rows <> bit_count(bits)").isEmpty():
        # A bitmap holds an id once. With repeated ids the rows are numbered range by range.
        keyed = rows.withColumns({"none": F.col("doc_id").isNull(),
                                  "row": F.monotonically_increasing_id()})
        numbered = ordered_ids(keyed, order=("none", "doc_id", "digest", "row"), name="place",
                               groups=("part",))
        return stored(numbered.select("part", "place", "digest", "payload"), "manifest-places")
    ranked = _directory(words, _WORD_BITS).select("part", "word", "bits", "before")
    return rows.withColumn("word", _word()).join(ranked, ["part", "word"]).select(
        "part", (F.col("before") + F.expr(f"bit_count(bits & {_SMALLER})")).alias("place"),
        "digest", "payload")


def _reduced(nodes: DataFrame, longest: int) -> list[DataFrame]:
    """The levels above ``nodes``: runs of up to 16 slots with the digest of each run.

    ``longest`` is the number of nodes of the largest part; parts with one node are finished.
    """
    levels = []
    while longest > 1:
        runs = nodes.filter("size > 1").groupBy(
            "part", F.expr(f"place div {RUN}").alias("place"),
            F.expr(f"(size + {RUN - 1}) div {RUN}").alias("size")).agg(
            F.array_sort(F.collect_list(F.struct(
                F.col("place").alias("slot"), "digest", "payload"))).alias("slots"))
        runs = runs.withColumn("digest", F.sha2(F.array_join("slots.digest", ""), 256))
        levels.append(stored(runs, "manifest-runs"))
        nodes = levels[-1].select("part", "place", "size", "digest", F.lit(0).alias("payload"))
        longest = -(-longest // RUN)
    return levels


def _proved(alone: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``part``, ``payload``, ``path`` and ``top`` (the part's root) of every node.

    ``alone`` holds the nodes of parts that have only one, ``levels`` the runs above all others.
    """
    nothing = F.expr("CAST(array() AS array<struct<left: string, right: string>>)")
    single = alone.select("part", "payload", nothing.alias("path"), F.col("digest").alias("top"))
    above = None
    for runs in reversed(levels):
        tops = runs.filter("size = 1").select("part", "place", "slots", nothing.alias("path"),
                                              F.col("digest").alias("top"))
        if above is not None:
            tops = tops.union(_below(runs, above))
        above = tops
    if above is None:
        return single
    slots = above.select("part", "path", "top", "slots", F.posexplode("slots").alias("at", "own"))
    return single.union(slots.select(
        "part", "own.payload", F.concat(F.array(_siblings("slots", F.col("at"))), "path"), "top"))


def _below(runs: DataFrame, above: DataFrame) -> DataFrame:
    """The runs that have a parent in ``above``, with the path from there on."""
    parents = above.select(F.col("part").alias("_part"), F.col("place").alias("_place"),
                           F.col("slots").alias("_slots"), F.col("path").alias("_path"), "top")
    joined = runs.filter("size > 1").join(parents, (F.col("part") == F.col("_part")) & (
        F.expr(f"place div {RUN}") == F.col("_place")))
    own = _siblings("_slots", F.expr(f"CAST(place % {RUN} AS INT)"))
    return joined.select("part", "place", "slots", F.concat(F.array(own), "_path").alias("path"), "top")


def _siblings(slots: str, at: Column) -> Column:
    """The digests to the left and right of slot ``at``."""
    digests = F.col(f"{slots}.digest")
    return F.struct(F.array_join(F.slice(digests, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(digests, at + 2, F.lit(RUN)), "").alias("right"))
