"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Two texts link when their sets of five-word shingles overlap by at least 0.75 of the union. A text
can miss at most a quarter of its shingles in a partner, so under any global order of all shingles
the two share one of the first few: a prefix. Candidates must share a prefix shingle under several
orders at once:

1. The hashes themselves. In a slightly longer prefix two partners share several shingles. Only these
   prefixes are compared at first, by short keys; most texts find too few there and leave at once.
2. Rarity. Shingles that occur in one text come first, very frequent ones last. A text whose prefix
   has only the former has no partner and leaves before anything is paired.
3. Independent hash orders of the shingles that remain.

Equal sets are merged first. In each group of texts that share a prefix shingle, all are compared
with the most typical one, which joins most of a large group of copies in as many comparisons as it
has members. The texts that are still in different components are compared directly in small groups,
and block by block in large ones, so no link is lost and no large group is expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.repeated_keys import repeat_counts, repeated_keys
from delaycast.llm.tables import components, stored, text_buckets
from delaycast.llm.text import (Texts, mix, owners, packed, pieces, probably_among, row_key, shingles,
                                unpacked, with_text, words)

_ORDERS = np.array([0x51ED270B9F3C4A11, 0x2F7A9C1D6E8B3547, 0x7C3E1F9A5B2D8E63], np.uint64)
SET = ["n_shingles", "sum_a", "sum_b"]


def _set_sizes(k: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in pieces(batches):
            values, starts = shingles(words(texts, fold_case=True), k)
            sums = [np.zeros(len(values) + 1, np.uint64) for _ in range(2)]
            for total, salt in zip(sums, _ORDERS):
                np.cumsum(mix(values * (salt | np.uint64(1))), out=total[1:])
            yield pa.record_batch({
                "doc_id": texts.rows.column("doc_id"), "row_key": texts.rows.column("row_key"),
                "n_shingles": pa.array(np.diff(starts), pa.int64()),
                **{name: pa.array((total[starts[1:]] - total[starts[:-1]]).view(np.int64))
                   for name, total in zip(SET[1:], sums)}})
    return measure


def _prefix(tokens: np.ndarray, order: int, length: int,
            frequent: np.ndarray | None = None) -> np.ndarray:
    """The first ``length`` tokens under one of the global orders, ``frequent`` ones last."""
    rank = mix(tokens ^ _ORDERS[order]) >> np.uint64(1)
    if frequent is not None:
        rank |= np.isin(tokens, frequent).astype(np.uint64) << np.uint64(63)
    return tokens[np.argsort(rank)[:length]]


def _needed(n: int, percent: int) -> int:
    """The least overlap with any partner."""
    return -(-percent * n // 100)


def _witnesses(n, percent: int):
    """How many shingles two partners share at least in their first prefixes, for the smaller one's size.

    More witnesses make prefixes longer, but leave fewer texts that only share common phrases.
    """
    return -(-_needed(n, percent) // 8)


def _first_prefixes(k: int, percent: int):
    """The shingles with the smallest hashes: all that a text may miss in a partner, and the witnesses."""
    def keys_of(piece: Texts) -> tuple[np.ndarray, np.ndarray]:
        values, starts = shingles(words(piece, fold_case=True), k)
        n, owner = np.diff(starts), owners(starts)
        length = n - _needed(n, percent) + _witnesses(n, percent)
        chosen = np.arange(len(values)) - starts[owner] < length[owner]
        return values[chosen], owner[chosen]
    return keys_of


def _with_witnesses(texts: DataFrame, classes: DataFrame, k: int, percent: int,
                    buckets: int) -> DataFrame:
    """One text of each distinct set that may have a partner, and perhaps a few others."""
    counts = repeat_counts(texts, _first_prefixes(k, percent), buckets)
    # The smallest partner has the fewest witnesses.
    least = f"ceil(ceil(ceil({percent} * n_shingles / 100) * {percent} / 100) / 8)"
    left = stored(counts.join(classes, counts["owner"] == classes["node"]).filter(
        f"repeated >= {least}").select("node").distinct(), "texts-with-witnesses")
    return probably_among(texts, left.select(F.col("node").alias("row_key")))


def _candidates(percent: int, frequent: np.ndarray):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, n, parts in zip(batch["node"].to_pylist(), batch["n"].to_pylist(),
                                     batch["parts"].to_pylist()):
                tokens = np.unique(np.frombuffer(b"".join(parts), np.uint64))
                if len(tokens) >= _needed(n, percent):
                    first = _prefix(tokens, 0, len(tokens) - _needed(n, percent) + 1,
                                    frequent)
                    rows.append((key, n, len(tokens), tokens.tobytes(),
                                 first.view(np.int64).tolist()))
            yield pa.record_batch(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(
                    [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())])],
                ["node", "n", "shared", "tokens", "prefix"])
    return choose


def _verified(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            sizes = [batch[c].to_pylist() for c in ("own_n", "other_n")]
            sets = [batch[c] for c in ("own_tokens", "other_tokens")]
            for i, (n, m) in enumerate(zip(*sizes)):
                a, b = (np.frombuffer(s[i].as_buffer(), np.uint64) for s in sets)
                shares = all(len(np.intersect1d(
                    _prefix(a, order, len(a) - _needed(n, percent) + 1),
                    _prefix(b, order, len(b) - _needed(m, percent) + 1), True))
                    for order in (1, 2))
                both = len(np.intersect1d(a, b, True)) if shares else 0
                linked.append(100 * both >= percent * (n + m - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return verify


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough."""
    # Both sides rename the same columns, so Spark shuffles the sets once.
    left, right = (sets.select(F.col("node").alias(key), F.col("n").alias(f"{side}_n"),
                               F.col("tokens").alias(f"{side}_tokens"))
                   for key, side in (("a", "own"), ("b", "other")))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", "own_n", "other_n", "own_tokens", "other_tokens").mapInArrow(
        _verified(percent), "a bigint, b bigint")


def near_copies(documents: DataFrame, k: int = 5, percent: int = 75,
                bucket_bytes: int = 16 << 20, large_group: int = 64, block: int = 512) -> DataFrame:
    """Components of texts linked by a Jaccard similarity of at least ``percent`` / 100.

    Words are runs of anything but ASCII white space, with A-Z in lower case; a text with fewer
    than ``k`` words has its whole sequence as one shingle. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by links), ``kept`` (true
    for one text of each component) and ``row_key`` (a hash of id and text). A missing
    or wordless text has no shingle and no link. Ids may repeat or be missing; a missing one is
    never a component's id unless all its members lack one. Other columns are ignored.
    """
    texts = with_text(documents.select("doc_id", "text")).withColumn("row_key", row_key())
    rows = stored(texts.mapInArrow(_set_sizes(k), texts.select("doc_id", "row_key").schema.add(
        "n_shingles", "long").add("sum_a", "long").add("sum_b", "long")), "shingle-sets")
    classes = stored(rows.filter("n_shingles > 0").groupBy(*SET).agg(
        F.min("row_key").alias("node"), F.min(F.struct(
            F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")).alias("least")),
        "distinct-sets")

    def keys_of(piece: Texts) -> tuple[np.ndarray, np.ndarray]:
        values, starts = shingles(words(piece, fold_case=True), k)
        return values, owners(starts)

    # At most 500 times the mean set size of shingles can be this frequent.
    frequent_from = max(large_group, rows.count() // 500)
    texts = _with_witnesses(texts, classes, k, percent, text_buckets(texts, bucket_bytes))
    # A text with too many shingles of its own has no partner.
    told = stored(repeated_keys(texts, keys_of, text_buckets(texts, bucket_bytes), frequent_from).filter(
        f"owner IS NULL OR 100 * octet_length(keys) >= {8 * percent} * total"), "repeated-shingles")
    frequent = np.concatenate([np.zeros(0, np.uint64)] + [
        np.frombuffer(r["keys"], np.uint64) for r in told.filter("owner IS NULL").collect()])
    parts = told.filter("owner IS NOT NULL").dropDuplicates(["owner"]).select(
        F.col("owner").alias("node"), F.array("keys").alias("parts")).join(
        classes.select("node", F.col("n_shingles").alias("n")), "node")
    sets = stored(parts.mapInArrow(
        _candidates(percent, frequent), "node bigint, n bigint, shared bigint, tokens binary, "
        "prefix array<bigint>"), "candidate-sets")

    # The most typical text of a group has the fewest shingles that occur nowhere else.
    entries = sets.select("node", "n", "shared", F.explode("prefix").alias("token"))
    typical = F.struct((1 - F.col("shared") / F.col("n")).alias("alone"), "node", "n", "shared")
    hubs = stored(entries.groupBy("token").agg(
        F.min(typical).alias("hub"), F.count(F.lit(1)).alias("size")).filter("size > 1").select(
        "token", "size", F.col("hub.node").alias("b"), F.col("hub.n").alias("other_n"),
        F.col("hub.shared").alias("other_shared")), "typical-texts")
    near = stored(entries.join(hubs, "token").withColumn("large", F.col("size") > large_group)
                  .withColumnRenamed("node", "a"), "groups")
    pairs = stored(near.filter("a <> b").groupBy("a", "b").agg(
        F.max("large").alias("large"), F.max(F.expr(_possible(percent))).alias("possible")),
        "typical-pairs")
    links = stored(_links(pairs.filter("possible").select("a", "b"), sets, percent), "links")
    roots = stored(components(links), "components")

    clusters = stored(components(pairs.filter("large")), "large-groups")
    links = links.union(_links(_unsettled(near.filter("NOT large"), roots, percent), sets, percent))
    links = links.union(_across_blocks(clusters, roots, sets, percent, block))
    return _with_components(rows, classes, components(links))


def _possible(percent: int) -> str:
    """Whether two sets can be similar, from their sizes and their shingles found elsewhere."""
    return (f"100 * least(n, other_n) >= {percent} * greatest(n, other_n) "
            f"AND {100 + percent} * least(shared, other_shared) >= {percent} * (n + other_n)")


def _unsettled(entries: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of one small group that are in different components and may be similar enough."""
    placed = stored(entries.join(roots, entries["a"] == roots["node"], "left").select(
        "token", "a", "n", "shared", F.coalesce("root", "a").alias("root")), "placed-texts")
    mixed = placed.groupBy("token").agg(F.min("root").alias("_min"), F.max("root").alias("_max"))
    placed = placed.join(mixed.filter("_min < _max").select("token"), "token", "left_semi")
    other = placed.select("token", *[F.col(c).alias(f"other_{c}")
                                     for c in ("a", "n", "shared", "root")])
    possible = f"a < other_a AND root <> other_root AND {_possible(percent)}"
    return placed.join(other, "token").filter(possible).select(
        "a", F.col("other_a").alias("b")).distinct()


def _across_blocks(clusters: DataFrame, roots: DataFrame, sets: DataFrame, percent: int,
                   block: int) -> DataFrame:
    """Links of the texts outside the main component of their large group to all its texts.

    Members and outsiders are dealt to blocks; a task compares one block of either kind.
    """
    members = stored(clusters.select("node", F.col("root").alias("cluster")).join(
        roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "large-members")
    sizes = members.groupBy("cluster", "root").agg(F.count(F.lit(1)).alias("size"))
    shape = sizes.groupBy("cluster").agg(
        F.max(F.struct("size", "root"))["root"].alias("main"), F.sum("size").alias("members"),
        (F.sum("size") - F.max("size")).alias("outside")).filter("outside > 0")
    placed = members.join(stored(shape, "large-shapes"), "cluster").join(
        sets.select("node", "n", "tokens"), "node")

    def dealt(rows: DataFrame, own: str, other: str, outsider: bool) -> DataFrame:
        blocks = {c: F.ceil(F.col(c) / block) for c in ("members", "outside")}
        place = {own: F.pmod(F.xxhash64("node"), blocks[own]),
                 other: F.explode(F.sequence(F.lit(0), blocks[other] - 1))}
        return rows.select("cluster", place["members"].alias("i"), place["outside"].alias("j"),
                           "node", "root", "n", "tokens", F.lit(outsider).alias("outsider"))

    both = dealt(placed, "members", "outside", False).union(
        dealt(placed.filter("root <> main"), "outside", "members", True))
    return both.groupBy("cluster", "i", "j").applyInArrow(
        lambda table: _block_links(table, percent), "a bigint, b bigint")


def _block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links from outsiders to members, one for each pair of components that they join."""
    sides = [table.filter(pa.compute.equal(table["outsider"], flag)) for flag in (True, False)]
    tokens, sizes = zip(*(unpacked(t["tokens"], np.uint64) for t in sides))
    shared = np.intersect1d(*tokens)
    overlap = np.zeros([len(t) for t in sides], np.float32)
    for first in range(0, len(shared), 4096):
        part = shared[first:first + 4096]
        present = []
        for values, size in zip(tokens, sizes):
            column = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[column] == values
            rows = np.zeros((len(size), len(part)), np.float32)
            rows[np.repeat(np.arange(len(size)), size)[hit], column[hit]] = 1
            present.append(rows)
        overlap += present[0] @ present[1].T
    n, m = (t["n"].to_numpy().astype(np.float64) for t in sides)
    similar = 100 * overlap >= percent * (n[:, None] + m[None, :] - overlap)
    nodes = [t["node"].to_numpy() for t in sides]
    roots = [t["root"].to_numpy().copy() for t in sides]
    found: list[tuple[int, int]] = []
    for i in range(len(n)):
        linked = np.flatnonzero(similar[i] & (roots[1] != roots[0][i]))
        joined, example = np.unique(roots[1][linked], return_index=True)
        found += [(int(nodes[0][i]), int(nodes[1][linked[e]])) for e in example]
        if len(joined):
            for side in roots:
                side[np.isin(side, joined)] = roots[0][i]
    return pa.table({c: pa.array([f[k] for f in found], pa.int64()) for k, c in enumerate("ab")})


def _with_components(rows: DataFrame, classes: DataFrame, roots: DataFrame) -> DataFrame:
    found = stored(classes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")), "set-roots")
    first = stored(found.groupBy("root").agg(F.min("least").alias("first")), "first-texts")
    named = stored(found.join(first, "root").select(*SET, "first"), "set-components")
    out = ["doc_id", "n_shingles", "component_id", "kept", "row_key"]
    empty = rows.filter("n_shingles = 0").withColumns(
        {"component_id": F.col("doc_id"), "kept": F.lit(True)})
    linked = rows.filter("n_shingles > 0").join(named, SET).withColumns({
        "component_id": F.col("first.doc_id"), "kept": F.col("row_key") == F.col("first.row_key")})
    return linked.select(*out).union(empty.select(*out))
