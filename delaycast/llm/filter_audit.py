"""How quality filters interact: what each one removes, depending on the filters before it.

A document is reduced to the set of filters that it fails, and the corpus to a count per source and
set, at most 32 per source. From these counts a decision diagram is built for each source: one
level per filter, one branch for documents that pass and one for those that fail, and the number of
documents on every node. Exchanging two neighbouring levels gives the diagram of another order; 119
exchanges run through all 120 orders. In each, the path on which every filter passes shows what is
left and what is removed step by step.

The filters: fewer than 200 words (A); fewer than half of the words distinct (B); more than 2%
capitals A-Z (C); one of the characters ``#$%&*|`` (D); the same text as a document with a smaller
id (E).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.tables import stored
from delaycast.llm.text import owners, pieces, with_text, words

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
JUNK = b"#$%&*|"
_COPY = 1 << FILTERS.index("E")

_RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
           "unique_fails long, good_lost long, toxic_lost long, shapley long")


class Node(NamedTuple):
    """A level of a diagram: documents that pass its filter go to ``ok``, the others to ``bad``.

    ``weight`` counts the documents below: all, those of good quality and toxic ones.
    """

    filter: str
    ok: Node | None
    bad: Node | None
    weight: tuple[int, int, int]


def filter_interactions(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes in every order of the filters, for each source.

    Returns for each ``part`` (a source; a missing one is the empty string), ``filter_order`` and
    ``step``: documents ``kept`` after the step and ``removed`` by it, ``redundant`` (fail the filter
    but were removed before), ``unique_fails`` (fail only this filter), ``good_lost`` and
    ``toxic_lost`` (removed here though of good quality, or because toxic, by ``labels``), and
    ``shapley`` (removed by the filter, summed over all orders).

    A missing text is empty. Documents without a label count as neither good nor toxic; of several
    labels for one document any that is set counts. Among equal texts the row with the smallest id
    passes filter E, one row if several share that id; a missing id is larger than all others. Other
    columns are ignored, and an empty table has no parts.
    """
    judged = with_text(documents.select("doc_id", "source", "text")).select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2("text", 256)).alias("identity"), "text")
    judged = judged.mapInArrow(_failed, "doc_id long, part string, identity binary, failed int")
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    rows = stored(judged.join(marks, F.col("doc_id") == F.col("_id"), "left").select(
        "doc_id", "part", "identity", "failed", F.coalesce("good", F.lit(0)).alias("good"),
        F.coalesce("toxic", F.lit(0)).alias("toxic")), "failed-filters")

    # All documents count as copies, then one of each text is taken from them.
    kind = ["part", "failed", "good", "toxic"]
    first = rows.groupBy("identity").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("none"), "doc_id", *kind)).alias("first")).select("first.*")
    everyone = rows.groupBy(*kind).agg(F.count(F.lit(1)).alias("n"))
    originals = first.groupBy(*kind).agg(F.count(F.lit(1)).alias("n"))
    as_copy = F.col("failed").bitwiseOR(F.lit(_COPY)).alias("failed")
    cells = everyone.select("part", as_copy, "good", "toxic", "n").union(
        originals.select("part", as_copy, "good", "toxic", -F.col("n"))).union(
        originals.select("part", "failed", "good", "toxic", "n"))
    cells = cells.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    return parts.mapInArrow(_interactions, _RESULT)


def _failed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters A to D that each text fails, as bits of an integer."""
    is_junk, is_capital = np.zeros(256, bool), np.zeros(256, bool)
    is_junk[list(JUNK)] = True
    is_capital[65:91] = True
    for texts in pieces(batches):
        found = words(texts)
        count, owner = np.diff(found.starts), owners(found.starts)
        order = np.lexsort((found.hashes, owner))
        hashes, owner = found.hashes[order], owner[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        distinct = np.bincount(owner[new], minlength=len(count))

        def per_text(marked: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(marked)])
            return np.diff(total[texts.starts])

        points = per_text((texts.data & 0xC0) != 0x80)
        fails = [count < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * count,
                 100 * per_text(is_capital[texts.data]) > MAX_CAPITALS_PERCENT * points,
                 per_text(is_junk[texts.data]) > 0]
        failed = sum(f.astype(np.int32) << i for i, f in enumerate(fails))
        yield pa.RecordBatch.from_arrays(
            [*(texts.rows.column(c) for c in ("doc_id", "part", "identity")), pa.array(failed, pa.int32())],
            ["doc_id", "part", "identity", "failed"])


def diagram(counts: dict[int, tuple[int, int, int]], order: str = FILTERS, failed: int = 0) -> Node:
    """The diagram of ``order`` over counts of documents by failed filters (bits in FILTERS order)."""
    if not order:
        return Node("", None, None, counts.get(failed, (0, 0, 0)))
    bit = 1 << FILTERS.index(order[0])
    return _node(order[0], diagram(counts, order[1:], failed), diagram(counts, order[1:], failed | bit))


def _node(name: str, ok: Node, bad: Node) -> Node:
    return Node(name, ok, bad, tuple(a + b for a, b in zip(ok.weight, bad.weight)))


def exchanged(top: Node, level: int) -> Node:
    """The diagram with the filters of ``level`` and the next one in the other order."""
    if level:
        return _node(top.filter, exchanged(top.ok, level - 1), exchanged(top.bad, level - 1))
    return _node(top.ok.filter, _node(top.filter, top.ok.ok, top.bad.ok),
                 _node(top.filter, top.ok.bad, top.bad.bad))


def exchanges(n: int) -> Iterator[int]:
    """Levels whose exchange, one after the other, runs through all orders of ``n`` filters."""
    if n < 2:
        return
    forth = True
    for lower in [*exchanges(n - 1), None]:
        # The last filter moves through all places; then the others change by one exchange.
        yield from range(n - 2, -1, -1) if forth else range(n - 1)
        if lower is not None:
            yield lower + forth
        forth = not forth


def _all_pass(top: Node) -> Iterator[Node]:
    """The nodes that documents reach which pass every filter before."""
    while top.ok is not None:
        yield top
        top = top.ok


def audited(counts: dict[int, tuple[int, int, int]]) -> Iterator[dict]:
    """The rows of all orders for the counts of one part."""
    top = diagram(counts)
    orders = [list(_all_pass(top))]
    for level in exchanges(len(FILTERS)):
        top = exchanged(top, level)
        orders.append(list(_all_pass(top)))
    # A filter that comes first removes all that fail it, one that comes last only what is left to it.
    fails = {path[0].filter: path[0].bad.weight[0] for path in orders}
    unique = {path[-1].filter: path[-1].bad.weight[0] for path in orders}
    total = dict.fromkeys(FILTERS, 0)
    for node in (n for path in orders for n in path):
        total[node.filter] += node.bad.weight[0]
    for path in orders:
        name = "".join(n.filter for n in path)
        for step, node in enumerate(path, 1):
            removed, good, toxic = node.bad.weight
            yield {"filter_order": name, "step": step, "kept": node.ok.weight[0], "removed": removed,
                   "redundant": fails[node.filter] - removed, "unique_fails": unique[node.filter],
                   "good_lost": good, "toxic_lost": toxic, "shapley": total[node.filter]}


def _interactions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
                        *[(n, pa.int64()) for n in ("kept", "removed", "redundant", "unique_fails",
                                                    "good_lost", "toxic_lost", "shapley")]])
    for batch in batches:
        for part in batch.to_pylist():
            counts = {c["failed"]: (c["n"], c["good"], c["toxic"]) for c in part["cells"]}
            rows = [{"part": part["part"], **row} for row in audited(counts)]
            yield pa.RecordBatch.from_pylist(rows, schema)
