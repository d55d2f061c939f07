"""Repeated windows of a corpus, found in partitioned suffix trees.

A window is a fixed number of consecutive symbols (bytes or words) of one text. Instead of every
suffix, the trees hold those that start at an *anchor*: the smallest gram of some window. Equal
windows have equal anchors at equal offsets, so nothing is lost and the trees are a tenth as large.

1. The anchors' grams are the prefixes that partition the suffixes. A prefix that occurs once leads
   to a leaf and is dropped; most of a corpus ends here.
2. The other suffixes travel with the text around them to buckets of bounded size. A prefix that is
   too frequent for one bucket is lengthened to the whole window; equal windows of one piece of
   text are then settled in place and only one of them travels.
3. A bucket sorts its suffixes to the right and to the left of the anchors. The intervals of sorted
   suffixes with a common prefix of at least some depth are the tree's internal nodes. A window is
   the meeting of a node on the right with a node on the left, which lists all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.repeated_keys import PARTS, bucket_of, by_shard, reordered, repeated_keys
from delaycast.llm.tables import stored, text_buckets
from delaycast.llm.text import (Anchors, Texts, anchors, grams, owners, packed, pieces,
                                range_hashes, row_key, unpacked, with_text, words)

SUFFIXES = ("bucket int, settled boolean, places binary, owners binary, counts binary, "
            "first binary, left binary, more binary, weight binary, text binary, "
            "text_bytes bigint")
SPANS = "row_key bigint, parts array<binary>"


@dataclass(frozen=True)
class Rule:
    """What counts as a repeat: ``window`` consecutive words, or bytes, and which copies go.

    ``earlier_text``: a window is repeated if it also occurs in a text with a smaller id.
    Otherwise it is repeated if it occurs anywhere else, its own text included.
    """

    window: int
    gram: int
    by_word: bool
    earlier_text: bool


class _Symbols:
    """The symbols of a piece: hashes of single symbols, grams and windows, and their bytes."""

    def __init__(self, texts: Texts, rule: Rule):
        self.data, self.rule = texts.data, rule
        if rule.by_word:
            found = words(texts)
            self.begin, self.end, self.single, self.starts = found
        else:
            self.starts = texts.starts
            self.begin = np.arange(len(texts.data))
            self.end = self.begin + 1

    def hashes(self, length: int, at: np.ndarray | None = None) -> np.ndarray:
        if self.rule.by_word:
            every = grams(self.single, length)
            return every if at is None else every[at]
        at = np.arange(max(0, len(self.data) - length + 1)) if at is None else at
        return range_hashes(self.data, at, at + length)

    def anchors(self) -> Anchors:
        return anchors(self.hashes(self.rule.gram), self.starts, self.rule.window, self.rule.gram)


def _settle(windows: np.ndarray, place: np.ndarray, rule: Rule) -> tuple[np.ndarray, ...]:
    """For equal windows: which are known to be repeated, which must travel, with what weight."""
    _, group, counts = np.unique(windows, return_inverse=True, return_counts=True)
    if rule.earlier_text:
        least = np.full(len(counts), np.iinfo(np.int64).max)
        np.minimum.at(least, group, place)
        known = place > least[group]
        return known, ~known, np.ones(len(place), np.uint8)
    known = counts[group] > 1
    travels = np.zeros(len(place), bool)
    travels[np.unique(group, return_index=True)[1]] = True
    return known, travels, np.where(known, 2, 1).astype(np.uint8)


def _suffixes(rule: Rule, frequent: np.ndarray, buckets: int):
    """Rows of suffixes for the buckets, from texts with their repeated prefixes in ``parts``."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in pieces(batches):
            lists = texts.rows.column("parts")
            told, _ = unpacked(lists.flatten(), np.uint64)
            symbols = _Symbols(texts, rule)
            found = symbols.anchors()
            hit = np.flatnonzero(np.isin(found.key, told))
            if not len(hit):
                continue
            at, key, first, last = (column[hit] for column in found)
            place = texts.rows.column("place").to_numpy(zero_copy_only=False)
            handle = texts.rows.column("row_key").to_numpy(zero_copy_only=False)
            text_of = np.searchsorted(symbols.starts, at, "right") - 1
            weight, settled = np.ones(len(at), np.uint8), np.zeros(len(at), bool)
            often = np.isin(key, frequent)
            if often.any():
                runs = (last - first + 1)[often]
                within = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
                start = np.repeat(first[often], runs) + within
                whole = symbols.hashes(rule.window, start)
                owner = np.repeat(text_of[often], runs)
                known, travels, load = _settle(whole, place[owner], rule)
                order = np.concatenate([np.flatnonzero(known), np.flatnonzero(travels)])
                rare = ~often
                at = np.concatenate([at[rare], np.repeat(at[often], runs)[order]])
                key = np.concatenate([key[rare], whole[order]])
                text_of = np.concatenate([text_of[rare], owner[order]])
                first = np.concatenate([first[rare], start[order]])
                last = np.concatenate([last[rare], start[order]])
                weight = np.concatenate([weight[rare], load[order]])
                settled = np.concatenate([settled[rare], np.arange(len(order)) < known.sum()])
            yield _packed_suffixes(symbols, rule, buckets, place, handle, at, key, first, last,
                                   text_of, weight, settled)
    return send


def _packed_suffixes(symbols: _Symbols, rule: Rule, buckets: int, place: np.ndarray,
                     handle: np.ndarray, at: np.ndarray, key: np.ndarray, first: np.ndarray,
                     last: np.ndarray, text_of: np.ndarray, weight: np.ndarray,
                     settled: np.ndarray) -> pa.RecordBatch:
    bucket = bucket_of(key, buckets)
    # Settled windows need no tree: they pass through any bucket without their text.
    bucket[settled] = buckets + int(handle[0]) % buckets
    order = np.lexsort((first, text_of, bucket))
    at, first, last, text_of, weight, bucket, settled = (
        c[order] for c in (at, first, last, text_of, weight, bucket, settled))
    new = np.ones(len(at), bool)
    new[1:] = (text_of[1:] != text_of[:-1]) | (bucket[1:] != bucket[:-1])
    runs = np.flatnonzero(new)
    counts = np.diff(np.append(runs, len(at))).astype(np.int32)
    used = np.unique(bucket)
    in_row = np.diff(np.append(np.searchsorted(bucket, used), len(at)))
    runs_in_row = np.diff(np.append(np.searchsorted(bucket[runs], used), len(runs)))

    begin, end = symbols.begin[first], symbols.end[last + rule.window - 1]
    sizes = np.where(settled, 0, end - begin + rule.by_word)
    ends = np.cumsum(sizes)
    source = np.arange(ends[-1]) + np.repeat(begin - (ends - sizes), sizes)
    text = np.append(symbols.data, np.uint8(32))[source]
    if rule.by_word:
        text[ends[~settled] - 1] = 32
    bytes_in_row = np.add.reduceat(sizes, np.cumsum(in_row) - in_row)
    return pa.record_batch({
        "bucket": pa.array(used % buckets, pa.int32()), "settled": pa.array(used >= buckets),
        "places": packed(place[text_of[runs]], runs_in_row),
        "owners": packed(handle[text_of[runs]], runs_in_row),
        "counts": packed(counts, runs_in_row),
        "first": packed((first - symbols.starts[text_of]).astype(np.int32), in_row),
        "left": packed((at - first).astype(np.uint8), in_row),
        "more": packed((last - first).astype(np.uint8), in_row),
        "weight": packed(weight, in_row), "text": pa.array([
            pa.compress(text[b - n:b], "zstd", asbytes=True)
            for b, n in zip(np.cumsum(bytes_in_row).tolist(), bytes_in_row.tolist())], pa.binary()),
        "text_bytes": pa.array(bytes_in_row, pa.int64())})


def _word_hashes(text: np.ndarray, piece: int = 1 << 20) -> np.ndarray:
    """Hashes of the words of a long text that ends with a space, a piece at a time."""
    spaces = np.flatnonzero(text == 32) + 1
    cuts = np.unique(spaces[np.searchsorted(spaces, np.arange(piece, len(text) + piece, piece))
                            .clip(max=len(spaces) - 1)])
    parts = [text[a:b] for a, b in zip([0, *cuts[:-1]], cuts)]
    return np.concatenate([words(Texts(None, p, np.array([0, len(p)]))).hashes for p in parts])


def _sorted_suffixes(symbols: np.ndarray, at: np.ndarray, depth: int) -> tuple[np.ndarray, ...]:
    """Order of the suffixes that start ``at``, and the common prefix of each with the one before."""
    padded = np.concatenate([symbols, np.zeros(depth + 8, symbols.dtype)])
    rows = sliding_window_view(padded, depth)[at]
    if symbols.dtype == np.uint8:
        wide = np.zeros((len(at), -(-depth // 8) * 8), np.uint8)
        wide[:, :depth] = rows
        columns = wide.view(">u8").astype(np.uint64)
    else:
        columns = rows
    order = np.lexsort(columns.T[::-1])
    rows = rows[order]
    common = np.zeros(len(at), np.int64)
    for i in range(1, len(at), 1 << 16):
        differs = rows[i:i + (1 << 16)] != rows[i - 1:i - 1 + len(rows[i:i + (1 << 16)])]
        common[i:i + (1 << 16)] = np.where(differs.any(1), differs.argmax(1), depth)
    return order, common


def _node_of(order: np.ndarray, common: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix, its internal node of at least ``depth``: an interval of the order."""
    node = np.empty(len(order), np.int64)
    node[order] = np.cumsum(common < depth)
    return node


def _repeated_spans(table: pa.Table, rule: Rule, shards: int) -> pa.Table:
    """Spans of symbols that repeated windows cover, for each text of a bucket."""
    table = table.sort_by("settled")
    places, _ = unpacked(table["places"], np.int64)
    handles, _ = unpacked(table["owners"], np.int64)
    counts, _ = unpacked(table["counts"], np.int32)
    first, _ = unpacked(table["first"], np.int32)
    left, more, weight = (unpacked(table[c], np.uint8)[0].astype(np.int64)
                          for c in ("left", "more", "weight"))
    settled = np.repeat(table["settled"].to_numpy(), unpacked(table["first"], np.int32)[1])
    owner = np.repeat(np.arange(len(counts)), counts)
    low, high = np.where(settled, 0, 256), np.where(settled, 0, -1)
    n = int((~settled).sum())
    if n:
        text = np.concatenate([np.frombuffer(pa.decompress(t.as_buffer(), n, "zstd"), np.uint8)
                               for t, n in zip(table["text"], table["text_bytes"].to_pylist())])
        symbols = _word_hashes(text) if rule.by_word else text
        lengths = more[:n] + rule.window
        at = np.cumsum(lengths) - lengths + left[:n]
        right = _sorted_suffixes(symbols, at, rule.window)
        before = _sorted_suffixes(symbols[::-1], len(symbols) - at, rule.window - rule.gram)
        place = places[owner[:n]]
        for offset in range(rule.window - rule.gram + 1):
            has = np.flatnonzero((offset <= left[:n]) & (offset >= left[:n] - more[:n]))
            if not len(has):
                continue
            node = (_node_of(*right, rule.window - offset)[has] * (n + 1)
                    + _node_of(*before, offset)[has])
            order = np.argsort(node, kind="stable")
            new = np.ones(len(has), bool)
            new[1:] = np.diff(node[order]) != 0
            group = np.flatnonzero(new)
            size = np.diff(np.append(group, len(has)))
            if rule.earlier_text:
                least = np.minimum.reduceat(place[has][order], group)
                repeated = place[has][order] > np.repeat(least, size)
            else:
                total = np.add.reduceat(weight[has][order], group)
                repeated = np.repeat(total > 1, size)
            hit = has[order[repeated]]
            low[hit] = np.minimum(low[hit], left[hit] - offset)
            high[hit] = np.maximum(high[hit], left[hit] - offset)
    # All windows of one anchor contain it, so what they cover is one span.
    found = np.flatnonzero(high >= 0)
    spans = np.stack([first[found] + low[found], first[found] + high[found] + rule.window], 1)
    sizes = np.bincount(owner[found], minlength=len(counts))
    some = np.flatnonzero(sizes)
    # Each list starts with the text's place, which tells texts apart whose keys collide.
    lead = np.cumsum(sizes[some]) - sizes[some]
    values = np.insert(spans.astype(np.int64).ravel(), 2 * lead, places[some])
    return by_shard(handles[some], 2 * sizes[some] + 1, values, shards)


def _gathered(table: pa.Table) -> pa.Table:
    """All lists of spans of each text of a shard."""
    owner, size, values = (unpacked(table[c], np.int64)[0] for c in ("owners", "sizes", "keys"))
    order = np.argsort(owner, kind="stable")
    lists = packed(reordered(values, (np.cumsum(size) - size)[order], size[order]), size[order])
    texts, first = np.unique(owner[order], return_index=True)
    return pa.table({"row_key": pa.array(texts), "parts": pa.ListArray.from_arrays(
        pa.array(np.append(first, len(owner)), pa.int32()), lists)})


def repeated_spans(documents: DataFrame, rule: Rule, bucket_bytes: int = 32 << 20,
                   frequent_from: int = 4096) -> DataFrame:
    """``documents`` (doc_id, text) with ``parts``: lists of spans that repeated windows cover.

    Adds ``place`` (the id; a missing one comes last) and ``row_key``. Each list in ``parts`` is
    packed 64-bit integers: the place, then begin and end of each span in symbols. Prefixes that
    occur ``frequent_from`` times or more, or in a ten-thousandth of all text if that is more, are
    lengthened; so at most ten thousand of them are held in memory for each byte of a window.
    """
    texts = with_text(documents.select("doc_id", "text")).withColumns({
        "row_key": row_key(),
        "place": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))})
    buckets = text_buckets(texts, bucket_bytes)

    def keys_of(piece: Texts) -> tuple[np.ndarray, np.ndarray]:
        symbols = _Symbols(piece, rule)
        found = symbols.anchors()
        return found.key, np.searchsorted(symbols.starts, found.place, "right") - 1

    often = max(frequent_from, buckets * bucket_bytes // 10_000 // rule.window)
    told = stored(repeated_keys(texts, keys_of, buckets, often), "repeated-prefixes")
    frequent = np.concatenate([np.zeros(0, np.uint64)] + [
        np.frombuffer(r["keys"], np.uint64) for r in told.filter("owner IS NULL").collect()])
    prefixes = told.filter("owner IS NOT NULL").dropDuplicates(["owner"]).select(
        F.col("owner").alias("row_key"), F.array("keys").alias("parts"))
    # Both joins read the same columns of the texts, so Spark shuffles the texts once.
    spans = (texts.join(prefixes.hint("shuffle_hash"), "row_key").mapInArrow(
        _suffixes(rule, frequent, 4 * buckets), SUFFIXES)
        .groupBy("bucket").applyInArrow(lambda table: _repeated_spans(table, rule, buckets), PARTS)
        .groupBy("shard").applyInArrow(_gathered, SPANS))
    return texts.join(spans.hint("shuffle_hash"), "row_key", "left")


def merged(parts: list[bytes] | None, place: int) -> np.ndarray:
    """The spans of one text as disjoint ``[begin, end)`` rows in order."""
    lists = [np.frombuffer(p, np.int64) for p in parts or []]
    spans = [x[1:].reshape(-1, 2) for x in lists if x[0] == place]
    if not spans:
        return np.zeros((0, 2), np.int64)
    spans = np.concatenate(spans)
    spans = spans[np.argsort(spans[:, 0])]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.ones(len(spans), bool)
    new[1:] = spans[1:, 0] > reach[:-1]
    begin = np.flatnonzero(new)
    return np.stack([spans[begin, 0], reach[np.append(begin[1:], len(spans)) - 1]], 1)
