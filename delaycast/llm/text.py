"""Vectorised access to the texts of an Arrow batch: words, hashes and content-chosen anchors.

Spark hands a task its rows as Arrow batches. The functions here look at the UTF-8 bytes of many
texts at once, so a task spends a few nanoseconds per byte and never loops over characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.llm.tables import stored

#: ASCII white space: the characters that separate words.
SPACES = b" \t\n\v\f\r"
#: The same set as a regular expression for Spark SQL.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_EXACT = np.random.default_rng(71).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_LOWER = _EXACT.copy()
_LOWER[65:91] = _EXACT[97:123]
_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Texts(NamedTuple):
    """A piece of a batch: its rows, their bytes end to end, and where each text starts."""

    rows: pa.RecordBatch
    data: np.ndarray
    starts: np.ndarray


class Words(NamedTuple):
    """Words of a piece: byte range and hash of each, and each text's first word."""

    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray


def with_text(df: DataFrame) -> DataFrame:
    """``df`` with a missing text replaced by the empty text."""
    return df.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """A hash of id and text. Rows that agree on both are interchangeable in every operator."""
    return F.xxhash64("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")))


def without_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, whose ``row_key`` is not in ``keys``.

    The keys are stored first: Spark then knows their size and broadcasts a short list at once,
    instead of moving all texts before it finds out.
    """
    gone = stored(keys.select(F.col("row_key").alias("_gone")).distinct(), "rows-to-drop")
    return documents.join(gone, row_key() == F.col("_gone"), "left_anti")


def probably_among(texts: DataFrame, keys: DataFrame, most: int = 16_000_000) -> DataFrame:
    """The rows of ``texts`` whose ``row_key`` is in the stored table ``keys``, and about one in 1,000 others.

    Every task gets two bytes of each key, in groups of about 64, so no text has to move to its key. Only
    with more than ``most`` keys (some 50 MB) do the texts move; then there are no others.
    """
    count = keys.count()
    if count > most:
        return texts.join(keys, "row_key", "left_semi")
    group = F.pmod(F.xxhash64("row_key"), F.lit(1 + count // 64))
    mark = F.shiftright(F.hash("row_key"), 16).cast("smallint")
    groups = keys.groupBy(group.alias("_group")).agg(F.collect_set(mark).alias("_marks"))
    return texts.join(F.broadcast(groups), (group == F.col("_group")) & F.array_contains("_marks", mark),
                      "left_semi")


def pieces(batches: Iterable[pa.RecordBatch], limit: int = 2 << 20) -> Iterator[Texts]:
    """Cut batches into pieces of about ``limit`` text bytes; a longer text is a piece of its own.

    A piece has at most 65,536 texts, so two bytes number them.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text"))
        if pa.types.is_large_string(column.type):
            width = np.int64
        else:
            width = np.int32
        if not len(column):
            continue
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1]
        ends = ends.astype(np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(column):
            last = int(np.searchsorted(ends, ends[first] + limit, "right")) - 1
            last = min(max(last, first + 1), len(column), first + (1 << 16))
            yield Texts(batch.slice(first, last - first), raw[ends[first]:ends[last]],
                        ends[first:last + 1] - ends[first])
            first = last
    give_back_memory()


def give_back_memory() -> None:
    """Return freed memory to the system at the end of a task.

    A Python worker is kept for later tasks; without this it holds on to the most that it ever used,
    beside an executor that needs the memory for joins and sorts.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors, dtype=np.uint64)
    return _powers[0], _powers[1]


def range_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray,
                 fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[begin, end)``, equal for equal contents."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER if fold_case else _EXACT)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin])


def words(texts: Texts, fold_case: bool = False) -> Words:
    """The words of every text; ``fold_case`` treats A-Z like a-z in the hashes."""
    data, starts = texts.data, texts.starts
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(starts), np.int64))
    solid = ~_IS_SPACE[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    before[starts[starts < n]] = False
    after[starts[starts > 0] - 1] = False
    begin, end = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    return Words(begin, end, range_hashes(data, begin, end, fold_case),
                 np.searchsorted(begin, starts))


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every ``k`` consecutive symbols; the caller drops those that cross texts."""
    n = max(0, len(hashes) - k + 1)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(np.random.default_rng(k).integers(1, 2**63, k, np.uint64)):
        total += hashes[i:i + n] * (factor | np.uint64(1))
    return mix(total)


def owners(starts: np.ndarray) -> np.ndarray:
    """For each symbol, the text that it belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def shingles(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``k``-word shingles: hashes sorted within each text, and each text's first one.

    A text with 1 to ``k - 1`` words has one shingle, the whole sequence.
    """
    counts = np.diff(found.starts)
    owner = owners(found.starts)
    last = np.repeat(found.starts[1:], counts)
    full = np.flatnonzero(np.arange(len(owner)) + k <= last)
    values, texts = grams(found.hashes, k)[full], owner[full]
    short = np.flatnonzero((counts > 0) & (counts < k))
    if len(short):
        whole = [grams(found.hashes[found.starts[i]:found.starts[i + 1]], int(counts[i]))[0]
                 for i in short]
        values = np.concatenate([values, np.array(whole, np.uint64)])
        texts = np.concatenate([texts, short])
    order = np.lexsort((values, texts))
    values, texts = values[order], texts[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (texts[1:] != texts[:-1])
    values, texts = values[new], texts[new]
    return values, np.searchsorted(texts, np.arange(len(counts) + 1))


def packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """A binary column: row ``i`` holds the next ``sizes[i]`` values as raw bytes."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes * values.dtype.itemsize, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of :func:`packed`: all values end to end, and the number in each row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1]
    size = np.dtype(dtype).itemsize
    raw = b"" if data is None else memoryview(data)[int(ends[0]):int(ends[-1])]
    return np.frombuffer(raw, dtype), np.diff(ends).astype(np.int64) // size


class Anchors(NamedTuple):
    """Runs of windows that share their smallest gram: its place and hash, first and last window."""

    place: np.ndarray
    key: np.ndarray
    first: np.ndarray
    last: np.ndarray


def anchors(gram_hashes: np.ndarray, starts: np.ndarray, window: int, k: int) -> Anchors:
    """Cover all windows of ``window`` symbols inside one text by the place of their smallest gram.

    The choice depends only on a window's content, so equal windows have equal anchors at equal
    offsets. About one symbol in ``(window - k) / 2`` becomes an anchor.
    """
    width = window - k + 1
    if len(gram_hashes) < width:
        none = np.zeros(0, np.int64)
        return Anchors(none, none.astype(np.uint64), none, none)
    high = np.uint64(0xFFFFFFFF00000000)
    least = (gram_hashes & high) | np.arange(len(gram_hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    place = (least & ~high).astype(np.int64)
    ends = np.repeat(starts[1:], np.diff(starts))[:len(place)]
    inside = np.flatnonzero(np.arange(len(place)) + window <= ends)
    place = place[inside]
    new = np.ones(len(place), bool)
    new[1:] = place[1:] != place[:-1]
    begin = np.flatnonzero(new)
    stop = np.append(begin[1:], len(place))[:len(begin)] - 1
    return Anchors(place[begin], gram_hashes[place[begin]], inside[begin], inside[stop])
