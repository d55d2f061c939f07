"""Find the hashed keys that occur more than once in a corpus, and tell the rows that hold them.

Each task packs the keys of a piece of text into one row per bucket of the key space. A bucket then
sorts all its keys and answers every piece with those that occur again. Keys that already repeat
within a piece need no answer: their owners are told at once and one witness goes to the bucket, so
a key that a third of all rows share costs one entry per piece there.

A key travels with its text's number within the piece, two bytes, however many buckets there are; the
piece's own row keeps the owners' names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from delaycast.llm.text import Texts, give_back_memory, mix, packed, pieces, unpacked

QUESTIONS = ("bucket int, piece bigint, owners binary, totals binary, texts binary, keys binary, "
             "known boolean, witnesses binary, weights binary")
PIECES = "piece bigint, owners binary, totals binary, texts binary, keys binary"
PARTS = "shard int, owners binary, sizes binary, keys binary"
ANSWERS = "owner bigint, total int, keys binary"
_ANSWERED = pa.schema([("piece", pa.int64())] + [
    (name, pa.binary()) for name in ("owners", "totals", "texts", "keys")])


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each key; keys chosen for being small are spread evenly too."""
    spread = mix(keys * np.uint64(0x9FB21C651E98DF25)) >> np.uint64(32)
    return ((spread * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _questions(keys: np.ndarray, owner: np.ndarray, handles: np.ndarray,
               buckets: int, sent: type = np.uint64) -> pa.RecordBatch:
    order = np.argsort(keys, kind="stable")
    in_order = keys[order]
    starts = _runs(in_order)
    counts = np.diff(np.append(starts, len(keys)))
    again = np.zeros(len(keys), bool)
    again[order] = np.repeat(counts > 1, counts)
    seen, weights = in_order[starts][counts > 1], counts[counts > 1].astype(np.int32)

    once = np.flatnonzero(~again)
    target = bucket_of(keys[once], buckets)
    by_bucket = np.argsort(target.astype(np.uint16 if buckets < 65536 else np.int64), kind="stable")
    once, target = once[by_bucket], target[by_bucket]
    known = np.flatnonzero(again)
    # The piece's own row comes last; it only passes through its bucket.
    rows = np.concatenate([target, np.full(len(known), buckets)])
    picked = np.concatenate([once, known])
    bounds = np.arange(buckets + 2)
    in_row = np.diff(np.searchsorted(rows, bounds))
    seen_bucket = bucket_of(seen, buckets)
    by_bucket = np.argsort(seen_bucket, kind="stable")
    seen, weights = seen[by_bucket], weights[by_bucket]
    seen_in_row = np.diff(np.searchsorted(seen_bucket[by_bucket], bounds))
    last = np.arange(buckets + 1) == buckets
    # Equal pieces get one number; their answers are the same.
    places = np.arange(len(handles), dtype=np.uint64)
    piece = mix(mix(handles.view(np.uint64)) + places).sum(dtype=np.uint64).view(np.int64)
    batch = pa.record_batch({
        "bucket": pa.array(np.append(np.arange(buckets), int(piece) % buckets), pa.int32()),
        "piece": pa.array(np.full(buckets + 1, piece)),
        "owners": packed(handles, last * len(handles)),
        "totals": packed(np.bincount(owner, minlength=len(handles)).astype(np.int32), last * len(handles)),
        "texts": packed(owner[picked].astype(np.uint16), in_row),
        "keys": packed(keys[picked].astype(sent), in_row),
        "known": pa.array(last),
        "witnesses": packed(seen.astype(sent), seen_in_row),
        "weights": packed(weights, seen_in_row),
    })
    return batch.filter(pa.array((in_row > 0) | (seen_in_row > 0) | last))


def among(values: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted array ``chosen``."""
    if not len(chosen):
        return np.zeros(len(values), bool)
    return chosen[np.minimum(np.searchsorted(chosen, values), len(chosen) - 1)] == values


def by_shard(owner: np.ndarray, size: np.ndarray, values: np.ndarray, shards: int) -> pa.Table:
    """Lists of values and their owners, packed into one row for each shard of owners.

    The number of rows then does not grow with that of texts.
    """
    shard, start = bucket_of(owner.view(np.uint64), shards), np.cumsum(size) - size
    order = np.argsort(shard, kind="stable")
    used, first = np.unique(shard[order], return_index=True)
    in_row, size = np.diff(np.append(first, len(owner))), size[order]
    return pa.table({
        "shard": pa.array(used, pa.int32()), "owners": packed(owner[order], in_row),
        "sizes": packed(size, in_row), "keys": packed(
            reordered(values, start[order], size),
            np.add.reduceat(size, first) if len(first) else size)})


def reordered(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The lists that begin at ``start`` in ``values``, end to end in that order."""
    return values[np.arange(size.sum()) + np.repeat(start - (np.cumsum(size) - size), size)]


def _answers(table: pa.Table, hot: int | None, sent: type) -> pa.Table:
    give_back_memory()
    known = table.filter(table["known"]).select(_ANSWERED.names).cast(_ANSWERED)
    asked = table.filter(pa.compute.invert(table["known"]))
    keys, in_row = unpacked(asked["keys"], sent)
    texts, _ = unpacked(asked["texts"], np.uint16)
    witnesses, _ = unpacked(asked["witnesses"], sent)
    weights, _ = unpacked(asked["weights"], np.int32)
    in_order = np.sort(keys)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    repeated = np.unique(np.concatenate([twice, witnesses]))
    again = np.concatenate([np.zeros(0, bool)] + [
        among(keys[i:i + (1 << 19)], repeated) for i in range(0, len(keys), 1 << 19)])

    found = np.diff(np.append(0, np.cumsum(again))[np.append(0, np.cumsum(in_row))])
    some, none = found > 0, pa.nulls(np.count_nonzero(found), pa.binary())
    told = [known, pa.table([
        pa.array(asked["piece"].to_numpy()[some], pa.int64()), none, none,
        packed(texts[again], found[some]), packed(keys[again], found[some])], schema=_ANSWERED)]
    if hot is not None:
        totals = (np.searchsorted(in_order, repeated, "right")
                  - np.searchsorted(in_order, repeated, "left"))
        np.add.at(totals, np.searchsorted(repeated, witnesses), weights)
        frequent, none = repeated[totals >= hot], pa.nulls(1, pa.binary())
        told.append(pa.table([pa.nulls(1, pa.int64()), none, none, none,
                              packed(frequent, np.array([len(frequent)]))], schema=_ANSWERED))
    return pa.concat_tables(told)


def _gathered(table: pa.Table) -> pa.Table:
    """All repeated keys of each text of a piece, or all frequent keys."""
    give_back_memory()
    keys, _ = unpacked(table["keys"], np.uint64)
    if table["piece"][0].as_py() is None:
        return pa.table({"owner": pa.nulls(1, pa.int64()), "total": pa.nulls(1, pa.int32()),
                         "keys": packed(keys, np.array([len(keys)]))})
    own = table.filter(pa.compute.greater(pa.compute.binary_length(table["owners"]), 0)).slice(0, 1)
    handles, totals = unpacked(own["owners"], np.int64)[0], unpacked(own["totals"], np.int32)[0]
    texts = unpacked(table["texts"], np.uint16)[0]
    order = np.lexsort((keys, texts))
    keys, texts = keys[order], texts[order]
    new = _runs(keys, texts)
    keys, texts = keys[new], texts[new]
    first = _runs(texts)
    return pa.table({"owner": pa.array(handles[texts[first]], pa.int64()),
                     "total": pa.array(totals[texts[first]], pa.int32()),
                     "keys": packed(keys, np.diff(np.append(first, len(texts))))})


def _counted(table: pa.Table) -> pa.Table:
    """How many keys of each text of a piece are repeated; equal pieces count twice."""
    give_back_memory()
    own = table.filter(pa.compute.greater(pa.compute.binary_length(table["owners"]), 0)).slice(0, 1)
    handles = unpacked(own["owners"], np.int64)[0]
    found = np.bincount(unpacked(table["texts"], np.uint16)[0], minlength=len(handles))
    some = found > 0
    return pa.table({"owner": pa.array(handles[some], pa.int64()), "repeated": pa.array(found[some], pa.int64())})


def repeated_keys(documents: DataFrame, keys_of: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
                  buckets: int, hot: int | None = None) -> DataFrame:
    """``owner``, ``total``, ``keys``: for each row key, its packed 64-bit keys that occur again in the corpus.

    ``documents`` has the columns ``text`` and ``row_key``. ``keys_of`` returns the keys of a
    piece and the text that each belongs to, in order of the texts; ``total`` is their number. An owner that
    repeats in the table may have several equal rows. With ``hot``, a row without owner lists the keys that
    occur at least so often.
    """
    return (_answered(documents, keys_of, buckets, hot, np.uint64)
            .groupBy("piece").applyInArrow(_gathered, ANSWERS))


def repeat_counts(documents: DataFrame, keys_of: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
                  buckets: int) -> DataFrame:
    """``owner``, ``repeated``: how many keys of each row key occur again, where any does.

    Arguments as in :func:`repeated_keys`. Only half of each key is compared, within its bucket, so about one
    key in some thousand counts although it occurs once; none that occurs again is missed.
    """
    return (_answered(documents, keys_of, buckets, None, np.uint32)
            .groupBy("piece").applyInArrow(_counted, "owner bigint, repeated bigint"))


def _answered(documents: DataFrame, keys_of: Callable[[Texts], tuple[np.ndarray, np.ndarray]],
              buckets: int, hot: int | None, sent: type) -> DataFrame:
    """The repeated keys of every piece; ``sent`` is the type in which keys travel."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in pieces(batches):
            keys, owner = keys_of(texts)
            handles = texts.rows.column("row_key").to_numpy(zero_copy_only=False)
            if len(keys):
                yield _questions(keys, owner, handles, buckets, sent)

    return (documents.select("text", "row_key").mapInArrow(ask, QUESTIONS)
            .groupBy("bucket").applyInArrow(lambda table: _answers(table, hot, sent), PIECES))
