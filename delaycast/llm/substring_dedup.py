"""Removal of passages that occur more than once, word by word or byte by byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from delaycast.llm.repeats import Rule, merged, repeated_spans


def _without(by_word: bool):
    """Cut the repeated spans of each text out of its words or bytes."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, runs = [], [], [], []
            for text, place, parts in zip(batch["text"], batch["place"].to_pylist(),
                                          batch["parts"].to_pylist()):
                spans = merged(parts, place)
                symbols = text.as_buffer().to_pybytes()
                symbols = symbols.split() if by_word else symbols
                edges = [0, *spans.ravel().tolist(), len(symbols)]
                rest = [symbols[a:b] for a, b in zip(edges[::2], edges[1::2])]
                kept.append(b" ".join(w for r in rest for w in r) if by_word else b"".join(rest))
                sizes.append(len(symbols))
                removed.append(int(np.diff(spans, axis=1).sum()))
                runs.append(len(spans))
            yield pa.record_batch([
                batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "size", "removed", "spans", "kept"])
    return cut


def _cut(documents: DataFrame, rule: Rule, **limits: int) -> DataFrame:
    found = repeated_spans(documents, rule, **limits)
    schema = found.select("doc_id").schema
    for name in ("size", "removed", "spans"):
        schema = schema.add(name, "long")
    return found.mapInArrow(
        _without(rule.by_word), schema.add("kept", "binary"))


def without_repeated_passages(documents: DataFrame, window: int = 35, **limits: int) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts anywhere else.

    The suffix trees of :mod:`delaycast.llm.repeats` over words find the runs. Words are separated
    by ASCII white space and compared exactly. Returns one row per input row: ``doc_id``, ``size``
    and ``removed`` in words, ``spans`` (removed runs) and ``kept`` (the other words joined by one
    space, UTF-8). All copies of a passage go, the first included. A row that repeats another is a
    copy like any other. A missing text is empty; other columns are ignored.
    """
    return _cut(documents, Rule(window, 8, by_word=True, earlier_text=False), **limits)


def without_earlier_bytes(documents: DataFrame, window: int = 50, **limits: int) -> DataFrame:
    """Remove every byte inside a ``window``-byte string that starts in a text with a smaller id.

    The sorted suffixes of :mod:`delaycast.llm.repeats` over bytes find all occurrences of each
    string. Returns one row per input row: ``doc_id``, ``size`` and ``removed`` in bytes, ``spans``
    (removed runs) and ``kept`` (the other bytes; cuts may split a character). Texts with equal ids
    keep what they share; a missing id counts as the largest. A missing text is empty; other
    columns are ignored.
    """
    return _cut(documents, Rule(window, 16, by_word=False, earlier_text=True), **limits)
