"""Benchmark decontamination by template matching.

A benchmark item found word for word is easy; a question asked again with other numbers or names is
not. Both texts are therefore reduced to templates: numbers, units and names become typed
placeholders, other words lose case and punctuation. A capital that begins a sentence can belong to
a name or to any other word, so both readings count and a text has the same template wherever it
stands. Windows of template words are joined by hash.
Where enough of an item's windows occur in a document in the item's order, the placeholders are
compared: the same value in the item must stand for the same value in the document throughout. A
consistent re-parameterised copy counts as a leak, an accidental template match does not.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.text import Texts, mix, owners, pieces, range_hashes, row_key, with_text, words

#: Units that follow a number, in lower case without punctuation.
UNITS = ("mm cm m km in ft mi mg g kg lb oz ml l s sec min h hr hours days years km/h mph "
         "usd eur gbp percent °c °f w kw kwh v a hz").split()
#: Words that often begin a sentence and are no names, in English, German, French and Spanish.
OPENERS = ("a an and as at but by each every for from he her here his how i if in is it its my no of on "
           "or our she some that the their there these they this those to we what when where which who "
           "whose why with you your aber als am auf das dem den der des die ein eine er es für ich ihr im "
           "ist man mit sie und von wann warum was welche wenn wer wie wir wo zu au aux avec ce ces cette "
           "comment dans elle est et il ils je la le les mais nous on où par pour pourquoi quand que quel "
           "quelle qui si sur un une vous al como con cual cuando cuál cuándo cuánto cómo de del donde dónde "
           "el ella en ese esta este las lo los para pero por qué quién se sin su una y").split()
LEAKS = "doc_id bigint, item_id bigint, share double, same_values boolean, row_key bigint"


#: Text bytes looked at together. Their words and windows take some 100 times as much memory.
_PIECE_BYTES = 1 << 19


class Template(NamedTuple):
    """Template words of a piece, the hashes of the words themselves, and each text's first word.

    ``opening`` marks names that begin a sentence; they can also be read as plain words.
    """

    codes: np.ndarray
    plain: np.ndarray
    opening: np.ndarray
    starts: np.ndarray


_NUMBER, _NAME, _UNIT = 1, 2, 3


def _classes() -> np.ndarray:
    """Byte classes: 0 other, 1 digit, 2 capital letter, 4 end of a sentence, 8 punctuation."""
    kind = np.zeros(256, np.uint8)
    kind[33:48] = kind[58:65] = kind[91:97] = kind[123:127] = 8
    kind[48:58], kind[65:91] = 1, 2
    kind[[33, 46, 58, 63]] |= 4
    return kind


def template(texts: Texts) -> Template:
    """Reduce every text to template words.

    A word with a digit is a number, any other capitalised word a name. A unit must follow a number
    in the same sentence. Sentences also begin with a text or line.
    """
    found = words(texts)
    kind, data = _classes(), np.append(texts.data, np.uint8(32))
    begin, end = found.begin.copy(), found.end.copy()
    if not len(begin):
        return Template(found.hashes, found.hashes, np.zeros(0, bool), found.starts)
    lines = np.cumsum(data == 10)
    opens = np.ones(len(begin), bool)
    opens[1:] = (kind[data[end[:-1] - 1]] & 4 > 0) | (lines[begin[1:]] > lines[end[:-1] - 1])
    opens[found.starts[found.starts < len(begin)]] = True
    for _ in range(3):  # quotes, brackets and the like around a word
        begin += (kind[data[begin]] & 8 > 0) & (begin < end - 1)
        end -= (kind[data[end - 1]] & 8 > 0) & (begin < end - 1)
    plain = range_hashes(texts.data, begin, end, fold_case=True)
    digits = np.concatenate([[0], np.cumsum(kind[texts.data] & 1)])
    number = digits[end] > digits[begin]
    name = (kind[data[begin]] == 2) & ~number
    unit = np.isin(plain, _UNIT_HASHES) & np.append(False, number[:-1]) & ~opens
    codes = plain.copy()
    for slot, code in ((number, _NUMBER), (name, _NAME), (unit, _UNIT)):
        codes[slot] = code
    return Template(codes, plain, name & opens, found.starts)


def _hashes(listed: list[str]) -> np.ndarray:
    """The hashes that these words have in a template."""
    data = " ".join(listed).encode()
    return words(Texts(None, np.frombuffer(data, np.uint8), np.array([0, len(data)])),
                 fold_case=True).hashes


_UNIT_HASHES, _OPENER_HASHES = _hashes(UNITS), _hashes(OPENERS)


def _windows(t: Template, length: int,
             limit: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Place and hash of every window of ``length`` words, once for each way to read its words.

    Names that begin a sentence and units can also be plain words. Blocks of about ``limit`` hashes
    bound the memory; the caller drops windows that cross texts.
    """
    size = len(t.codes) - length + 1
    if size < 1:
        return
    factors = np.random.default_rng(length).integers(1, 2**63, length, np.uint64) | np.uint64(1)
    twofold = t.opening | (t.codes == _UNIT)
    change = t.plain - t.codes
    sums = np.concatenate([[0], np.cumsum(twofold)])
    ends = np.cumsum(1 << (sums[length:] - sums[:size]))
    cuts = np.searchsorted(ends, np.arange(limit, ends[-1], limit))
    for first, last in pairwise(np.unique([0, *cuts, size]).tolist()):
        place = np.arange(first, last)
        total = np.zeros(last - first, np.uint64)
        for i, factor in enumerate(factors):
            total += t.codes[first + i:last + i] * factor
        for i, factor in enumerate(factors):
            more = np.flatnonzero(twofold[place + i])
            total = np.concatenate([total, total[more] + change[place[more] + i] * factor])
            place = np.concatenate([place, place[more]])
        yield place, mix(total)


class Items(NamedTuple):
    """A block of benchmark items: their windows in hash order, and their templates."""

    ids: list[int]
    hashes: np.ndarray
    item: np.ndarray
    at: np.ndarray
    templates: list[Template]


def _items(rows: list, window: int) -> Items:
    """Windows of the items; an item shorter than a window is one window of its own length."""
    ids, templates, hashes, item, at = [], [], [], [], []
    for row in rows:
        text = np.frombuffer(row["text"].encode(), np.uint8)
        t = template(Texts(None, text, np.array([0, len(text)])))
        if not len(t.codes):
            continue
        for place, every in _windows(t, min(window, len(t.codes))):
            hashes.append(every)
            item.append(np.full(len(every), len(ids)))
            at.append(place)
        ids.append(row["item_id"])
        templates.append(t)
    if not ids:
        none = np.zeros(0, np.int64)
        return Items([], none.astype(np.uint64), none, none, [])
    hashes, item, at = (np.concatenate(c) for c in (hashes, item, at))
    order = np.argsort(hashes, kind="stable")
    return Items(ids, hashes[order], item[order], at[order], templates)


def _consistent(item: np.ndarray, document: np.ndarray) -> bool:
    """Each of the item's values stands for one value of the document, and the reverse."""
    pairs = np.unique(np.stack([item, document]), axis=1)
    return all(len(np.unique(side)) == pairs.shape[1] for side in pairs)


def _agreement(item: Template, document: Template, shift: int, starts: set[int], length: int,
               share: float) -> tuple[float, bool] | None:
    """The matched part of the item and if all values agree, or None if this is no leak.

    ``starts`` are the item's matched windows. A word that begins a sentence is a name only if it is no
    usual opener and stands for the same word throughout; windows where it differs otherwise do not
    count.
    """
    windows = np.array(sorted(starts))
    while len(windows):
        places = np.unique(windows[:, None] + np.arange(length))
        part = len(places) / len(item.codes)
        if part < share:
            return None
        own, there = item.plain[places], document.plain[shift + places]
        slots = (item.codes[places] <= _UNIT) & (document.codes[shift + places] <= _UNIT)
        opening = slots & (item.opening[places] | document.opening[shift + places])
        renamed = opening & (own != there)
        wrong = renamed & (np.isin([own, there], _OPENER_HASHES).any(0))
        if renamed.any():
            pairs = np.unique(np.stack([own[slots], there[slots]]), axis=1)
            for side, values in zip(pairs, (own, there)):
                value, count = np.unique(side, return_counts=True)
                wrong |= renamed & np.isin(values, value[count > 1])
        if not wrong.any():
            break
        gone = places[wrong]
        windows = windows[np.searchsorted(gone, windows) == np.searchsorted(gone, windows + length)]
    else:
        return None
    slots &= ~opening | renamed
    same, fixed = bool((there == own).all()), len(places) - slots.sum()
    if same or 2 * fixed >= len(places) and _consistent(own[slots], there[slots]):
        return part, same
    return None


def _leaks(items: Items, window: int, share: float):
    lengths = sorted({min(window, len(codes)) for codes, *_ in items.templates})

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in pieces(batches, _PIECE_BYTES):
            t = template(texts)
            ids, keys = (texts.rows.column(c).to_pylist() for c in ("doc_id", "row_key"))
            owner, found = owners(t.starts), []
            # (text, item, shift) -> matched windows of the item
            hits: dict[tuple[int, int, int], set[int]] = defaultdict(set)
            for length in lengths:
                for place, every in _windows(t, length):
                    first = np.searchsorted(items.hashes, every)
                    hit = np.flatnonzero(
                        items.hashes[np.minimum(first, len(items.hashes) - 1)] == every)
                    hit = hit[owner[place[hit]] == owner[place[hit] + length - 1]]
                    for h in hit.tolist():
                        k, p = int(first[h]), int(place[h])
                        while k < len(items.hashes) and items.hashes[k] == every[h]:
                            i, j = int(items.item[k]), int(items.at[k])
                            if min(window, len(items.templates[i].codes)) == length:
                                hits[int(owner[p]), i, p - j].add(j)
                            k += 1
            best: dict[tuple[int, int], tuple[float, bool]] = {}
            for (text, i, shift), matched in hits.items():
                item = items.templates[i]
                leak = _agreement(item, t, shift, matched, min(window, len(item.codes)), share)
                if leak:
                    best[text, i] = max(best.get((text, i), leak), leak)
            found = [(ids[text], items.ids[i], *v, keys[text]) for (text, i), v in best.items()]
            yield pa.record_batch([pa.array([f[c] for f in found], kind) for c, kind in enumerate(
                (pa.int64(), pa.int64(), pa.float64(), pa.bool_(), pa.int64()))],
                ["doc_id", "item_id", "share", "same_values", "row_key"])
    return match


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 8,
                    share: float = 0.5, block_items: int = 50_000) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, re-parameterised or not.

    Returns one row per pair: ``doc_id``, ``item_id``, ``share`` (matched part of the item's words),
    ``same_values`` (false if numbers, names or units differ) and ``row_key``. At least ``share`` of the item
    must match without gaps in order; where values differ, half of that must be fixed words. Items go to the
    tasks in blocks of ``block_items``, each compared with all documents, so the memory of a task
    does not grow with the benchmark. Missing texts match nothing; repeated rows match each.
    """
    texts = with_text(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")) \
        .withColumn("row_key", row_key())
    questions = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text") \
        .filter("text IS NOT NULL")
    blocks = max(1, -(-questions.count() // block_items))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for i in range(blocks):
        items = _items(questions.filter(part == i).collect(), window)
        if items.ids:
            leaks = texts.mapInArrow(_leaks(items, window, share), LEAKS)
            found = leaks if found is None else found.union(leaks)
    return documents.sparkSession.createDataFrame([], LEAKS) if found is None else found
