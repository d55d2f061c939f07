"""Exact token counts of whole texts under a byte-level BPE tokenizer.

Two finite-state machines run in sequence. The first cuts a text into words by character class, as
the tokenizer's own pattern does; each cut depends on neighbouring characters only, so all texts of
a piece are cut at once. The second, :class:`~delaycast.llm.transducer.Transducer`, emits the number
of tokens of a word. It returns to its first state at every cut: what a stretch of text adds does not
depend on what came before, so stretches combine by a prefix sum.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from delaycast.llm.text import Texts, pieces, range_hashes, with_text
from delaycast.llm.transducer import Transducer

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
               0x205F, 0x3000]
#: Endings that stay with an apostrophe before them.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def character_classes() -> np.ndarray:
    first = (unicodedata.category(chr(c))[0] for c in range(0x110000))
    kinds = {"L": _LETTER, "N": _NUMBER}
    classes = np.fromiter((kinds.get(k, _OTHER) for k in first), np.uint8, 0x110000)
    classes[WHITE_SPACE] = _SPACE
    return classes


def word_starts(chars: np.ndarray, starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the pattern's words start, for texts that begin at ``starts``.

    A word is a run of letters, of numbers or of other characters, with one space before it if there
    is one; the rest of a run of white space is a word of its own.
    """
    n = len(chars)
    kind, head = classes[chars], np.zeros(n + 1, bool)
    head[starts] = True
    after = np.append(chars[1:], 0), np.append(kind[1:], 255)
    first = head[:n].copy()
    first[1:] |= kind[1:] != kind[:-1]
    spaced = np.append(False, chars[:-1] == 32) & ~head[:n]
    cut = first & ((kind == _SPACE) | ~spaced)
    # The last white space before another character starts a word, with or without it.
    cut |= (kind == _SPACE) & (after[1] != _SPACE) & ~head[1:]
    marks = np.flatnonzero((chars == 39) & first & cut & (after[1] == _LETTER) & ~head[1:])
    for ending in ENDINGS:
        stop = marks + 1 + len(ending)
        fits = stop <= n
        for i, letter in enumerate(ending, 1):
            at = np.minimum(marks + i, n - 1)
            fits &= (chars[at] == ord(letter)) & ~head[at]
        cut[marks[fits] + 1] = False
        stop = stop[fits & (stop < n)]
        cut[stop[(kind[stop] == _LETTER)]] = True
    return np.flatnonzero(cut)


def _segments(texts: Texts, special: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which texts and special strings begin and end, and which are special."""
    raw, cuts, marked = texts.data.tobytes(), [texts.starts], []
    for token in special:
        at = raw.find(token)
        while at >= 0:
            end = at + len(token)
            if np.searchsorted(texts.starts, at, "right") == np.searchsorted(texts.starts, end):
                marked.append(at)
                cuts.append(np.array([at, end]))
                at = end - 1
            at = raw.find(token, at + 1)
    return np.unique(np.concatenate(cuts)), np.array(marked, np.int64)


def token_counts(documents: DataFrame, vocabulary: dict) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``vocabulary`` is the parsed JSON file of a byte-level BPE tokenizer. Its special strings count as
    one token where they occur in a text; none are added. A missing text is empty and has no token.
    Repeated rows are counted each; other columns are ignored.
    """
    classes = character_classes()
    special = [t["content"].encode() for t in vocabulary.get("added_tokens", [])]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, known = Transducer(vocabulary), {}
        for texts in pieces(batches):
            total = np.zeros(len(texts.data) + 1, np.int64)
            if len(texts.data):
                places = np.flatnonzero((texts.data & 0xC0) != 0x80)
                chars = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
                cuts, marked = _segments(texts, special)
                begin = places[word_starts(chars, np.searchsorted(places, cuts), classes)]
                end = np.append(begin[1:], len(texts.data))
                hashes, example, which = np.unique(range_hashes(texts.data, begin, end),
                                                   return_index=True, return_inverse=True)
                sizes = np.empty(len(hashes), np.int64)
                for i, (name, at) in enumerate(zip(hashes.tolist(), example.tolist())):
                    if name not in known:
                        known[name] = transducer.count(texts.data[begin[at]:end[at]].tobytes())
                    sizes[i] = known[name]
                tokens = np.zeros(len(texts.data), np.int64)
                tokens[begin] = sizes[which]
                for at in marked:
                    tokens[at:cuts[np.searchsorted(cuts, at, "right")]] = 0
                    tokens[at] = 1
                np.cumsum(tokens, out=total[1:])
            yield pa.record_batch({
                "doc_id": texts.rows.column("doc_id"), "n_bytes": pa.array(np.diff(texts.starts)),
                "n_tokens": pa.array(np.diff(total[texts.starts]))})

    texts = with_text(documents.select("doc_id", "text"))
    return texts.mapInArrow(count, texts.select("doc_id").schema.add("n_bytes", "long").add(
        "n_tokens", "long"))
