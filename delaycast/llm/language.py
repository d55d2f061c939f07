"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a text or language in order. A document's profile
is compared with that of each language by the out-of-place distance: how far each n-gram's rank is
from its rank in the language, or the largest distance where the language lacks it. The nearest
language wins (Cavnar and Trenkle).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.text import Texts, pieces, with_text

UNKNOWN = "und"
#: Letters are numbered below this; a number and the two before it make a gram.
_LETTERS = 1 << 16
#: Texts are of one length class if the number of their grams has the same power of two.
_LENGTHS = 64
#: Text bytes looked at together. Their grams take some 200 times as much memory.
_PIECE_BYTES = 1 << 19


def _letters() -> np.ndarray:
    """For each character of the basic plane, its lower case if it is a letter, else 0."""
    table = np.zeros(_LETTERS, np.uint16)
    for c in range(_LETTERS):
        char = chr(c)
        if char.isalpha():
            low = char.lower()
            table[c] = ord(low) if len(low) == 1 and ord(low) < _LETTERS else c
    return table


def _grams(texts: Texts, letters: np.ndarray) -> tuple[np.ndarray, ...]:
    """All grams of 1 to 3 letters of each text: text, gram and count.

    Each run of other characters is one boundary, which grams may include but not consist of.
    """
    chars = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"),
                          np.uint32)
    heads = np.cumsum((texts.data & 0xC0) != 0x80)
    starts = np.concatenate([[0], heads])[texts.starts]
    # Letters beyond the basic plane share one number, so that their texts are not without letters.
    code = letters[np.minimum(chars, _LETTERS - 1)].astype(np.uint64)
    beyond = chars >= _LETTERS
    if beyond.any():
        distinct, where = np.unique(chars[beyond], return_inverse=True)
        code[beyond] = np.array([0xFFFF * chr(c).isalpha() for c in distinct], np.uint64)[where]
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    keep = np.ones(len(code), bool)
    keep[1:] = (code[1:] > 0) | (code[:-1] > 0) | (text[1:] != text[:-1])
    code, text = code[keep], text[keep]
    every, owner = [code[code > 0]], [text[code > 0]]
    gram = code
    for n in (2, 3):
        gram = (gram[:-1] << np.uint64(16)) | code[n - 1:]
        inside = (text[:len(gram)] == text[n - 1:]) & (gram & np.uint64(0xFFFF0000FFFF) > 0) \
            if n == 3 else (text[:len(gram)] == text[n - 1:])
        every.append(gram[inside] | np.uint64(n << 60))
        owner.append(text[:len(gram)][inside])
    gram, owner = np.concatenate(every), np.concatenate(owner)
    # Sorting one integer is much faster than sorting by two: hash the gram below the text number.
    names = gram * np.uint64(0x9E3779B97F4A7C15)
    names ^= names >> np.uint64(29)
    packed = (owner.astype(np.uint64) << np.uint64(44)) | (names & np.uint64((1 << 44) - 1))
    packed = np.sort(packed)
    new = np.ones(len(packed), bool)
    new[1:] = packed[1:] != packed[:-1]
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(packed)))
    packed = packed[first]
    owner = (packed >> np.uint64(44)).astype(np.int64)
    name = (packed & np.uint64((1 << 44) - 1)).astype(np.int64)
    return owner, name, count


def _profiles(texts: Texts, letters: np.ndarray, top: int) -> tuple[np.ndarray, ...]:
    """The ``top`` most frequent grams of each text: text, gram, rank and count."""
    owner, name, count = _grams(texts, letters)
    order = np.lexsort((name, -count, owner))
    owner, name, count = owner[order], name[order], count[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, np.arange(len(texts.starts)))[owner]
    best = rank < top
    return owner[best], name[best], rank[best], count[best]


def language_profiles(labelled: DataFrame, top: int = 300) -> dict[str, np.ndarray]:
    """The most frequent grams of each language in ``labelled`` (text, lang), in order.

    All grams of all rows count. A task sums its texts by language before the shuffle, and one list of ``top``
    grams for each language comes back, the driver's only share.
    """
    letters = _letters()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in pieces(batches, _PIECE_BYTES):
            names, lang = np.unique(np.array(texts.rows.column("lang").to_pylist(), object),
                                    return_inverse=True)
            owner, gram, n = _grams(texts, letters)
            for i, name in enumerate(names):
                mine = lang[owner] == i
                distinct, where = np.unique(gram[mine], return_inverse=True)
                yield pa.record_batch([
                    pa.array([name] * len(distinct), pa.string()), pa.array(distinct),
                    pa.array(np.bincount(where, n[mine], len(distinct)).astype(np.int64))],
                    ["lang", "gram", "n"])

    totals = with_text(labelled.filter("lang IS NOT NULL")).select("lang", "text").mapInArrow(
        count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    ranked = totals.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).filter(F.col("rank") <= top)
    profiles: dict[str, list[int]] = {}
    for row in ranked.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams) for lang, grams in profiles.items()}


def _judge(profiles: dict[str, np.ndarray], top: int):
    """A function from a piece of text to each text's language, score, if it has any, and length class.

    Languages are numbered in order.
    """
    letters, languages = _letters(), sorted(profiles)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
    ranks = np.full((len(languages), len(vocabulary) + 1), -1)
    for i, lang in enumerate(languages):
        ranks[i, np.searchsorted(vocabulary, profiles[lang])] = np.arange(len(profiles[lang]))

    def judge(texts: Texts) -> tuple[np.ndarray, ...]:
        size = len(texts.starts) - 1
        owner, gram, rank, count = _profiles(texts, letters, top)
        length = np.log2(np.maximum(1, np.bincount(owner, count, size))).astype(np.int64)
        grams = np.bincount(owner, minlength=size)
        at = np.searchsorted(vocabulary, gram)
        at = np.where(np.append(vocabulary, -1)[at] == gram, at, len(vocabulary))
        near = np.zeros((max(1, len(languages)), size))
        for i in range(len(languages)):
            there = ranks[i][at]
            near[i] = np.bincount(owner, np.where(
                there < 0, 0, top - np.minimum(np.abs(there - rank), top)), size)
        judged = (grams > 0) & (len(languages) > 0)
        return near.argmax(0), near.max(0) / np.maximum(1, grams * top) * judged, judged, length
    return judge


def identified(documents: DataFrame, profiles: dict[str, np.ndarray], top: int = 300) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every document.

    The score is 1 for a text whose profile equals the language's and 0 for one that shares no gram.
    A text without letters, or a missing one, gets ``und`` and 0. Ties go to the first language in
    order. Repeated rows and ids are judged one by one; other columns are ignored.
    """
    judge, names = _judge(profiles, top), np.array([*sorted(profiles), UNKNOWN], object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in pieces(batches, _PIECE_BYTES):
            best, score, judged, _ = judge(texts)
            yield pa.record_batch({
                "doc_id": texts.rows.column("doc_id"), "score": pa.array(score),
                "lang_pred": pa.array(names[np.where(judged, best, -1)].tolist(), pa.string())})

    texts = with_text(documents.select("doc_id", "text"))
    schema = texts.select("doc_id").schema.add("score", "double").add("lang_pred", "string")
    return texts.mapInArrow(label, schema)


def score_limits(labelled: DataFrame, profiles: dict[str, np.ndarray], top: int = 300,
                 share: float = 0.6) -> np.ndarray:
    """The least score of a text in each language (in order), by length class.

    It is ``share`` of the score that 99% of the labelled texts of that length reach: real texts differ
    from the labelled ones, but those in other languages score lower still. Every labelled text is judged,
    whole and cut to several lengths, so short texts have a limit of their own.
    """
    judge = _judge(profiles, top)
    limits = np.zeros((max(1, len(profiles)), _LENGTHS))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            length = pc.utf8_length(text)
            for end in (8, 16, 32, 64, 128, 256, 512, 1024, None):
                cut = text if end is None else pc.utf8_slice_codeunits(
                    text.filter(pc.greater(length, end)), 0, end)
                for texts in pieces([pa.record_batch({"text": cut})], _PIECE_BYTES):
                    best, scores, judged, size = judge(texts)
                    yield pa.record_batch([pa.array(c[judged]) for c in (best, size, scores)],
                                          ["language", "length", "score"])

    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    scores = known.select("text").mapInArrow(score, "language long, length long, score double")
    found: dict[int, dict[int, float]] = {}
    for row in scores.groupBy("language", "length").agg(
            F.percentile_approx("score", 0.01).alias("low")).collect():
        found.setdefault(row["language"], {})[row["length"]] = share * row["low"]
    for language, low in found.items():
        lengths = sorted(low)
        limits[language] = np.interp(np.arange(_LENGTHS), lengths, [low[n] for n in lengths])
    return limits


def in_known_languages(documents: DataFrame, profiles: dict[str, np.ndarray],
                       least_score: float | np.ndarray, top: int = 300) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, whose text is in one of the languages.

    Texts that are missing or have no letter go, and those that score under ``least_score``: one number
    for all, or the result of :func:`score_limits`.
    """
    judge = _judge(profiles, top)
    limits = np.broadcast_to(least_score, (max(1, len(profiles)), _LENGTHS))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in pieces(batches, _PIECE_BYTES):
            best, score, judged, length = judge(texts)
            yield texts.rows.filter(pa.array(judged & (score >= limits[best, length])))

    return documents.filter("text IS NOT NULL").mapInArrow(choose, documents.schema)


def fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds
