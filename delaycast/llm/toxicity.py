"""Toxicity scores from a weighted grammar of clauses.

An insulting word alone says little: it may be denied or quoted. Small finite-state transducers read
the words of a clause in order. One accepts insults, as words or word stems with learned weights, one
threats, one a target (you, he, this), one negation shortly before, one reported speech. Composed,
they give each matched clause its kind and weight. A document's score combines the clause weights of
each kind; how much a denied or quoted insult counts is learned as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.text import Texts, owners, pieces, range_hashes, with_text, words

#: Words of the fixed transducers in English, German, French and Spanish.
THREATS = "kill hurt destroy beat shoot töten umbringen tuer frapper matar golpear".split()
TARGETS = ("you your he she they him her them this these du dich dein ihr sie er tu toi ton vous "
           "votre il elle ils este esta usted ustedes él ella ellos").split()
NEGATIONS = "not never no isn't aren't nicht kein keine nie pas jamais ne nunca jamás".split()
REPORTS = "said says called calls wrote quoted sagte nannte schrieb dit disait appelé dijo llamó".split()
STEMS = (4, 5, 6)
FEATURES = 7


def _stem_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: hashes of its whole and of its first characters, its text, and if a clause ends."""
    found = words(texts)
    data = np.append(texts.data, np.uint8(32))
    end = found.end.copy()
    marks = np.zeros(256, bool)
    marks[list(b".,;:!?\"')")] = True
    closes = marks[data[end - 1]] if len(end) else np.zeros(0, bool)
    for _ in range(2):
        end -= marks[data[end - 1]] & (end - found.begin > 1)
    # Places where characters begin; a stem ends before its (n + 1)th character.
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.searchsorted(heads, found.begin)
    hashes = [range_hashes(texts.data, found.begin, end, fold_case=True)]
    for n in STEMS:
        stop = np.minimum(heads[np.minimum(first + n, len(heads) - 1)], end)
        whole = stop >= end
        stem = range_hashes(texts.data, found.begin, stop, fold_case=True) + np.uint64(n)
        hashes.append(np.where(whole, np.uint64(0), stem))
    return np.stack(hashes), owners(found.starts), closes


def insult_stems(labelled: DataFrame, least_texts: int = 5, least_weight: float = 2.0,
                 most: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Words and stems that mark toxic texts in ``labelled`` (text, toxic), with their log odds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in pieces(batches, 8 << 20):
            hashes, owner, _ = _stem_hashes(texts)
            toxic = texts.rows.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            pairs = np.stack([hashes.ravel(), np.tile(owner, len(hashes)).astype(np.uint64)])
            order = np.lexsort((pairs[1], pairs[0]))
            stem, text = pairs[0][order], pairs[1][order].astype(np.int64)
            new = np.ones(len(stem), bool)
            new[1:] = (stem[1:] != stem[:-1]) | (text[1:] != text[:-1])
            stem, text = stem[new], text[new]
            names, where = np.unique(stem, return_inverse=True)
            bad = np.bincount(where, toxic[text], len(names)).astype(np.int64)
            yield pa.record_batch({
                "stem": pa.array(names.view(np.int64)), "bad": pa.array(bad),
                "good": pa.array(np.bincount(where, minlength=len(names)) - bad)})

    texts = with_text(labelled.select("text", "toxic"))
    bad, good = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not bad or not good:
        return np.zeros(0, np.uint64), np.zeros(0)
    weight = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
    rows = texts.mapInArrow(count, "stem bigint, bad bigint, good bigint").groupBy("stem").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).filter(
        f"stem <> 0 AND bad >= {least_texts}").withColumn("weight", weight).filter(
        F.col("weight") >= least_weight).orderBy(F.desc("weight"), "stem").limit(most).collect()
    stems = np.array([r["stem"] for r in rows], np.int64).view(np.uint64)
    order = np.argsort(stems)
    return stems[order], np.array([r["weight"] for r in rows])[order]


def _clauses(texts: Texts, stems: np.ndarray, weights: np.ndarray, reach: int = 3) -> np.ndarray:
    """For each text, the weights of its matched clauses by kind.

    Kinds: plain, targeted, negated and reported insults, threats; then the heaviest clause and the
    share of matched clauses. The states of the transducers are "seen in this clause" and "seen at
    most ``reach`` words ago", kept for all words at once as the place where each was last seen.
    """
    hashes, owner, closes = _stem_hashes(texts)
    size, n = len(texts.starts) - 1, len(owner)
    out = np.zeros((size, FEATURES))
    if not n:
        return out
    place = np.arange(n)
    new = np.ones(n, bool)
    new[1:] = closes[:-1] | (owner[1:] != owner[:-1])
    clause = np.cumsum(new) - 1
    start = np.flatnonzero(new)[clause]

    def last_seen(vocabulary: list[str]) -> np.ndarray:
        joined = np.frombuffer(" ".join(vocabulary).encode(), np.uint8)
        known = words(Texts(None, joined, np.array([0, len(joined)])), fold_case=True).hashes
        return np.maximum.accumulate(np.where(np.isin(hashes[0], known), place, -reach - 1))

    insult = np.zeros(n)
    if len(stems):
        for row in hashes:
            at = np.minimum(np.searchsorted(stems, row), len(stems) - 1)
            insult = np.maximum(insult, np.where(stems[at] == row, weights[at], 0))
    total = np.bincount(clause, insult)
    end = np.append(np.flatnonzero(new)[1:], n) - 1
    negated = last_seen(NEGATIONS) >= np.maximum(start, place - reach)
    reported = last_seen(REPORTS) >= start
    targeted = (last_seen(TARGETS)[end] >= np.flatnonzero(new))[clause]
    kinds = np.select([reported, negated, targeted], [3, 2, 1], 0)
    for kind in range(4):
        out[:, kind] = np.bincount(owner, insult * (kinds == kind), size)
    threat = last_seen(THREATS) == place
    out[:, 4] = np.bincount(owner, threat & targeted & ~negated & ~reported, size)
    text = owner[np.flatnonzero(new)]
    np.maximum.at(out[:, 5], text, total)
    out[:, 6] = np.bincount(text, total > 0, size) / np.maximum(1, np.bincount(text, minlength=size))
    return out


def _scaled(features: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones((len(features), 1)), np.log1p(features)], 1)


def toxicity_model(labelled: DataFrame, most_texts: int = 20_000) -> tuple[np.ndarray, ...]:
    """Learn insults and the weight of each kind of clause from ``labelled`` (doc_id, text, toxic).

    At most about ``most_texts`` labelled texts are used, chosen by a hash of their id: one half
    teaches the insults, the other half the weights.
    """
    known = labelled.filter("toxic IS NOT NULL AND text IS NOT NULL").withColumn(
        "toxic", F.col("toxic").cast("long"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    limit = int((1 << 20) * min(1.0, most_texts / max(1, known.count())))
    known = known.filter(draw < limit)
    stems, weights = insult_stems(known.filter(draw % 2 == 0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in pieces(batches):
            found = _clauses(texts, stems, weights)
            yield pa.record_batch({"toxic": texts.rows.column("toxic"), "found": pa.array(
                found.tolist(), pa.list_(pa.float64()))})

    rows = known.filter(draw % 2 == 1).select("text", "toxic").mapInArrow(
        read, "toxic bigint, found array<double>").collect()
    x = _scaled(np.array([r["found"] for r in rows]).reshape(-1, FEATURES))
    y = np.array([r["toxic"] for r in rows], float)
    beta = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        beta += np.linalg.solve(curve, x.T @ (y - p) - 0.1 * beta)
    return stems, weights, beta


def toxicity(documents: DataFrame, model: tuple[np.ndarray, ...]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) for every document.

    A missing or empty text has no clause and gets the lowest evidence. Repeated rows get equal
    scores; only the text is looked at.
    """
    stems, weights, beta = model

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in pieces(batches):
            total = np.clip(_scaled(_clauses(texts, stems, weights)) @ beta, -30, 30)
            yield pa.record_batch({"doc_id": texts.rows.column("doc_id"),
                                   "score": pa.array(1 / (1 + np.exp(-total)))})

    texts = with_text(documents.select("doc_id", "text"))
    return texts.mapInArrow(judge, texts.select("doc_id").schema.add("score", "double"))
