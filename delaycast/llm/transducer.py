"""A byte-pair tokenizer compiled to a transducer that counts tokens.

Byte-pair encoding looks global, since merges are ranked, but it has a local form: a sequence of
tokens is the encoding of its text exactly when every two neighbours are *stable*, that is, no merge
across their border comes before the merges that build them. So the encoding of every prefix of a
word is the encoding of a shorter prefix plus one token. A state holds what later bytes can depend
on: the longest suffix that may still grow into a token, and the last token before each of its
places. Reading a byte leads to one next state and emits the change in the number of tokens.

States are compiled when first met. Few are needed, because words share their beginnings and states
forget what no token can reach.
"""

from __future__ import annotations

import json

import numpy as np


def byte_names() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Transducer:
    """Token counts of words (pre-tokens) under a byte-level BPE vocabulary."""

    def __init__(self, vocabulary: dict):
        """``vocabulary`` is the parsed JSON file of a byte-level BPE tokenizer."""
        names, model = byte_names(), vocabulary["model"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        spell = {t: bytes(names[c] for c in t) for t in {x for p in pairs for x in p}}
        self.rank = {(spell[a], spell[b]): i for i, (a, b) in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in self.rank}
        self.tokens = {bytes([b]) for b in range(256)} | set(self.parts)
        self.growing = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.stable: dict[tuple[bytes, bytes], bool] = {}
        #: Keys of states: the live suffix, then the last token and relative count at each place.
        self.states = [(b"", (b"",), (0,))]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The tokens at one edge while ``token`` is built, each with the rank that absorbs it."""
        edge, until = [], float("inf")
        while True:
            edge.append((token, until))
            if token not in self.parts:
                return edge
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]

    def _is_stable(self, left: bytes, right: bytes) -> bool:
        """No merge across the border happens while both of its sides exist."""
        if (left, right) not in self.stable:
            # Equal merges run from left to right: at a tie, the left token is built first.
            self.stable[left, right] = not any(
                rank < a_until and rank <= b_until
                for a, a_until in self._edge(left, 1) for b, b_until in self._edge(right, 0)
                if (rank := self.rank.get((a, b))) is not None)
        return self.stable[left, right]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        suffix, last, count = self.states[state]
        text = suffix + bytes([byte])
        for i in range(len(text)):
            token = text[i:]
            if token in self.tokens and (not last[i] or self._is_stable(last[i], token)):
                break
        emitted = count[i] + 1
        keep = next((i for i in range(len(text)) if text[i:] in self.growing), len(text))
        key = (text[keep:], (*last[keep:], token), (*(c - emitted for c in count[keep:]), 0))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        self.moves[state << 8 | byte] = move = self.numbers[key], emitted
        return move

    def count(self, word: bytes) -> int:
        state = total = 0
        for byte in word:
            state, emitted = self.moves.get(state << 8 | byte) or self._compile(state, byte)
            total += emitted
        return total


def load(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        return json.load(file)
