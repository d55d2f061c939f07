"""Credentials in texts, also where they are encoded.

A work list starts with the text itself. Each layer is searched for credentials and for encoded
parts: URL and Unicode escapes, Base64, and compressed data inside Base64. What they unwrap to is a
new layer on the list, until nothing new appears. A layer that has been seen at the same place is
not taken again, so data that unwraps to itself ends too. Every layer knows which part of the
document its characters come from, so all finds are spans of the document.
"""

from __future__ import annotations

import binascii
import re
import string
import zlib
from array import array
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from delaycast.llm.text import pieces, with_text

#: Kinds of credentials, in the order in which finds at the same place are listed: values assigned
#: to a telling name, access key ids, and long hexadecimal strings.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_MIN_ASSIGNED = 12
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})|\\x([0-9A-Fa-f]{2})|[\\%]u([0-9A-Fa-f]{4})")
_ESCAPE_LENGTH = 6
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_URL_SAFE = str.maketrans("-_", "+/")
_PRINTABLE = string.printable.encode()
_INFLATED_PIECE = 1 << 20

_FOUND = "array<struct<kind: string, start: int, end: int, layer: int>>"


class Layer(NamedTuple):
    """A text with the places of its characters in the document.

    ``starts`` and ``ends`` hold a place for each character, or one for all of them.
    """

    text: str
    starts: Sequence[int]
    ends: Sequence[int]
    depth: int

    def place(self, begin: int, end: int) -> tuple[int, int]:
        if len(self.starts) == 1:
            return self.starts[0], self.ends[0]
        return self.starts[begin], self.ends[end - 1]


def secrets(documents: DataFrame) -> DataFrame:
    """Find credentials in every text: ``doc_id`` and ``found``.

    ``found`` lists kind, start, end (in characters, end exclusive) and layer of each find, sorted
    by start, then by kind. Layer 0 is the text itself. A find in a deeper layer spans the encoded
    characters that it comes from; inside Base64 that is the whole encoded string. A missing or
    empty text has no finds. Rows are judged one by one, so repeated ones have equal results; other
    columns are ignored.
    """
    texts = with_text(documents.select("doc_id", "text"))
    return texts.mapInArrow(_scanned, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, found {_FOUND}")


def _scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("layer", pa.int32())])
    for piece in pieces(batches):
        found = [[dict(zip(("kind", "start", "end", "layer"), f)) for f in find(text)]
                 for text in piece.rows.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([piece.rows.column("doc_id"), pa.array(found, pa.list_(span))],
                                         ["doc_id", "found"])


def find(text: str) -> list[tuple[str, int, int, int]]:
    """Kind, start, end and layer of every credential in ``text``."""
    found: dict[tuple[int, int, int], int] = {}
    work = [Layer(text, range(len(text)), range(1, len(text) + 1), 0)] if text else []
    seen = set()
    while work:
        layer = work.pop()
        key = (*layer.place(0, len(layer.text)), layer.text)
        if key in seen:
            continue
        seen.add(key)
        for kind, begin, end in _plain(layer.text):
            start, stop = layer.place(begin, end)
            place = (start, KINDS.index(kind), stop)
            found[place] = min(layer.depth, found.get(place, layer.depth))
        work += _unescaped(layer)
        work += _decoded(layer)
    return [(KINDS[kind], start, end, found[start, kind, end]) for start, kind, end in sorted(found)]


def _plain(text: str) -> Iterator[tuple[str, int, int]]:
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED:
            yield "assign", match.start(), match.end()
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        for match in pattern.finditer(text):
            yield kind, match.start(), match.end()


def _unescaped(layer: Layer) -> Iterator[Layer]:
    """Each line of the layer that has escapes, with these replaced."""
    text, done = layer.text, 0
    while escape := _ESCAPE.search(text, done):
        begin = text.rfind("\n", 0, escape.start()) + 1
        done = text.find("\n", escape.end())
        done = len(text) if done < 0 else done
        yield _unescaped_line(layer, begin, done, escape)


def _unescaped_line(layer: Layer, begin: int, end: int, escape: re.Match | None) -> Layer:
    text, at = layer.text, begin
    parts, starts, ends = [], array("q"), array("q")
    while escape:
        parts.append(text[at:escape.start()])
        char, stop = _character(escape), escape.end()
        # A character may open an escape with what follows (%2541 is %41, which is A). Going on from
        # it here keeps the time in line with the length, however deep escapes are nested.
        while char in "%\\" and (inner := _ESCAPE.match(char + text[stop:min(end, stop + _ESCAPE_LENGTH)])):
            char, stop = _character(inner), stop + inner.end() - 1
        parts.append(char)
        if len(layer.starts) > 1:
            starts.extend(layer.starts[at:escape.start()])
            ends.extend(layer.ends[at:escape.start()])
            starts.append(layer.starts[escape.start()])
            ends.append(layer.ends[stop - 1])
        at = stop
        escape = _ESCAPE.search(text, at, end)
    parts.append(text[at:end])
    if len(layer.starts) > 1:
        starts.extend(layer.starts[at:end])
        ends.extend(layer.ends[at:end])
    else:
        starts, ends = layer.starts, layer.ends
    return Layer("".join(parts), starts, ends, layer.depth + 1)


def _character(escape: re.Match) -> str:
    # A byte of a longer UTF-8 sequence stays a character of its own: credentials are ASCII.
    return chr(int(escape[1] or escape[2] or escape[3], 16))


def _decoded(layer: Layer) -> Iterator[Layer]:
    """What the Base64 strings of the layer hold, if it is text or compressed text."""
    for match in _BASE64.finditer(layer.text):
        start, end = layer.place(match.start(), match.end())
        encoded = match[0].translate(_URL_SAFE)
        encoded = encoded[:len(encoded) - (len(encoded) % 4 == 1)]
        data = binascii.a2b_base64(encoded + "=" * (-len(encoded) % 4))
        for content in (data, *_inflated(data)):
            if text := _as_text(content):
                yield Layer(text, (start,), (end,), layer.depth + 1)


def _inflated(data: bytes) -> Iterator[bytes]:
    """The content of gzip or zlib data in pieces that end with a line; damaged data ends early."""
    if data[:1] not in (b"\x1f", b"\x78"):
        return
    decoder, rest = zlib.decompressobj(zlib.MAX_WBITS | 32), b""
    try:
        while data and not decoder.eof:
            content = decoder.decompress(data, _INFLATED_PIECE)
            data = decoder.unconsumed_tail
            lines, newline, last = content.rpartition(b"\n")
            if newline:
                yield rest + lines
                rest = last
            else:
                rest += last
    except zlib.error:
        pass
    yield rest


def _as_text(data: bytes) -> str:
    """The text that the bytes hold, or nothing if they are other data."""
    if len(data) > 1 and not any(data[1::2]):
        data = data[::2]  # UTF-16 of ASCII characters
    if data.translate(None, _PRINTABLE):
        try:
            text = data.decode()
        except UnicodeDecodeError:
            return ""
        return text if text.replace("\n", "").replace("\t", "").replace("\r", "").isprintable() else ""
    return data.decode("ascii")
