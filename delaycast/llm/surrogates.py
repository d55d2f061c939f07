"""Replacement of personal data by consistent surrogates.

Every detected entity is replaced by another of the same kind and format: digits stay digits, vowels
stay vowels, capitals stay capitals, in the same script. Common given names and surnames become others
of the same gender or kind. The replacement is a keyed permutation of
all entities of one format (an alternating Feistel network over the characters), so equal entities
get equal surrogates in every document and different ones never collide: no table of entities has
to be kept or compared. Each word of a name is replaced on its own, also where it stands alone in a text
that has the full name. Titles and the endings of names stay, which keeps gender. Card numbers keep a
valid check digit if they had one, and addresses stay inside their ranges.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType

from delaycast.llm.decontaminate import OPENERS

#: Characters that may stand for each other, by script and sound.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
             "àáâãäåæèéêëìíîïòóôõöøùúûü", "ÀÁÂÃÄÅÆÈÉÊËÌÍÎÏÒÓÔÕÖØÙÚÛÜ",
             "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
             "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ")
_ROUNDS = 6
_CLASS = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}
#: Titles that come before a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Don Doña".split()
#: Common given names in English, German, French and Spanish, of women and of men; with a surname
#: they are a name.
WOMEN = """Agnes Alexandra Alice Alicia Amanda Amy Ana Andrea Angela Anja Ann Anna Anne Barbara
    Beatriz Birgit Camille Carla Carmen Caroline Catherine Charlotte Chloé Christina Christine Clara
    Claire Claudia Cristina Daniela Deborah Dominique Dorothy Elena Elizabeth Elisabeth Emily Emma
    Eva Françoise Hannah Heike Helen Helga Ines Isabel Isabelle Jane Jennifer Jessica Julia Julie
    Karen Karin Katharina Katrin Lara Laura Lena Léa Linda Lisa Louise Lucía Manuela Margaret Maria
    María Marie Marta Martina Mary Melanie Monika Monique Nancy Nathalie Nicole Nina Olivia Patricia
    Paula Petra Pilar Rachel Rebecca Rosa Ruth Sabine Sandra Sara Sarah Sofia Sophie Stefanie Susan
    Susanne Sylvie Ursula Valérie Victoria""".split()
MEN = """Aaron Adam Adrian Alain Alan Albert Alejandro Alexander Andreas Andrew Anthony Antoine
    Antonio Ben Benjamin Bernard Bernd Boris Brian Carlos Charles Christian Christopher Claus Daniel
    David Diego Dieter Donald Edward Eric Erik Felix Fernando Florian Francisco François Frank Franz
    Frédéric Gabriel George Gérard Gerhard Guillaume Günter Hans Heinz Henri Henry Hugo Jack Jacob
    Jacques James Jan Javier Jean Jens Jesús Joachim Johann Johannes John Jonas Jorge José Joseph
    Juan Julien Jürgen Karl Kevin Klaus Laurent Louis Lucas Luis Lukas Manuel Marc Marcel Marco
    Mario Markus Martin Matthew Matthias Max Michael Michel Miguel Nicolas Olivier Oliver Pablo
    Pascal Patrick Paul Pedro Peter Philip Philippe Pierre Rafael Ralf Raúl Richard Robert Samuel
    Sebastian Sergio Simon Stefan Stephen Steven Thomas Tim Timothy Tom Ulrich Uwe Víctor Walter
    Werner William Wolfgang Yves""".split()
GIVEN = sorted(WOMEN + MEN)
#: Common surnames in the same languages.
SURNAMES = """Smith Johnson Williams Brown Jones Miller Davis Wilson Anderson Taylor Moore Jackson White Harris
    Thompson Robinson Clark Lewis Walker Hall Young King Wright Hill Scott Green Baker Nelson Carter Mitchell Müller
    Schmidt Schneider Fischer Weber Meyer Wagner Becker Schulz Hoffmann Koch Bauer Richter Klein Wolf Schröder Neumann
    Schwarz Zimmermann Braun Krüger Hofmann Hartmann Lange Keller Durand Dubois Moreau Leroy Roux Fournier Girard
    Bonnet Dupont Lambert Fontaine Rousseau Mercier Blanc Guérin Boyer Garnier Chevalier García González Rodríguez
    Fernández López Martínez Sánchez Pérez Gómez Jiménez Ruiz Hernández Díaz Moreno Álvarez Muñoz Romero Navarro
    Torres Domínguez Vázquez Ramos Gil Ramírez Serrano Blanco Molina Morales Ortega Delgado Castro Ortiz""".split()
#: After a given name these make it the name of a place.
PLACES = """Station Street Road Avenue Square Park Bridge Church Hospital School College University Airport Lake
    Falls River Island Hall House Hotel Tower Day Cup Platz Straße Bahnhof Brücke Kirche""".split()


def _any(listed: list[str]) -> str:
    """A pattern for any of these words that branches by first letter."""
    return "|".join(f"{c}(?:{'|'.join(re.escape(w[1:]) for w in listed if w[0] == c)})"
                    for c in sorted({w[0] for w in listed}))


_CAPITAL = r"[^\W\d_a-zß-ÿ]"
_WORD = rf"(?:{_CAPITAL}['’])?{_CAPITAL}[^\W\d_]+(?:-{_CAPITAL}[^\W\d_]+)*"
_SURNAME = rf" (?:(?:{_CAPITAL}\.|von|van|der|den|de|del|la|du) )*{_WORD}"
_VALUE = r"[^\s\"'<>,;&]"
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?i:password|passwd|passwort|passphrase|pwd|mot de passe|contraseña|secret|token|"
              r"(?:api|access|private|secret)[ _-]?key)(?:[_-]\w{1,32})?[\"']?\s{0,2}[=:]\s{0,2}[\"']?"
              rf"(?:{_VALUE}{{8,}}|(?={_VALUE}*\d){_VALUE}{{4,}})|\bAKIA[0-9A-Z]{{16}}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]*\d)",
    "card": r"(?<!\d)\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?!\d)",
    "ssn": r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
    # International, national with a leading zero (no dates), in pairs, with an area code, or after a
    # word for it. Two or three groups of digits alone are years, amounts or ranges.
    "phone": r"(?<![\w+])(?:(?:\+|00)[1-9](?:[ ./()-]{0,2}\d){7,13}(?!\d)"
             r"|(?!\d\d[./-]\d\d[./-]\d{4}(?!\d))\(?0[1-9](?:[ ./()-]{0,2}\d){6,10}(?!\d)"
             r"|[6-9]\d{2}(?:[ .-]\d{2}){3}(?!\d)"
             r"|(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
             r"|(?i:tel|telephone|telefon|téléphone|teléfono|phone|fax|mobile?|móvil|handy)\b[.:]{0,2} ?"
             r"\d(?:[ ./-]?\d){5,13}(?!\d))",
    "name": rf"\b(?:(?:(?:{_any(TITLES)})\.? )+{_WORD}(?:{_SURNAME})?|(?:{_any(GIVEN)})(?:-{_WORD})?"
            rf"(?: (?:{_any(GIVEN)})\b)?(?! (?:{_any(PLACES)})\b){_SURNAME})",
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: Any entity has a digit, an at sign, an assignment, a title or a given name; most lines have none.
_HINT = re.compile(rf"[\d@=:]|AKIA|\b(?:{_any(TITLES + GIVEN)})\b")


#: The words of a name that tell who it is: no titles, no "von" or "de la".
_NAME_WORD = re.compile(rf"\b(?!(?:{_any(TITLES)})\b){_CAPITAL}[^\W\d_]*")


def entities(text: str) -> Iterator[tuple[str, str | None]]:
    """``text`` in parts, each with the kind of entity that it is, or None.

    The words of names that were found are names wherever else they stand in the text.
    """
    parts: list[tuple[str, str | None]] = []
    # No entity crosses a line; only lines with a hint are searched.
    for line in re.findall(r"[^\n]*\n?", text):
        done = 0
        for match in _ENTITY.finditer(line) if _HINT.search(line) else ():
            parts += (line[done:match.start()], None), (match[0], match.lastgroup)
            done = match.end()
        parts.append((line[done:], None))
    known = {word for part, kind in parts if kind == "name" for word in _NAME_WORD.findall(part)
             if len(word) > 1 and word.lower() not in OPENERS}
    for part, kind in parts:
        if kind or not known:
            yield part, kind
            continue
        done = 0
        for match in _NAME_WORD.finditer(part):
            if match[0] in known:
                yield part[done:match.start()], None
                yield match[0], "name"
                done = match.end()
        yield part[done:], None


def permuted(digits: list[int], bases: list[int], key: bytes) -> list[int]:
    """A keyed permutation of all numbers with these bases, one digit for each base.

    No number stays as it is, if there is more than one: it is mixed, increased by one, and mixed back.
    """
    mixed = _mixed(digits, bases, key, range(_ROUNDS), 1)
    for i, base in enumerate(bases):
        mixed[i] = (mixed[i] + 1) % base
        if mixed[i]:
            break
    return _mixed(mixed, bases, key, reversed(range(_ROUNDS)), -1)


def _mixed(digits: list[int], bases: list[int], key: bytes, rounds: Iterable[int], sign: int) -> list[int]:
    """An alternating Feistel network; the same rounds backwards with the other sign undo it."""
    half = len(digits) // 2
    parts, ranges = [digits[:half], digits[half:]], [bases[:half], bases[half:]]
    context = bytes(f"{bases}", "ascii")
    for turn in rounds:
        source, target = turn % 2, 1 - turn % 2
        seed = hashlib.blake2b(context + bytes(f"{turn}{parts[source]}", "ascii"), key=key,
                               digest_size=8).digest()
        stream = hashlib.shake_128(seed).digest(4 * len(parts[target]))
        parts[target] = [(d + sign * int.from_bytes(stream[4 * i:4 * i + 4], "big")) % b
                         for i, (d, b) in enumerate(zip(parts[target], ranges[target]))]
    return parts[0] + parts[1]


@cache
def _exchanged_names(key: bytes) -> dict[str, str]:
    """Another listed name of the same kind for each listed one: all names of a list form a ring."""
    exchanged = {}
    for names in (WOMEN, MEN, SURNAMES):
        ring = sorted(set(names), key=lambda n: hashlib.blake2b(n.encode(), key=key).digest())
        exchanged |= dict(zip(ring, ring[1:] + ring[:1]))
    return exchanged


def _name_surrogate(word: str, key: bytes) -> str:
    """A listed name becomes another of its list, any other one a new word with the same ending.

    A new word that happens to be a listed name is replaced again, so no two names become one.
    """
    listed = _exchanged_names(key)
    if word in listed:
        return listed[word]
    while True:
        word = _replaced(word, list(range(max(1, len(word) - 1))), key)
        if word not in listed:
            return word


def _replaced(text: str, at: list[int], key: bytes) -> str:
    """``text`` with the characters ``at`` permuted inside their alphabets."""
    chars = list(text)
    at = [i for i in at if chars[i] in _CLASS]
    found = [_CLASS[chars[i]] for i in at]
    for i, (alphabet, _), digit in zip(at, found, permuted(
            [d for _, d in found], [len(a) for a, _ in found], key)):
        chars[i] = alphabet[digit]
    return "".join(chars)


def _check_digit(digits: str) -> str:
    """The digit that makes a card number valid."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[::-2])
    return str(-(doubled + sum(map(int, digits[-2::-2]))) % 10)


def surrogate(entity: str, kind: str, key: bytes) -> str:
    """The entity that stands for ``entity`` under ``key``."""
    key = hashlib.blake2b(key + kind.encode(), digest_size=32).digest()
    if kind == "ip":
        return ".".join(map(str, permuted([int(x) for x in entity.split(".")], [256] * 4, key)))
    every = list(range(len(entity)))
    if kind == "card":
        places = [i for i in every if entity[i].isdigit()]
        digits = "".join(entity[i] for i in places)
        if _check_digit(digits[:-1]) == digits[-1]:
            new = _replaced(entity, places[1:-1], key)
            body = "".join(new[i] for i in places[:-1])
            return new[:places[-1]] + _check_digit(body)
        # Numbers without a valid check digit keep an invalid one, apart from the valid ones.
        new = _replaced(entity, places[1:-1], key)
        gap = (int(digits[-1]) - int(_check_digit(digits[:-1]))) % 10
        body = "".join(new[i] for i in places[:-1])
        return new[:places[-1]] + str((int(_check_digit(body)) + gap) % 10)
    if kind == "email":
        return _replaced(entity, every[:entity.index("@")], key)
    if kind == "secret":
        start = re.match(r"[^=:]+[=:]\s*[\"']?|AKIA", entity).end()
        if re.fullmatch("[0-9a-f]+", entity[start:]):
            digits = [int(c, 16) for c in entity[start:]]
            return entity[:start] + "".join(
                f"{d:x}" for d in permuted(digits, [16] * len(digits), key))
        return _replaced(entity, every[start:], key)
    if kind == "phone":
        start = re.match(r"\+(?:\d{1,3}(?!\d)|[17]|\d\d)|[^\d(]*", entity).end()
        return _replaced(entity, every[start:], key)
    if kind == "iban":
        return _replaced(entity, every[2:], key)
    if kind == "name":
        return _NAME_WORD.sub(lambda word: _name_surrogate(word[0], key), entity)
    return _replaced(entity, every, key)


def with_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """Replace personal data and secrets of the kinds in ``PATTERNS`` in every text.

    Returns one row per input row: ``doc_id``, ``n_entities``, ``kinds`` (of each entity, in order)
    and ``text`` (the whole text, unchanged where nothing was found). The same ``key`` gives the same
    surrogates in every run. A missing text stays missing; repeated rows are treated alike; other
    columns are ignored.
    """
    secret = key.encode()

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kinds = [], []
            for text in batch["text"].to_pylist():
                parts = list(entities(text)) if text else []
                texts.append("".join(surrogate(part, kind, secret) if kind else part
                                     for part, kind in parts) if text else text)
                kinds.append([kind for _, kind in parts if kind])
            yield pa.record_batch([
                batch["doc_id"], pa.array([len(k) for k in kinds], pa.int64()),
                pa.array(kinds, pa.list_(pa.string())), pa.array(texts, pa.string())],
                ["doc_id", "n_entities", "kinds", "text"])

    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(replace, rows.select("doc_id").schema.add("n_entities", "long").add(
        "kinds", ArrayType(StringType())).add("text", "string"))
