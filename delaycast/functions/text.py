"""Column expressions for reading delimited text fields.

All helpers return ``Column`` objects built from Spark's built-in functions, so they stay inside
whole-stage code generation. Parsing never throws: values that do not fit become ``NULL`` and the
callers decide whether that rejects the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad .. hair space
# (U+2000-U+200A), line separator, paragraph separator, narrow no-break space, medium mathematical
# space and ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_SPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in UNICODE_WHITESPACE) + "]"
# White space after a separator or at the start, and before a separator or at the end.
_AROUND_FIELDS = rf"(\A|,){_SPACE_CLASS}++|(?<!{_SPACE_CLASS}){_SPACE_CLASS}++(?=,|\z)"

INTEGER_PATTERN = r"^-?[0-9]+$"
DECIMAL_PATTERN = r"^[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Trim Unicode white space from both ends; an empty result becomes NULL."""
    trimmed = F.trim(col_of(c), F.lit(UNICODE_WHITESPACE))
    return F.nullif(trimmed, F.lit(""))


def trim_fields(c: Column | str) -> Column:
    """Trim Unicode white space around every comma-separated field of a line.

    Lines of visible ASCII characters, nearly all, only pay for one quick search.
    """
    c = col_of(c)
    return F.when(c.rlike("[^!-~]"), F.regexp_replace(c, _AROUND_FIELDS, "$1")).otherwise(c)


def parse_int(c: Column | str, kind: str = "int") -> Column:
    """An optional minus and digits only (leading zeros allowed), else NULL.

    ``12.00`` and ``1st`` are not integers; values out of the type's range are NULL. One test and one cast
    keep the code for a line of 20 fields below the 8,000 bytes that the JVM compiles; longer code runs
    interpreted.
    """
    c = col_of(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(kind))


def parse_decimal(c: Column | str) -> Column:
    """A finite decimal number such as ``330``, ``330.00`` or ``-2.5``, else NULL.

    ``M``, ``NaN``, ``Infinity`` and exponents are not decimal numbers. A string that passes the
    pattern always casts, so the plain cast cannot fail.
    """
    c = col_of(c)
    value = c.cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN), F.when(F.abs(value) < F.lit(float("inf")), value))


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, NULL when the array is shorter."""
    return F.get(parts, index)


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split on every separator, keeping trailing empty fields (no quoting)."""
    return F.split(col_of(c), sep, -1)


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The text of the first check whose condition is true, else NULL.

    Conditions that evaluate to NULL count as not failed, so each check should be written as a
    plain boolean (use ``isNull`` rather than comparisons with NULL).
    """
    return F.coalesce(*[F.when(cond, F.lit(reason)) for cond, reason in checks])
