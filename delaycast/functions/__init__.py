"""Column expressions shared by the parsers, encoders and reports."""

from delaycast.functions.text import (
    UNICODE_WHITESPACE,
    clean,
    field,
    first_reason,
    parse_decimal,
    parse_int,
    split_fields,
)

__all__ = ["UNICODE_WHITESPACE", "clean", "field", "first_reason", "parse_decimal", "parse_int",
           "split_fields"]
