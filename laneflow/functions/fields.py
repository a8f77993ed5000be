"""Strict integer fields of comma-separated report lines.

A field is valid when it is an optional ``+`` or ``-`` followed by one or more
decimal digits and nothing else, and its value fits a signed 32-bit integer.
Any Unicode decimal digit (general category Nd) counts by its value, so
fullwidth digits are accepted.  Spaces, quotes, letters, an empty field or a
missing field make it invalid.

Spark's own string-to-int cast trims whitespace and only knows ASCII digits,
so validation is done in three JVM-side steps per line: translate every
Unicode decimal digit to its ASCII equivalent, split on commas, then check each
needed piece with an anchored pattern before ``try_cast`` (which returns null
on overflow).
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digit_table() -> tuple[str, str]:
    """All non-ASCII Unicode decimal digits and their ASCII values, by rule."""
    source, target = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if "0" <= ch <= "9":
            continue
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_table()

# Anchored with \z rather than $: Java's $ also matches before a final line
# terminator, which would let "12\r" through.
_INT_PATTERN = r"^[+-]?[0-9]+\z"


def normalized_line(value: Column | str) -> Column:
    """The line with every Unicode decimal digit replaced by its ASCII digit."""
    col = F.col(value) if isinstance(value, str) else value
    return F.translate(col, UNICODE_DIGITS, ASCII_DIGITS)


def line_fields(value: Column | str) -> Column:
    """Array of comma-separated pieces of a normalized line, empties kept."""
    return F.split(normalized_line(value), ",", -1)


def int_field(pieces: Column, index: int) -> tuple[Column, Column]:
    """(valid, value) for piece ``index`` of a ``line_fields`` array.

    ``value`` is null unless ``valid`` is true.  A missing piece is invalid.
    """
    piece = F.get(pieces, index)
    parsed = F.when(piece.rlike(_INT_PATTERN), piece.try_cast("int"))
    valid = F.coalesce(parsed.isNotNull(), F.lit(False))
    return valid, parsed


class FieldParser:
    """Validity and values of the numbered fields of one line column.

    Build it over a materialized ``line_fields`` column; the split and
    translation then happen once per line however many fields are read.
    """

    def __init__(self, pieces: Column):
        self.pieces = pieces
        self._cache: dict[int, tuple[Column, Column]] = {}

    def field(self, index: int) -> tuple[Column, Column]:
        if index not in self._cache:
            self._cache[index] = int_field(self.pieces, index)
        return self._cache[index]

    def valid(self, index: int) -> Column:
        return self.field(index)[0]

    def value(self, index: int) -> Column:
        return self.field(index)[1]

    def all_valid(self, indices: Iterable[int]) -> Column:
        result = None
        for i in indices:
            result = self.valid(i) if result is None else (result & self.valid(i))
        return result if result is not None else F.lit(True)
