"""Strict field parsing and type validation for individual CSV lines."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Field values treated as missing.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Accepted numeric formats. Eighteen digits always fit in a BIGINT.
UNSIGNED_INTEGER = r"[0-9]{1,18}"
SIGNED_INTEGER = r"-?[0-9]{1,18}"
DECIMAL_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"

# Possessive quantifiers ensure linear-time matching and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Null input returns null."""
    return text.rlike(rf"\A(?:{pattern})\z")


def missing_to_null(field: Column, tokens: Collection[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null."""
    return when(~field.isin(*tokens), field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, preserving whitespace. Return null if the quoting is malformed."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    has_valid_quotes = matches_pattern(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quotes, transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
