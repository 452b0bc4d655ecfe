"""Column expressions for string templating, tokenization and search term normalization."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill(template: str, missing: str | None = None, **values: Column) -> Column:
    """Render a template, resolving each ``{name}`` placeholder from ``values`` or else the column of that name.

    Null values are rendered as ``missing``. If ``missing`` is not set, any null value makes the result null.
    """
    parts = []
    for literal, field, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field:
            value = values.get(field, F.col(field)).cast("string")
            parts.append(
                value if missing is None else F.coalesce(value, F.lit(missing))
            )
    return F.concat(*parts)


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and line feed with a space."""
    return F.regexp_replace(text, r"[\r\n]", " ")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses the much faster built-in ``lower``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """Tokenize ``text`` into lowercase runs of ASCII letters and digits."""
    return F.regexp_extract_all(ascii_lower(text), F.lit("[a-z0-9]+"), 0)


def search_term(query: Column) -> Column:
    """Normalize a query for aggregation: lowercase it, collapse whitespace and trim."""
    return F.trim(F.regexp_replace(ascii_lower(query), r"[ \t\r\n]+", " "))
