"""String expressions for normalizing codes, names and keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    create_map,
    greatest,
    length,
    lit,
    lower,
    lpad,
    nullif,
    try_element_at,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(text: Column | str) -> Column:
    """Strip whitespace from both ends, including the tabs and no-break spaces ``trim`` leaves."""
    return btrim(text, lit(WHITE_SPACE))


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def pad_code(code: Column | str, width: int) -> Column:
    """Left-pad a code with zeros. Unlike a plain ``lpad``, this never truncates it."""
    return lpad(code, greatest(length(code), lit(width)), "0")


def identity_key(parts: Sequence[Column | str]) -> Column:
    """Build a pipe-delimited composite key from trimmed, lowercased string fields.

    A null field is treated as an empty string, so it keeps its position in the key.
    """
    empty = lit("")
    return lower(
        concat_ws("|", *(coalesce(strip_space(part), empty) for part in parts))
    )


def display_label(name: Column | str, labels: Mapping[str, str]) -> Column:
    """Look up the display label for a column name, falling back to the name itself."""
    label_map = create_map(*(lit(text) for entry in labels.items() for text in entry))
    return coalesce(try_element_at(label_map.cast("map<string, string>"), name), name)
