"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    from_json,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_as_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Tokenize text on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(null_as_empty(text), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    An expression referenced directly inside a higher-order array function is re-evaluated for
    every element, which makes the cost quadratic in the text length.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def shingle_hashes(tokens: Column, length: int) -> Column:
    """Return the XXH64 hash of each shingle of ``length`` space-joined tokens.

    A non-empty array shorter than ``length`` produces a single shingle.
    """

    def hash_shingles(bound: Column) -> Column:
        starts = sequence(lit(1), greatest(size(bound) - length + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64(array_join(F.slice(bound, start, length), " ")),
        )
        return when(size(bound) > 0, hashes).otherwise(array())

    return bind(tokens, hash_shingles)


def count_below(sorted_values: Column, limit: Column) -> Column:
    """Count the values below ``limit`` in an ascending array using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_values, candidate - 1) < limit, candidate).otherwise(
            count
        )

    top_bit = log2(size(sorted_values) + 1).cast("int")
    return aggregate(sequence(top_bit, lit(0)), lit(0), advance)


def uniform_draw(key: Column | str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1) that is deterministic across retries."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def collection_literal(value: Any, data_type: str) -> Column:
    """Encode a large list or dict as a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
