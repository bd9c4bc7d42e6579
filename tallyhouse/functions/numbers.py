"""Column expressions for parsing numeric strings and handling null, NaN and infinite values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

from tallyhouse.functions.text import strip_space

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that ``max`` ignores them."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(value) < math.inf, value)


def lenient_count(text: Column | str) -> Column:
    """Parse a count, truncating fractions. Return 0 for malformed, null or overflowing input."""
    stripped = strip_space(text)
    # The pattern rejects strings that a plain cast would accept, such as "12d" or "0x1p3".
    number = when(stripped.rlike(DECIMAL_PATTERN), stripped.try_cast("double"))
    return coalesce(number.try_cast("int"), lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def count_nulls(columns: Sequence[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(f"int(`{name}` IS NULL)" for name in columns))
