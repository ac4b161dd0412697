"""Numeric expressions shared by the operators."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, split, try_divide, when


def is_finite(value: Column) -> Column:
    """Return true unless the value is NaN or infinite, and null for null input.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    return (value > -math.inf) & (value < math.inf)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match the condition, returning 0 if none match."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def lookup(integers: Iterable[int], index: Column | str) -> Column:
    """Return the element of ``integers`` at a zero-based index.

    The list is passed as one string literal that Catalyst constant-folds into an array, which
    avoids a JVM call per element and extra generated code for long lists.
    """
    csv_literal = lit(",".join(map(str, integers)))
    return get(split(csv_literal, ",").try_cast("array<bigint>"), index)
