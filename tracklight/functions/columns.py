"""Shared column expression helpers."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, explode, lit, pmod


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def non_empty(text: Column | str) -> Column:
    """Filter condition for text that is neither null nor ``''``."""
    return as_column(text) != ""


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return as_column(number).between(-sys.float_info.max, sys.float_info.max)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its value instead of recomputing it.

    Catalyst's predicate pushdown inlines a projected expression into the filter, but it cannot
    push the filter below a generator.
    """
    return explode(array(expr))
