"""Numeric validation, parsing and arithmetic. Spark orders NaN above infinity, so one comparison excludes both."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions import ColumnOrName, column

DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)?\z"
INTEGER_PATTERN = r"\A[+-]?\d+\z"

# Results smaller than this are treated as floating-point rounding error.
NOISE_TOLERANCE = 1e-9


def is_finite(value: ColumnOrName) -> Column:
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value, or null if it is NaN or infinite.

    Multiplying either by zero gives NaN. Unlike a conditional, this lets Spark evaluate an expensive input only once.
    """
    value = column(value)
    return F.nanvl(value + value * 0.0, F.lit(None))


def is_valid_price(value: ColumnOrName) -> Column:
    """Check that the value is finite and positive, using predicates that can be pushed down to the Parquet scan."""
    value = column(value)
    return (value > 0) & (value < math.inf)


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite number in decimal or scientific notation; anything else is null."""
    return finite_or_null(F.regexp_extract(text, DECIMAL_PATTERN, 0).try_cast("double"))


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer; anything else is null."""
    return F.regexp_extract(text, INTEGER_PATTERN, 0).try_cast("int")


def zero_if_negligible(
    value: ColumnOrName, threshold: Column | float = NOISE_TOLERANCE
) -> Column:
    """Replace the value with zero if its magnitude is below `threshold`."""
    return F.when(F.abs(value) < threshold, 0.0).otherwise(column(value))


def round_to_decimals(value: ColumnOrName, places: int) -> Column:
    """Round to `places` decimals. Much cheaper per row than Spark's `round`, which converts via a decimal string."""
    return F.rint(column(value) * 10.0**places) / 10.0**places


def compare_with_tolerance(
    left: ColumnOrName, right: ColumnOrName, tolerance: float = 1e-10
) -> Column:
    """Return 0 if the values are equal within a relative tolerance, otherwise the sign of `left - right`."""
    diff = column(left) - column(right)
    return F.when(
        F.abs(diff) <= tolerance * F.greatest(F.abs(left), F.abs(right)), 0.0
    ).otherwise(F.signum(diff))


def total(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial using Horner's method. Coefficients start with the constant term."""
    return reduce(
        lambda acc, coeff: acc * x + coeff,
        reversed(coefficients[:-1]),
        F.lit(coefficients[-1]),
    )


def varies(value: ColumnOrName) -> Column:
    """Aggregate function: check whether the group has at least two distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def has_min_distinct(value: ColumnOrName, min_count: int) -> Column:
    """Aggregate function: check whether the group has at least `min_count` distinct values.

    A theta sketch is exact until it reaches capacity, so sizing it above `min_count` gives an exact result
    in constant memory and without shuffling the values.
    """
    lg_nom_entries = max(5, min_count.bit_length() + 1)
    return (
        F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_nom_entries)) >= min_count
    )
