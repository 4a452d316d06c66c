"""Null-safe conditions, ratios, percentages and bands."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that filtering on its negation keeps the row."""
    return F.coalesce(condition, F.lit(False))


def any_of(flags: Iterable[Column]) -> Column:
    """Return the logical OR of the flags, or false if there are none."""
    return reduce(or_, flags, F.lit(False))


def fraction_where(condition: Column) -> Column:
    """Return an aggregate for the fraction (0 to 1) of all rows in the group where the condition is true."""
    return F.avg(null_as_false(condition).cast("int"))


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return `dividend` divided by `divisor`, or null if the divisor is not positive."""
    return F.when(divisor > 0, F.try_divide(dividend, divisor))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part * 100.0, total)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return `percent` rounded to two decimal places using half-even rounding."""
    return F.bround(percent(part, total), 2)


def clipped(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to the range from `lower` to `upper`, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def band(value: Column, lower_bounds: Mapping[str, float]) -> Column:
    """Return the label of the band that contains the value.

    `lower_bounds` maps each label to its inclusive lower bound. The last band has no upper bound. Non-finite values
    and values below the first band return null.
    """
    label_expr = F.when(value >= float("inf"), F.lit(None).cast("string"))
    for label in sorted(lower_bounds, key=lower_bounds.get, reverse=True):
        label_expr = label_expr.when(value >= lower_bounds[label], label)
    return label_expr
