"""Numeric expressions that return the same results with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def to_bigint_or_zero(value: Column) -> Column:
    """Cast a value to bigint, truncating fractions. Invalid and null values become 0."""
    text = value.cast("string")
    return F.zeroifnull(
        F.coalesce(text.try_cast("long"), text.try_cast("double").try_cast("long"))
    )


def total(value: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return F.zeroifnull(F.sum(value))


def entropy_bits(count_col: str) -> Column:
    """Compute a group's Shannon entropy in bits. Expects one row per category, each with a positive count."""
    entropy = F.log2(F.sum(count_col)) - F.sum(
        F.col(count_col) * F.log2(count_col)
    ) / F.sum(count_col)
    return F.when(F.count(count_col) > 1, entropy).otherwise(0.0)


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation within a group, returning null if either column is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
