"""Numeric coercion of exported value text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal with optional sign and fraction, optionally with an exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def coerce_number(text: Column) -> Column:
    """Turn value text into a finite DOUBLE, NULL for anything else.

    Surrounding spaces are ignored. ``NA``, ``NaN``, ``Inf``, unit suffixes such
    as ``77F`` and empty text give NULL; sentinels such as ``-9999`` are kept.
    The regex guard matters: a bare cast would read ``77F`` as 77.0.
    """
    t = F.trim(text)
    num = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(num) != F.lit(float("inf")), num)


def is_missing(value: Column) -> Column:
    """True for NULL or NaN readings."""
    return value.isNull() | F.isnan(value)


# Decimal places kept in mean temperatures. Readings carry a few decimals, so a
# mean rounded to nine places is exact, and the order in which a distributed sum
# adds its terms (which moves the last bit of a DOUBLE) cannot tip an hour that
# averages exactly the threshold to either side of it.
MEAN_DIGITS = 9


def exact_mean(value: Column) -> Column:
    """Mean of ``value`` rounded to ``MEAN_DIGITS`` places, independent of summation order."""
    return F.round(F.avg(value), MEAN_DIGITS)
