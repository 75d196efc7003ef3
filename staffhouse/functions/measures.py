"""Aggregate measures whose results do not depend on partitioning.

A mean of doubles summed in floating point changes in its last digits with
the order rows are added, which differs with partitioning and with
pre-aggregation.  Double sums are therefore taken exactly: each value is
written as the integer ``x * 2**52`` (exact for every double of magnitude
at least 1 and below 2**63), and those integers are summed as decimals.
Salary sums use 64-bit integers.  Partial sums then merge without rounding,
and every plan shape gives the same, correctly rounded mean.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles are summed as exact integers x * 2**52.
EXACT_SCALE = 2**52
EXACT_DECIMAL = "decimal(38,0)"

# Label shown where a report has no mean to display.
NO_VALUE_LABEL = "Non disponible"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_exact(c: Column | str) -> Column:
    """The double ``c`` as the exact integer ``c * 2**52``, a decimal.

    The whole and fractional parts are converted separately so that neither
    conversion rounds.
    """
    c = _col(c)
    whole = F.floor(c)
    fraction = ((c - whole) * F.lit(float(EXACT_SCALE))).cast("long")
    return whole.cast("decimal(20,0)") * F.lit(EXACT_SCALE).cast("decimal(17,0)") + fraction.cast(
        "decimal(17,0)"
    )


def exact_sum(c: Column | str) -> Column:
    """Exact sum of a double column, scaled by 2**52; NULL when no value is present.

    Partial sums of it merge exactly: sum them again, then pass the total to
    ``exact_mean``.
    """
    return F.sum(scaled_exact(c))


def exact_mean(scaled_total: Column | str, count: Column | str) -> Column:
    """Mean from a total of ``exact_sum`` and a count of values; NULL when the count is 0."""
    total, count = _col(scaled_total), _col(count)
    return F.when(
        count > 0, total.cast("double") / F.lit(float(EXACT_SCALE)) / count.cast("double")
    )


def integer_sum(c: Column | str) -> Column:
    """Sum of an integer column as a 64-bit integer; NULL when no value is present."""
    return F.sum(_col(c).cast("long"))


def mean_of(total: Column | str, count: Column | str) -> Column:
    """Mean from an integer total and a count of values; NULL when the count is 0."""
    total, count = _col(total), _col(count)
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double half to even on its decimal value (2.675 gives 2.68)."""
    return F.bround(_col(c), places)


def plain_decimal_text(c: Column | str) -> Column:
    """A value rounded to two places as plain text: '1234.57', '2.5', '3000.0'."""
    text = _col(c).cast("decimal(38,2)").cast("string")
    return F.regexp_replace(text, r"(\.[0-9])0$", "$1")


def labelled(text: Column | str, label: str = NO_VALUE_LABEL) -> Column:
    """Text, or a fixed label where the text is missing."""
    return F.coalesce(_col(text), F.lit(label))
