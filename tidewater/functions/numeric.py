"""Exact rounding and money arithmetic.

Doubles cannot hold most decimal fractions, so rounding a double "half up"
depends on its binary neighbour: 1.005 is stored as 1.00499999... .  We first
bring a value to 8 decimal places as a ``DECIMAL``, which absorbs that
representation error, and only then round half away from zero to the
requested places.  Money is summed as ``DECIMAL(18, 2)`` cents so the total
does not depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kilometres in one statute mile.
KM_PER_MILE = 1.60934

_EIGHT_DP = "decimal(30,8)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up(c: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, half away from zero, after rounding to 8 dp.

    Returns a double; NaN, infinities and NULL give NULL.
    """
    return F.round(_col(c).try_cast(_EIGHT_DP), places).cast("double")


def money(c: Column | str) -> Column:
    """A dollar or euro amount as exact cents (``DECIMAL(18, 2)``)."""
    return _col(c).try_cast("decimal(18,2)")


def money_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of an amount, as a decimal of cents."""
    return F.sum(money(c))


def rounded_money_sum(c: Column | str, places: int = 2) -> Column:
    """Aggregate: exact sum of an amount rounded half away from zero, as a double."""
    return F.round(money_sum(c), places).cast("double")


def mean_half_up(c: Column | str, places: int) -> Column:
    """Aggregate: mean of a column rounded half away from zero after 8 dp."""
    return half_up(F.avg(_col(c)), places)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` when the denominator is positive, else NULL (never an error)."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, n / d)


def miles_to_km(c: Column | str, places: int = 2) -> Column:
    """Convert miles to kilometres and round half away from zero."""
    return half_up(_col(c) * F.lit(KM_PER_MILE), places)
