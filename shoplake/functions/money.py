"""Exact money arithmetic and half-up rounding.

Amounts arrive as doubles.  Summing doubles gives last bits that depend on row
order, so every money figure is computed in whole cents: each amount is rounded
half-up to cents (on its shortest decimal text, so 1.005 becomes 1.01), summed
as a decimal, and only the final figure is turned back into a double.  NaN and
infinite amounts have no cent value and add nothing.  An amount too large for
the decimal type raises an error rather than vanish from a sum.

Means and percentages are rounded half-up to a fixed number of places with
integer arithmetic, ``floor((2 * num + den) / (2 * den))``, so the result does
not depend on floating-point representation either.  Numerators are never
negative here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_TYPE = "decimal(28,2)"
WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(amount: Column | str) -> Column:
    """The amount rounded half-up to cents as a decimal; null for NaN, infinity or null."""
    c = _col(amount)
    finite = F.abs(c.cast("double")) < float("inf")  # NaN counts as greater than any number
    too_large = F.raise_error("an amount is too large for exact cents").cast(CENTS_TYPE)
    return F.when(finite, F.coalesce(c.try_cast(CENTS_TYPE), too_large))


def money_sum(amount: Column | str) -> Column:
    """Exact sum of the amounts in cents (aggregate); 0 when nothing has a cent value."""
    return F.coalesce(F.sum(cents(amount)), F.lit(0).cast(CENTS_TYPE))


def money_count(amount: Column | str) -> Column:
    """Number of amounts with a cent value (aggregate): the divisor of a mean."""
    return F.count(cents(amount))


def as_double(value: Column | str) -> Column:
    """A decimal money figure as a double."""
    return _col(value).cast("double")


def _floor_div(a: Column, b: Column) -> Column:
    # Exact floor of a / b for whole a >= 0 and b > 0: the difference is a
    # multiple of b, so the decimal division has no remainder to round.
    return (a - F.pmod(a, b)) / b


def _rounded(num: Column, den: Column, scale: int) -> Column:
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    two = F.lit(2).cast(WHOLE)
    q = _floor_div(n * two + d, d * two)
    return F.when(d > 0, q.cast("double") / F.lit(float(scale)))


def rounded_ratio(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num / den`` rounded half-up to ``places`` decimals, as a double.

    ``num`` and ``den`` are whole numbers (counts or sums of whole units).
    Null when ``den`` is 0 or null.
    """
    scale = 10**places
    return _rounded(_col(num).cast(WHOLE) * F.lit(scale).cast(WHOLE), _col(den), scale)


def percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half-up to ``places`` decimals."""
    return rounded_ratio(_col(part).cast(WHOLE) * F.lit(100).cast(WHOLE), whole, places)


def money_mean(cents_sum: Column | str, count: Column | str) -> Column:
    """Mean amount from an exact cents sum and a count, rounded half-up to cents."""
    whole_cents = (_col(cents_sum) * 100).cast(WHOLE)
    return _rounded(whole_cents, _col(count), 100)


def money_share(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``100 * part / whole`` for two exact money sums, rounded half-up."""
    p = (_col(part) * 100).cast(WHOLE)
    w = (_col(whole) * 100).cast(WHOLE)
    return percent(p, w, places)
