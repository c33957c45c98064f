"""Exact decimal arithmetic and display formats of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, denominator: Column, places: int, precision: int) -> Column:
    """Exact ``numerator / denominator`` rounded half up to ``places`` decimals.

    Both inputs must be integral.  The quotient is formed in integers as
    ``floor((2*S*|a| + |b|) / (2*|b|))`` with ``S = 10**places``, so no
    intermediate rounding can move the last digit.  A zero denominator gives
    null.
    """
    scale = 10**places
    a = numerator.cast("decimal(38,0)")
    b = denominator.cast("decimal(38,0)")
    # Decimal division would round the quotient to a few places; div doesn't.
    magnitude = F.call_function("div", F.abs(a) * (2 * scale) + F.abs(b), F.nullif(F.abs(b) * 2, F.lit(0).cast("decimal(38,0)")))
    sign = F.when((a < 0) != (b < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (magnitude * sign).cast("decimal(38,0)") / F.lit(scale).cast("decimal(38,0)")
    return F.when(b != 0, value.cast(f"decimal({precision},{places})"))


def gpa_of(sum_weighted: Column, sum_credits: Column) -> Column:
    """Σ weighted points ÷ Σ credits, six places half up, null for no credits.

    ``sum_weighted`` is a decimal with two places, so it is scaled to integer
    hundredths before the exact division.
    """
    cents = (sum_weighted * 100).cast("decimal(38,0)")
    hundredths = sum_credits.cast("decimal(38,0)") * 100
    return ratio_half_up(cents, hundredths, 6, 12)


def rate_of(hits: Column, total: Column) -> Column:
    """hits ÷ total, four places half up, as decimal(10,4)."""
    return ratio_half_up(hits, total, 4, 10)


def two_decimals(value: Column) -> Column:
    """A number printed with two decimals after conversion to the nearest
    double, rounding that double's exact value half to even; no grouping."""
    return F.regexp_replace(F.format_number(value.cast("double"), 2), ",", "")


def percent_text(rate: Column) -> Column:
    """A four-place rate as a percentage with two decimals: 0.0125 -> '1.25%'."""
    return F.concat(F.regexp_replace(F.format_number(rate * 100, 2), ",", ""), F.lit("%"))
