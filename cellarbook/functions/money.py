"""Money arithmetic on binary doubles, rounded the way the reports expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c, places: int = 2) -> Column:
    """Scale by 10**places, round halves away from zero, scale back.

    Scaling first matters: 1.005 * 100 is 100.49999999999999, so 1.005 gives
    1.0, while 2.675 * 100 is exactly 267.5 and gives 2.68.  ``F.round(x, 2)``
    would round the decimal text instead and give 1.01.
    """
    scale = float(10**places)
    return F.round(_col(c) * F.lit(scale)) / F.lit(scale)


def cents(c) -> Column:
    """An amount already rounded to cents, as an exact whole number of cents."""
    return F.round(_col(c) * F.lit(100.0)).cast("long")


def euros_from_cents(c) -> Column:
    """Whole cents back to euros as a double (nearest double to the decimal)."""
    return _col(c).cast("double") / F.lit(100.0)


def exact_cents_sum(c) -> Column:
    """Sum of cent-rounded amounts, added as whole cents so that the result
    does not depend on the order or partitioning of the rows.  NULLs are
    skipped; no non-NULL value gives NULL."""
    return euros_from_cents(F.sum(cents(c)))
