"""Money sums that do not depend on the cluster layout.

Amounts are doubles.  Their sums are taken over decimals, so that a total does
not depend on the order in which partitions are combined, and exact ties stay
ties when customers are ranked by spend.  What a decimal cannot hold (amounts of
``LARGEST_EXACT`` and more, digits after the ninth place) is summed as
doubles beside it, so nothing is lost and no sum overflows into an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST_EXACT = 1e15
# Room for 10^14 of the largest amounts once summed.
MONEY_TYPE = "decimal(28,9)"


def to_money(c: Column | str) -> Column:
    """A double amount as an exact decimal; NULL for amounts that are too large for it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.abs(col) < LARGEST_EXACT, col).try_cast(MONEY_TYPE)


def exact_sum(c: Column | str) -> Column:
    """Sum of a double amount column, as a double; NULL if there is no amount."""
    col = F.col(c) if isinstance(c, str) else c
    exact = to_money(col)
    beside = F.sum(col - F.coalesce(exact.cast("double"), F.lit(0.0)))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + beside


def mean_of_sum(total: Column, count: Column) -> Column:
    """Mean from a total and a non-NULL count."""
    return F.when(count > 0, total / count)


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Round half away from zero at ``scale`` decimals, returning a double.

    Decimal inputs are rounded exactly; doubles are rounded on their shortest
    decimal representation, which is Spark's ``round``.
    """
    return F.round(c, scale).cast("double")
