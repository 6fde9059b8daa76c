"""Exact decimal arithmetic for ledger amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schemas import MONEY, TOTAL

CREDIT = "CREDIT"
DEBIT = "DEBIT"


def signed(amount: Column, direction: Column) -> Column:
    """Amount as posted: positive for exactly 'CREDIT', negated for exactly
    'DEBIT', 0.00 for any other direction. A NULL amount stays NULL under
    CREDIT or DEBIT."""
    return (
        F.when(direction == F.lit(CREDIT), amount)
        .when(direction == F.lit(DEBIT), -amount)
        .otherwise(F.lit(0).cast(MONEY))
        .cast(MONEY)
    )


def total(amount: Column) -> Column:
    """Sum skipping NULLs, as DECIMAL(38,2)."""
    return F.sum(amount).cast(TOTAL)


def total_or_zero(amount: Column) -> Column:
    """Sum skipping NULLs, 0.00 when nothing is summed."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def cents(amount: Column) -> Column:
    """Aggregate: sum of the amounts in whole cents, as DECIMAL(38,0)."""
    return F.sum(amount * F.lit(100)).cast("decimal(38,0)")


def rounded_mean(cents_sum: str, count: str) -> Column:
    """Mean in money units from a cents sum and a count of non-NULL values,
    rounded half away from zero to cents; NULL when the count is zero.

    Spark's ``avg`` on decimals keeps six places before any later rounding, so
    ``round(avg(x), 2)`` can round twice (10,000 x 1.01 and 10,001 x 1.00 give
    1.01 instead of 1.00). With ``c`` cents over ``n`` values the correctly
    rounded mean is ``sign(c) * ((2|c| + n) div 2n)`` cents, all in integers.
    """
    magnitude = F.expr(f"(abs({cents_sum}) * 2 + {count}) div ({count} * 2)")
    signed_cents = F.when(F.col(cents_sum) < 0, -magnitude).otherwise(magnitude)
    return F.when(
        F.col(count) > 0, (signed_cents.cast("decimal(38,0)") / F.lit(100)).cast(MONEY)
    )
