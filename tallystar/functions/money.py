"""Exact money arithmetic.

Amounts are stored as doubles, whose sums depend on the order of addition and
so differ between runs, partitionings and engines. Each amount is read as a
fixed-point decimal with ``scale`` places, summed exactly, and the total comes
back as a double. Six places hold every price the store charges (including
half prices such as 0.495) without rounding a single line, so totals are exact
to the cent however the rows are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_PRECISION = 28
MONEY_SCALE = 6


def money(c: Column, scale: int = MONEY_SCALE) -> Column:
    """A double amount as a fixed-point decimal. NaN and infinities become null,
    so they cannot poison a sum; a finite amount that does not fit stops the
    job instead of going missing."""
    amount, kind = c.cast("double"), DecimalType(MONEY_PRECISION, scale)
    finite = F.abs(amount) < float("inf")
    too_large = F.raise_error(F.concat(F.lit("amount too large to sum: "), amount.cast("string"))).cast(kind)
    return F.when(finite, F.coalesce(amount.try_cast(kind), too_large))


def exact_sum(c: Column, scale: int = MONEY_SCALE) -> Column:
    """Sum of the non-null amounts, exact; null if all are null."""
    return F.sum(money(c, scale)).cast("double")


def exact_mean(c: Column, scale: int = MONEY_SCALE) -> Column:
    """Mean of the non-null amounts: the exact sum divided by their count."""
    return F.try_divide(exact_sum(c, scale), F.count(money(c, scale)).cast("double"))
