"""Calendar attributes of a date, independent of locale and time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Sunday first, as Spark's dayofweek numbers them (1 = Sunday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
DAY_NAMES_SHORT = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
MONTH_NAMES_SHORT = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _pick(names: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index)


def day_name(d: Column) -> Column:
    return _pick(DAY_NAMES, F.dayofweek(d))


def day_name_short(d: Column) -> Column:
    return _pick(DAY_NAMES_SHORT, F.dayofweek(d))


def month_name(d: Column) -> Column:
    return _pick(MONTH_NAMES, F.month(d))


def month_short(d: Column) -> Column:
    return _pick(MONTH_NAMES_SHORT, F.month(d))


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday, false otherwise, never null for a date."""
    return F.coalesce(F.dayofweek(d).isin(1, 7), F.lit(False))


def iso_week_start(d: Column) -> Column:
    """The Monday that starts the ISO week of ``d``."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
