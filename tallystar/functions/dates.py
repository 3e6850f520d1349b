"""Parsing and formatting of the date and time text found in invoices.

Operational invoices store their time as free text. Text is accepted only when,
after trimming white space, it reads ``yyyy-MM-dd`` optionally followed by a
separator and ``HH:mm:ss`` with an optional fraction, and names a real calendar
time. Everything else becomes null. Parsing goes to ``timestamp_ntz`` so that no
result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of date and time text, checked before any conversion. Casts skip
# white space at both ends themselves, which is far cheaper than trimming first.
_SPACE = r"[ \t\n\x0B\f\r]*"
DATETIME_SPACE_OR_T = rf"^{_SPACE}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]+)?)?{_SPACE}$"
DATETIME_SPACE_ONLY = DATETIME_SPACE_OR_T.replace("[ T]", " ")
DATE_ONLY = rf"^{_SPACE}[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_SPACE}$"


# The characters trimmed from date text: space, tab, line feed, vertical tab,
# form feed and carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).
    ``btrim`` with an explicit set stays in generated code, unlike a regex."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_datetime_text(c: Column, allow_t_separator: bool = True) -> Column:
    """Text to ``timestamp_ntz``; text of any other shape, or an impossible
    calendar time such as February 30th, gives null. A bare date is midnight."""
    shape = DATETIME_SPACE_OR_T if allow_t_separator else DATETIME_SPACE_ONLY
    return F.when(c.rlike(shape), c.try_cast("timestamp_ntz"))


def parse_date_text(c: Column) -> Column:
    """``yyyy-MM-dd`` text (trimmed) to a date; anything else gives null."""
    return F.when(c.rlike(DATE_ONLY), c.try_cast("date"))


def format_timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with any fraction of a second dropped, not rounded.

    Casting a ``timestamp_ntz`` to text is zone-free, unlike ``date_format``,
    which would pass through the session time zone."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def format_date_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of a timestamp or date."""
    return ts.cast("date").cast("string")
