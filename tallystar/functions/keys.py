"""Derived identifiers, amounts and flags of the curated layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(*parts: Column, sep: str = "-") -> Column:
    """Ids written as plain integers and joined by ``sep``; null if any part is
    null (unlike ``concat_ws``, which would skip it)."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(p.cast("bigint").cast("string"))
    return F.concat(*pieces)


def with_default(c: Column, value: object) -> Column:
    """Replace a missing value by ``value``; zero and negative values stay."""
    return F.coalesce(c, F.lit(value))


def line_amount(quantity: Column, price: Column) -> Column:
    """Quantity times the charged price, unrounded; null when the price is."""
    return quantity.cast("double") * price.cast("double")


def threshold_flag(key: Column, total: Column, threshold: float) -> Column:
    """True when ``key`` is present and its total is strictly below
    ``threshold``; a missing total counts as zero and the flag is never null."""
    return F.when(key.isNull(), F.lit(False)).otherwise(F.coalesce(total, F.lit(0)) < F.lit(threshold))
