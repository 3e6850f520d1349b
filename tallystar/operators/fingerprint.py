"""Fingerprints that tell whether two tables hold the same rows in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame) -> str:
    """A text that is equal for tables with equal columns and equal rows.

    Each row is hashed twice and the hashes are added up, so neither the order of
    rows nor their split into files matters, while every value and every copy of a
    row does. Null differs from all values, and nulls in different columns differ."""
    columns = sorted(df.columns)
    values = [F.lit(""), *[F.col(f"`{c}`").isNull() for c in columns], *[F.col(f"`{c}`") for c in columns]]
    added = lambda hashed: F.coalesce(F.sum(hashed.cast("decimal(38,0)")), F.lit(0)).cast("string")
    first, second = F.xxhash64(*values), F.xxhash64(F.lit("second"), *values[::-1])
    layout = ",".join(f"{c}:{df.schema[c].dataType.simpleString()}" for c in columns)
    found = df.agg(F.concat_ws("-", F.count(F.lit(1)), added(first), added(second)).alias("rows")).first()["rows"]
    return f"{found} {layout}"
