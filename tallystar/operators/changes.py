"""Differences between two versions of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.sources.lake import RAW, read_snapshot
from tallystar.sources.tables import OPERATIONAL_TABLES


def row_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """``id``, ``change`` and ``changed_columns`` of every row that was added,
    removed or changed.

    Rows are matched by the first column of ``newer``. Null equals null, text
    compares exactly, and a column that only one version has counts as null in the
    other. Copies of a row are reduced to one before the join, so their number does
    not matter and a much repeated id is not a hot key."""
    key = newer.columns[0]
    columns = sorted({*older.columns, *newer.columns} - {key})

    def version(df: DataFrame) -> DataFrame:
        held = [(F.col(c) if c in df.columns else F.lit(None)).alias(c) for c in columns]
        return df.distinct().select(F.col(key).cast("long").alias("id"), F.struct(*held).alias("row"))

    a, b = version(older).alias("a"), version(newer).alias("b")
    differing = [F.when(~F.col(f"a.row.`{c}`").eqNullSafe(F.col(f"b.row.`{c}`")), F.lit(c)) for c in columns]
    changed = F.array_compact(F.array(*differing)) if columns else F.array().cast("array<string>")
    change = (
        F.when(F.col("a.row").isNull(), "added").when(F.col("b.row").isNull(), "removed").when(F.size("changed") > 0, "changed")
    )
    return (
        a.join(b, F.col("a.id") == F.col("b.id"), "full")
        .withColumn("changed", changed)
        .select(F.coalesce("a.id", "b.id").alias("id"), change.alias("change"), "changed")
        .where("change is not null")
        .select("id", "change", F.when(F.col("change") == "changed", F.col("changed")).alias("changed_columns"))
    )


def snapshot_changes(spark: SparkSession, lake_root: str, older, newer, tables: list[str] = OPERATIONAL_TABLES) -> DataFrame:
    """The row changes of every landed table between two run dates."""
    changes = [
        row_changes(*[read_snapshot(spark, lake_root, RAW, name, day) for day in (older, newer)]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    ]
    return reduce(DataFrame.unionAll, changes)
