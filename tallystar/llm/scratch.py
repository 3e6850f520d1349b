"""Intermediate tables that outlive the loss of an executor, and the key that leads back to a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.session import scratch_dir


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored table.

    Later steps read the files instead of repeating the work, and Spark knows
    the table's size when it plans their joins."""
    spark = df.sparkSession
    path = scratch_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A key of a document, by which results about it find its row again: its
    doc_id and two hashes of its text. Equal rows have equal keys."""
    return F.concat_ws("/", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"), F.hash("text").cast("string"))
