"""The states that customers went through, from the dated snapshots of the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.sources.lake import RAW

STATE = {"country": "Country", "city": "City", "support_rep_id": "SupportRepId"}


def customer_history(spark: SparkSession, lake_root: str) -> DataFrame:
    """One row per customer and unbroken series of run dates with the same country,
    city and support representative.

    ``valid_from`` is the first date of the series and ``valid_to`` the lake's next
    date after it, null if the series reaches the latest. A customer who is missing
    from a snapshot, or returns to an earlier state, gets a new row.

    Dates are numbered without gaps, and so are the dates of each state: both
    numbers rise together exactly as long as a series goes on."""
    landed = spark.read.parquet(f"{lake_root.rstrip('/')}/{RAW}/store_customer")
    dates = [r[0] for r in landed.select(F.col("run_date").cast("date")).distinct().orderBy(F.col("run_date").cast("date")).collect()]
    calendar = F.array(*map(F.lit, dates)) if dates else F.array().cast("array<date>")
    rows = landed.select(
        F.col("CustomerId").cast("long").alias("customer_id"),
        *[F.col(source).alias(name) for name, source in STATE.items()],
        F.array_position(calendar, F.col("run_date").cast("date")).alias("number"),
    ).distinct()
    same_state = Window.partitionBy("customer_id", *STATE).orderBy("number")
    series = rows.withColumn("series", F.col("number") - F.row_number().over(same_state))
    spans = series.groupBy("customer_id", *STATE, "series").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    return spans.select(
        "customer_id",
        F.get(calendar, (F.col("first") - 1).cast("int")).alias("valid_from"),
        F.get(calendar, F.col("last").cast("int")).alias("valid_to"),
        "country",
        "city",
        F.col("support_rep_id").cast("long").alias("support_rep_id"),
    )
