"""User, date and track dimensions, derived from the fact table.

Every dimension comes from the fact, not from the source tables, so a customer
who never bought and a track that never sold have no row.

Plan shape, chosen for large data: each dimension is a grouped aggregate over
the fact, combined map-side before its shuffle, so a single large account or
best-selling track costs no more than any other key. Distinct invoices are found
apart from the sums: nearly every line is a new pair of track and invoice, so the
pairs are shuffled as ids alone. The calendar is generated as a
distributed range whose length is the span of event dates, not the number of
fact rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.calendar import day_name, day_name_short, is_weekend, month_name, month_short
from tallystar.functions.money import exact_mean, exact_sum, money
from tallystar.schemas import DIM_DATE, DIM_TRACK, DIM_USER

TRACK_KEYS = ["track_id", "album_id", "artist_id"]
# Days generated per calendar task; a span of any length is split into tasks of this size.
DAYS_PER_TASK = 100_000


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def dim_user(fact: DataFrame) -> DataFrame:
    """One row per user id of the fact (the null user included): activity
    dates, events, orders, spend, the mean line amount (per line, not per
    order), the greatest country and city taken independently, and whether any
    row was flagged as a trial user.

    Spark sorts its input to find the greatest text, so rows are first summed
    per place, which it does by hashing; only the sums are sorted."""
    amount = money(F.col("total_amount"))
    places = fact.groupBy("user_id", "country", "city").agg(
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
        F.count(F.lit(1)).alias("events"),
        F.sum(amount).alias("spend"),
        F.count(amount).alias("priced"),
        F.max("is_trial_user").alias("is_trial_user"),
    )
    orders = fact.groupBy("user_id").agg(F.count_distinct("invoice_id").alias("orders"))
    spend = F.sum("spend").cast("double")
    out = places.unionByName(orders, allowMissingColumns=True).groupBy("user_id").agg(
        F.min("first_event_date").alias("first_event_date"),
        F.max("last_event_date").alias("last_event_date"),
        F.sum("events").alias("total_events"),
        F.sum("orders").alias("total_orders"),
        spend.alias("total_spend"),
        F.try_divide(spend, F.sum("priced").cast("double")).alias("avg_order_value"),
        F.max("country").alias("country"),
        F.max("city").alias("city"),
        F.max("is_trial_user").alias("is_trial_user"),
    )
    return _typed(out, DIM_USER)


def dim_track(fact: DataFrame) -> DataFrame:
    """One row per (track, album, artist) of the fact, null keys grouping
    together: activity dates, events, orders, revenue and mean line revenue."""
    events = fact.select(*TRACK_KEYS, "event_date", "total_amount", F.lit(1).alias("event"))
    orders = fact.where("invoice_id is not null").select(*TRACK_KEYS, "invoice_id").distinct()
    out = events.unionByName(orders, allowMissingColumns=True).groupBy(*TRACK_KEYS).agg(
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
        F.count("event").alias("total_events"),
        F.count("invoice_id").alias("total_orders"),
        exact_sum(F.col("total_amount")).alias("total_revenue"),
        exact_mean(F.col("total_amount")).alias("avg_line_revenue"),
    )
    return _typed(out, DIM_TRACK)


def date_bounds(fact: DataFrame, column: str = "event_date") -> DataFrame:
    """One row: the least and greatest non-null date, both null when none."""
    return fact.agg(F.min(column).alias("min_date"), F.max(column).alias("max_date"))


def date_spine(fact: DataFrame, column: str = "event_date") -> DataFrame:
    """Every day from the fact's first to its last date, inclusive, whether or
    not anything sold; no rows when the fact has no dates.

    The two bounds are one aggregate row; the days are then a distributed
    range, so a long span is generated by many tasks instead of one."""
    spark = fact.sparkSession
    bounds = date_bounds(fact, column).first()
    lo, hi = bounds["min_date"], bounds["max_date"]
    if lo is None or hi is None:
        return spark.createDataFrame([], "date_key date")
    days = (hi - lo).days + 1
    parts = max(1, -(-days // DAYS_PER_TASK))
    start = _dt.date.isoformat(lo)
    return spark.range(0, days, 1, parts).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_key")
    )


def calendar_attributes(d: Column) -> list[Column]:
    """The calendar columns of the date dimension for the date ``d``."""
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        day_name(d).alias("day_name"),
        day_name_short(d).alias("day_name_short"),
        F.weekofyear(d).alias("week_of_year"),
        month_name(d).alias("month_name"),
        month_short(d).alias("month_short"),
        is_weekend(d).alias("is_weekend"),
    ]


def dim_date(fact: DataFrame) -> DataFrame:
    """The calendar spine with its attributes, in ascending date order."""
    spine = date_spine(fact)
    out = spine.select("date_key", *calendar_attributes(F.col("date_key")))
    return _typed(out, DIM_DATE).orderBy("date_key")
