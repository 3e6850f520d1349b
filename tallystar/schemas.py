"""Declared layouts of the curated, fact and dimension tables.

The curated (silver) table and the fact share the same sixteen columns in the
same order; the silver layer keeps the two time columns as ISO text so that any
warehouse can read them, and the fact types them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FACT_USER_EVENTS = _struct(
    [
        ("event_id", LongType()),
        ("user_id", LongType()),
        ("event_type", StringType()),
        ("track_id", LongType()),
        ("album_id", LongType()),
        ("artist_id", LongType()),
        ("unit_price", DoubleType()),
        ("quantity", LongType()),
        ("total_amount", DoubleType()),
        ("invoice_id", LongType()),
        ("invoice_date", TimestampNTZType()),
        ("event_date", DateType()),
        ("country", StringType()),
        ("city", StringType()),
        ("session_id", StringType()),
        ("is_trial_user", BooleanType()),
    ]
)

USER_EVENTS = StructType(
    [
        StructField(f.name, StringType() if f.name in ("invoice_date", "event_date") else f.dataType, True)
        for f in FACT_USER_EVENTS.fields
    ]
)

FACT_REJECTS = _struct(
    [
        ("event_id", LongType()),
        ("invoice_date", StringType()),
        ("event_date", StringType()),
        ("failed_columns", ArrayType(StringType(), False)),
    ]
)

DIM_USER = _struct(
    [
        ("user_id", LongType()),
        ("first_event_date", DateType()),
        ("last_event_date", DateType()),
        ("total_events", LongType()),
        ("total_orders", LongType()),
        ("total_spend", DoubleType()),
        ("avg_order_value", DoubleType()),
        ("country", StringType()),
        ("city", StringType()),
        ("is_trial_user", BooleanType()),
    ]
)

DIM_DATE = _struct(
    [
        ("date_key", DateType()),
        ("year", IntegerType()),
        ("month", IntegerType()),
        ("day", IntegerType()),
        ("day_name", StringType()),
        ("day_name_short", StringType()),
        ("week_of_year", IntegerType()),
        ("month_name", StringType()),
        ("month_short", StringType()),
        ("is_weekend", BooleanType()),
    ]
)

DIM_TRACK = _struct(
    [
        ("track_id", LongType()),
        ("album_id", LongType()),
        ("artist_id", LongType()),
        ("first_event_date", DateType()),
        ("last_event_date", DateType()),
        ("total_events", LongType()),
        ("total_orders", LongType()),
        ("total_revenue", DoubleType()),
        ("avg_line_revenue", DoubleType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_USER_EVENTS.fields]
