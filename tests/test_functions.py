"""Column functions and the by-name conversion on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tallystar.functions import (
    composite_key,
    exact_sum,
    format_date_text,
    format_timestamp_text,
    is_weekend,
    iso_week_start,
    parse_datetime_text,
    threshold_flag,
)
from tallystar.operators.load import AmbiguousColumnError, convert_by_name
from tallystar.plans.dimensions import calendar_attributes
from tallystar.schemas import FACT_USER_EVENTS


def test_date_text_rules(spark):
    cases = [
        ("2024-03-05 10:11:12", dt.datetime(2024, 3, 5, 10, 11, 12)),
        ("2024-03-05T10:11:12", dt.datetime(2024, 3, 5, 10, 11, 12)),
        ("  2024-03-05 10:11:12.987654 ", dt.datetime(2024, 3, 5, 10, 11, 12, 987654)),
        ("2024-03-05", dt.datetime(2024, 3, 5)),
        ("\t2024-03-05T10:11:12\r\n", dt.datetime(2024, 3, 5, 10, 11, 12)),
        ("2024-03-05\u0000", None),
        ("2023-02-30 10:00:00", None),
        ("2024-13-01 09:15:00", None),
        ("0000-00-00 00:00:00", None),
        ("31/12/2023", None),
        ("N/A", None),
        ("", None),
        ("   ", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_datetime_text(F.col("s"))).collect()]
    assert got == [want for _, want in cases]


def test_formatting_drops_fraction_and_ignores_time_zone(spark):
    df = spark.createDataFrame([("2024-12-31 23:59:59.999",)], "s string").select(parse_datetime_text(F.col("s")).alias("ts"))
    row = df.select(format_timestamp_text(F.col("ts")), format_date_text(F.col("ts"))).first()
    assert tuple(row) == ("2024-12-31 23:59:59", "2024-12-31")


def test_composite_key_writes_plain_integers(spark):
    df = spark.createDataFrame([(12, 7.0), (5000000001, 252.0), (3, None), (-4, 9.0)], "a long, b double")
    got = [r[0] for r in df.select(composite_key(F.col("a"), F.col("b"))).collect()]
    assert got == ["12-7", "5000000001-252", None, "-4-9"]


def test_exact_sum_is_exact_to_the_cent(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(None,), (0.2,)] * 5, "x double")
    assert df.agg(exact_sum(F.col("x"))).first()[0] == 2.0
    empty = spark.createDataFrame([(None,)], "x double")
    assert empty.agg(exact_sum(F.col("x"))).first()[0] is None


def test_threshold_flag_is_strict_and_never_null(spark):
    df = spark.createDataFrame([(1, 4.99), (2, 5.0), (3, None), (None, 1.0)], "k long, t double")
    got = [r[0] for r in df.select(threshold_flag(F.col("k"), F.col("t"), 5.0)).collect()]
    assert got == [True, False, True, False]


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2024, 6, 30),)], "d date")
    rows = df.select(*calendar_attributes(F.col("d")), iso_week_start(F.col("d")).alias("monday")).collect()
    assert tuple(rows[0]) == (2021, 1, 1, "Friday", "Fri", 53, "January", "Jan", False, dt.date(2020, 12, 28))
    assert tuple(rows[1]) == (2024, 6, 30, "Sunday", "Sun", 26, "June", "Jun", True, dt.date(2024, 6, 24))
    assert df.select(is_weekend(F.lit(None).cast("date"))).first()[0] is False


def _staged(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_convert_by_name_matches_case_drops_extras_and_rejects(spark):
    schema = StructType(
        [
            StructField("EVENT_ID", LongType()),
            StructField("User_Id", DoubleType()),
            StructField("Quantity", DoubleType()),
            StructField("invoice_DATE", StringType()),
            StructField("event_date", StringType()),
            StructField("extra", StringType()),
        ]
    )
    rows = [
        (1, 2.5, 1.0, "2024-01-02 03:04:05", "2024-01-02", "x"),
        (2, -2.5, 2.0, " 2024-01-02 ", "2024-01-02", "x"),
        (3, None, 1.0, "N/A", None, "x"),
        (4, 7.0, 1.0, "", "2024-02-30", "x"),
        (5, None, None, None, None, None),
    ]
    out = convert_by_name(_staged(spark, rows, schema), FACT_USER_EVENTS).orderBy("event_id").collect()
    assert [r["user_id"] for r in out] == [3, -3, None, 7, None]
    assert [r["failed_columns"] for r in out] == [[], [], ["invoice_date"], ["event_date", "invoice_date"], []]
    assert out[1]["invoice_date"] == dt.datetime(2024, 1, 2)
    assert all(r["city"] is None for r in out)
    assert "extra" not in out[0].asDict()


def test_convert_by_name_refuses_ambiguous_columns(spark):
    df = spark.createDataFrame([(1, 2)], "event_id long, EVENT_ID long")
    with pytest.raises(AmbiguousColumnError):
        convert_by_name(df, FACT_USER_EVENTS)


def test_large_amounts_are_summed_exactly(spark):
    df = spark.createDataFrame([(999_999_999_999.25,), (1e12,), (3e15,), (float("nan"),), (None,)], "x double")
    assert df.agg(exact_sum(F.col("x"))).first()[0] == 999_999_999_999.25 + 1e12 + 3e15


def test_an_amount_too_large_to_sum_stops_the_job(spark):
    df = spark.createDataFrame([(1e30,)], "x double")
    with pytest.raises(Exception, match="too large"):
        df.agg(exact_sum(F.col("x"))).collect()
