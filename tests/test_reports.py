"""Reports and dimensions on a few made-up rows, with results worked by hand."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tallystar.operators import changes, quality
from tallystar.plans import affinity, dimensions, reports

FACT = (
    "user_id long, invoice_id long, track_id long, album_id long, artist_id long, total_amount double, "
    "event_date date, country string, city string, is_trial_user boolean"
)
JAN, FEB = dt.date(2024, 1, 6), dt.date(2024, 2, 7)  # a Saturday and a Wednesday


@pytest.fixture(scope="module")
def fact(spark):
    return spark.createDataFrame(
        [
            (1, 10, 5, 50, 500, 2.0, JAN, "Chile", "Arica", False),
            (1, 10, 5, 51, 500, 1.0, JAN, "Chile", "Arica", False),
            (1, 11, 6, 60, 600, None, FEB, "Austria", "Wien", True),
            # Undated: outside monthly reports, yet it settles the user's country.
            (1, 12, 6, 60, 600, 4.0, None, "Peru", None, False),
            (2, 13, 5, 50, 500, 0.5, FEB, None, None, None),
            (None, 14, 6, 60, 600, 8.0, FEB, "Chile", "Arica", None),
        ],
        FACT,
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_user_dimension_takes_country_and_city_from_different_rows(fact):
    got = {r.user_id: r for r in dimensions.dim_user(fact).collect()}
    assert set(got) == {1, 2, None}
    one = got[1]
    assert (one.country, one.city, one.is_trial_user) == ("Peru", "Wien", True)
    assert (one.first_event_date, one.last_event_date) == (JAN, FEB)
    assert (one.total_events, one.total_orders, one.total_spend) == (4, 3, 7.0)
    assert one.avg_order_value == pytest.approx(7 / 3)
    assert (got[2].country, got[2].is_trial_user, got[None].total_spend) == (None, None, 8.0)


def test_track_dimension_counts_each_order_once(fact):
    again = fact.where("invoice_id = 13").withColumn("total_amount", F.lit(None).cast("double"))
    got = {(r.track_id, r.album_id): r for r in dimensions.dim_track(fact.unionByName(again)).collect()}
    assert set(got) == {(5, 50), (5, 51), (6, 60)}
    one = got[5, 50]
    assert (one.total_events, one.total_orders, one.total_revenue, one.avg_line_revenue) == (3, 2, 2.5, 1.25)
    assert (one.first_event_date, one.last_event_date) == (JAN, FEB)


@pytest.mark.parametrize("dimension", [dimensions.dim_user, dimensions.dim_track])
def test_orders_are_counted_from_ids_alone(fact, capsys, dimension):
    dimension(fact).explain()
    by_invoice = re.findall(r"keys=\[[^\]]*invoice_id[^\]]*\], functions=\[(.*?)\]\)", capsys.readouterr().out)
    assert by_invoice and not any(by_invoice)


def test_revenue_follows_the_country_of_the_user(fact):
    assert rows(reports.revenue_by_month_country(fact)) == [
        (2024, 1, "January", "Peru", 3.0),
        (2024, 2, "February", None, 0.5),
        (2024, 2, "February", "Peru", None),
    ]
    assert rows(reports.revenue_by_country(fact)) == [("Peru", 7.0, 1, 4), (None, 0.5, 1, 1)]


def test_a_track_under_two_albums_counts_twice(fact):
    assert rows(reports.monthly_track_revenue(fact)) == [(2024, 1, 5, 6.0), (2024, 2, 6, 8.0), (2024, 2, 5, 1.0)]


def test_ties_in_a_top_list_go_to_the_smaller_id(spark, fact):
    tied = spark.createDataFrame([(i, "x", "y", 1.0) for i in (3, 1, 2)], "user_id long, country string, city string, total_spend double")
    assert [r[0] for r in rows(reports.top_users(tied, 2))] == [1, 2]


def test_weekend_revenue_leaves_undated_rows_out(fact):
    assert sorted(rows(reports.weekend_revenue(fact))) == [(False, 8.5, 3), (True, 3.0, 2)]


def test_retention_of_first_month_buyers(fact):
    assert sorted(rows(reports.cohort_retention(fact)), key=str) == [
        (dt.date(2024, 1, 1), 0, 1, 1, 1.0, 3.0),
        (dt.date(2024, 1, 1), 1, 1, 1, 1.0, None),
        (dt.date(2024, 2, 1), 0, 1, 1, 1.0, 0.5),
    ]


def test_late_invoices_across_a_block_border(spark):
    edge = reports.IDS_PER_BLOCK
    dates = [(edge - 1, "2024-03-01"), (edge, "2024-01-15"), (edge + 1, "2024-03-02"), (edge + 2, "junk"), (edge * 5, "2024-03-09")]
    invoice = spark.createDataFrame(dates, "InvoiceId long, InvoiceDate string")
    lines = spark.createDataFrame([(edge, 2.0, None), (edge, 2.0, None), (edge + 1, 9.0, 1)], "InvoiceId long, UnitPrice double, Quantity long")
    # Of the middle two of an even number of neighbours the earlier counts, so
    # the invoices beside the late one take its date as theirs.
    assert sorted(rows(reports.late_invoices_by_month(invoice, lines))) == [(2024, 1, 2, 0, 0.0), (2024, 3, 2, 1, 4.0)]


def test_copies_of_a_line_that_differ_in_one_null(spark):
    lines = spark.createDataFrame([(1, None), (1, None), (2, 5), (2, None), (3, 4), (3, 6), (4, 1)], "InvoiceLineId long, Quantity long")
    assert sorted(rows(quality.duplicate_lines(lines))) == [(1, 2, True), (2, 2, False), (3, 2, False)]


def test_country_spellings_fold_case_and_any_white_space(spark):
    names = ["Straße", "STRASSE", "Peru", " peru", "Chile"]
    customers = spark.createDataFrame([(n,) for n in names], "Country string")
    got = {(r.normalized, r.variant) for r in quality.country_spelling_variants(customers).collect()}
    assert got == {("strasse", "Straße"), ("strasse", "STRASSE"), ("peru", "Peru"), ("peru", " peru")}


def test_tracks_bought_together_count_orders_not_lines(spark):
    # Track 9 is only ever bought alone.
    bought = [(1, 1), (1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (4, 9), (None, 1), (1, None)]
    fact = spark.createDataFrame(bought, "invoice_id long, track_id long")
    assert sorted(rows(affinity.tracks_bought_together(fact, k=1))) == [
        (1, 1, 2, 2, pytest.approx(4 / 3)), (2, 1, 1, 2, pytest.approx(4 / 3)), (3, 1, 1, 1, pytest.approx(4 / 3))
    ]
    assert rows(affinity.tracks_bought_together(fact.limit(0))) == []


def test_equal_users_have_equal_scores(spark, fact):
    schema = "user_id long, invoice_id long, event_date date, total_amount double"
    spend = {1: 5.0, 2: 5.0, 3: 5.0, 4: 7.0, 5: None, 6: 9.0, 7: 8.0}
    table = spark.createDataFrame([*((u, u, JAN, s) for u, s in spend.items()), (8, 8, None, 1.0), (None, 9, FEB, 1.0)], schema)
    got = {r.user_id: r for r in affinity.user_rfm_scores(table).collect()}
    # Of seven users, those with less: 0 for user 5, 1 for users 1 to 3, then 4, 5 and 6.
    assert {u: r.monetary_score for u, r in got.items()} == {5: 1, 1: 1, 2: 1, 3: 1, 4: 3, 7: 4, 6: 5}
    assert {(r.recency_days, r.recency_score, r.frequency_score) for r in got.values()} == {(32, 1, 1)}
    assert rows(affinity.user_rfm_scores(table.limit(0))) == []


def test_changes_between_versions_of_a_table(spark):
    schema = "Id long, Name string, Price double"
    older = spark.createDataFrame([(1, "a", None), (2, "b", 1.0), (3, "c", 1.0), (3, "c", 1.0), (4, "d", None)], schema)
    newer = spark.createDataFrame([(1, "a", None), (2, "B", 2.0), (3, "c", 1.0), (5, None, None)], schema)
    assert sorted(rows(changes.row_changes(older, newer))) == [
        (2, "changed", ["Name", "Price"]), (4, "removed", None), (5, "added", None)
    ]
    without = newer.drop("Price").where("Id = 2")
    assert rows(changes.row_changes(older.where("Id = 2"), without)) == [(2, "changed", ["Name", "Price"])]


def test_stored_tracks_give_the_same_monthly_revenue_without_another_shuffle(fact, capsys):
    stored = reports.monthly_track_revenue(fact, dimensions.dim_track(fact))
    assert rows(stored) == rows(reports.monthly_track_revenue(fact)) and len(rows(stored)) == 3
    stored.explain()
    assert "Window" not in capsys.readouterr().out
