"""The curated build on rows built here: lookups, repeats, defaults, the
trial flag and the refusals when an input is missing."""

from __future__ import annotations

import pytest

from tallystar.plans import curate


def _sources(spark, price_column="UnitPrice"):
    return {
        "invoice_line": spark.createDataFrame(
            [(1, 10, 100, 0.99, 2), (1, 10, 100, 0.99, 2), (2, 10, 101, 1.99, None), (3, 11, 999, 0.49, -1), (4, 12, 100, None, 1)],
            f"InvoiceLineId long, InvoiceId long, TrackId long, {price_column} double, Quantity long",
        ),
        "invoice": spark.createDataFrame(
            [(10, 7, " 2024-01-05 10:00:00.5 "), (11, None, "2024-02-30 10:00:00"), (12, 8, "2024-03-01T08:09:10")],
            "InvoiceId long, CustomerId long, InvoiceDate string",
        ),
        "store_customer": spark.createDataFrame([(7, "USA ", "Zürich"), (8, "usa", None)], "CustomerId long, Country string, City string"),
        "track": spark.createDataFrame([(100, 1000, 0.99), (101, None, 1.99)], "TrackId long, AlbumId long, UnitPrice double"),
        "album": spark.createDataFrame([(1000, 5)], "AlbumId long, ArtistId long"),
        # Artist 5 is listed twice, so its lines appear twice.
        "artist": spark.createDataFrame([(5, "A"), (5, "A")], "ArtistId long, Name string"),
    }


def test_rows_lookups_and_flag(spark):
    rows = sorted(curate.user_events(_sources(spark), materialize=False).collect(), key=lambda r: (r.event_id, r.total_amount or 0))
    assert [r.event_id for r in rows] == [1, 1, 1, 1, 2, 3, 4, 4]
    first = rows[0]
    assert (first.user_id, first.album_id, first.artist_id, first.unit_price, first.quantity) == (7, 1000, 5, 0.99, 2)
    assert (first.invoice_date, first.event_date, first.session_id, first.country, first.city) == (
        "2024-01-05 10:00:00", "2024-01-05", "10-7", "USA ", "Zürich")
    two = rows[4]
    assert (two.quantity, two.total_amount, two.album_id, two.artist_id) == (1, 1.99, None, None)
    three = rows[5]
    assert (three.user_id, three.session_id, three.invoice_date, three.is_trial_user, three.total_amount) == (None, None, None, False, -0.49)
    # User 7 spends 4 * 1.98 + 1.99 = 9.91, user 8 spends nothing (null price).
    assert {r.user_id: r.is_trial_user for r in rows} == {7: False, 8: True, None: False}
    assert rows[-1].invoice_date == "2024-03-01 08:09:10"


def test_materialized_build_gives_the_same_rows(spark):
    a = curate.user_events(_sources(spark), materialize=False).collect()
    b = curate.user_events(_sources(spark), materialize=True).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_large_catalog_gives_the_same_rows(spark, monkeypatch):
    a = curate.user_events(_sources(spark), materialize=True).collect()
    monkeypatch.setattr(curate, "BROADCAST_TRACKS", 0)
    b = curate.user_events(_sources(spark), materialize=True).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_lines_are_not_shuffled_to_find_their_tracks(spark, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        curate.user_events(_sources(spark), materialize=True).explain()
    finally:
        spark.conf.set(threshold, before)
    plan = capsys.readouterr().out
    assert "hashpartitioning(InvoiceId" in plan and "hashpartitioning(TrackId" not in plan


def test_threshold_parameter(spark):
    rows = curate.user_events(_sources(spark), trial_threshold=10.0, materialize=False).collect()
    assert {r.user_id: r.is_trial_user for r in rows} == {7: True, 8: True, None: False}


def test_missing_table_or_price_column_is_refused(spark):
    sources = _sources(spark)
    del sources["album"]
    with pytest.raises(curate.MissingSourceError):
        curate.user_events(sources)
    with pytest.raises(KeyError):
        curate.user_events(_sources(spark, price_column="Amount"), materialize=False)


def test_price_column_found_by_name_fragment(spark):
    rows = curate.user_events(_sources(spark, price_column="Line_UnitPrice"), materialize=False).collect()
    assert sorted(r.unit_price for r in rows if r.unit_price is not None)[0] == 0.49


def test_only_small_tables_are_stored_on_the_way(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(curate, "stored", lambda df, label: kept.append(df) or df)
    # Six lines of one invoice, so a table with a row per line has more than five.
    sources = _sources(spark)
    line = sources["invoice_line"].limit(1)
    for _ in range(6):
        sources["invoice_line"] = sources["invoice_line"].unionByName(line)
    assert curate.user_events(sources).count() == 20
    assert kept and all(df.count() <= 2 for df in kept)


def test_spend_counts_lines_as_often_as_lookups_repeat_them(spark):
    sources = _sources(spark)
    # Made-up customer 7 and invoice 10 are listed twice each.
    for name in ("store_customer", "invoice"):
        sources[name] = sources[name].unionByName(sources[name].limit(1))
    spend = {r.user_id: r.lifetime_spend for r in curate.lifetime_spend_by_user(curate.joined_events(sources)).collect()}
    assert spend[7] == 4 * 9.91
    for threshold, flag in ((4 * 9.91, False), (4 * 9.91 + 0.01, True)):
        assert {r.is_trial_user for r in curate.user_events(sources, threshold).where("user_id = 7").collect()} == {flag}
