"""Jobs that depend on what is stored already: damaged files, snapshots of several
dates, published copies and a refresh that stopped. Customers are made up for the tests."""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallystar import jobs
from tallystar.operators.fingerprint import fingerprint
from tallystar.plans import fact as factmod, history, refresh
from tallystar.sources import catalog, lake
from tallystar.sources.tables import OPERATIONAL_TABLES, STAGED_EVENTS, read_table
from tests.conftest import as_multiset, tables_dir


@pytest.fixture
def namespace(spark, tmp_path):
    name = f"state_{uuid.uuid4().hex[:8]}"
    factmod.ensure_namespace(spark, name, str(tmp_path / "tables"))
    return name


def test_fingerprints_see_values_and_copies_but_no_order(spark):
    rows = lambda *pairs: spark.createDataFrame(pairs, "a string, b string")
    same = fingerprint(rows(("x", None), ("y", "z"), ("y", "z")))
    assert same == fingerprint(rows(("y", "z"), ("x", None), ("y", "z")).repartition(3))
    for other in [(("x", None), ("y", "z")), ((None, "x"), ("y", "z"), ("y", "z")), (("x", ""), ("y", "z"), ("y", "z"))]:
        assert fingerprint(rows(*other)) != same
    assert fingerprint(rows(("x", "y")).limit(0)) != fingerprint(rows(("x", "y")).limit(0).drop("b"))


def test_only_new_and_changed_snapshots_are_published(spark, tmp_path):
    root, copy = str(tmp_path / "lake"), str(tmp_path / "copy")
    for i, name in enumerate("abc"):
        lake.write_snapshot(spark.range(10 + i), root, "raw", name, "2026-07-01")
    lake.write_snapshot(spark.range(10).repartition(3), copy, "raw", "a", "2026-07-01")
    lake.write_snapshot(spark.range(9), copy, "raw", "b", "2026-07-01")
    kept = set((tmp_path / "copy/raw/a").rglob("*.parquet"))
    report = lambda: {r.path.split("/")[1]: (r.status, r.rows) for r in lake.publish_changes(spark, root, copy).collect()}
    assert report() == {"a": ("unchanged", 10), "b": ("changed", 11), "c": ("new", 12)}
    assert set((tmp_path / "copy/raw/a").rglob("*.parquet")) == kept
    assert {status for status, _ in report().values()} == {"unchanged"}


def test_snapshots_of_other_lengths_are_changed_without_comparing_rows(spark, tmp_path, monkeypatch):
    root, copy = str(tmp_path / "lake"), str(tmp_path / "copy")
    for folder, rows in ((root, 10), (copy, 9)):
        lake.write_snapshot(spark.range(rows), folder, "raw", "a", "2026-07-01")
    monkeypatch.setattr(lake, "fingerprint", lambda _: pytest.fail("rows were read"))
    assert [(r.status, r.rows) for r in lake.publish_changes(spark, root, copy).collect()] == [("changed", 10)]


def test_history_gives_back_every_snapshot(spark, tmp_path):
    root = str(tmp_path)
    layout = "CustomerId long, Country string, City string, SupportRepId long, Phone string"
    days = {
        "2026-07-01": [(1, "USA", "A", 1, "1"), (2, None, None, None, "1"), (3, "USA", "A", 1, "1")],
        "2026-07-02": [(1, "USA", "B", 1, "2"), (2, None, None, None, "2"), (2, None, None, None, "2")],
        "2026-07-05": [(1, "USA", "A", 1, "3"), (2, None, None, 4, "3"), (3, "USA", "A", 1, "3")],
    }
    for day, rows in days.items():
        lake.write_snapshot(spark.createDataFrame(rows, layout), root, lake.RAW, "store_customer", day)
    spans = [(r.customer_id, str(r.valid_from), r.valid_to and str(r.valid_to), r.country, r.city, r.support_rep_id) for r in history.customer_history(spark, root).collect()]
    for day, rows in days.items():
        held = [(s[0], *s[3:]) for s in spans if s[1] <= day and (s[2] is None or s[2] > day)]
        assert sorted(held, key=repr) == sorted({r[:4] for r in rows}, key=repr)
    assert len(spans) == 7 and (1, "2026-07-01", "2026-07-02", "USA", "A", 1) in spans


def test_a_refresh_goes_on_where_it_stopped(spark, data_root, namespace, tmp_path, monkeypatch):
    folder, root = tables_dir(data_root, "sf0.001"), str(tmp_path / "lake")
    source = catalog.register_source(spark, folder, f"src_{uuid.uuid4().hex[:8]}", str(tmp_path / "source"), OPERATIONAL_TABLES)
    run = lambda: {r.table_name: r.action for r in refresh.resume_refresh(spark, source, root, namespace, "2026-07-01").collect()}

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(refresh, "load_fact", stop)
        run()
    tables = ["fact_user_events", "dim_user", "dim_date", "dim_track"]
    assert {name for name, action in run().items() if action == "written"} == set(tables)
    assert set(run().values()) == {"kept"}
    # Another run date takes the fact over, so it has to be written again for the first one.
    refresh.resume_refresh(spark, source, root, namespace, "2026-07-02")
    assert {name for name, action in run().items() if action == "written"} == set(tables)
    clean = f"{namespace}_clean"
    factmod.ensure_namespace(spark, clean, str(tmp_path / "clean"))
    jobs.refresh_star_schema(spark, folder, lake_root=str(tmp_path / "other"), namespace=clean)
    for name in tables:
        assert as_multiset(spark.table(f"{namespace}.{name}").collect()) == as_multiset(spark.table(f"{clean}.{name}").collect())


def test_a_load_writes_rows_without_sorting_them_by_kind(spark, data_root, namespace, tmp_path):
    factmod.load_fact(spark, read_table(spark, tables_dir(data_root, "odd"), STAGED_EVENTS), namespace)
    assert spark.table(f"{namespace}.{factmod.REJECT_TABLE}").count() > 0
    # A write into one folder per kind of row would sort all rows of a task first.
    assert list((tmp_path / "tables").rglob("*.parquet")) and not list((tmp_path / "tables").rglob("*=*"))


@pytest.mark.parametrize("way", ["staging", "folders"])
def test_other_loads_do_not_sort_rows_by_kind_either(spark, data_root, namespace, tmp_path, way):
    staged = read_table(spark, tables_dir(data_root, "odd"), STAGED_EVENTS)
    if way == "staging":
        factmod.load_fact_via_staging(spark, staged, namespace)
    else:
        staged.write.parquet(str(tmp_path / "staged"))
        factmod.load_fact_folders(spark, [str(tmp_path / "staged")], namespace)
    assert spark.table(f"{namespace}.{factmod.REJECT_TABLE}").count() > 0
    assert list((tmp_path / "tables").rglob("*.parquet")) and not list((tmp_path / "tables").rglob("*=*"))


def test_one_pass_loads_the_fact_and_its_rejects(spark, namespace):
    # Made-up rows: the second has an impossible date; there is no invoice_date at all.
    good, bad = (1, "2024-02-29", 2.0), (2, "2024-02-30", 3.0)
    for rows in ([good, bad], [good], [bad], [], [good, bad, bad]):
        staged = spark.createDataFrame(rows, "Event_ID long, event_date string, quantity double")
        counts = factmod.load_fact(spark, staged, namespace)
        fact = spark.table(f"{namespace}.{factmod.FACT_TABLE}")
        rejects = spark.table(f"{namespace}.{factmod.REJECT_TABLE}")
        assert fact.schema.fieldNames() == factmod.fact_rows(staged).columns
        assert [r.event_id for r in fact.collect()] == [1] * rows.count(good)
        assert [tuple(r) for r in rejects.collect()] == [(2, None, "2024-02-30", ["event_date"])] * rows.count(bad)
        assert counts == {"loaded": rows.count(good), "rejected": rows.count(bad)}


def test_rising_ids_are_stored_as_differences(spark, tmp_path):
    folder = lake.write_snapshot(spark.range(0, 400_000, 1, 4), str(tmp_path), lake.RAW, "ids", "2026-07-01")
    size = sum(os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder) if name.endswith(".parquet"))
    assert size < 40_000
    assert spark.read.parquet(folder).agg(F.sum("id")).first()[0] == 399_999 * 200_000


def test_ids_of_orders_are_stored_as_differences(spark, tmp_path):
    lines = spark.range(0, 400_000, 1, 1).selectExpr("id div 4 as invoice_id")
    folder = lake.write_snapshot(lines, str(tmp_path), lake.CLEANED, "lines", "2026-07-01")
    footer = pq.ParquetFile(next(f"{folder}/{n}" for n in os.listdir(folder) if n.endswith(".parquet"))).metadata
    assert "DELTA_BINARY_PACKED" in footer.row_group(0).column(0).encodings
    assert not footer.row_group(0).column(0).has_dictionary_page
