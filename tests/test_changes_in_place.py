"""Changes to stored data that leave the rest alone: deliveries into the fact and
erased customers, each also after a stop. Names and addresses are made up for the tests."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from tallystar.plans import deliveries, dimensions, erasure, fact as factmod, refresh
from tallystar.sources import lake
from tallystar.sources.partitions import replace_partitions, restore_partitions
from tallystar.sources.tables import OPERATIONAL_TABLES, STAGED_EVENTS, read_table
from tests.conftest import as_multiset, tables_dir


@pytest.fixture(params=["sf0.001", "odd"])
def staged(spark, data_root, request):
    return read_table(spark, tables_dir(data_root, request.param), STAGED_EVENTS)


def test_a_delivery_gives_the_tables_of_a_full_load(spark, staged, tmp_path, monkeypatch):
    namespace = f"months_{uuid.uuid4().hex[:8]}"
    factmod.ensure_namespace(spark, namespace, str(tmp_path))
    month = F.coalesce(F.substring("event_date", 1, 7), F.lit(""))
    first = staged.where(month != "2026-06")
    moved = {"invoice_date": F.lit(None).cast("string"), "event_date": F.lit(None).cast("string"), "total_amount": F.lit(None).cast("double")}
    corrected = first.where((month == "2026-05") & (F.col("invoice_id") % 2 == 0)).withColumns({**moved, "user_id": F.col("user_id") + 1})
    # One month is emptied by the delivery, and one row of another has a new buyer.
    emptied = first.where(month == "2019-03").withColumns(moved)
    delivery = staged.where(month == "2026-06").unionByName(corrected).unionByName(emptied)
    deliveries.load_by_month(spark, first, namespace)
    files = lambda: {os.path.join(d, f) for d, _, found in os.walk(tmp_path / "fact_user_events-months") for f in found if f.endswith(".parquet")}
    before = files()

    # The first try stops once the fact is written, before the dimensions follow.
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(deliveries, "follow_fact", stop)
        deliveries.take_delivery(spark, delivery, namespace)
    months = deliveries.take_delivery(spark, delivery, namespace)
    written = {f.split("event_month=")[1].split("/")[0] for f in files() - before}
    assert written <= {"2026-06", "2026-05", "2019-03", "undated"} and months == ["2026-06", "undated"]

    ids = [r[0] for r in delivery.select("event_id").distinct().collect()]
    current = first.where(~F.col("event_id").isin(ids)).unionByName(delivery)
    fact = factmod.fact_rows(current)
    table = lambda name: spark.table(f"{namespace}.{name}")
    assert as_multiset(table("fact_user_events").drop("event_month").collect()) == as_multiset(fact.collect())
    for name in ("dim_user", "dim_track", "dim_date"):
        assert as_multiset(table(name).collect()) == as_multiset(getattr(dimensions, name)(fact).collect()), name
    assert as_multiset(table(factmod.REJECT_TABLE).collect()) == as_multiset(factmod.fact_rejects(current).collect())


def test_a_partition_lost_in_a_stop_is_put_back(spark, tmp_path):
    root = str(tmp_path / "data")
    rows = lambda *pairs: spark.createDataFrame(pairs, "id long, day string")
    replace_partitions(rows((1, "a"), (2, "b")), root, "day")
    replace_partitions(rows((3, "b")), root, "day")
    read = lambda: sorted(tuple(r) for r in spark.read.parquet(root).collect())
    assert read() == [(1, "a"), (3, "b")]
    # As if the process had died after removing the old partition.
    os.makedirs(f"{root}/.spark-staging-1")
    shutil.move(f"{root}/day=b", f"{root}/.spark-staging-1/day=b")
    assert read() == [(1, "a")]
    assert restore_partitions(spark, root) == ["day=b"] and restore_partitions(spark, root) == []
    assert read() == [(1, "a"), (3, "b")]


def test_ids_to_erase_are_worked_out_once(spark, tmp_path):
    root, read = str(tmp_path / "lake"), spark.sparkContext.accumulator(0)
    customers = spark.createDataFrame([(i, "made up") for i in range(20)], "CustomerId long, City string")
    for day in ("2026-07-01", "2026-07-02"):
        lake.write_snapshot(customers, root, lake.RAW, "store_customer", day)

    @F.udf("long")
    def seen(i):
        read.add(1)
        return i

    gone = spark.range(3).select(seen("id").alias("CustomerId"))
    assert {r.changed_rows for r in erasure.erase_customers(spark, root, gone).collect()} == {3}
    # Once for the null check and once for the value at most, whatever the number of snapshots.
    assert read.value <= 6


def test_erased_customers_leave_only_their_sales(spark, data_root, tmp_path):
    folder, root = tables_dir(data_root, "odd"), str(tmp_path / "lake")
    for day in ("2026-07-01", "2026-07-02"):
        for name in OPERATIONAL_TABLES:
            lake.write_snapshot(read_table(spark, folder, name), root, lake.RAW, name, day)
        refresh.build_silver(spark, root, day)
    namespace = f"erased_{uuid.uuid4().hex[:8]}"
    factmod.ensure_namespace(spark, namespace, str(tmp_path / "tables"))
    read = lambda layer, name: lake.read_snapshot(spark, root, layer, name, "2026-07-01")
    customers, invoices, events = read("raw", "store_customer"), read("raw", "invoice"), read("cleaned", "user_events")
    gone = read_table(spark, folder, "store_customer").where("CustomerId % 10 = 1").select("CustomerId")
    ids = {r[0] for r in gone.collect()}
    erased = lambda df, key: df.where(F.col(key).isin(*ids)).count()
    total = lambda df: df.agg(F.sum(F.col("total_amount").cast("decimal(18,6)"))).first()[0]
    counts = [(erased(df, key), df.count()) for df, key in ((customers, "CustomerId"), (invoices, "CustomerId"), (events, "user_id"))]
    untouched = F.col("CustomerId").isNotNull() & ~F.col("CustomerId").isin(*ids)
    kept_invoices, revenue = as_multiset(invoices.where(untouched).collect()), total(events)
    # A stop after an old snapshot was removed, when the new one was complete.
    os.makedirs(f"{root}/raw/invoice/.spark-staging-7")
    shutil.move(f"{root}/raw/invoice/run_date=2026-07-02", f"{root}/raw/invoice/.spark-staging-7/run_date=2026-07-02")

    report = {r.path: (r.changed_rows, r.rows) for r in erasure.erase_customers(spark, root, gone, namespace).collect()}
    assert len(report) == 18
    for day in ("2026-07-01", "2026-07-02"):
        of = lambda path: report[f"{path}/run_date={day}"]
        assert of("raw/store_customer") == (counts[0][0], counts[0][1] - counts[0][0])
        assert of("raw/invoice") == counts[1]
        assert of("cleaned/user_events") == counts[2]
        assert of("raw/track")[0] == 0
    after = read("cleaned", "user_events")
    assert after.schema == events.schema and erased(after, "user_id") == 0
    assert total(after) == revenue
    assert as_multiset(read("raw", "invoice").where("CustomerId is not null").collect()) == kept_invoices
    assert spark.table(f"{namespace}.fact_user_events").where(F.col("user_id").isin(*ids)).count() == 0
    again = erasure.erase_customers(spark, root, gone, namespace)
    assert again.agg(F.sum("changed_rows")).first()[0] == 0
