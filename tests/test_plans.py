"""Plans that have no single SQL statement: estimates, the merge, the lake,
the catalog listing and the streams. Each is checked against a brute-force
or exact version computed here."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from tallystar import jobs
from tallystar.plans import curate, dimensions, fact as factmod, refresh
from tallystar.session import scratch_dir
from tallystar.sources import catalog, lake
from tallystar.sources.tables import OPERATIONAL_TABLES, STAGED_EVENTS, read_table
from tallystar import streaming
from tests.conftest import as_multiset, tables_dir


def _fact(spark, folder):
    return factmod.fact_rows(read_table(spark, folder, STAGED_EVENTS))


def test_estimates_within_five_percent(spark, data_root):
    folder = tables_dir(data_root, "sf0.01")
    fact = _fact(spark, folder)
    exact = {r[0]: r[1] for r in fact.groupBy("track_id").agg(F.count_distinct("invoice_id")).collect()}
    est = {r[0]: r[1] for r in jobs.approx_orders_per_track(spark, folder).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v and float(est[k]).is_integer()
    exact_users = {(r[0], r[1]): r[2] for r in jobs.active_users_by_month(spark, folder).collect()}
    est_users = {(r[0], r[1]): r[2] for r in jobs.approx_active_users_by_month(spark, folder).collect()}
    assert set(est_users) == set(exact_users)
    for k, v in exact_users.items():
        assert abs(est_users[k] - v) <= 0.05 * v


def test_merge_by_key_against_brute_force(spark):
    current = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c")], "event_id long, v string")
    incoming = spark.createDataFrame([(2, "B"), (4, "d"), (4, "d")], "event_id long, v string")
    got = factmod.merge_by_key(current, incoming).collect()
    inc = [(2, "B"), (4, "d"), (4, "d")]
    keys = {k for k, _ in inc}
    want = [r for r in [(1, "a"), (2, "b"), (2, "b"), (3, "c")] if r[0] not in keys] + inc
    assert as_multiset(got) == as_multiset(want)


def test_merge_into_table_replaces_delivered_ids(spark, data_root):
    folder = tables_dir(data_root, "sf0.001")
    fact = _fact(spark, folder)
    ns = f"merge_{uuid.uuid4().hex[:8]}"
    factmod.ensure_namespace(spark, ns, scratch_dir(spark, "warehouse"))
    last = fact.agg(F.max("event_date")).first()[0]
    current = fact.where(F.col("event_date").isNull() | (F.col("event_date") < last))
    incoming = fact.where(F.col("event_date") >= last - dt.timedelta(days=3))
    factmod.replace_table(current, ns, factmod.FACT_TABLE)
    merged = factmod.merge_into_table(spark, incoming, ns, factmod.FACT_TABLE)
    assert as_multiset(merged.collect()) == as_multiset(fact.collect())


def test_snapshots_by_date_and_rerun(spark, data_root):
    folder = tables_dir(data_root, "sf0.001")
    root = scratch_dir(spark, "lake")
    day1, day2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    staged = read_table(spark, folder, STAGED_EVENTS)
    lake.write_snapshot(staged.limit(10).withColumn("extra", F.lit(1)), root, lake.CLEANED, "x", day1)
    lake.write_snapshot(staged, root, lake.CLEANED, "x", day2)
    lake.write_snapshot(staged, root, lake.CLEANED, "x", day2)
    back = lake.read_snapshot(spark, root, lake.CLEANED, "x", day2)
    assert back.columns == staged.columns
    assert as_multiset(back.collect()) == as_multiset(staged.collect())
    assert lake.read_snapshot(spark, root, lake.CLEANED, "x", day1).count() == 10


def test_scan_prefix_reads_nested_files_only(spark, data_root):
    folder = tables_dir(data_root, "sf0.001")
    location = scratch_dir(spark, "stage")
    staged = read_table(spark, folder, STAGED_EVENTS)
    staged.where(F.col("event_id") % 2 == 0).write.parquet(f"{location}/p/a")
    staged.where(F.col("event_id") % 2 == 1).write.parquet(f"{location}/p/b/c")
    staged.limit(3).write.parquet(f"{location}/q")
    got = lake.scan_prefix(spark, location, "p")
    assert got.schema == staged.schema
    assert as_multiset(got.collect()) == as_multiset(staged.collect())


def test_publish_copies_snapshots_and_keeps_other_data(spark, data_root):
    folder = tables_dir(data_root, "sf0.001")
    root, dest = scratch_dir(spark, "lake"), scratch_dir(spark, "remote")
    ns = catalog.register_source(spark, folder, f"src_{uuid.uuid4().hex[:8]}", scratch_dir(spark, "src"), OPERATIONAL_TABLES)
    refresh.land_source_snapshot(spark, ns, root, "2026-07-01")
    spark.range(4).write.parquet(f"{dest}/keep/me")
    first = {r.path: r.rows for r in lake.publish_lake(spark, root, dest).collect()}
    second = {r.path: r.rows for r in lake.publish_lake(spark, root, dest).collect()}
    assert first == second
    assert set(first) == {f"raw/{t}/run_date=2026-07-01" for t in OPERATIONAL_TABLES}
    for t in OPERATIONAL_TABLES:
        assert first[f"raw/{t}/run_date=2026-07-01"] == read_table(spark, folder, t).count()
    assert spark.read.parquet(f"{dest}/keep/me").count() == 4


def test_source_listing_skips_views_and_system_tables(spark, data_root):
    folder = tables_dir(data_root, "sf0.001")
    ns = catalog.register_source(spark, folder, f"src_{uuid.uuid4().hex[:8]}", scratch_dir(spark, "src"), OPERATIONAL_TABLES)
    spark.sql(f"CREATE VIEW {ns}.recent_invoices AS SELECT * FROM {ns}.invoice")
    spark.sql(f"CREATE TABLE {ns}.SQLITE_sequence (name string, seq long) USING parquet")
    spark.sql(f"CREATE TABLE {ns}.empty_table (a long) USING parquet")
    names = sorted(r.table_name for r in catalog.list_source_tables(spark, ns).collect())
    assert names == sorted(OPERATIONAL_TABLES + ["empty_table"])


def test_refresh_twice_gives_same_tables(spark, data_root):
    folder = tables_dir(data_root, "sf0.001")
    ns = catalog.register_source(spark, folder, f"src_{uuid.uuid4().hex[:8]}", scratch_dir(spark, "src"), OPERATIONAL_TABLES)
    root = scratch_dir(spark, "lake")
    star = f"star_{uuid.uuid4().hex[:8]}"
    factmod.ensure_namespace(spark, star, scratch_dir(spark, "warehouse"))
    first = sorted(tuple(r) for r in refresh.refresh_star_schema(spark, ns, root, star, "2026-07-01").collect())
    fact1 = as_multiset(spark.table(f"{star}.fact_user_events").collect())
    second = sorted(tuple(r) for r in refresh.refresh_star_schema(spark, ns, root, star, "2026-07-01").collect())
    assert first == second
    assert as_multiset(spark.table(f"{star}.fact_user_events").collect()) == fact1
    silver = curate.user_events({n: read_table(spark, folder, n) for n in curate.SOURCES})
    counts = dict(((layer, name), rows) for layer, name, rows in first)
    assert counts[("silver", "user_events")] == silver.count()
    assert counts[("gold", "dim_user")] == dimensions.dim_user(factmod.fact_rows(silver)).count()


def test_fact_stream_resumes_without_repeats(spark, data_root):
    folder = tables_dir(data_root, "sf0.001")
    place = {"stream_root": scratch_dir(spark, "stream"), "namespace": f"stream_{uuid.uuid4().hex[:8]}"}
    first = jobs.stream_fact_append(spark, folder, **place).count()
    again = {"fact": jobs.stream_fact_append(spark, folder, **place)}
    again["rejects"] = spark.table(f"{place['namespace']}.{factmod.REJECT_TABLE}")
    batch = _fact(spark, folder)
    assert as_multiset(again["fact"].collect()) == as_multiset(batch.collect())
    assert first == again["fact"].count()
    assert again["rejects"].count() == factmod.fact_rejects(read_table(spark, folder, STAGED_EVENTS)).count()


def test_running_totals_match_batch(spark, data_root):
    folder = tables_dir(data_root, "sf0.001")
    staged_path = f"{folder}/{STAGED_EVENTS}.parquet"
    out = scratch_dir(spark, "stream")
    got = streaming.track_revenue(spark, staged_path, out).collect()
    fact = _fact(spark, folder)
    want = fact.groupBy("track_id").agg(
        F.sum(F.col("total_amount").cast("decimal(18,6)")).cast("double"), F.count(F.lit(1))
    ).collect()
    assert as_multiset(got) == as_multiset(want)
    again = streaming.track_revenue(spark, staged_path, out).collect()
    assert as_multiset(again) == as_multiset(want)


def test_a_table_is_replaced_after_a_merge_and_beside_leftovers(spark):
    namespace = f"swap_{uuid.uuid4().hex[:8]}"
    location = scratch_dir(spark, "swap")
    factmod.ensure_namespace(spark, namespace, location)
    rows = lambda *ids: spark.createDataFrame([(i, f"row {i}") for i in ids], "event_id long, name string")
    # What a write that was stopped half-way leaves behind.
    rows(9).write.parquet(f"{location}/facts")
    ids = lambda df: sorted(r.event_id for r in df.collect())
    assert ids(factmod.replace_table(rows(1, 2), namespace, "facts")) == [1, 2]
    assert ids(factmod.merge_into_table(spark, rows(2, 3), namespace, "facts")) == [1, 2, 3]
    assert ids(factmod.replace_table(rows(4), namespace, "facts")) == [4]
    wider = rows(5).withColumn("more", F.lit(1))
    assert factmod.replace_table(wider, namespace, "facts").columns == ["event_id", "name", "more"]


def test_folders_with_text_and_timestamp_dates_load_together(spark):
    root = scratch_dir(spark, "mixed")
    good = "2024-01-02 03:04:05"
    spark.createDataFrame([("1", good), ("abc", good), ("2", "junk")], "event_id string, invoice_date string").write.parquet(f"{root}/a")
    spark.createDataFrame([(3, dt.datetime(2024, 1, 2))], "event_id long, invoice_date timestamp_ntz").write.parquet(f"{root}/b")
    converted = factmod.read_by_name(spark, [f"{root}/a", f"{root}/b"])
    rejects = {(r.event_id, r.invoice_date) for r in factmod.fact_rejects_of(converted).collect()}
    assert rejects == {(None, good), (2, "junk")}


def test_a_stream_in_several_batches_goes_on_where_it_stopped(spark):
    landing, out = scratch_dir(spark, "landing"), scratch_dir(spark, "stream")
    line = "InvoiceLineId long, InvoiceId long, TrackId long, UnitPrice double, Quantity long"
    invoice = spark.createDataFrame([(1, 7), (2, 8)], "InvoiceId long, CustomerId long")
    arrive = lambda *rows: spark.createDataFrame(rows, line).coalesce(1).write.mode("append").parquet(landing)
    totals = lambda: sorted(map(tuple, streaming.customer_spend(spark, landing, invoice, out, files_per_batch=1).collect()))
    arrive((1, 1, 5, 2.0, None))
    arrive((2, 1, 5, 4.0, 1))
    arrive((3, 2, 5, None, 1))
    assert totals() == [(7, 6.0, 2, False), (8, 0.0, 1, True)]
    arrive((4, 2, 5, 1.5, 2))
    assert totals() == [(7, 6.0, 2, False), (8, 3.0, 2, True)]


def test_a_job_given_the_same_place_replaces_what_it_wrote(spark, data_root):
    folder, root = tables_dir(data_root, "sf0.001"), scratch_dir(spark, "lake")
    first = jobs.build_user_events(spark, folder, lake_root=root).count()
    assert jobs.build_user_events(spark, folder, lake_root=root).count() == first
    place = f"named_{uuid.uuid4().hex[:8]}"
    users = jobs.build_dim_user(spark, folder, namespace=place).count()
    assert jobs.build_dim_user(spark, folder, namespace=place).count() == users == spark.table(f"{place}.dim_user").count()


def test_a_stream_adds_to_a_loaded_fact(spark, data_root):
    folder, landing, out = tables_dir(data_root, "sf0.001"), scratch_dir(spark, "landing"), scratch_dir(spark, "stream")
    staged = read_table(spark, folder, STAGED_EVENTS)
    even = F.col("event_id") % 2 == 0
    place = f"appended_{uuid.uuid4().hex[:8]}"
    factmod.ensure_namespace(spark, place, scratch_dir(spark, "warehouse"))
    factmod.load_fact(spark, staged.where(even), place)
    staged.where(~even).repartition(3).write.parquet(landing)
    stream = lambda: streaming.fact_append(spark, landing, out, place, files_per_batch=1)
    stream()
    # As if the stream had stopped after writing its last batch and before noting that it is done.
    last = max(f for f in os.listdir(f"{out}/_checkpoints/fact/commits") if f.isdigit())
    for name in (last, f".{last}.crc"):
        os.remove(f"{out}/_checkpoints/fact/commits/{name}")
    tables = stream()
    assert as_multiset(tables["fact"].collect()) == as_multiset(_fact(spark, folder).collect())
    assert as_multiset(tables["rejects"].collect()) == as_multiset(factmod.fact_rejects(staged).collect())


def test_reruns_leave_one_version_of_each_table_and_no_intermediates(spark, data_root, tmp_path):
    folder, namespace = tables_dir(data_root, "sf0.001"), f"once_{uuid.uuid4().hex[:8]}"
    factmod.ensure_namespace(spark, namespace, str(tmp_path / "tables"))
    scratch = f"{spark.conf.get('spark.checkpoint.dir')}/tallystar"
    before = {f for f in os.listdir(scratch) if not f.startswith("source")}
    for _ in range(2):
        jobs.publish_reports(spark, folder, lake_root=str(tmp_path / "lake"), namespace=namespace)
    assert {f for f in os.listdir(scratch) if not f.startswith("source")} == before
    for table in os.listdir(tmp_path / "tables"):
        assert len(os.listdir(tmp_path / "tables" / table)) == 1, table
