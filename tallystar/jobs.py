"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds one Parquet file (or folder) per table, named after the table:
the operational store's eight tables and the staged curated extract. Every
job reads those tables and returns a ``DataFrame``; jobs that write (snapshots,
catalog tables, stream outputs) return what they stored.

The typed fact is the staged extract converted by the fact loader; the
reports build the fact and its dimensions from it lazily, so Spark plans each
report as one job over the staged files.

Jobs that write take the place to write to: ``lake_root`` for snapshots,
``namespace`` for catalog tables, ``stream_root`` for a stream's output and
checkpoints. Given the same place again, a job replaces what it wrote there, and
a stream goes on where it stopped. Without one, each call takes a new place.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallystar import streaming
from tallystar.operators import changes, joins, quality
from tallystar.plans import affinity, curate, dimensions, fact as factmod, refresh, reports
from tallystar.session import scratch_dir, stored
from tallystar.sources import catalog, lake
from tallystar.sources.tables import OPERATIONAL_TABLES, STAGED_EVENTS, read_table, table_path

# The run date the jobs stamp on what they write when none is given.
DEFAULT_RUN_DATE = _dt.date(2026, 7, 1)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: _t(spark, data_dir, name) for name in curate.SOURCES}


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return factmod.fact_rows(_t(spark, data_dir, STAGED_EVENTS))


def _namespace(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:12]}"


def _source_namespace(spark: SparkSession, data_dir: str) -> str:
    location = scratch_dir(spark, "source")
    return catalog.register_source(spark, data_dir, _namespace("store"), location, OPERATIONAL_TABLES)


@contextmanager
def _source(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """The tables of ``data_dir`` as a catalog namespace, for the time of a landing."""
    namespace = _source_namespace(spark, data_dir)
    try:
        yield namespace
    finally:
        spark.sql(f"DROP NAMESPACE {catalog.quote(namespace)} CASCADE")


def _star_namespace(spark: SparkSession, given: str | None = None) -> str:
    if given:
        factmod.ensure_namespace(spark, given)
        return given
    name = _namespace("star")
    factmod.ensure_namespace(spark, name, scratch_dir(spark, "warehouse"))
    return name


# Curated layer and its pieces


def build_user_events(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, trial_threshold: float = 5.0, lake_root: str | None = None) -> DataFrame:
    """Land the sources for ``run_date``, build the curated table from that
    bronze date, write it as the silver snapshot and return the snapshot."""
    root = lake_root or scratch_dir(spark, "lake")
    with _source(spark, data_dir) as source:
        refresh.land_source_snapshot(spark, source, root, run_date)
    refresh.build_silver(spark, root, run_date, trial_threshold)
    return lake.read_snapshot(spark, root, lake.CLEANED, refresh.SILVER_DATASET, run_date)


def lines_with_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.lines_with_invoice(_t(spark, data_dir, "invoice_line"), _t(spark, data_dir, "invoice"))


def lines_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.lines_with_customer(
        _t(spark, data_dir, "invoice_line"), _t(spark, data_dir, "invoice"), _t(spark, data_dir, "store_customer")
    )


def lines_with_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.lines_with_track(_t(spark, data_dir, "invoice_line"), _t(spark, data_dir, "track"))


def lines_with_album(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.lines_with_album(_t(spark, data_dir, "invoice_line"), _t(spark, data_dir, "track"), _t(spark, data_dir, "album"))


def lines_with_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.lines_with_artist(
        _t(spark, data_dir, "invoice_line"), _t(spark, data_dir, "track"), _t(spark, data_dir, "album"), _t(spark, data_dir, "artist")
    )


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.line_amounts(_t(spark, data_dir, "invoice_line"))


def customer_lifetime_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.customer_lifetime_spend(curate.joined_events(_sources(spark, data_dir)))


def trial_user_flags(spark: SparkSession, data_dir: str, trial_threshold: float = 5.0) -> DataFrame:
    return curate.trial_user_flags(curate.joined_events(_sources(spark, data_dir)), trial_threshold)


def invoice_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.invoice_session_ids(_t(spark, data_dir, "invoice"))


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.parse_invoice_dates(_t(spark, data_dir, "invoice"))


# Data quality


def track_price_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.track_price_deviation(_t(spark, data_dir, "invoice_line"), _t(spark, data_dir, "track"))


def orphan_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_lines(_t(spark, data_dir, "invoice_line"), _t(spark, data_dir, "invoice"), _t(spark, data_dir, "track"))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_lines(_t(spark, data_dir, "invoice_line"))


def unparseable_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unparseable_dates(_t(spark, data_dir, "invoice"))


def quantity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quantity_anomalies(_t(spark, data_dir, "invoice_line"))


def catalog_link_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_link_gaps(_t(spark, data_dir, "track"), _t(spark, data_dir, "album"), _t(spark, data_dir, "artist"))


def country_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.country_spelling_variants(_t(spark, data_dir, "store_customer"))


def customers_without_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customers_without_purchases(
        _t(spark, data_dir, "store_customer"), _t(spark, data_dir, "invoice"), _t(spark, data_dir, "invoice_line")
    )


def tracks_never_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.tracks_never_sold(_t(spark, data_dir, "track"), _t(spark, data_dir, "invoice_line"))


# Fact load


def load_fact_user_events(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Replace the fact (and its reject table) from the staged extract and
    return the stored fact."""
    ns = _star_namespace(spark, namespace)
    staged = lake.scan_prefix(spark, table_path(data_dir, STAGED_EVENTS))
    factmod.load_fact(spark, staged, ns)
    return spark.table(factmod.qualified(ns, factmod.FACT_TABLE))


def load_fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return factmod.fact_rejects(_t(spark, data_dir, STAGED_EVENTS))


def load_fact_via_staging(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    ns = _star_namespace(spark, namespace)
    factmod.load_fact_via_staging(spark, _t(spark, data_dir, STAGED_EVENTS), ns)
    return spark.table(factmod.qualified(ns, factmod.FACT_TABLE))


def inspect_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return factmod.inspect_table(load_fact_user_events(spark, data_dir))


def fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return factmod.row_count(_fact(spark, data_dir))


def fact_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return factmod.preview(_fact(spark, data_dir), n)


# Dimensions


def build_dim_user(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    ns = _star_namespace(spark, namespace)
    return factmod.replace_table(dimensions.dim_user(_fact(spark, data_dir)), ns, "dim_user")


def build_dim_date(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    ns = _star_namespace(spark, namespace)
    return factmod.replace_table(dimensions.dim_date(_fact(spark, data_dir)), ns, "dim_date")


def build_dim_track(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    ns = _star_namespace(spark, namespace)
    return factmod.replace_table(dimensions.dim_track(_fact(spark, data_dir)), ns, "dim_track")


def fact_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.date_bounds(_fact(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.date_spine(_fact(spark, data_dir))


# Reports


def revenue_by_month_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_month_country(_fact(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str, k: int = reports.DEFAULT_K) -> DataFrame:
    return reports.top_users(dimensions.dim_user(_fact(spark, data_dir)), k)


def weekend_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekend_revenue(_fact(spark, data_dir))


def top_tracks(spark: SparkSession, data_dir: str, k: int = reports.DEFAULT_K) -> DataFrame:
    return reports.top_tracks(dimensions.dim_track(_fact(spark, data_dir)), k)


def monthly_track_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_track_revenue(_fact(spark, data_dir))


def top_tracks_per_month(spark: SparkSession, data_dir: str, k: int = reports.DEFAULT_K) -> DataFrame:
    return reports.top_tracks_per_month(reports.monthly_track_revenue_rows(_fact(spark, data_dir)), k)


def daily_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fact(spark, data_dir)
    return reports.daily_revenue_calendar(f, dimensions.date_spine(f))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue(_fact(spark, data_dir))


def weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_revenue(_fact(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_country(_fact(spark, data_dir))


def revenue_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_artist(_fact(spark, data_dir))


def revenue_by_album(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_album(_fact(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str, k: int = reports.DEFAULT_K) -> DataFrame:
    return reports.top_artists(_fact(spark, data_dir), k)


def new_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_customers_by_month(dimensions.dim_user(_fact(spark, data_dir)))


def active_users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.active_users_by_month(_fact(spark, data_dir))


def approx_active_users_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_active_users_by_month(_fact(spark, data_dir))


def approx_orders_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_orders_per_track(_fact(spark, data_dir))


def trial_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trial_users_by_country(dimensions.dim_user(_fact(spark, data_dir)))


def user_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_order_value(_fact(spark, data_dir))


def invoice_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.invoice_size_distribution(_fact(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    # Six totals read the fact; stored, it is converted once.
    f = stored(_fact(spark, data_dir), "reconciled-fact")
    return reports.revenue_reconciliation(
        f,
        dimensions.dim_user(f),
        dimensions.dim_track(f),
        reports.revenue_by_month_country(f),
        reports.weekend_revenue(f),
        reports.monthly_track_revenue_rows(f),
    )


# Source catalog, landing and the whole refresh


def list_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    with _source(spark, data_dir) as source:
        return catalog.list_source_tables(spark, source)


def land_source_snapshot(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, lake_root: str | None = None) -> DataFrame:
    root = lake_root or scratch_dir(spark, "lake")
    with _source(spark, data_dir) as source:
        return refresh.land_source_snapshot(spark, source, root, run_date)


def refresh_star_schema(
    spark: SparkSession,
    data_dir: str,
    run_date=DEFAULT_RUN_DATE,
    trial_threshold: float = 5.0,
    lake_root: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    root, star = lake_root or scratch_dir(spark, "lake"), _star_namespace(spark, namespace)
    with _source(spark, data_dir) as source:
        return refresh.refresh_star_schema(spark, source, root, star, run_date, trial_threshold)


def publish_reports(
    spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE, lake_root: str | None = None, namespace: str | None = None
) -> DataFrame:
    """Refresh the star schema for ``run_date``, then store the five standing
    reports beside it."""
    star = _star_namespace(spark, namespace)
    refresh_star_schema(spark, data_dir, run_date, lake_root=lake_root, namespace=star)
    return refresh.publish_reports(spark, star)


def snapshot_changes(spark: SparkSession, lake_root: str, older, newer) -> DataFrame:
    """Source rows added, removed or changed between two run dates of a lake."""
    return changes.snapshot_changes(spark, lake_root, older, newer)


# Streams


def stream_fact_append(
    spark: SparkSession, data_dir: str, stream_root: str | None = None, namespace: str | None = None
) -> DataFrame:
    root = stream_root or scratch_dir(spark, "stream-fact")
    return streaming.fact_append(spark, table_path(data_dir, STAGED_EVENTS), root, _star_namespace(spark, namespace))["fact"]


def stream_track_revenue(spark: SparkSession, data_dir: str, stream_root: str | None = None) -> DataFrame:
    return streaming.track_revenue(spark, table_path(data_dir, STAGED_EVENTS), stream_root or scratch_dir(spark, "stream-tracks"))


def stream_daily_revenue(spark: SparkSession, data_dir: str, stream_root: str | None = None) -> DataFrame:
    return streaming.daily_revenue(spark, table_path(data_dir, STAGED_EVENTS), stream_root or scratch_dir(spark, "stream-daily"))


def stream_customer_spend(
    spark: SparkSession, data_dir: str, trial_threshold: float = 5.0, stream_root: str | None = None
) -> DataFrame:
    return streaming.customer_spend(
        spark,
        table_path(data_dir, "invoice_line"),
        _t(spark, data_dir, "invoice"),
        stream_root or scratch_dir(spark, "stream-customers"),
        trial_threshold,
    )


# Reports beyond the modelled star


def revenue_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_genre(_fact(spark, data_dir), _t(spark, data_dir, "track"), _t(spark, data_dir, "genre"))


def refunds_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.refunds_by_month(_fact(spark, data_dir))


def revenue_by_media_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_media_type(
        _fact(spark, data_dir), _t(spark, data_dir, "track"), _t(spark, data_dir, "media_type")
    )


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_purchase_rate(_fact(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_retention(_fact(spark, data_dir))


def sales_by_support_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [_t(spark, data_dir, name) for name in ("staff", "store_customer", "invoice", "invoice_line")]
    return reports.sales_by_support_rep(*tables)


def late_invoice_report(spark: SparkSession, data_dir: str, min_days: int = 30) -> DataFrame:
    return reports.late_invoices_by_month(_t(spark, data_dir, "invoice"), _t(spark, data_dir, "invoice_line"), min_days)


def tracks_bought_together(spark: SparkSession, data_dir: str, k: int = reports.DEFAULT_K) -> DataFrame:
    return affinity.tracks_bought_together(_fact(spark, data_dir), k)


def buyers_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.buyers_trailing_year(_fact(spark, data_dir))


def recommend_tracks(spark: SparkSession, data_dir: str, n: int = reports.DEFAULT_K) -> DataFrame:
    fact = _fact(spark, data_dir)
    return affinity.recommend_tracks(fact, affinity.tracks_bought_together(fact), n)


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.user_rfm_scores(_fact(spark, data_dir))
