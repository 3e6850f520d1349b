"""The whole refresh for one run date: land, curate, load and model.

Steps, each of which replaces its own output rather than adding to it, so a
refresh stopped at any point and run again ends with the same tables as one
uninterrupted run:

1. Land every base table of the operational source to
   ``raw/<table>/run_date=<d>/`` (bronze).
2. Build the curated table from that bronze date and write it to
   ``cleaned/user_events/run_date=<d>/`` (silver).
3. Load the fact table from that silver snapshot, setting rejects aside.
4. Replace the user, date and track dimensions, each derived from the stored fact.

Other run dates are never touched. Row counts are read back from what was
written, which for Parquet comes from file footers rather than a data scan.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tallystar.functions.money import exact_sum
from tallystar.operators.fingerprint import fingerprint
from tallystar.plans import dimensions, reports
from tallystar.plans.curate import DEFAULT_TRIAL_THRESHOLD, SOURCES, user_events
from tallystar.plans.fact import FACT_TABLE, ensure_namespace, load_fact, qualified, replace_table, table_location
from tallystar.session import exists, hadoop_path, intermediates_removed, run_concurrently
from tallystar.sources.catalog import read_source_table, source_table_names
from tallystar.sources.lake import CLEANED, RAW, read_snapshot, run_date_text, snapshot_path, write_snapshot

SILVER_DATASET = "user_events"
DIMENSIONS = {"dim_user": dimensions.dim_user, "dim_date": dimensions.dim_date, "dim_track": dimensions.dim_track}

LAND_REPORT = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("run_date", DateType(), True),
        StructField("rows", LongType(), True),
        StructField("columns", IntegerType(), True),
    ]
)
REFRESH_REPORT = StructType(
    [
        StructField("layer", StringType(), True),
        StructField("table_name", StringType(), True),
        StructField("rows", LongType(), True),
    ]
)
PUBLISH_REPORT = StructType(
    [
        StructField("report", StringType(), True),
        StructField("rows", LongType(), True),
        StructField("revenue", DoubleType(), True),
    ]
)


def land_source_snapshot(spark: SparkSession, source: str, lake_root: str, run_date) -> DataFrame:
    """Copy every base table of ``source`` unchanged into the bronze snapshot
    for ``run_date``; one report row per table landed. ``source`` is a
    catalog namespace.
    Each table is read and written by executors, the tables side by side;
    only names and counts reach the driver."""
    day = _dt.date.fromisoformat(run_date_text(run_date))

    def land(name: str):
        df = read_source_table(spark, source, name)
        path = write_snapshot(df, lake_root, RAW, name, day)
        return (name, day, spark.read.parquet(path).count(), len(df.columns))

    report = run_concurrently([lambda n=n: land(n) for n in source_table_names(spark, source)])
    return spark.createDataFrame(report, LAND_REPORT)


def bronze_sources(spark: SparkSession, lake_root: str, run_date) -> dict[str, DataFrame]:
    """The six tables the curated build reads, from one bronze date."""
    return {name: read_snapshot(spark, lake_root, RAW, name, run_date) for name in SOURCES}


def build_silver(spark: SparkSession, lake_root: str, run_date, trial_threshold: float = DEFAULT_TRIAL_THRESHOLD) -> str:
    """Build the curated table from the bronze date and write it as that
    date's silver snapshot. Returns the snapshot folder."""
    with intermediates_removed(spark):
        events = user_events(bronze_sources(spark, lake_root, run_date), trial_threshold)
        return write_snapshot(events, lake_root, CLEANED, SILVER_DATASET, run_date)


def build_dimensions(spark: SparkSession, namespace: str) -> dict[str, int]:
    """Replace the three dimensions from the stored fact, side by side;
    their row counts."""
    fact = spark.table(qualified(namespace, FACT_TABLE))
    counts = run_concurrently([lambda b=b, n=n: replace_table(b(fact), namespace, n).count() for n, b in DIMENSIONS.items()])
    return dict(zip(DIMENSIONS, counts))


def refresh_star_schema(
    spark: SparkSession,
    source,
    lake_root: str,
    namespace: str,
    run_date,
    trial_threshold: float = DEFAULT_TRIAL_THRESHOLD,
) -> DataFrame:
    """Run the four steps for ``run_date``, landing from ``source`` (a catalog
    namespace); one row per written table with its layer
    and row count."""
    day = run_date_text(run_date)
    report: list[tuple[str, str, int]] = []
    for row in land_source_snapshot(spark, source, lake_root, day).collect():
        report.append(("bronze", row["table_name"], row["rows"]))
    silver_path = build_silver(spark, lake_root, day, trial_threshold)
    report.append(("silver", SILVER_DATASET, spark.read.parquet(silver_path).count()))
    ensure_namespace(spark, namespace)
    loaded = load_fact(spark, read_snapshot(spark, lake_root, CLEANED, SILVER_DATASET, day), namespace)
    report.append(("gold", FACT_TABLE, loaded["loaded"]))
    for name, rows in build_dimensions(spark, namespace).items():
        report.append(("gold", name, rows))
    return spark.createDataFrame(report, REFRESH_REPORT)


def resume_refresh(
    spark: SparkSession,
    source: str,
    lake_root: str,
    namespace: str,
    run_date,
    trial_threshold: float = DEFAULT_TRIAL_THRESHOLD,
    until: str | None = None,
) -> DataFrame:
    """The refresh for ``run_date``, without the steps that an earlier call has
    finished from the same source tables; with ``until``, it ends once that table
    is written.

    A finished table holds an empty file named after the run date, the threshold
    and the fingerprints of all source tables. The file is made last and is
    replaced along with the table, so a half-written or newer table never counts as
    finished, and any change to a source starts everything anew.

    Returns layer, table_name, action (kept or written) and rows."""
    day = run_date_text(run_date)
    names = source_table_names(spark, source)
    contents = run_concurrently([lambda n=n: fingerprint(read_source_table(spark, source, n)) for n in names])
    state = repr((day, float(trial_threshold), sorted(zip(names, contents))))
    mark = f"_finished-{hashlib.sha256(state.encode()).hexdigest()[:32]}"

    def step(layer: str, name: str, place: Callable[[], str | None], write: Callable[[], object]):
        def done() -> tuple[str, str, str, int]:
            action = "kept"
            folder = place()
            if not folder or not exists(spark, f"{folder}/{mark}"):
                action = "written"
                write()
                folder = place()
                path, files = hadoop_path(spark, f"{folder}/{mark}")
                files.create(path).close()
            return layer, name, action, spark.read.option("recursiveFileLookup", "true").parquet(folder).count()

        return name, done

    def snapshot(layer: str, name: str, write: Callable[[], object]):
        return step(layer_names[layer], name, lambda: snapshot_path(lake_root, layer, name, day), write)

    def table(name: str, write: Callable[[], object]):
        return step("gold", name, lambda: table_location(spark, namespace, name), write)

    layer_names = {RAW: "bronze", CLEANED: "silver"}
    land = lambda n: write_snapshot(read_source_table(spark, source, n), lake_root, RAW, n, day)
    silver = lambda: read_snapshot(spark, lake_root, CLEANED, SILVER_DATASET, day)
    fact = lambda: spark.table(qualified(namespace, FACT_TABLE))
    ensure_namespace(spark, namespace)
    # Steps of one group don't need one another and run side by side.
    groups = [
        [snapshot(RAW, n, lambda n=n: land(n)) for n in names],
        [snapshot(CLEANED, SILVER_DATASET, lambda: build_silver(spark, lake_root, day, trial_threshold))],
        [table(FACT_TABLE, lambda: load_fact(spark, silver(), namespace))],
        [table(n, lambda n=n, build=build: replace_table(build(fact()), namespace, n)) for n, build in DIMENSIONS.items()],
    ]
    report: list[tuple[str, str, str, int]] = []
    for group in groups:
        report += run_concurrently([done for _, done in group])
        if until in [name for name, _ in group]:
            break
    return spark.createDataFrame(report, "layer string, table_name string, action string, rows bigint")


def publish_reports(spark: SparkSession, namespace: str) -> DataFrame:
    """Make the five standing reports from the stored fact and dimensions and
    store each in ``namespace`` as a table of its own name, replacing the last one.
    Returns each report's rows and revenue, read back from its table."""
    fact, users, tracks = (spark.table(qualified(namespace, name)) for name in (FACT_TABLE, "dim_user", "dim_track"))
    made = {
        "revenue_by_month_country": (reports.revenue_by_month_country(fact), "revenue"),
        "top_users": (reports.top_users(users), "total_spend"),
        "weekend_revenue": (reports.weekend_revenue(fact), "revenue"),
        "top_tracks": (reports.top_tracks(tracks), "total_revenue"),
        "monthly_track_revenue": (reports.monthly_track_revenue(fact, tracks), "revenue"),
    }

    def publish(name: str, report: DataFrame, revenue: str) -> tuple[str, int, float | None]:
        return (name, *replace_table(report, namespace, name).agg(F.count(F.lit(1)), exact_sum(F.col(revenue))).first())

    return spark.createDataFrame(run_concurrently([lambda n=n, r=r: publish(n, *r) for n, r in made.items()]), PUBLISH_REPORT)
