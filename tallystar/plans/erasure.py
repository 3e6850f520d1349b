"""Erasing customers from every snapshot of the lake while their sales stay."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.plans.fact import load_fact
from tallystar.plans.refresh import SILVER_DATASET, build_dimensions
from tallystar.session import intermediates_removed, run_concurrently, stored
from tallystar.sources.lake import CLEANED, RAW, read_snapshot, snapshot_folders
from tallystar.sources.partitions import replace_partitions, restore_partitions

RUN_DATE = "run_date"
ERASED_TEXTS = ["country", "city", "session_id"]


def _without_buyer(rows: DataFrame, erased: Column) -> DataFrame:
    """Invoices of erased customers without customer and billing address."""
    personal = [c for c in rows.columns if c == "CustomerId" or c.startswith("Billing")]
    return rows.withColumns({c: F.when(~erased, F.col(c)) for c in personal})


def _without_user(rows: DataFrame, erased: Column) -> DataFrame:
    """Events of erased customers without user, place and session."""
    blank = {c: F.when(~erased, F.col(c)) for c in ["user_id", *ERASED_TEXTS]}
    return rows.withColumns(blank | {"is_trial_user": F.when(~erased, F.col("is_trial_user")).otherwise(F.lit(False))})


# Datasets with personal data: the column that names the customer, and what stays of an erased one's rows.
PERSONAL = {
    f"{RAW}/store_customer": ("CustomerId", lambda rows, erased: rows.where(~erased)),
    f"{RAW}/invoice": ("CustomerId", _without_buyer),
    f"{CLEANED}/{SILVER_DATASET}": ("user_id", _without_user),
}


def erase_customers(spark: SparkSession, lake_root: str, customers: DataFrame, namespace: str | None = None) -> DataFrame:
    """Erase the ids in the first column of ``customers`` from all snapshots.

    Their customer rows go. Their invoices and purchase events stay without
    anything that names them or their place, so revenue doesn't change. Then the
    fact and its dimensions in ``namespace`` are replaced from the latest events.

    A snapshot is written only if it holds one of the customers, and replaced as
    ``tallystar.sources.partitions`` describes: no earlier copy stays in the lake,
    and a run after a stop finishes the erasure without losing a row. Returns one
    row per snapshot: path, changed_rows and rows."""
    root = lake_root.rstrip("/")
    for dataset in PERSONAL:
        restore_partitions(spark, f"{root}/{dataset}")
    ids = customers.select(F.col(customers.columns[0]).cast("long").alias("erased_id")).where("erased_id is not null").distinct()
    with intermediates_removed(spark):
        # Stored, their size is known: few ids go to every task, and no snapshot is shuffled to find them.
        return _erase(spark, root, stored(ids, "erased-ids"), namespace)


def _erase(spark: SparkSession, root: str, ids: DataFrame, namespace: str | None) -> DataFrame:
    def erase(path: str) -> tuple[str, int, int]:
        dataset, day = path.rsplit("/", 1)
        rows = spark.read.parquet(f"{root}/{path}")
        if dataset not in PERSONAL:
            return path, 0, rows.count()
        key, remaining = PERSONAL[dataset]
        marked = rows.join(ids, F.col(key).cast("long") == F.col("erased_id"), "left")
        changed = marked.where("erased_id is not null").count()
        if changed:
            kept = remaining(marked, F.col("erased_id").isNotNull()).select(*rows.columns)
            replace_partitions(kept.withColumn(RUN_DATE, F.lit(day.split("=")[1])), f"{root}/{dataset}", RUN_DATE)
        return path, changed, spark.read.parquet(f"{root}/{path}").count()

    paths = snapshot_folders(spark, root)
    report = run_concurrently([partial(erase, path) for path in paths])
    days = [path.split("=")[1] for path in paths if path.startswith(f"{CLEANED}/{SILVER_DATASET}/")]
    if namespace and days:
        load_fact(spark, read_snapshot(spark, root, CLEANED, SILVER_DATASET, max(days)), namespace)
        build_dimensions(spark, namespace)
    return spark.createDataFrame(report, "path string, changed_rows bigint, rows bigint")
