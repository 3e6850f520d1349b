"""The lake: dated Parquet snapshots below a root.

Layout: ``<root>/<layer>/<dataset>/run_date=<yyyy-MM-dd>/``. Each snapshot is a
full copy for its date. Writing a date replaces that date's folder and nothing
else, so a rerun for the same date leaves one copy. Readers open one dated folder
directly rather than filtering the dataset root, which could mix dates or take
another date's schema.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallystar.operators.fingerprint import fingerprint
from tallystar.session import PARQUET, exists, run_concurrently

RAW = "raw"
CLEANED = "cleaned"


def run_date_text(run_date: _dt.date | str | None = None) -> str:
    """``yyyy-MM-dd`` of the run date, today when not given; fixed once per run."""
    if run_date is None:
        run_date = _dt.date.today()
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date)
    return run_date.isoformat()


def snapshot_path(root: str, layer: str, dataset: str, run_date: _dt.date | str) -> str:
    return f"{root.rstrip('/')}/{layer}/{dataset}/run_date={run_date_text(run_date)}"


def write_snapshot(df: DataFrame, root: str, layer: str, dataset: str, run_date: _dt.date | str) -> str:
    """Write ``df`` as the snapshot of ``dataset`` for ``run_date``, replacing
    only that date. Returns the snapshot's folder."""
    path = snapshot_path(root, layer, dataset, run_date)
    df.write.mode("overwrite").options(**PARQUET).parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str, layer: str, dataset: str, run_date: _dt.date | str) -> DataFrame:
    """Read exactly one date's snapshot of ``dataset``."""
    return spark.read.parquet(snapshot_path(root, layer, dataset, run_date))


def scan_prefix(spark: SparkSession, location: str, prefix: str = "") -> DataFrame:
    """Every Parquet file at any depth beneath ``location/prefix``."""
    path = location.rstrip("/") + ("/" + prefix.strip("/") if prefix.strip("/") else "")
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(path)
    )


def snapshot_folders(spark: SparkSession, root: str) -> list[str]:
    """Relative paths ``<layer>/<dataset>/run_date=<d>`` of every snapshot
    holding Parquet files below ``root``. Only file names are listed; no file
    content is read."""
    folders = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select(F.regexp_extract("path", r"([^/]+/[^/]+/run_date=[0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$", 1).alias("rel"))
        .where(F.col("rel") != "")
        .distinct()
    )
    return sorted(r.rel for r in folders.collect())


def publish_changes(spark: SparkSession, source_root: str, destination_root: str) -> DataFrame:
    """Copy the snapshots below ``source_root`` that ``destination_root`` lacks or
    holds with other rows, and write nothing else there.

    Snapshots of equal length are compared by a fingerprint of their rows, for which
    both sides are read once. Returns path, status (new, changed or unchanged) and rows, the
    destination's row count afterwards."""
    source, destination = source_root.rstrip("/"), destination_root.rstrip("/")
    published = set(snapshot_folders(spark, destination)) if exists(spark, destination) else set()

    def update(rel: str) -> tuple[str, str, int]:
        rows, target = spark.read.parquet(f"{source}/{rel}"), f"{destination}/{rel}"
        status = "new"
        if rel in published:
            held = spark.read.parquet(target)
            same = rows.count() == held.count() and fingerprint(rows) == fingerprint(held)
            status = "unchanged" if same else "changed"
        if status != "unchanged":
            rows.write.mode("overwrite").options(**PARQUET).parquet(target)
        return rel, status, spark.read.parquet(target).count()

    report = run_concurrently([lambda r=r: update(r) for r in snapshot_folders(spark, source)])
    return spark.createDataFrame(report, "path string, status string, rows bigint")


def publish_lake(spark: SparkSession, source_root: str, destination_root: str) -> DataFrame:
    """Copy every snapshot below ``source_root`` to the same relative path below
    ``destination_root``, replacing what was there and touching nothing else.
    Snapshots are copied side by side, each by executors. Rows, not bytes,
    are preserved. Returns ``(path, rows)`` per snapshot, with
    rows counted back from the destination."""

    def copy(rel: str) -> tuple[str, int]:
        src = f"{source_root.rstrip('/')}/{rel}"
        dst = f"{destination_root.rstrip('/')}/{rel}"
        spark.read.parquet(src).write.mode("overwrite").options(**PARQUET).parquet(dst)
        return (rel, spark.read.parquet(dst).count())

    results = run_concurrently([lambda r=r: copy(r) for r in snapshot_folders(spark, source_root)])
    schema = StructType([StructField("path", StringType(), True), StructField("rows", LongType(), True)])
    return spark.createDataFrame(results, schema)
