"""The typed fact table, loaded from a staged curated snapshot.

Staged files are matched to the fact's columns by name and converted (see
``tallystar.operators.load``). Rows whose values fail conversion are set aside
with the failing columns; every other row, repeats included, is loaded. The
conversion is one projection over one scan, so loading is a single map-only
stage that writes rows as it reads them and never sorts or keeps them.

Tables live in a catalog namespace whose location is given by the caller
(normally below ``spark.checkpoint.dir`` or the warehouse root). A table is
replaced by writing it anew beside the version in use.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.load import FAILED, convert_by_name, loaded_rows, rejected_rows
from tallystar.schemas import FACT_USER_EVENTS, FACT_REJECTS
from tallystar.session import PARQUET, made, remove_made
from tallystar.sources.catalog import quote

FACT_TABLE = "fact_user_events"
REJECT_TABLE = "fact_user_events_rejects"
STAGING_TABLE = "stg_user_events"


def converted_events(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staged rows projected onto the fact layout plus ``failed_columns`` and
    the raw date texts, for splitting into loaded rows and rejects. Columns in
    ``keep`` ride along as ``source_<name>``."""
    return convert_by_name(staged, FACT_USER_EVENTS, keep_source=["event_id", "invoice_date", "event_date", *keep])


def fact_rows(staged: DataFrame) -> DataFrame:
    """The staged rows that convert cleanly, typed as the fact."""
    return loaded_rows(converted_events(staged), FACT_USER_EVENTS)


def fact_rejects_of(converted: DataFrame, *more: Column) -> DataFrame:
    """The rejects of a ``converted_events`` result: the staged event id, the
    raw date texts, the names of the failing columns, and ``more``."""
    return rejected_rows(converted).select(
        F.col("source_event_id").try_cast("bigint").alias("event_id"),
        F.col("source_invoice_date").cast("string").alias("invoice_date"),
        F.col("source_event_date").cast("string").alias("event_date"),
        F.col(FAILED).alias("failed_columns"),
        *more,
    )


def fact_rejects(staged: DataFrame) -> DataFrame:
    """The staged rows set aside, with the names of the failing columns."""
    return fact_rejects_of(converted_events(staged))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if absent (at ``location`` when given)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{where}")


def qualified(namespace: str, table: str) -> str:
    return f"{quote(namespace)}.{quote(table)}"


def namespace_root(spark: SparkSession, namespace: str) -> str:
    """The folder of a namespace."""
    return _plain(spark.catalog.getDatabase(quote(namespace)).locationUri)


def table_location(spark: SparkSession, namespace: str, table: str) -> str | None:
    """The folder that a table reads, or None if there is no such table."""
    if not spark.catalog.tableExists(qualified(namespace, table)):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(namespace, table)}")
    return _plain(described.where("col_name = 'Location'").first()["data_type"])


def _plain(location: str) -> str:
    """A location in one spelling, as catalogs write local ones in several."""
    return re.sub("^file:/+", "/", location).rstrip("/")


def replace_table(df: DataFrame, namespace: str, table: str) -> DataFrame:
    """Replace ``namespace.table`` with the rows of ``df`` and return the
    stored table.

    A table has two folders and uses one of them. The rows go to the other one,
    and the table is pointed at it once they are complete. A stopped write leaves
    the old version in place and nothing that hinders a rerun, and ``df`` may read
    the table itself. The old version is removed if this process wrote it;
    otherwise the next version takes its place."""
    spark, name = df.sparkSession, qualified(namespace, table)
    versions = f"{namespace_root(spark, namespace)}/{table}-versions"
    old = table_location(spark, namespace, table)
    used = next((f"{versions}/{v}" for v in "ab" if f"{old}/".startswith(f"{versions}/{v}/")), None)
    folder = f"{versions}/{'b' if used == f'{versions}/a' else 'a'}"
    df.write.mode("overwrite").options(**PARQUET).parquet(made(folder))
    layout = lambda schema: [(f.name, f.dataType) for f in schema]
    if old and layout(spark.table(name).schema) == layout(df.schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        typed = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in df.schema)
        # Streams add folders of their own below the table's.
        spark.sql(f"CREATE TABLE {name} ({typed}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    if used:
        remove_made(spark, used)
    return spark.table(name)


def load_converted(converted: DataFrame, namespace: str, *more: Column) -> dict[str, int]:
    """Replace the fact table with the rows of a ``converted_events`` result that
    converted, and the reject table with the rest and ``more`` columns of them.
    Returns the loaded and rejected row counts.

    Each table is written as the staged files are read. Writing both kinds of rows
    at once would make every task sort its rows by kind first, in memory that grows
    with its share of the files. The files are read again for the rejects only if
    the fact has fewer rows than they hold."""
    loaded = replace_table(loaded_rows(converted, FACT_USER_EVENTS), namespace, FACT_TABLE).count()
    rejects = fact_rejects_of(converted, *more)
    if converted.count() == loaded:
        rejects = rejects.limit(0)
    return {"loaded": loaded, "rejected": replace_table(rejects, namespace, REJECT_TABLE).count()}


def load_fact(spark: SparkSession, staged: DataFrame, namespace: str) -> dict[str, int]:
    """Replace the fact table with the loadable rows of ``staged`` and the
    reject table with the rest. Returns the loaded and rejected row counts."""
    return load_converted(converted_events(staged), namespace)


def load_fact_via_staging(spark: SparkSession, staged: DataFrame, namespace: str) -> dict[str, int]:
    """The two-step load: copy the staged rows unchanged into a staging table,
    then convert from the staging table into the fact."""
    replace_table(staged, namespace, STAGING_TABLE)
    counts = load_fact(spark, spark.table(qualified(namespace, STAGING_TABLE)), namespace)
    counts["staged"] = spark.table(qualified(namespace, STAGING_TABLE)).count()
    return counts


def inspect_table(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark type name and the
    table's row count (the same on every row). The count is one aggregate
    job returning a single number; the column list comes from the schema."""
    rows = df.count()
    return df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string, rows bigint",
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def preview(df: DataFrame, n: int = 20, key: str = "event_id") -> DataFrame:
    """The ``n`` rows with the smallest ``key``, for a visual check."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def merge_by_key(current: DataFrame, incoming: DataFrame, key: str = "event_id") -> DataFrame:
    """Rows of ``current`` whose key does not occur in ``incoming``, plus every
    incoming row: a new day's rows replace older rows with the same event id
    and add the rest. Both sides are shuffled on the key once (an anti join
    against the incoming keys); nothing is collected."""
    incoming_keys = incoming.select(key).where(F.col(key).isNotNull()).distinct()
    kept = current.join(incoming_keys, key, "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def merge_into_table(spark: SparkSession, incoming: DataFrame, namespace: str, table: str, key: str = "event_id") -> DataFrame:
    """Merge ``incoming`` into ``namespace.table`` by ``key``, as a new version
    of the table."""
    return replace_table(merge_by_key(spark.table(qualified(namespace, table)), incoming, key), namespace, table)


__all__ = [
    "FACT_REJECTS",
    "FACT_TABLE",
    "REJECT_TABLE",
    "STAGING_TABLE",
    "converted_events",
    "ensure_namespace",
    "fact_rejects",
    "fact_rejects_of",
    "fact_rows",
    "inspect_table",
    "load_converted",
    "load_fact",
    "load_fact_folders",
    "load_fact_via_staging",
    "merge_by_key",
    "merge_into_table",
    "preview",
    "qualified",
    "read_by_name",
    "replace_table",
    "row_count",
]


def read_by_name(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Rows of several staged folders, each converted to the fact layout by
    name on its own, so folders written with different column spellings,
    orders or types load together. The result carries ``failed_columns``
    and the raw columns reject reports need."""
    if not folders:
        raise ValueError("no staged folders given")
    # Folders may hold a raw column with different types; only its text is reported.
    parts = [
        p.withColumns({c: F.col(c).cast("string") for c in p.columns if c.startswith("source_")})
        for p in (converted_events(spark.read.parquet(f)) for f in folders)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_fact_folders(spark: SparkSession, folders: list[str], namespace: str) -> dict[str, int]:
    """``load_fact`` over several staged folders whose layouts may differ."""
    return load_converted(read_by_name(spark, folders), namespace)
