"""The operational source presented as one catalog namespace.

Landing discovers its tables at run time instead of naming them: every base
table of the namespace is landed, while views and the source engine's own
system tables (names starting with ``sqlite_`` in any letter case) are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallystar.sources.tables import OPERATIONAL_TABLES, table_path

SYSTEM_TABLE_PREFIX = "sqlite_"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_source(
    spark: SparkSession,
    data_dir: str,
    namespace: str,
    location: str,
    tables: list[str] | None = None,
) -> str:
    """Expose the Parquet tables of ``data_dir`` as external tables of
    ``namespace`` (created at ``location`` if absent). Returns the namespace."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)} LOCATION '{location}'")
    for name in tables or OPERATIONAL_TABLES:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quote(namespace)}.{quote(name)} "
            f"USING parquet LOCATION '{table_path(data_dir, name)}'"
        )
    return namespace


def source_table_names(spark: SparkSession, namespace: str) -> list[str]:
    """Names of the base tables of ``namespace``, in catalog order."""
    names = []
    for t in spark.catalog.listTables(namespace):
        if t.isTemporary or (t.tableType or "").upper() == "VIEW":
            continue
        if t.name.lower().startswith(SYSTEM_TABLE_PREFIX):
            continue
        names.append(t.name)
    return names


def list_source_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per table to land, as the catalog spells its name."""
    schema = StructType([StructField("table_name", StringType(), True)])
    return spark.createDataFrame([(n,) for n in source_table_names(spark, namespace)], schema)


def read_source_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    return spark.table(f"{quote(namespace)}.{quote(name)}")
