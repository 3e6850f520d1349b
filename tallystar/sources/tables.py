"""Named Parquet tables kept one per file or folder beneath a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The operational store's tables, as the nightly extract names them.
OPERATIONAL_TABLES = [
    "genre",
    "media_type",
    "artist",
    "album",
    "track",
    "store_customer",
    "invoice",
    "invoice_line",
]
# The staged curated extract the fact loader receives.
STAGED_EVENTS = "staged_user_events"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the table ``name`` kept as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))
