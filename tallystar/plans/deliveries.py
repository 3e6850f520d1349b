"""Deliveries of new and corrected rows into a fact that is stored by month.

A delivery replaces the fact rows that share its event ids. Only months that
gain or lose rows are written again, and only users and tracks that gained or
lost rows are summed again. Before the fact changes, their keys are stored; they
stay until the dimensions have followed, so a delivery that is taken in again
after a stop ends in the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallystar.operators.load import loaded_rows
from tallystar.plans import dimensions
from tallystar.plans.fact import (
    FACT_TABLE,
    REJECT_TABLE,
    converted_events,
    fact_rejects_of,
    merge_into_table,
    namespace_root,
    qualified,
    replace_table,
)
from tallystar.schemas import FACT_USER_EVENTS
from tallystar.session import intermediates_removed, stored
from tallystar.sources.partitions import replace_partitions, restore_partitions

MONTH = "event_month"
UNDATED = "undated"
# Users and tracks whose dimension rows still have to follow the fact.
PENDING_TABLE = "fact_user_events_pending"
KEYS = {"dim_user": ["user_id"], "dim_track": dimensions.TRACK_KEYS}


def _months(spark: SparkSession, namespace: str) -> str:
    return f"{namespace_root(spark, namespace)}/{FACT_TABLE}-months"


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(MONTH, F.coalesce(F.date_format("event_date", "yyyy-MM"), F.lit(UNDATED)))


def _evenly(rows: DataFrame) -> DataFrame:
    """Rows dealt so that a month has few files, and a large one several tasks."""
    return rows.hint("rebalance", MONTH)


def stored_fact(spark: SparkSession, namespace: str) -> DataFrame:
    """The fact stored by month, with its month as a last column."""
    schema = StructType([*FACT_USER_EVENTS.fields]).add(MONTH, StringType())
    return spark.read.schema(schema).parquet(_months(spark, namespace))


def _register(spark: SparkSession, namespace: str) -> None:
    """Let the catalog's fact table read the months as they are now."""
    name = qualified(namespace, FACT_TABLE)
    if not (spark.catalog.tableExists(name) and MONTH in spark.table(name).columns):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_USER_EVENTS.fields)
        spark.sql(
            f"CREATE TABLE {name} ({columns}, {MONTH} string) USING parquet "
            f"PARTITIONED BY ({MONTH}) LOCATION '{_months(spark, namespace)}'"
        )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def load_by_month(spark: SparkSession, staged: DataFrame, namespace: str) -> None:
    """Load the fact from ``staged``, stored by month, set its rejects aside and
    build the three dimensions, replacing what the namespace has."""
    converted = converted_events(staged)
    fact = _evenly(_with_month(loaded_rows(converted, FACT_USER_EVENTS)))
    fact.write.mode("overwrite").partitionBy(MONTH).parquet(_months(spark, namespace))
    _register(spark, namespace)
    replace_table(fact_rejects_of(converted), namespace, REJECT_TABLE)
    fact = stored_fact(spark, namespace)
    replace_table(dimensions.dim_user(fact), namespace, "dim_user")
    replace_table(dimensions.dim_track(fact), namespace, "dim_track")
    replace_table(dimensions.dim_date(fact), namespace, "dim_date")
    replace_table(_changed(fact.limit(0)), namespace, PENDING_TABLE)


def _changed(rows: DataFrame) -> DataFrame:
    return rows.select("user_id", *dimensions.TRACK_KEYS).distinct()


def _same(left: DataFrame, right: DataFrame, keys: list[str]):
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(right[key])
    return condition


def take_delivery(spark: SparkSession, staged: DataFrame, namespace: str) -> list[str]:
    """Take the rows of ``staged`` into the fact that ``load_by_month`` stored,
    and bring the dimensions up to date. Returns the months written again.

    All delivered rows that convert, copies included, replace every fact row
    with the same event id. Rows that don't convert go to the reject table, where
    they replace rejects with their ids. Rows without an event id replace
    nothing; delivered again, they are added again.

    Finding the replaced rows reads the event ids of the whole fact, and summing
    the changed users and tracks reads its other columns; both leave every
    month's files alone that has no delivered and no replaced row."""
    root = _months(spark, namespace)
    restore_partitions(spark, root)
    with intermediates_removed(spark):
        converted = stored(converted_events(staged), "delivered")
        delivered = _with_month(loaded_rows(converted, FACT_USER_EVENTS))
        fact = stored_fact(spark, namespace)
        ids = delivered.select("event_id").where("event_id is not null").distinct()
        replaced = stored(fact.join(ids, "event_id", "left_semi").select("user_id", *dimensions.TRACK_KEYS, MONTH), "replaced")
        pending = spark.table(qualified(namespace, PENDING_TABLE))
        changed = pending.unionByName(_changed(delivered)).unionByName(_changed(replaced)).distinct()
        replace_table(changed, namespace, PENDING_TABLE)

        in_months = lambda df: {r[0] for r in df.select(MONTH).distinct().collect()}
        gaining = in_months(delivered)
        months = sorted(gaining | in_months(replaced))
        if months:
            kept = fact.where(F.col(MONTH).isin(months)).join(ids, "event_id", "left_anti")
            emptied = set(months) - gaining - in_months(kept)
            replace_partitions(_evenly(kept.unionByName(delivered)), root, MONTH)
            for month in emptied:
                nothing = spark.createDataFrame([], FACT_USER_EVENTS)
                nothing.write.mode("overwrite").parquet(f"{root}/{MONTH}={month}")
        _register(spark, namespace)
        merge_into_table(spark, fact_rejects_of(converted), namespace, REJECT_TABLE)
    follow_fact(spark, namespace)
    return months


def follow_fact(spark: SparkSession, namespace: str) -> None:
    """Sum the users and tracks again whose fact rows changed, and the calendar."""
    fact, pending = stored_fact(spark, namespace), spark.table(qualified(namespace, PENDING_TABLE))
    for name, keys in KEYS.items():
        changed = pending.select(*keys).distinct()
        built = getattr(dimensions, name)(fact.join(changed, _same(fact, changed, keys), "left_semi"))
        current = spark.table(qualified(namespace, name))
        unchanged = current.join(changed, _same(current, changed, keys), "left_anti")
        replace_table(unchanged.unionByName(built), namespace, name)
    replace_table(dimensions.dim_date(fact), namespace, "dim_date")
    replace_table(pending.limit(0), namespace, PENDING_TABLE)
