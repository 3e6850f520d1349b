"""Structured Streaming jobs over arriving staged rows and invoice lines.

``run_to_end`` processes everything present (``availableNow``) and stops, which
is how a scheduled job drains a landing folder; the same queries run
continuously with any other trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallystar.functions.keys import line_amount, threshold_flag, with_default
from tallystar.functions.money import MONEY_PRECISION, MONEY_SCALE, money
from tallystar.plans.fact import (
    FACT_TABLE,
    REJECT_TABLE,
    converted_events,
    fact_rejects_of,
    qualified,
    replace_table,
    table_location,
)
from tallystar.operators.load import loaded_rows
from tallystar.schemas import FACT_USER_EVENTS
from tallystar.session import hadoop_path

# Files a single batch takes from the landing folder. Every batch rewrites the
# running totals and reads the fixed tables again, so batches are large.
FILES_PER_BATCH = 10_000


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder, asked of the
    file system that holds it."""
    found, files = hadoop_path(spark, path)
    return files.getFileStatus(found).isFile()


def arriving(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rows of the Parquet files arriving in the folder ``path``, with the
    schema of the files already there. A path naming one file is watched as
    that file's name within its folder."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(writer: DataStreamWriter) -> None:
    """Process every file present, then stop; raise if the stream failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def fact_append(
    spark: SparkSession, staged_path: str, out_root: str, namespace: str, files_per_batch: int = FILES_PER_BATCH
) -> dict[str, DataFrame]:
    """Convert arriving staged rows and append the kept rows to the fact table
    of ``namespace`` and the rest to its reject table. Returns both tables.

    The tables may hold loaded rows already, which stay. Each batch has a folder
    of its own within each table, so a batch that is repeated after a stop replaces
    itself. The checkpoint lies below ``out_root``; called again with the same
    places, the stream goes on where it stopped. Loading the tables anew also
    replaces what was streamed into them."""
    converted = converted_events(arriving(spark, staged_path, files_per_batch))
    outputs = {
        FACT_TABLE: lambda rows: loaded_rows(rows, FACT_USER_EVENTS),
        REJECT_TABLE: fact_rejects_of,
    }
    stream = uuid.uuid5(uuid.NAMESPACE_URL, out_root).hex
    folders = {}
    for table, rows in outputs.items():
        if not spark.catalog.tableExists(qualified(namespace, table)):
            replace_table(spark.createDataFrame([], rows(converted).schema), namespace, table)
        folders[table] = f"{table_location(spark, namespace, table)}/streamed-{stream}"

    def append(batch: DataFrame, batch_id: int) -> None:
        for table, rows in outputs.items():
            rows(batch).write.mode("overwrite").parquet(f"{folders[table]}/batch-{batch_id}")

    run_to_end(converted.writeStream.foreachBatch(append).option("checkpointLocation", f"{out_root}/_checkpoints/fact"))
    for table in outputs:
        spark.catalog.refreshTable(qualified(namespace, table))
    return {"fact": spark.table(qualified(namespace, FACT_TABLE)), "rejects": spark.table(qualified(namespace, REJECT_TABLE))}


def _running_totals(totals: DataFrame, out_root: str, name: str) -> DataFrame:
    """Keep ``totals`` (a streaming aggregate) and write its whole current
    result to ``out_root/name`` after each batch; returns the final result."""
    spark = totals.sparkSession
    target = f"{out_root}/{name}"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    run_to_end(
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{out_root}/_checkpoints/{name}")
    )
    return spark.read.parquet(target)


def _kept_fact_rows(spark: SparkSession, staged_path: str, files_per_batch: int) -> DataFrame:
    return loaded_rows(converted_events(arriving(spark, staged_path, files_per_batch)), FACT_USER_EVENTS)


def track_revenue(spark: SparkSession, staged_path: str, out_root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running revenue and events per track over the loadable staged rows."""
    totals = _kept_fact_rows(spark, staged_path, files_per_batch).groupBy("track_id").agg(
        F.sum(money(F.col("total_amount"))).alias("revenue"), F.count(F.lit(1)).alias("total_events")
    )
    out = _running_totals(totals, out_root, "track_revenue")
    return out.select("track_id", F.col("revenue").cast("double").alias("total_revenue"), "total_events")


def daily_revenue(spark: SparkSession, staged_path: str, out_root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running revenue and events per event date. No watermark is set: a row
    arriving any number of days late still counts, and the state holds one
    entry per calendar day."""
    totals = (
        _kept_fact_rows(spark, staged_path, files_per_batch)
        .where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.sum(money(F.col("total_amount"))).alias("revenue"), F.count(F.lit(1)).alias("events"))
    )
    out = _running_totals(totals, out_root, "daily_revenue")
    return out.select("event_date", F.col("revenue").cast("double").alias("revenue"), "events")


def customer_spend(
    spark: SparkSession,
    lines_path: str,
    invoice: DataFrame,
    out_root: str,
    trial_threshold: float = 5.0,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Running spend, line count and trial flag per customer as invoice lines
    arrive, each line joined to its (fixed) invoice for the customer id."""
    buyers = invoice.where(F.col("CustomerId").isNotNull()).select("InvoiceId", "CustomerId")
    quantity = with_default(F.col("Quantity"), 1)
    lines = arriving(spark, lines_path, files_per_batch).select(
        "InvoiceId", line_amount(quantity, F.col("UnitPrice")).alias("amount")
    )
    totals = lines.join(buyers, "InvoiceId").groupBy("CustomerId").agg(
        F.sum(money(F.col("amount"))).alias("spend"), F.count(F.lit(1)).alias("lines")
    )
    out = _running_totals(totals, out_root, "customer_spend")
    spend = F.coalesce(F.col("spend"), F.lit(0).cast(f"decimal({MONEY_PRECISION + 10},{MONEY_SCALE})")).cast("double")
    return out.select(
        "CustomerId",
        spend.alias("spend"),
        "lines",
        threshold_flag(F.col("CustomerId"), spend, trial_threshold).alias("is_trial_user"),
    )
