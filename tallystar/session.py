"""Where jobs keep intermediate and output data.

Jobs that write (snapshots, tables, stream checkpoints) need a folder that every
executor can reach. They use the folder the cluster names in
``spark.checkpoint.dir``. A local session with no such setting gets a fresh
temporary folder; a cluster session without it is refused, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# How all tables are stored: about half the size of Spark's default, for little more
# time. Version 2 keeps rising ids as differences, for which the ids of orders and their
# lines must not be put into a dictionary first.
PARQUET = {"compression": "zstd", "parquet.writer.version": "v2", "parquet.page.row.count.limit": "1000000"} | {
    f"parquet.enable.dictionary#{column}": "false"
    for column in ("event_id", "invoice_id", "session_id", "InvoiceLineId", "InvoiceId")
}

# Independent Spark jobs submitted at once by one step (tables landed,
# snapshots copied, dimensions written).
CONCURRENT_JOBS = 8


# Folders made by this process, the only ones it may remove.
_made: set[str] = set()
# Intermediate tables that the enclosing ``intermediates_removed`` will remove.
_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="tallystar-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, one per call."""
    return f"{shared_dir(spark)}/tallystar/{label}-{uuid.uuid4().hex[:16]}"


def hadoop_path(spark: SparkSession, path: str):
    """``path`` as Hadoop has it, and the file system that holds it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, files = hadoop_path(spark, path)
    return files.exists(found)


def made(folder: str) -> str:
    """Note that this process made ``folder``, and return it."""
    _made.add(folder)
    return folder


def remove_made(spark: SparkSession, folder: str) -> None:
    """Remove a folder if this process made it; leave any other alone."""
    if folder in _made:
        path, files = hadoop_path(spark, folder)
        files.delete(path, True)
        _made.discard(folder)


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``stored`` writes inside the block when it ends.

    For steps that write their own result; a result still to be read needs them."""
    folders: list[str] = []
    outer = _intermediates.set(folders)
    try:
        yield
    finally:
        _intermediates.reset(outer)
        for folder in folders:
            remove_made(spark, folder)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared folder and read it back."""
    folder = made(scratch_dir(df.sparkSession, label))
    if (waiting := _intermediates.get()) is not None:
        waiting.append(folder)
    df.write.options(**PARQUET).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def run_concurrently(steps: list[Callable[[], T]], workers: int = CONCURRENT_JOBS) -> list[T]:
    """Run independent steps, each of which submits its own Spark jobs, from
    a small pool of threads, and return their results in the given order.
    Spark schedules the jobs side by side, so many small tables do not wait
    for one another; an error in any step is raised here."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(workers, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
