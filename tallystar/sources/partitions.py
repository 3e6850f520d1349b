"""Replacing single partitions of a Parquet folder so that a stop loses no row.

Spark writes the new partitions into a hidden folder beside the old ones. Once
all are complete it removes each old partition and moves the new one into its
place. If the process dies between these two steps, a partition is missing while
its new version lies complete in the hidden folder; ``restore_partitions`` puts
it back. A stop at any earlier time leaves all old partitions as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.session import PARQUET, hadoop_path

UNFINISHED = ".spark-staging-*"


def replace_partitions(df: DataFrame, root: str, column: str) -> None:
    """Replace those partitions of the Parquet folder ``root`` that occur in
    ``column`` of ``df``, which may read the same folder. Others stay unwritten."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column)
    writer.options(**PARQUET).parquet(root)


def restore_partitions(spark: SparkSession, root: str) -> list[str]:
    """Put back every partition that a stopped ``replace_partitions`` had removed
    but not yet replaced. Returns their names."""
    folder, files = hadoop_path(spark, root)
    found = files.globStatus(hadoop_path(spark, f"{root}/{UNFINISHED}/*=*")[0]) or []
    restored = []
    for status in sorted(found, key=lambda s: -s.getModificationTime()):
        name = status.getPath().getName()
        target = hadoop_path(spark, f"{root}/{name}")[0]
        if not files.exists(target) and files.rename(status.getPath(), target):
            restored.append(name)
    return restored
