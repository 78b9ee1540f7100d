"""Writing table snapshots: every version of a table goes to a new folder.

A merge reads the current snapshot and produces the next one; writing it to a fresh
path keeps the current one intact, so a failed write leaves nothing half-done (the
file committer publishes a job's files only when every task succeeded). Reading the
written snapshot back also cuts the lineage, which freezes generated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starload.session import new_work_dir


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the written table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under a fresh folder of the shared checkpoint root and read it back."""
    return write_snapshot(df, new_work_dir(df.sparkSession, label))


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as that file system takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder in ascending order; none if it doesn't exist."""
    fs, p = file_system(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []
