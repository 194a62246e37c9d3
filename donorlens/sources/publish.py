"""Stored tables that a rerun replaces.

A table is written beside its folder under a hidden name.  Once it is complete,
the earlier table is renamed to ``_old-...`` and the new one takes its place, so
readers of the folder see one run's rows and columns only.  Nothing is deleted,
and a job stopped while writing leaves the earlier table in place.  Between the
two renames there is a moment without a table.  On object stores a rename copies
the files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from donorlens.session import checkpoint_root


def job_root(spark: SparkSession, name: str) -> str:
    """Default output folder of a job, below the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/donorlens/{name}"


def publish(df: DataFrame, folder: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as the table at ``folder`` in place of an earlier one; return the folder."""
    spark = df.sparkSession
    file_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    table = file_path(folder)
    tag = uuid.uuid4().hex[:12]
    fresh = file_path(table.getParent(), f"_new-{table.getName()}-{tag}")
    df.write.format(fmt).options(**options).save(fresh.toString())
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(table) and not fs.rename(table, file_path(table.getParent(), f"_old-{table.getName()}-{tag}")):
        raise OSError(f"cannot set the earlier table at {folder} aside")
    if not fs.rename(fresh, table):
        raise OSError(f"cannot move the new table to {folder}; it is complete at {fresh.toString()}")
    spark.catalog.refreshByPath(folder)
    return folder
