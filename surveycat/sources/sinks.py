"""Writing stages, snapshots, reports and CSV files to shared storage."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame

from surveycat.session import output_root


def _stamp() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def save_snapshot(df: DataFrame, name: str, replace_current: bool = True) -> DataFrame:
    """Save ``df`` as a new named snapshot and, optionally, as the current copy.

    Snapshots go to ``<root>/snapshots/<name>/<timestamp>`` and are never
    overwritten; the current copy at ``<root>/current/<name>`` is replaced.
    Returns the snapshot read back, so later steps start from stored data
    (a lineage cut that survives lost executors).
    """
    spark = df.sparkSession
    root = output_root(spark)
    path = f"{root}/snapshots/{name}/{_stamp()}"
    df.write.parquet(path)
    saved = spark.read.parquet(path)
    if replace_current:
        saved.write.mode("overwrite").parquet(f"{root}/current/{name}")
    return saved


def save_stage(df: DataFrame, name: str) -> DataFrame:
    """Save an intermediate stage as a snapshot without touching the current copy."""
    return save_snapshot(df, f"stage_{name}", replace_current=False)


def write_report(df: DataFrame, name: str) -> str:
    """Write a small review report as Parquet; returns its path."""
    path = f"{output_root(df.sparkSession)}/reports/{name}/{_stamp()}"
    df.write.parquet(path)
    return path


def write_csv_report(df: DataFrame, name: str) -> str:
    """Write a table for hand editing as CSV with a header, nulls as ``NA``."""
    path = f"{output_root(df.sparkSession)}/reports/{name}/{_stamp()}"
    (df.write.option("header", True).option("nullValue", "NA").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
