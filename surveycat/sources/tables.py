"""Reading the stored input tables of a catalog build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveycat.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))
