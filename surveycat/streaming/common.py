"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


#: A batch takes at most so many new files, so that a long backlog is worked off in parts.
FILES_PER_BATCH = 1000
#: Files count as new whatever their time stamp; by default Spark passes over those a week older than the newest.
MAX_FILE_AGE = "365000d"


def parquet_stream(spark: SparkSession, source: str, schema, max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream Parquet files from ``source``: a folder, or one file (read via its folder).

    New files in the folder become new micro-batches; ``max_files`` bounds how
    many files one batch takes.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source.endswith(".parquet") and not os.path.isdir(source):
        folder, name = os.path.split(source)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:010d}"


def run_to_end(query) -> None:
    """Drive a started query until its source is drained, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
