"""Incremental ingest of respondent files arriving as line tables.

Each arriving Parquet file holds lines of respondent files.  A respondent file
can be spread over several of them, with its header in any.  So headers are kept
for later batches, and lines whose header has not come yet wait in a table of
their own until it does.  The lines are parsed with the same operators as the
batch stacking job and appended, partitioned by cycle, to a folder named by the
batch id; a replayed batch overwrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveycat.operators.microdata import respondent_headers, stack_microdata
from surveycat.session import stream_dir, table_path
from surveycat.sources.respondent import DEFAULT_CYCLES, parse_respondent_lines
from surveycat.sources.sizing import bounded_broadcast
from surveycat.streaming.common import FILES_PER_BATCH, batch_path, parquet_stream, run_to_end

CELL_COLUMNS = ["cycle", "file_name", "line_no", "variable", "value"]


def start_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                 max_files: int | None = FILES_PER_BATCH, schema=None):
    """Start ingesting line files from ``source`` into ``out_dir`` (long form, by cycle)."""
    schema = schema or spark.read.parquet(source).schema
    lines = parquet_stream(spark, source, schema, max_files)
    headers_dir, waiting_dir = f"{out_dir}_headers", f"{out_dir}_waiting"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        # Each batch leaves both tables, so the one before has all that is still waiting.
        session = batch.sparkSession
        known = batch.filter("line_no = 1")
        if batch_id:
            earlier = session.read.schema(batch.schema).parquet(batch_path(waiting_dir, batch_id - 1))
            batch = batch.unionByName(earlier)
            known = known.unionByName(session.read.schema(batch.schema).parquet(batch_path(headers_dir, batch_id - 1)))
        known.dropDuplicates(["file_name"]).write.mode("overwrite").parquet(batch_path(headers_dir, batch_id))
        headers = session.read.schema(batch.schema).parquet(batch_path(headers_dir, batch_id))
        # There is one header a file, so lines stay where they are unless files are very many.
        named = bounded_broadcast(headers.select("file_name"))
        data = batch.filter("line_no > 1")
        data.join(named, "file_name", "left_anti").select(batch.columns).write.mode("overwrite").parquet(
            batch_path(waiting_dir, batch_id))
        # Only lines whose header is known are parsed.
        cells = stack_microdata(parse_respondent_lines(data, headers=respondent_headers(headers)))
        # One write a cycle: a single one would sort all cells by cycle first, on disk.
        for spec in DEFAULT_CYCLES:
            (cells.filter(F.col("cycle") == spec.cycle).drop("cycle").write.mode("overwrite")
             .parquet(f"{batch_path(out_dir, batch_id)}/cycle={spec.cycle}"))

    return lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_dir).start()


def ingested_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.option("basePath", out_dir).parquet(f"{out_dir}/batch_id=*").select(CELL_COLUMNS)


def microdata_incremental_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest what is new in the stored line table as a stream and return everything ingested so far.

    If ingested files have changed or are gone, the whole table is ingested anew.
    """
    source = table_path(base_dir, "response_lines")
    run = None
    # Asking again notes files that came meanwhile, and shows whether one changed.
    while run != (current := stream_dir(spark, "microdata_ingest", source)):
        run = current
        run_to_end(start_ingest(spark, source, f"{run}/out", f"{run}/checkpoint"))
    return ingested_cells(spark, f"{run}/out")
