"""Serve logged search requests continuously.

The search log is read as a stream in arrival order; the catalog is a
static table.  Repeated deliveries are dropped by ``request_id``, however late they
come: log files may arrive in any order, so there is no watermark, and the ids
seen so far are kept as state (use the RocksDB state store for long-running
streams).  Each micro-batch answers its requests with the batch
operator ``operators.search.result_pages`` and writes pages and quarantined
requests into folders named by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveycat.operators.search import result_pages
from surveycat.session import stream_dir, table_path
from surveycat.sources.tables import read_table
from surveycat.streaming.common import FILES_PER_BATCH, batch_path, parquet_stream, run_to_end

PAGE_COLUMNS = ["request_id", "rank", "variable", "display_label", "cycle", "total"]


def start_search_stream(spark: SparkSession, log_source: str, catalog: DataFrame, out_dir: str,
                        checkpoint_dir: str, max_files: int | None = FILES_PER_BATCH):
    """Start the serving query; pages go to ``out_dir/pages``, bad patterns to ``out_dir/quarantine``."""
    schema = spark.read.parquet(log_source).schema
    requests = (parquet_stream(spark, log_source, schema, max_files)
                .dropDuplicates(["request_id"]))

    def answer(batch: DataFrame, batch_id: int) -> None:
        # The batch and its hit lists feed several writes and size checks; they are kept until it is answered.
        kept = []

        def keep(df: DataFrame) -> DataFrame:
            kept.append(df.persist())
            return kept[-1]

        try:
            pages, quarantined = result_pages(keep(batch), catalog, keep=keep)
            pages.write.mode("overwrite").parquet(batch_path(f"{out_dir}/pages", batch_id))
            quarantined.write.mode("overwrite").parquet(batch_path(f"{out_dir}/quarantine", batch_id))
        finally:
            for df in kept:
                df.unpersist()

    return (requests.writeStream.foreachBatch(answer)
            .option("checkpointLocation", checkpoint_dir).start())


def served_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/pages").select(PAGE_COLUMNS)


def search_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serve what is new in the search log as a stream and return every page written so far.

    If the catalog or log files already served have changed, the whole log is served anew.
    """
    source = table_path(base_dir, "search_log")
    run = None
    # Asking again notes files that came meanwhile, and shows whether one changed.
    while run != (current := stream_dir(spark, "search_stream", source, table_path(base_dir, "var_catalog"))):
        run = current
        catalog = read_table(spark, base_dir, "var_catalog")
        run_to_end(start_search_stream(spark, source, catalog, f"{run}/out", f"{run}/checkpoint"))
    return served_pages(spark, f"{run}/out")
