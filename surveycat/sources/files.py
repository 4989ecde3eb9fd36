"""Reading inputs straight from storage: file listings, line tables and CSV tables.

The jobs read prepared Parquet tables; these readers produce the same shapes
from raw files, so respondent files, label scripts and hand-made CSV tables
can be taken from a folder directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveycat.session import new_run_dir
from surveycat.sources.sizing import bounded_broadcast


def list_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Files directly in ``directory`` whose name matches the regex ``pattern``.

    Columns ``path, file_name, modified, size``.  Only metadata is read; the
    listing is not recursive.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(directory)
             .select("path", F.col("modificationTime").alias("modified"), F.col("length").alias("size")))
    name = F.element_at(F.split("path", "/"), -1)
    return (files.withColumn("file_name", name).filter(F.col("file_name").rlike(pattern))
            .select("path", "file_name", "modified", "size"))


def lines_from_files(spark: SparkSession, paths, encoding: str = "UTF-8", names: str = "*", keep_returns: bool = False) -> DataFrame:
    """Read text files as a line table ``file_name, modified, line_no, line``.

    Only files whose name matches the glob pattern ``names`` are read.
    Line numbers are 1-based; a final line break does not add an empty line,
    and a carriage return before a line break is removed unless ``keep_returns``.
    ``encoding`` must write a line break as ASCII does.

    Spark splits large files over many tasks.  The lines are stored first, so
    that counting each split's lines and numbering them see the same splits.
    """
    line = F.col("value") if encoding.upper() in ("UTF-8", "UTF8") else F.decode(F.col("value").cast("binary"), encoding)
    line = line if keep_returns else F.regexp_replace(line, r"\r\z", "")
    path = new_run_dir(spark, "text_lines")
    (spark.read.text(paths, lineSep="\n", pathGlobFilter=names).select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified"), line.alias("line"))
     .write.parquet(path))
    stored = spark.read.parquet(path)
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (stored.groupBy("_path", "_start").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
              .select("_path", "_start", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    return (stored.join(bounded_broadcast(splits), ["_path", "_start"])
            .select("file_name", "modified", (F.col("_row") + F.col("_shift")).alias("line_no"), "line"))


def read_csv_table(spark: SparkSession, path: str, schema=None, encoding: str = "UTF-8") -> DataFrame:
    """Read a quoted CSV table with a header: doubled quotes, embedded line breaks,
    trimmed fields, empty and ``NA`` as null; a UTF-8 byte-order mark is dropped.

    Without ``schema`` every column is text.
    """
    reader = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
              .option("encoding", encoding))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.select(*[F.when(F.col(f"`{c}`") != "NA", F.col(f"`{c}`")).alias(c) for c in df.columns])
