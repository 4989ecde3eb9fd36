"""Session settings and shared storage locations.

Jobs write snapshots, stages and streaming progress below one shared root so
that every executor and a restarted driver see the same files.  The root is
``surveycat.output.dir`` when set, else a folder inside the cluster's
``spark.checkpoint.dir``.  Only a local session that has neither (a local
run or a test) gets a fresh temporary folder; a cluster session without a
shared checkpoint folder is refused.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid
from contextlib import contextmanager
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "surveycat.output.dir"


def build_session(master: str = "local[*]", app_name: str = "surveycat", shuffle_partitions: int = 8) -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC time, UI off."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only if unset."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor shares")
    local = tempfile.mkdtemp(prefix="surveycat-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def output_root(spark: SparkSession) -> str:
    """Shared folder for snapshots and stage tables."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/surveycat"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the output root for one run of a job."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def stream_dir(spark: SparkSession, name: str, source: str, *tables: str) -> str:
    """The folder of a streaming job over ``source``: the same in every call, so a stopped job goes on where it was.

    If a file of ``source`` that was there in an earlier call has changed or is
    gone, or if any file of ``tables`` is another one now, what the job has stored
    no longer holds, and it gets a new folder.  Files count as changed by size
    and modification time.
    """
    home = f"{output_root(spark)}/{name}/source-{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    added, fixed = _files(spark, source), {f for t in tables for f in _files(spark, t)}
    try:
        noted = spark.read.schema(_NOTED).parquet(f"{home}/inputs")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        noted = spark.createDataFrame([], _NOTED)
    run = noted.agg(F.max("run")).first()[0] or 0
    known = {(r["path"], r["modified"], r["size"]): r["fixed"] for r in noted.filter(F.col("run") == run).collect()}
    if not run or {f for f, static in known.items() if static} != fixed or not known.keys() <= added | fixed:
        run, known = run + 1, {}
    new = [(run, *f, f in fixed) for f in sorted((added | fixed) - known.keys())]
    if new:
        spark.createDataFrame(new, _NOTED).coalesce(1).write.mode("append").parquet(f"{home}/inputs")
    return f"{home}/run-{run}"


_NOTED = "run long, path string, modified long, size long, fixed boolean"


def _files(spark: SparkSession, path: str) -> set[tuple[str, int, int]]:
    """Path, modification time and size of the files at ``path``; their contents are not read."""
    files = spark.read.format("binaryFile").load(path)
    return {tuple(r) for r in files.select("path", F.unix_micros("modificationTime"), "length").collect()}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def checkpointed(df):
    """Materialize ``df`` in the checkpoint folder and cut its lineage.

    Used for small intermediate tables that are both measured and joined,
    so the work behind them runs once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def many_columns(spark: SparkSession):
    """Settings for jobs that compute many columns at once.

    The JVM never compiles a method of over 8,000 bytes.  Under this limit Spark
    generates several short methods instead of one that would stay interpreted.
    """
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    spark.conf.set(key, "8000")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per session, so that functions there can import it."""
    package = Path(__file__).parent
    if package.is_dir() and not any(f.endswith(f"/{package.name}.zip") for f in spark.sparkContext.listFiles):
        folder = tempfile.mkdtemp(prefix=f"{package.name}-")
        spark.sparkContext.addPyFile(shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name))
