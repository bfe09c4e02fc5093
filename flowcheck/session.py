"""Session helpers: the settings every job relies on, and the shared checkpoint folder."""

from __future__ import annotations

import contextlib
import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Reference date for "future" checks unless a job is given another one.
AS_OF = _dt.date(2026, 9, 16)

# Settings that change results or plans; jobs assume UTC and ANSI semantics.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
# The JVM never compiles methods of more than 8000 bytes, so one method for all row rules would be
# interpreted row by row. Within this limit Spark splits it. Results are the same.
METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")
# Landed tables repeat their texts and take about 5 bytes a row: with Spark's own 128 MB, one task would
# check 25 million rows. Small files still share a task, as opening one counts for less.
SCAN_BYTES = {"spark.sql.files.maxPartitionBytes": "8m", "spark.sql.files.openCostInBytes": "1m"}


def build_session(app_name: str = "flowcheck", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster ``master`` stays None so the launcher decides; tests pass ``local[*]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs cut lineage and keep streaming state there. A session without the setting
    (a local test) is an error: a machine-local folder would not survive executor loss.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return value


def state_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a fresh scratch folder."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    value = tempfile.mkdtemp(prefix="flowcheck-state-")
    spark.conf.set("spark.checkpoint.dir", value)
    return value


_kept: list[list[tuple[SparkSession, str]]] = []


def reuse(df: DataFrame) -> DataFrame:
    """Write a frame that feeds several branches of one job to the shared folder, so it is computed once.

    Each branch reads only the columns it needs, plans stay short, and executors hold no copy in
    memory, whatever the size of the frame. This runs the frame at once.
    """
    spark = df.sparkSession
    path = f"{state_root(spark)}/kept-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if _kept:
        _kept[-1].append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def released():
    """Remove, at the end of the block, every frame that jobs planned inside it wrote for reuse."""
    _kept.append([])
    try:
        yield
    finally:
        for spark, path in _kept.pop():
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
