"""Where jobs keep the tables and models they write.

Intermediate and output tables go under the shared folder the cluster names
in ``spark.checkpoint.dir``, so they survive the loss of any executor.  Only
a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a temporary one only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="stallsight-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of one job, under the shared root."""
    return f"{shared_root(spark)}/stallsight/{purpose}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The folder that every run of one job over one source shares, so that a later run resumes."""
    return f"{shared_root(spark)}/stallsight/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API (any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def create_empty(spark: SparkSession, path: str, schema: str, by: list[str] | None = None) -> None:
    """Create an empty Parquet table at ``path`` unless one is already there."""
    if path_exists(spark, path):
        return
    w = spark.createDataFrame([], schema).write.mode("overwrite")
    if by:
        w = w.partitionBy(*by)
    w.parquet(path)


def durable(df):
    """Write ``df`` as Parquet to a new folder under the shared root and read it back.

    Used where a derived table is read many times (model training, KPI
    self-joins, panel pivots): the plan is computed once, later reads scan
    the written files (columnar, with statistics), the lineage is cut, and
    the files survive the loss of any executor.  Nothing stays pinned in
    executor memory.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stage")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
