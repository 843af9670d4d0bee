"""Session helpers: the shared work folder and small, checked decisions about the plan."""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate and output tables below it, so every executor can read
    them back and lineage can be cut without relying on executor-local storage. A session
    without executors of its own gets a temporary folder if it names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/paperlake/{job}/{uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Version folders ``<path>/v=...`` that were completely written, oldest first."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(f"{path.rstrip('/')}/{name}")
    return sorted(out)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                format: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path`` and return the version folder.

    Tables are never overwritten in place: each write adds ``<path>/v=<time>-<id>`` and
    readers take the newest complete version, so replacing a table removes nothing and a
    reader never sees a half-written one.
    """
    version = f"{path.rstrip('/')}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists").format(format)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    return version


def read_table_version(spark: SparkSession, path: str, schema: T.StructType | None = None,
                       format: str = "parquet", options: dict | None = None) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version of {path}")
    reader = spark.read.format(format)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(versions[-1])


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version at ``path`` and return that version read back.

    Used where a stage has side effects (network requests) or is reused by several
    actions: later stages read the written table instead of recomputing the lineage.
    """
    version = write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(version)
