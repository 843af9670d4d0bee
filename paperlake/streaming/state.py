"""Table state written by micro-batches: one committed folder per batch id.

A batch writes ``<root>/batch=<id>/attempt=<random>/`` and the attempt counts once its
``_SUCCESS`` marker exists. A batch replayed after a restart finds its committed attempt and
writes nothing; an attempt that died half-way is ignored and left in place. Nothing is ever
overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.session import hadoop_fs


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """``{batch id: committed attempt folder}`` under ``root``."""
    fs, p = hadoop_fs(spark, root)
    if not fs.exists(p):
        return {}
    out: dict[int, str] = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.startswith("batch="):
            continue
        batch = int(name.split("=", 1)[1])
        attempts = sorted(a.getPath().getName() for a in fs.listStatus(st.getPath())
                          if a.getPath().getName().startswith("attempt=")
                          and fs.exists(a.getPath().suffix("/_SUCCESS")))
        if attempts:
            out[batch] = f"{root}/{name}/{attempts[0]}"
    return out


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(committed(spark, root))


def latest_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The newest committed batch id older than ``batch_id``."""
    older = [v for v in committed_versions(spark, root) if v < batch_id]
    return older[-1] if older else None


def write_version(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as batch ``batch_id`` unless that batch is already committed; return its folder."""
    spark = df.sparkSession
    done = committed(spark, root)
    if batch_id in done:
        return done[batch_id]
    path = f"{root}/batch={batch_id:012d}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_version(spark: SparkSession, root: str, batch_id: int | None, schema: T.StructType) -> DataFrame:
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(committed(spark, root)[batch_id])


def read_batches(spark: SparkSession, root: str, schema: T.StructType, up_to: int | None = None,
                 below: int | None = None) -> DataFrame:
    """Rows of every committed batch (optionally with id ``<= up_to`` or ``< below``)."""
    paths = [p for b, p in sorted(committed(spark, root).items())
             if (up_to is None or b <= up_to) and (below is None or b < below)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


class BucketedState:
    """A keyed table kept as hash buckets; a micro-batch rewrites only the buckets it touches.

    ``<root>/data`` holds, per batch, the rows the batch wrote for each touched bucket
    (partitioned by ``bucket``), and ``<root>/manifest`` holds, per batch, the folder with
    the current rows of every bucket. A batch reads the newest manifest older than itself,
    writes its touched buckets and then its own manifest, so readers only see complete
    versions and a replayed batch changes nothing.
    """

    MANIFEST = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("path", T.StringType())])

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int = 64):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.key = key
        self.buckets = buckets

    def bucket(self, col):
        return F.pmod(F.xxhash64(col), F.lit(self.buckets)).cast("int")

    def _manifest(self, before: int | None) -> dict[int, str]:
        versions = committed_versions(self.spark, f"{self.root}/manifest")
        if before is not None:
            versions = [v for v in versions if v < before]
        if not versions:
            return {}
        rows = read_version(self.spark, f"{self.root}/manifest", versions[-1], self.MANIFEST).collect()
        return {int(r["bucket"]): r["path"] for r in rows}

    def _read(self, manifest: dict[int, str], buckets: set[int] | None = None) -> DataFrame:
        fs, _ = hadoop_fs(self.spark, self.root)
        jvm = self.spark.sparkContext._jvm
        paths = [p for b, p in sorted(manifest.items()) if buckets is None or b in buckets]
        paths = [p for p in paths if fs.exists(jvm.org.apache.hadoop.fs.Path(p))]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self) -> DataFrame:
        """The rows of the newest complete version."""
        return self._read(self._manifest(None))

    def touched(self, keys: DataFrame) -> set[int]:
        """Buckets of the keys in ``keys`` (at most ``buckets`` values reach the driver)."""
        return {int(r[0]) for r in keys.select(self.bucket(F.col(self.key))).distinct().collect()}

    def old(self, batch_id: int, buckets: set[int]) -> DataFrame:
        """Rows of ``buckets`` as of the newest version older than ``batch_id``."""
        return self._read(self._manifest(batch_id), buckets)

    def write(self, batch_id: int, buckets: set[int], rows: DataFrame) -> None:
        """Store ``rows`` (all rows of ``buckets``) for ``batch_id``; the manifest goes last."""
        if batch_id in committed(self.spark, f"{self.root}/manifest"):
            return
        new = rows.withColumn("bucket", self.bucket(F.col(self.key)))
        folder = write_version(new.select(*self.schema.fieldNames(), "bucket"), f"{self.root}/data",
                               batch_id, ["bucket"])
        merged = dict(self._manifest(batch_id))
        for b in buckets:
            merged[b] = f"{folder}/bucket={b}"
        frame = self.spark.createDataFrame(sorted(merged.items()), self.MANIFEST)
        write_version(frame.coalesce(1), f"{self.root}/manifest", batch_id)
