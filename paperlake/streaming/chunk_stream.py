"""Incremental chunking: chunk papers as their extracted pages stream in.

Every batch appends its pages to a page store (hash buckets of the paper id) and re-chunks
the papers it touched from all of their stored pages, reading only the touched buckets, so a paper whose pages arrive over several batches ends up chunked
from its complete text. Chunks are appended per batch; a paper's current chunks are those
of the last batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.operators import segments as sg
from paperlake.schemas import CHUNKS, PAGE_TEXT
from paperlake.session import path_exists
from paperlake.streaming import state

CHUNK_COLUMNS = [f.name for f in CHUNKS.fields]
PAGE_BUCKETS = 64


PAGES = T.StructType(PAGE_TEXT.fields + [T.StructField("batch", T.LongType())])
CHUNK_LOG = T.StructType(CHUNKS.fields + [T.StructField("batch", T.LongType())])
TOUCHED = T.StructType([T.StructField("paper_id", T.StringType()), T.StructField("batch", T.LongType())])


def chunk_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every page file now in ``source_dir`` and return the current chunks."""
    reader = spark.readStream.schema(PAGE_TEXT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    pages_root, chunks_root = f"{target_dir}/pages", f"{target_dir}/chunks"
    touched_root = f"{target_dir}/touched"

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if batch_id in state.committed(s, touched_root):
            return
        bucket = F.pmod(F.xxhash64("paper_id"), F.lit(PAGE_BUCKETS)).cast("int")
        rows = batch.select(*PAGE_TEXT.fieldNames()).withColumn("batch", F.lit(batch_id).cast("bigint"))
        state.write_version(rows.withColumn("bucket", bucket), pages_root, batch_id, ["bucket"])
        buckets = sorted({int(r[0]) for r in batch.select(bucket).distinct().collect()})
        # Only the stored pages of the buckets this batch touches are read.
        folders = [p for b, p in state.committed(s, pages_root).items() if b <= batch_id]
        paths = [f"{f}/bucket={b}" for f in folders for b in buckets if path_exists(s, f"{f}/bucket={b}")]
        pages = s.read.schema(PAGES).parquet(*paths).drop("batch")
        touched = batch.select("paper_id").distinct()
        chunks = sg.chunk_pages(pages.join(touched, "paper_id", "left_semi")).select(*CHUNK_COLUMNS).withColumn("batch", F.lit(batch_id).cast("bigint"))
        state.write_version(chunks, chunks_root, batch_id)
        state.write_version(touched.withColumn("batch", F.lit(batch_id).cast("bigint")), touched_root, batch_id)

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return current_chunks(spark, target_dir)


def current_chunks(spark: SparkSession, target_dir: str) -> DataFrame:
    """Chunks of each paper from the last committed batch that touched it."""
    touched = state.read_batches(spark, f"{target_dir}/touched", TOUCHED)
    done = state.committed_versions(spark, f"{target_dir}/touched")
    log = state.read_batches(spark, f"{target_dir}/chunks", CHUNK_LOG).where(F.col("batch").isin(done))
    last = touched.groupBy("paper_id").agg(F.max("batch").alias("batch"))
    return log.join(last, ["paper_id", "batch"], "left_semi").select(*CHUNK_COLUMNS)
