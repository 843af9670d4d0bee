"""Streaming acquisition: fetch and extract new paper versions as harvested entries arrive.

For each micro-batch, the latest version of every paper in the batch becomes a job unless
its exact id is already in the text cache (including pages added by earlier batches) or an
earlier batch already acquired it. Papers whose download failed are tried again with the next
batch, and after each further failure only when twice as many batches have passed, so that dead
addresses cost less and less; versions that a newer one has replaced are given up. Jobs are fetched with the usual retries and ledger,
extracted, and their pages appended to the stream's text cache. The result is the per-batch
acquisition log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.functions.ids import base_id, version
from paperlake.operators import acquire as aq
from paperlake.operators import extract as ex
from paperlake.schemas import FEED_ENTRY, PAGE_TEXT
from paperlake.session import materialize
from paperlake.streaming import state

CACHE = T.StructType(PAGE_TEXT.fields + [T.StructField("batch", T.LongType())])
LOG = T.StructType([
    T.StructField("paper_id", T.StringType()), T.StructField("cache_hit", T.BooleanType()),
    T.StructField("attempts", T.IntegerType()), T.StructField("fetched", T.BooleanType()),
    T.StructField("n_pages", T.IntegerType()), T.StructField("batch", T.LongType()),
    T.StructField("pdf_url", T.StringType()),
])


def acquire_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                   seed_cache_paths: list[str], transport_factory, responses: DataFrame | None = None,
                   max_files_per_trigger: int | None = None, extractor: str = "form-feed-text",
                   **fetch_options) -> DataFrame:
    """Process every feed file now in ``source_dir``; return the acquisition log.

    ``responses`` (recorded server answers) is joined to the jobs when the transport replays
    them, which then takes many connections at a time. The log has ``(batch, paper_id, cache_hit, attempts, fetched, n_pages)``, with one row
    per batch that tried the paper.
    """
    reader = spark.readStream.schema(FEED_ENTRY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    cache_root, log_root = f"{target_dir}/text_cache", f"{target_dir}/log"
    fetch_options = {"connections": 1 if responses is None else aq.REPLAY_CONNECTIONS} | fetch_options

    def cached_ids(s: SparkSession, batch_id: int) -> DataFrame:
        frames = [s.read.schema(PAGE_TEXT).parquet(p).select("paper_id") for p in seed_cache_paths]
        frames.append(state.read_batches(s, cache_root, CACHE, below=batch_id).select("paper_id"))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.distinct()

    def apply(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        if batch_id in state.committed(s, log_root):
            return
        jobs = aq.plan_jobs(batch).select("paper_id", "pdf_url")
        tried = state.read_batches(s, log_root, LOG, below=batch_id)
        known = tried.groupBy("paper_id").agg(
            F.max_by("pdf_url", "batch").alias("pdf_url"), F.max(F.col("cache_hit") | F.col("fetched")).alias("done"),
            (F.max("batch") + F.pow(F.lit(2.0), F.count("*") - 1) > batch_id).alias("waits"))
        newest = (jobs.select("paper_id").union(tried.select("paper_id")).groupBy(base_id("paper_id").alias("base_id"))
                  .agg(F.max(version("paper_id")).alias("newest")))
        again = (known.where("NOT done AND NOT waits AND pdf_url IS NOT NULL").join(jobs, "paper_id", "left_anti")
                 .withColumn("base_id", base_id("paper_id")).join(newest, "base_id")
                 .where(version("paper_id").eqNullSafe(F.col("newest"))).select("paper_id", "pdf_url"))
        jobs = jobs.join(known.where("done OR waits"), "paper_id", "left_anti").unionByName(again)
        hits = cached_ids(s, batch_id).withColumn("cache_hit", F.lit(True))
        jobs = jobs.join(hits, "paper_id", "left").withColumn("cache_hit", F.coalesce("cache_hit", F.lit(False)))
        jobs = materialize(jobs, f"{target_dir}/jobs/batch={batch_id:012d}")
        todo = jobs.where("NOT cache_hit").select("paper_id", "pdf_url")
        if responses is not None:
            todo = aq.with_recorded_responses(todo, responses)
        fetched = aq.fetch_documents(todo, transport_factory, ledger_dir=f"{target_dir}/ledger",
                                     run_id=f"batch-{batch_id}", **fetch_options)
        fetched = materialize(fetched, f"{target_dir}/fetch/batch={batch_id:012d}")
        aq.record_run(fetched, f"{target_dir}/ledger", f"batch-{batch_id}")
        arrays = ex.extract_page_arrays(fetched.where("ok").select("paper_id", "content"))
        pages = ex.explode_pages(arrays).select(
            "paper_id", "page_no", "text", F.lit(extractor).alias("extractor"),
            F.current_timestamp().alias("extracted_at"), F.lit(batch_id).cast("bigint").alias("batch"))
        folder = state.write_version(pages, cache_root, batch_id)
        n_pages = s.read.schema(CACHE).parquet(folder).groupBy("paper_id").agg(
            F.count(F.lit(1)).alias("n_pages"))
        log = (jobs.join(fetched.select("paper_id", "attempts", "ok"), "paper_id", "left")
               .join(n_pages, "paper_id", "left")
               .select("paper_id", "cache_hit",
                       F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
                       F.coalesce("ok", F.lit(False)).alias("fetched"),
                       F.coalesce("n_pages", F.lit(0)).cast("int").alias("n_pages"),
                       F.lit(batch_id).cast("bigint").alias("batch"), "pdf_url"))
        state.write_version(log, log_root, batch_id)

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    log = state.read_batches(spark, log_root, LOG)
    return log.select("batch", "paper_id", "cache_hit", "attempts", "fetched", "n_pages")
