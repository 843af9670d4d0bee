"""Acquisition jobs: plan, skip cached papers, fetch with retries, extract, cache and build papers.

By default documents are requested through a replay of the recorded server answers in the
``url_responses`` table; pass ``transport_factory`` to fetch from a real server instead.
The text cache is the ``page_texts`` table of ``tables_dir`` plus the pages this job adds in
``<out_dir>/text_cache``; the blob cache of complete downloads is ``<out_dir>/blob_cache``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import acquire as aq
from paperlake.operators import extract as ex
from paperlake.operators import metadata as md
from paperlake.operators import texts as tx
from paperlake.plans.ingest import feed
from paperlake.schemas import DOC_PAGES, ERRORS, METADATA, PAGE_TEXT
from paperlake.session import materialize, path_exists, run_dir, write_table
from paperlake.sources.tables import read_table
from paperlake.sources.transport import replay_transport_factory

METADATA_COLUMNS = [f.name for f in METADATA.fields]


def plan_jobs(spark: SparkSession, tables_dir: str, raw_dir: str = "") -> DataFrame:
    """One fetch work item per paper: latest version, document URL and cache file paths."""
    return aq.plan_jobs(feed(spark, tables_dir), raw_dir)


def pending_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned papers whose exact id has no page in the text cache."""
    jobs = aq.plan_jobs(feed(spark, tables_dir))
    return aq.pending_work(jobs, read_table(spark, tables_dir, "page_texts")).select("paper_id", "pdf_url")


@dataclass
class Fetch:
    """Settings of the download stage.

    Without a transport, the recorded answers are replayed; ``recorded`` hands them to a given
    transport as well. ``run_id`` marks the run's requests in the ledger. Each task keeps
    ``connections`` connections: by default one to a given transport, since its server may not
    allow more, and many to recorded answers.
    """

    transport_factory: Callable[[], object] | None = None
    recorded: bool = False
    delay: float = aq.DEFAULT_DELAY
    retries: int = aq.DEFAULT_RETRIES
    backoff: float = aq.DEFAULT_BACKOFF
    sleep: Callable[[float], None] = time.sleep
    partitions: int | None = None
    run_id: str | None = None
    connections: int | None = None


class TextCache:
    """Page-level text cache: read-only seed tables plus one appendable folder."""

    def __init__(self, spark: SparkSession, seed_paths: list[str], path: str):
        self.spark = spark
        self.seed_paths = seed_paths
        self.path = path

    def pages(self) -> DataFrame:
        """Every cached page ``(paper_id, page_no, text, extractor, extracted_at)``."""
        frames = [self.spark.read.schema(PAGE_TEXT).parquet(p) for p in self.seed_paths]
        if path_exists(self.spark, self.path):
            frames.append(self.spark.read.schema(PAGE_TEXT).parquet(self.path))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def append(self, pages: DataFrame, extractor: str) -> None:
        """Add the pages of papers not cached yet (papers already cached are never replaced)."""
        new = pages.join(self.pages().select("paper_id").distinct(), "paper_id", "left_anti")
        (new.select("paper_id", "page_no", "text", F.lit(extractor).alias("extractor"),
                    F.current_timestamp().alias("extracted_at"))
            .write.mode("append").parquet(self.path))


def text_cache(spark: SparkSession, tables_dir: str, out_dir: str) -> TextCache:
    return TextCache(spark, [f"{tables_dir.rstrip('/')}/page_texts.parquet"], f"{out_dir}/text_cache")


def _jobs(raw: DataFrame, cache: DataFrame, out_dir: str, metadata: DataFrame | None = None) -> DataFrame:
    jobs = aq.plan_jobs(raw, out_dir) if metadata is None else aq.jobs_for(metadata, out_dir)
    hits = cache.select("paper_id").distinct().withColumn("cache_hit", F.lit(True))
    return (jobs.join(hits, "paper_id", "left")
            .withColumn("cache_hit", F.coalesce(F.col("cache_hit"), F.lit(False))))


def download(spark: SparkSession, tables_dir: str, todo: DataFrame, ledger: str, path: str, settings: Fetch) -> DataFrame:
    """Request the documents of ``todo(paper_id, pdf_url)`` once; the result is written to ``path`` and read back.

    Every request is recorded in ``ledger``.
    """
    factory, run_id = settings.transport_factory, settings.run_id or uuid.uuid4().hex
    connections = settings.connections or (aq.REPLAY_CONNECTIONS if factory is None else 1)
    if factory is None or settings.recorded:
        todo = aq.with_recorded_responses(todo, read_table(spark, tables_dir, "url_responses"))
        factory = factory or replay_transport_factory("responses")
    fetched = materialize(aq.fetch_documents(todo, factory, settings.partitions, settings.delay, settings.retries,
                                             settings.backoff, settings.sleep, ledger, run_id, connections), path)
    aq.record_run(fetched, ledger, run_id)
    return fetched


def fetch(spark: SparkSession, tables_dir: str, jobs: DataFrame, out_dir: str, settings: Fetch) -> DataFrame:
    """Download ``jobs`` once; new results are written to ``<out_dir>/fetch``.

    Documents that an earlier run in the same folder has downloaded are read from its ledger,
    however the jobs are partitioned now, and not written again; earlier failures are tried again.
    """
    ledger = f"{out_dir}/ledger"
    held = aq.recorded_downloads(spark, ledger)  # the files that the ledger has now, not those still to come
    todo = jobs.select("paper_id", "pdf_url").join(held.select("paper_id"), "paper_id", "left_anti")
    fetched = download(spark, tables_dir, todo, ledger, f"{out_dir}/fetch", settings)
    return fetched.unionByName(held.join(jobs.select("paper_id"), "paper_id", "left_semi"))


@dataclass
class Acquired:
    jobs: DataFrame      # every job, with cache_hit
    fetched: DataFrame   # download results of the jobs that were not cache hits
    out_dir: str


def acquire(spark: SparkSession, tables_dir: str, out_dir: str, settings: Fetch | None = None,
            raw: DataFrame | None = None, skip_cached: bool = True,
            metadata: DataFrame | None = None) -> Acquired:
    """Plan jobs, mark cache hits, fetch the others, write the blob cache and errors.

    Jobs are one per paper of the feed (latest version), or one per distinct ``paper_id`` of
    ``metadata`` when given (id-list mode).
    """
    settings = settings or Fetch()
    raw = raw if raw is not None else feed(spark, tables_dir)
    cache = text_cache(spark, tables_dir, out_dir)
    jobs = _jobs(raw, cache.pages(), out_dir, metadata)
    jobs = materialize(jobs, f"{out_dir}/jobs")
    todo = jobs.where("NOT cache_hit") if skip_cached else jobs
    fetched = fetch(spark, tables_dir, todo, out_dir, settings)
    ok, errors = aq.split_failures(fetched, "fetch")
    blobs = ok.select("paper_id", "content")
    if path_exists(spark, f"{out_dir}/blob_cache"):
        blobs = blobs.join(spark.read.schema(blobs.schema).parquet(f"{out_dir}/blob_cache").select("paper_id"), "paper_id", "left_anti")
    blobs.write.mode("append").parquet(f"{out_dir}/blob_cache")
    errors.select(*[f.name for f in ERRORS.fields]).write.mode("append").parquet(f"{out_dir}/errors")
    return Acquired(jobs, fetched, out_dir)


def fetch_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    settings: Fetch | None = None) -> DataFrame:
    """Download every planned paper's document; one row per job with attempts and outcome."""
    out = out_dir or run_dir(spark, "fetch_documents")
    a = acquire(spark, tables_dir, out, settings, skip_cached=False)
    return a.fetched.select("paper_id", "attempts", "ok", "content", "last_status")


def split_failures(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   settings: Fetch | None = None) -> DataFrame:
    """The failed downloads of this run (cache hits are never fetched), one row per paper."""
    out = out_dir or run_dir(spark, "split_failures")
    a = acquire(spark, tables_dir, out, settings)
    _, errors = aq.split_failures(a.fetched, "fetch")
    return errors.select("paper_id", "stage", "attempts", "last_status", "error")


def _outcomes(a: Acquired) -> DataFrame:
    f = a.fetched.select("paper_id", "attempts", "ok", F.octet_length("content").alias("content_bytes"))
    return (a.jobs.join(f, "paper_id", "left").select(
        "paper_id", "cache_hit",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
        F.coalesce(F.col("ok"), F.lit(False)).alias("fetched"),
        F.col("content_bytes").cast("bigint").alias("content_bytes")))


def acquire_documents(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      settings: Fetch | None = None) -> DataFrame:
    """Whole acquisition: one row per job with cache hit, attempts and download size."""
    out = out_dir or run_dir(spark, "acquire_documents")
    return _outcomes(acquire(spark, tables_dir, out, settings))


def summarize_acquisition(outcomes: DataFrame) -> DataFrame:
    return outcomes.agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count(F.when(F.col("cache_hit"), 1)).alias("n_cache_hits"),
        F.count(F.when(F.col("fetched"), 1)).alias("n_fetched"),
        F.count(F.when(~F.col("cache_hit") & ~F.col("fetched"), 1)).alias("n_failed"),
        F.coalesce(F.sum("attempts"), F.lit(0)).cast("bigint").alias("n_requests"),
    ).select(*[F.col(c).cast("bigint") for c in ("n_jobs", "n_cache_hits", "n_fetched", "n_failed", "n_requests")])


def acquisition_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        settings: Fetch | None = None) -> DataFrame:
    """One-row summary of an acquisition run."""
    out = out_dir or run_dir(spark, "acquisition_summary")
    return summarize_acquisition(_outcomes(acquire(spark, tables_dir, out, settings)))


def _extracted(a: Acquired, extractor_factory=None) -> DataFrame:
    blobs = a.fetched.where("ok").select("paper_id", "content")
    arrays = ex.extract_page_arrays(blobs, extractor_factory)
    arrays = materialize(arrays, f"{a.out_dir}/extracted")
    _, errors = aq.split_failures(arrays, "extract")
    errors.select(*[f.name for f in ERRORS.fields]).write.mode("append").parquet(f"{a.out_dir}/errors")
    return arrays


def extract_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  settings: Fetch | None = None, extractor_factory=None) -> DataFrame:
    """Page texts of every document downloaded by this run."""
    out = out_dir or run_dir(spark, "extract_pages")
    arrays = _extracted(acquire(spark, tables_dir, out, settings), extractor_factory)
    return ex.explode_pages(arrays).select(*[f.name for f in DOC_PAGES.fields])


def extract_texts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  settings: Fetch | None = None, extractor_factory=None,
                  extractor: str = "form-feed-text") -> DataFrame:
    """Full texts of the documents downloaded by this run, appended to the text cache."""
    out = out_dir or run_dir(spark, "extract_texts")
    a = acquire(spark, tables_dir, out, settings)
    arrays = _extracted(a, extractor_factory)
    text_cache(spark, tables_dir, out).append(ex.explode_pages(arrays), extractor)
    return ex.texts_from_page_arrays(arrays).select("paper_id", "raw_text", "n_pages", "page_starts")


def merged_texts(spark: SparkSession, tables_dir: str, a: Acquired, extractor_factory=None,
                 extractor: str = "form-feed-text") -> DataFrame:
    """Text of every job that has one: cached pages win, else this run's extraction.

    New pages are appended to the text cache. Output: ``(paper_id, raw_text, page_starts,
    page_nos, cache_hit)``.
    """
    cache = text_cache(spark, tables_dir, a.out_dir)
    cached_pages = cache.pages().join(a.jobs.where("cache_hit").select("paper_id"), "paper_id", "left_semi")
    cached = tx.texts_from_cache(cached_pages).withColumn("cache_hit", F.lit(True))
    arrays = _extracted(a, extractor_factory)
    cache.append(ex.explode_pages(arrays), extractor)
    fresh = (ex.texts_from_page_arrays(arrays)
             .join(a.jobs.where("NOT cache_hit").select("paper_id"), "paper_id", "left_semi")
             .withColumn("cache_hit", F.lit(False)))
    cols = ["paper_id", "raw_text", "page_starts", "page_nos", "cache_hit"]
    return cached.select(*cols).unionByName(fresh.select(*cols))


def merge_cached(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 settings: Fetch | None = None) -> DataFrame:
    """Cached and freshly extracted texts of this run's papers; a cache hit wins."""
    out = out_dir or run_dir(spark, "merge_cached")
    a = acquire(spark, tables_dir, out, settings)
    return merged_texts(spark, tables_dir, a).select("paper_id", "raw_text", "page_starts", "cache_hit")


def attach_text(spark: SparkSession, tables_dir: str, source: str = md.DEFAULT_SOURCE) -> DataFrame:
    """Latest metadata of each paper with its cached full text; papers without text drop out."""
    meta = md.latest_metadata(feed(spark, tables_dir), source)
    texts = tx.texts_from_cache(read_table(spark, tables_dir, "page_texts")).select("paper_id", "raw_text")
    return meta.join(texts, "paper_id", "inner").select(*METADATA_COLUMNS, "raw_text")


def papers_table(spark: SparkSession, tables_dir: str, out_dir: str, settings: Fetch | None = None,
                 raw: DataFrame | None = None, source: str = md.DEFAULT_SOURCE,
                 metadata: DataFrame | None = None) -> tuple[DataFrame, Acquired]:
    """Write ``<out_dir>/papers`` (metadata, text, cache hit) and return it read back."""
    raw = raw if raw is not None else feed(spark, tables_dir)
    a = acquire(spark, tables_dir, out_dir, settings, raw=raw, metadata=metadata)
    texts = merged_texts(spark, tables_dir, a)
    meta = metadata if metadata is not None else md.latest_metadata(raw, source)
    meta = meta.select(*METADATA_COLUMNS).dropDuplicates(["paper_id"])
    papers = meta.join(texts, "paper_id", "inner").select(*METADATA_COLUMNS, "raw_text", "cache_hit",
                                                         "page_starts", "page_nos")
    return spark.read.parquet(write_table(papers, f"{out_dir}/papers")), a


def build_papers(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 settings: Fetch | None = None, source: str = md.DEFAULT_SOURCE) -> DataFrame:
    """Whole job writing the papers table from cached or freshly downloaded text."""
    out = out_dir or run_dir(spark, "build_papers")
    papers, _ = papers_table(spark, tables_dir, out, settings, source=source)
    return papers.select(*METADATA_COLUMNS, "raw_text", "cache_hit")


def write_text_cache(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     settings: Fetch | None = None, extractor: str = "form-feed-text") -> DataFrame:
    """The page cache after adding this run's complete downloads; rerunning changes nothing."""
    out = out_dir or run_dir(spark, "write_text_cache")
    a = acquire(spark, tables_dir, out, settings)
    cache = text_cache(spark, tables_dir, out)
    cache.append(ex.explode_pages(_extracted(a)), extractor)
    return cache.pages().dropDuplicates(["paper_id", "page_no"]).select("paper_id", "page_no", "text")
