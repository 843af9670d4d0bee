"""A run that starts from a folder of documents and texts that earlier work has left.

The folder holds ``pdfs/<name>.pdf`` and ``texts/<name>.txt``, where ``<name>`` is the file-safe
paper id. Such files are read, never changed. What a run adds lies beside them in tables, which
any storage that Spark knows can hold and which spare the folder millions of small files:
``added/documents`` and ``added/texts``, and each request in ``added/ledger``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.text import safe_name
from paperlake.operators import acquire as aq
from paperlake.operators import extract as ex
from paperlake.plans.acquisition import Fetch, download
from paperlake.plans.ingest import feed
from paperlake.schemas import ERRORS
from paperlake.session import materialize, path_exists, run_dir
from paperlake.sources.cache import cached_names, read_raw_cache

ADDED = {"pdfs": ("documents", "name string, content binary"), "texts": ("texts", "name string, raw_text string")}


def _added(spark: SparkSession, cache_dir: str, kind: str) -> DataFrame:
    table, schema = ADDED[kind]
    path = f"{cache_dir}/added/{table}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def cached_files(spark: SparkSession, cache_dir: str, kind: str, given: DataFrame | None = None) -> DataFrame:
    """Everything cached under ``kind`` (``pdfs`` or ``texts``), ``given`` by name or added by a run."""
    return read_raw_cache(spark, cache_dir, kind, given).unionByName(_added(spark, cache_dir, kind))


def _names(given: DataFrame, cache_dir: str, kind: str) -> DataFrame:
    return given.union(_added(given.sparkSession, cache_dir, kind).select("name")).distinct()


def _add(rows: DataFrame, given: DataFrame, cache_dir: str, kind: str) -> None:
    """Append the rows whose name is not cached yet."""
    new = rows.join(_names(given, cache_dir, kind), "name", "left_anti")
    new.write.mode("append").parquet(f"{cache_dir}/added/{ADDED[kind][0]}")


def run_from_cache_folder(spark: SparkSession, tables_dir: str, cache_dir: str, settings: Fetch | None = None,
                          extractor_factory=None, out_dir: str | None = None) -> DataFrame:
    """Get the text of every planned paper, requesting only those that ``cache_dir`` lacks.

    A cached text is taken as it is, else a cached document is extracted, else the document is
    downloaded. New documents and texts are added to the folder, so the next run requests only
    the papers that still have neither. Papers that fail get a row in ``<out_dir>/errors``.

    Output: ``(paper_id, text_source, requests, n_chars)``; ``text_source`` is ``text``,
    ``document``, ``download`` or ``none``, and ``n_chars`` is null without a readable text.
    """
    cache_dir = cache_dir.rstrip("/")
    out = out_dir or run_dir(spark, "run_from_cache_folder")
    ledger = f"{cache_dir}/added/ledger"
    interrupted = aq.recorded_downloads(spark, ledger).select(safe_name("paper_id").alias("name"), "content")
    # The given files stay as they are, so the folder is listed once.
    given = {kind: materialize(cached_names(spark, cache_dir, kind), f"{out}/given_{kind}") for kind in ADDED}
    _add(interrupted, given["pdfs"], cache_dir, "pdfs")

    jobs = aq.plan_jobs(feed(spark, tables_dir)).select("paper_id", "pdf_url", safe_name("paper_id").alias("name"))
    held = [_names(given[kind], cache_dir, kind).withColumn(kind, F.lit(True)) for kind in ADDED]
    jobs = jobs.join(held[0], "name", "left").join(held[1], "name", "left").select(
        "paper_id", "pdf_url", "name", F.when(F.col("texts"), "text").when(F.col("pdfs"), "document").alias("held"))
    jobs = materialize(jobs, f"{out}/jobs")

    todo = jobs.where("held IS NULL").select("paper_id", "pdf_url")
    fetched = download(spark, tables_dir, todo, ledger, f"{out}/fetch", settings or Fetch())
    complete, failed = aq.split_failures(fetched, "fetch")
    fresh = complete.select("paper_id", "content")
    _add(fresh.select(safe_name("paper_id").alias("name"), "content"), given["pdfs"], cache_dir, "pdfs")

    known = cached_files(spark, cache_dir, "pdfs", given["pdfs"]).join(jobs.where("held = 'document'").select("name", "paper_id"), "name")
    pages = ex.extract_page_arrays(known.select("paper_id", "content").unionByName(fresh), extractor_factory)
    pages = materialize(pages, f"{out}/extracted")
    _, unreadable = aq.split_failures(pages, "extract")
    columns = ERRORS.fieldNames()
    failed.select(*columns).unionByName(unreadable.select(*columns)).write.mode("append").parquet(f"{out}/errors")
    texts = ex.texts_from_page_arrays(pages).select("paper_id", "raw_text")

    held_texts = cached_files(spark, cache_dir, "texts", given["texts"]).where(F.is_valid_utf8("raw_text")).select("name", F.length("raw_text").alias("n_chars"))
    sizes = (jobs.where("held = 'text'").join(held_texts, "name").select("paper_id", "n_chars")
             .unionByName(texts.select("paper_id", F.length("raw_text").alias("n_chars"))))
    sizes = materialize(sizes.groupBy("paper_id").agg(F.max("n_chars").cast("bigint").alias("n_chars")), f"{out}/sizes")
    _add(texts.select(safe_name("paper_id").alias("name"), "raw_text"), given["texts"], cache_dir, "texts")
    return (jobs.join(fetched.select("paper_id", "attempts", "ok"), "paper_id", "left").join(sizes, "paper_id", "left")
            .select("paper_id", F.coalesce("held", F.when(F.col("ok"), "download"), F.lit("none")).alias("text_source"),
                    F.coalesce("attempts", F.lit(0)).cast("int").alias("requests"), "n_chars"))
