"""Jobs over the page-level text cache: assembly, statistics, chunk readiness and staleness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import texts as tx
from paperlake.plans.ingest import feed
from paperlake.sources.tables import read_table


def page_cache(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_texts")


def cached_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled text of every cached paper, with page offsets and page numbers."""
    return tx.texts_from_cache(page_cache(spark, tables_dir))


def assemble_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(paper_id, raw_text, n_pages, page_starts)`` per cached paper."""
    return cached_texts(spark, tables_dir).select("paper_id", "raw_text", "n_pages", "page_starts")


def document_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, empty pages, characters, bytes and highest page number per cached paper."""
    return tx.document_stats(page_cache(spark, tables_dir))


def drop_blank_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each cached paper has text worth chunking."""
    return tx.chunkable_papers(page_cache(spark, tables_dir))


def stale_cached_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached texts under an older version than the paper's latest."""
    return tx.stale_cached_versions(page_cache(spark, tables_dir), feed(spark, tables_dir))


def text_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate page-length percentiles per extractor, with exact page counts.

    ``percentile_approx`` keeps a bounded sketch per task and merges them, so no group is
    sorted in one place; ``accuracy`` 10000 bounds the rank error to 0.01% of the pages.
    """
    pages = (page_cache(spark, tables_dir).where(F.col("text").isNotNull())
             .select("paper_id", "page_no", "extractor", F.length("text").alias("len"))
             .dropDuplicates(["paper_id", "page_no"]))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    agg = pages.groupBy("extractor").agg(F.count(F.lit(1)).alias("n_pages"), q.alias("q"))
    return agg.select("extractor", F.col("n_pages").cast("bigint"),
                      F.col("q")[0].cast("bigint").alias("q50"),
                      F.col("q")[1].cast("bigint").alias("q90"),
                      F.col("q")[2].cast("bigint").alias("q99"))
