"""Chunking jobs over the page cache: sentences, neighbour similarity, chunks and page spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paperlake.operators import chunking as ch
from paperlake.operators import segments as sg
from paperlake.operators import texts as tx
from paperlake.plans.texts import page_cache


def split_sentences(spark: SparkSession, tables_dir: str, max_chars: int = ch.DEFAULT_MAX_CHARS) -> DataFrame:
    """Sentences of every cached non-blank paper with exact code-point offsets."""
    return sg.split_pages(page_cache(spark, tables_dir), max_chars)


def sentence_similarity(spark: SparkSession, tables_dir: str, max_chars: int = ch.DEFAULT_MAX_CHARS) -> DataFrame:
    """Hashing-embedder cosine of each sentence with the one before it."""
    return sg.page_similarities(page_cache(spark, tables_dir), max_chars)


def semantic_chunks(spark: SparkSession, tables_dir: str, threshold: float = ch.DEFAULT_THRESHOLD,
                    min_chars: int = ch.DEFAULT_MIN_CHARS, max_chars: int = ch.DEFAULT_MAX_CHARS) -> DataFrame:
    """Semantic chunks of every cached non-blank paper."""
    chunks = sg.chunk_pages(page_cache(spark, tables_dir), threshold, min_chars, max_chars)
    return chunks.select("paper_id", "chunk_id", "chunk_index", "section_title", "text",
                         "start_char", "end_char")


def chunk_page_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last page number of every semantic chunk."""
    chunks = sg.chunk_pages(page_cache(spark, tables_dir))
    return chunks.select("chunk_id", "paper_id", "start_page", "end_page")


def explode_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chunk per page of every cached non-blank paper."""
    cache = page_cache(spark, tables_dir)
    return ch.explode_chunks(tx.distinct_pages(cache), tx.chunkable_papers(cache))


def normalize_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunker pieces of every cached paper mapped to chunk rows with fallback titles."""
    return sg.normalized_pieces(page_cache(spark, tables_dir))


def newest_chunks(spark: SparkSession, tables_dir: str, categories=("cs.CL",), max_results: int = 100) -> DataFrame:
    """Chunks of the newest ``max_results`` papers of ``categories`` whose text is cached.

    Selection plans as a map-side top-N; the selected ids then meet the page cache in a join, so
    only their pages are assembled and chunked.
    """
    from paperlake.operators.metadata import latest_papers
    from paperlake.plans.ingest import feed
    chosen = latest_papers(feed(spark, tables_dir), max_results, categories).select("paper_id")
    return sg.chunk_pages(page_cache(spark, tables_dir).join(chosen, "paper_id", "left_semi"))
