"""Jobs that look over the corpus before it is indexed: near copies, chunk sizes, index coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.ids import base_id
from paperlake.functions.text import tokens
from paperlake.operators import dense as dn
from paperlake.operators import metadata as md
from paperlake.operators import near_copies as nc
from paperlake.operators import segments as sg
from paperlake.operators import texts as tx
from paperlake.plans.ingest import feed
from paperlake.plans.texts import page_cache
from paperlake.session import materialize, run_dir, write_table
from paperlake.sources.tables import read_table


def abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, date, text)``: the abstract of every paper's latest row and of every partner record."""
    papers = md.latest_rows(feed(spark, tables_dir), columns=["published", "summary"]).select(
        F.col("short_id").alias("doc_id"), F.col("published").alias("date"), F.col("summary").alias("text"))
    records = read_table(spark, tables_dir, "partner_entries").dropDuplicates(["record_id"]).select(
        F.col("record_id").cast("string").alias("doc_id"), F.col("deposited_at").alias("date"),
        F.col("summary").alias("text"))
    return papers.unionByName(records)


def dedupe_near_copies(spark: SparkSession, tables_dir: str, min_similarity: float = 0.8,
                       out_dir: str | None = None) -> DataFrame:
    """Papers and partner records whose abstract nearly repeats an earlier one, with that one.

    The other documents are written to ``<out_dir>/kept``, for indexing.
    """
    out = out_dir or run_dir(spark, "dedupe_near_copies")
    docs = abstracts(spark, tables_dir)
    copies = materialize(nc.near_copies(docs, out, min_similarity), f"{out}/copies")
    write_table(docs.join(copies.select("doc_id"), "doc_id", "left_anti"), f"{out}/kept")
    return copies


def chunk_stats_by_category(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Papers, chunks and chunk length percentiles per primary category, to tune chunk limits.

    Only chunk lengths are shuffled, never their text; ``accuracy`` bounds the rank error of the
    percentiles to one in that many chunks.
    """
    lengths = sg.chunk_pages(page_cache(spark, tables_dir)).select(
        base_id("paper_id").alias("base_id"), F.col("chunk_index").alias("i"),
        (F.col("end_char") - F.col("start_char")).alias("length"))
    category = md.latest_rows(feed(spark, tables_dir), columns=["primary_category"]).select("base_id", "primary_category")
    rows = lengths.join(category, "base_id", "left")
    agg = rows.groupBy("primary_category").agg(
        F.count(F.when(F.col("i") == 0, 1)).alias("n_papers"), F.count(F.lit(1)).alias("n_chunks"),
        F.percentile_approx("length", [0.1, 0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("primary_category", "n_papers", "n_chunks",
                      *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("q10", "q50", "q90", "q99"))])


def index_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which papers of the feed each search index can find, and which only under another version.

    Output: ``(paper_id, in_lexical, in_dense, in_late, has_text, other_version)``.
    """
    vectors = read_table(spark, tables_dir, "paper_vectors")
    words = F.size(tokens("title")) + F.size(tokens("summary")) > 0
    papers = md.latest_rows(feed(spark, tables_dir), columns=["title", "summary"]).select(
        F.col("short_id").alias("paper_id"), "base_id", words.alias("in_lexical"))

    def flag(ids: DataFrame, name: str, key: str = "paper_id") -> DataFrame:
        return ids.select(key).distinct().withColumn(name, F.lit(True))

    dense = dn.usable_vectors(vectors, "paper_id").select("paper_id", base_id("paper_id").alias("base_id"))
    with_text = tx.chunkable_papers(page_cache(spark, tables_dir)).where("chunkable")
    out = (papers.join(flag(dense, "in_dense"), "paper_id", "left")
           .join(flag(dense, "any_dense", "base_id"), "base_id", "left")
           .join(flag(dn.token_rows(vectors, "paper_id"), "in_late"), "paper_id", "left")
           .join(flag(with_text, "has_text"), "paper_id", "left"))
    yes = lambda name: F.coalesce(F.col(name), F.lit(False))
    return out.select("paper_id", "in_lexical", yes("in_dense").alias("in_dense"), yes("in_late").alias("in_late"),
                      yes("has_text").alias("has_text"), (yes("any_dense") & ~yes("in_dense")).alias("other_version"))
