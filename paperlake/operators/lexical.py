"""Lexical retrieval: postings, term statistics, BM25 search and TF-IDF query generation.

Tokens are maximal runs of Unicode letters and digits in lower-cased text, unstemmed.
Documents are ``(paper_id, text)``; queries are ``(query_id, text)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions.text import tokens
from paperlake.operators.metadata import latest_rows

DEFAULT_K1 = 1.2
DEFAULT_B = 0.75


def abstract_corpus(raw: DataFrame) -> DataFrame:
    """``(paper_id, text)``: title and abstract of each paper's latest feed row."""
    latest = latest_rows(raw, columns=["title", "summary"])
    text = F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(" "), F.coalesce(F.col("summary"), F.lit("")))
    return latest.select(F.col("short_id").alias("paper_id"), text.alias("text"))


def postings(docs: DataFrame) -> DataFrame:
    """``(term, paper_id, tf, dl)`` for every term occurring in a document.

    A document's tokens are counted by a grouped aggregation whose map side already yields
    the final counts (a document lives in one task), so only postings are shuffled.
    """
    toks = docs.select("paper_id", tokens("text").alias("toks"))
    occ = toks.select("paper_id", F.size("toks").cast("bigint").alias("dl"), F.explode("toks").alias("term"))
    return (occ.groupBy("term", "paper_id", "dl").agg(F.count(F.lit(1)).alias("tf"))
            .select("term", "paper_id", F.col("tf").cast("bigint"), "dl"))


def idf(df_col, n_docs) -> F.Column:
    """BM25 idf: ``ln(1 + (N - df + 0.5) / (df + 0.5))``."""
    return F.log(F.lit(1.0) + (n_docs - df_col + F.lit(0.5)) / (df_col + F.lit(0.5)))


def block_term_statistics(blocks: DataFrame, n_docs: int) -> DataFrame:
    """``(term, df, cf, idf)`` of posting blocks: document frequency, collection frequency and BM25 idf.

    Only the blocks' counts are read, not their postings.
    """
    stats = blocks.groupBy("term").agg(F.sum("n").alias("df"), F.sum("occurrences").alias("cf"))
    return stats.select("term", "df", "cf", idf(F.col("df"), F.lit(float(n_docs))).alias("idf"))


def rank_top_k(scored: DataFrame, k: int, group: str | list[str] = "query_id", item: str = "paper_id",
               score: str = "score") -> DataFrame:
    """Top ``k`` per group by score rounded to 6 decimals (descending), then item ascending.

    The filtered ``row_number`` plans as a window group limit, which also runs before the
    shuffle, so each task sends at most ``k`` rows per group.
    """
    order = [F.round(F.col(score), 6).desc(), F.col(item).asc()]
    groups = [group] if isinstance(group, str) else list(group)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def query_terms(queries: DataFrame) -> DataFrame:
    """``(query_id, term)`` with each distinct query term once."""
    return queries.select("query_id", F.explode(F.array_distinct(tokens("text"))).alias("term"))


def contribution(tf: Column, dl: Column, avgdl: float, k1: float = DEFAULT_K1, b: float = DEFAULT_B) -> Column:
    """What a term adds to a document's BM25 score, before its idf."""
    tf = tf.cast("double")
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * dl.cast("double") / F.lit(float(avgdl)))
    return tf * F.lit(k1 + 1.0) / (tf + norm)


def top_tfidf_terms(index: DataFrame, n_docs: int, n_terms: int = 5) -> DataFrame:
    """``(paper_id, query_text, n_terms, rel)``: each document's top TF-IDF terms as a query.

    Weight = ``tf * ln(N / df)``; ties by term. The terms of one document are ranked with a
    limited window, so at most ``n_terms`` rows per document leave each task.
    """
    df = index.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    w = index.join(df, "term").withColumn(
        "weight", F.col("tf").cast("double") * F.log(F.lit(float(n_docs)) / F.col("df").cast("double")))
    order = [F.col("weight").desc(), F.col("term").asc()]
    top = (w.withColumn("r", F.row_number().over(Window.partitionBy("paper_id").orderBy(*order)))
           .where(F.col("r") <= n_terms))
    per_doc = top.groupBy("paper_id").agg(F.array_sort(F.collect_list(F.struct("r", "term"))).alias("t"))
    return per_doc.select(
        "paper_id",
        F.array_join(F.transform("t", lambda x: x["term"]), " ").alias("query_text"),
        F.size("t").cast("int").alias("n_terms"),
        F.lit(1).cast("int").alias("rel"))
