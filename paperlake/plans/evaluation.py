"""Evaluation, fusion, reranking and prompt jobs over stored runs, judgments and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.text import strip_text
from paperlake.operators import evaluate as ev
from paperlake.operators import fusion as fu
from paperlake.operators import metadata as md
from paperlake.operators import rag as rg
from paperlake.operators import rerank as rr
from paperlake.operators.lexical import rank_top_k
from paperlake.plans.ingest import feed
from paperlake.session import run_dir, write_table
from paperlake.sources.tables import read_table

ALPHAS = [round(i / 10, 1) for i in range(11)]


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored runs, exact repeated rows once."""
    return read_table(spark, tables_dir, "system_runs").distinct().select(
        "run_name", "query_id", "paper_id", "score", "rank")


def run(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return fu.named_run(read_table(spark, tables_dir, "system_runs"), name)


def judgments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "judgments")


def clean_judgments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One grade per query and paper with conflict and corpus flags."""
    corpus = md.with_ids(feed(spark, tables_dir)).select("base_id")
    return ev.clean_judgments(judgments(spark, tables_dir), corpus)


def clean_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised query text with blank flags and canonical ids."""
    return ev.clean_queries(read_table(spark, tables_dir, "search_queries"))


def ndcg_at_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """nDCG@k of every stored run on every evaluated query."""
    return ev.ndcg(runs(spark, tables_dir), judgments(spark, tables_dir), k)


def recall_at_k(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Recall@k of every stored run on every evaluated query."""
    return ev.recall(runs(spark, tables_dir), judgments(spark, tables_dir), k)


def evaluate_systems(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean nDCG@10 and Recall@50 per run; per-query metrics and the summary are written."""
    out = out_dir or run_dir(spark, "evaluate_systems")
    r, j = runs(spark, tables_dir), judgments(spark, tables_dir)
    per_query = ev.ndcg(r, j, 10).join(ev.recall(r, j, 50), ["run_name", "query_id"])
    pq = spark.read.parquet(write_table(per_query, f"{out}/per_query"))
    summary = pq.groupBy("run_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_queries"),
        F.avg("ndcg").alias("mean_ndcg_10"), F.avg("recall").alias("mean_recall_50"))
    return spark.read.parquet(write_table(summary, f"{out}/summary"))


def judged_at_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Share of each run's top-k results that carry a judgment."""
    return ev.judged_at_k(runs(spark, tables_dir), judgments(spark, tables_dir), k)


def compare_runs(spark: SparkSession, tables_dir: str, a: str = "dense-mrl", b: str = "lexical-es") -> DataFrame:
    """Per-query nDCG@10 of run ``a`` against run ``b``."""
    two = runs(spark, tables_dir).where(F.col("run_name").isin(a, b))
    per_query = ev.ndcg(two, judgments(spark, tables_dir), 10)
    return ev.compare(per_query, a, b)


def tune_fusion_alpha(spark: SparkSession, tables_dir: str, lexical: str = "lexical-es",
                      dense: str = "dense-mrl", k: int = 10) -> DataFrame:
    """Mean nDCG@10 of min-max fusion for alpha 0.0, 0.1, ..., 1.0 and the best alpha.

    All alphas are scored in one job: the candidate table is replicated once per alpha and
    each (alpha, query) list is ranked separately. Only ranks up to ``k`` affect nDCG@k.
    """
    cand = fu.min_max_candidates(run(spark, tables_dir, lexical), run(spark, tables_dir, dense))
    a = cand.withColumn("alpha", F.explode(F.array(*[F.lit(x) for x in ALPHAS])))
    scored = a.withColumn("score", F.col("alpha") * F.col("den") + (F.lit(1.0) - F.col("alpha")) * F.col("lex"))
    fused = rank_top_k(scored, k, ["alpha", "query_id"]).select(
        F.format_string("%.1f", F.col("alpha")).alias("run_name"), "query_id", "paper_id", "score", "rank")
    per_query = ev.ndcg(fused, judgments(spark, tables_dir), k)
    means = per_query.groupBy("run_name").agg(F.avg("ndcg").alias("mean_ndcg"))
    means = means.select(F.col("run_name").cast("double").alias("alpha"), "mean_ndcg")
    best = means.orderBy(F.col("mean_ndcg").desc(), F.col("alpha").asc()).limit(1).select(
        F.col("alpha").alias("_best"))
    return (means.join(best, means["alpha"] == best["_best"], "left")
            .select("alpha", "mean_ndcg", F.col("_best").isNotNull().alias("chosen")))


def hybrid_candidates(spark: SparkSession, tables_dir: str, lexical: str = "lexical-es",
                      dense: str = "dense-mrl") -> DataFrame:
    """Union of the lexical and dense lists per query with both sides' scores and ranks."""
    return fu.hybrid_candidates(run(spark, tables_dir, lexical), run(spark, tables_dir, dense)).select(
        "query_id", "paper_id", "lexical_score", "lexical_rank", "dense_score", "dense_rank")


def fuse_reciprocal_rank(spark: SparkSession, tables_dir: str, names=("lexical-es", "dense-mrl"),
                         k: int = 100) -> DataFrame:
    """Reciprocal rank fusion of stored runs."""
    return fu.reciprocal_rank_fusion([run(spark, tables_dir, n) for n in names], k)


def fuse_min_max(spark: SparkSession, tables_dir: str, lexical: str = "lexical-es", dense: str = "dense-mrl",
                 alpha: float = 0.5, k: int = 100) -> DataFrame:
    """Weighted min-max fusion of a lexical and a dense run."""
    return fu.min_max_fusion(run(spark, tables_dir, lexical), run(spark, tables_dir, dense), alpha, k)


def rerank_late_interaction(spark: SparkSession, tables_dir: str, name: str = "lexical-es",
                            k: int = 10, depth: int = 100) -> DataFrame:
    """Rerank a stored run's candidates by token-level late interaction."""
    return rr.rerank_late_interaction(run(spark, tables_dir, name), read_table(spark, tables_dir, "paper_vectors"),
                                      read_table(spark, tables_dir, "query_vectors"), k, depth)


def latest_harvest_by_short_id(raw: DataFrame) -> DataFrame:
    """The feed row with the latest harvest for every exact short id."""
    ided = md.with_ids(raw)
    row = F.struct(*[F.col(c) for c in md.FEED_COLUMNS])
    return (ided.groupBy(F.col("short_id").alias("paper_id"))
            .agg(F.max_by(row, "harvested_at").alias("r")).select("paper_id", "r.*"))


def text_pairs(spark: SparkSession, tables_dir: str, candidates: DataFrame) -> DataFrame:
    """``candidates`` (``query_id``, ``paper_id``) with the query's text and the paper's title and abstract."""
    docs = latest_harvest_by_short_id(feed(spark, tables_dir)).select(
        "paper_id", F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("summary", F.lit(""))).alias("doc_text"))
    qs = read_table(spark, tables_dir, "search_queries").select("query_id", F.col("text").alias("query_text"))
    return candidates.join(docs, "paper_id").join(qs, "query_id")


def rerank_cross_encoder(spark: SparkSession, tables_dir: str, name: str = "lexical-es", k: int = 10,
                         depth: int = 100, scorer_factory=None) -> DataFrame:
    """Rescore a stored run's candidates with a pair scorer (token overlap by default)."""
    pairs = text_pairs(spark, tables_dir, rr.candidates(run(spark, tables_dir, name), depth))
    return rr.rerank_pairs(pairs, k, scorer_factory)


def _prompts(spark: SparkSession, tables_dir: str, name: str, k: int, max_chars: int) -> DataFrame:
    passages = latest_harvest_by_short_id(feed(spark, tables_dir)).select(
        "paper_id", strip_text("summary").alias("passage")).where(F.col("passage").isNotNull())
    qs = read_table(spark, tables_dir, "search_queries")
    return rg.pack_prompts(run(spark, tables_dir, name), passages, qs, k, max_chars)


def rag_prompts(spark: SparkSession, tables_dir: str, name: str = "lexical-es", k: int = 5,
                max_chars: int = 4000) -> DataFrame:
    """One packed prompt of top abstracts per query of a stored run."""
    return _prompts(spark, tables_dir, name, k, max_chars).drop("passages")


def rag_answers(spark: SparkSession, tables_dir: str, name: str = "lexical-es", k: int = 5,
                max_chars: int = 4000, generator_factory=None) -> DataFrame:
    """Answers to each query from its packed prompt with a supplied (or the offline) generator."""
    prompts = _prompts(spark, tables_dir, name, k, max_chars)
    return rg.answer(prompts, generator_factory).select("query_id", "paper_ids", "prompt", "answer")
