"""Retrieval jobs over the abstract corpus: lexical index and search, dense and cell-index search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import dense as dn
from paperlake.operators import fusion as fu
from paperlake.operators import lexical as lx
from paperlake.operators import posting_blocks as pb
from paperlake.plans.ingest import feed
from paperlake.session import materialize, read_table_version, run_dir, write_table
from paperlake.sources.tables import read_table


class LexicalIndex:
    """A written BM25 index: posting blocks, per-term statistics and corpus statistics."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        stats = read_table_version(spark, f"{path}/corpus").first()
        self.n_docs = int(stats["n_docs"])
        self.avgdl = float(stats["avgdl"] or 0.0)
        self.layout = pb.Layout(stats["shards"], stats["buckets"], stats["slices"])

    @property
    def blocks(self) -> DataFrame:
        return read_table_version(self.spark, f"{self.path}/blocks", pb.BLOCKS)

    @property
    def postings(self) -> DataFrame:
        """``(term, paper_id, tf, dl)``."""
        return self.blocks.select("term", F.inline("postings"))

    @property
    def terms(self) -> DataFrame:
        return read_table_version(self.spark, f"{self.path}/terms")

    def search(self, queries: DataFrame, k: int = 100, k1: float = lx.DEFAULT_K1, b: float = lx.DEFAULT_B) -> DataFrame:
        """Top ``k`` papers per query by BM25: ``(query_id, paper_id, score, rank)``."""
        return pb.search_blocks(self.blocks, self.terms, self.layout, self.avgdl, queries, run_dir(self.spark, "lexical-search"), k, k1, b)

    def scores(self, queries: DataFrame) -> DataFrame:
        """BM25 score of every document that shares a term with a query, with the document's region."""
        return pb.all_scores(self.blocks, self.terms, self.layout, self.avgdl, queries, run_dir(self.spark, "lexical-scores"))


def write_lexical_index(docs: DataFrame, path: str) -> LexicalIndex:
    """Write posting blocks, term and corpus statistics of ``docs (paper_id, text)``.

    Blocks lie in folders by a hash of the term, as many as the corpus needs and sorted by term,
    so a search reads only the folders of its query terms (dynamic partition pruning).
    """
    spark = docs.sparkSession
    size = pb.corpus_size(docs).first()
    layout = pb.Layout.of(size["n_docs"], size["n_tokens"])
    write_table(pb.posting_blocks(docs, layout), f"{path}/blocks", ["term_bucket"])
    corpus = spark.range(1).select(*(F.lit(size[c]).cast(t).alias(c) for c, t in (("n_docs", "long"), ("avgdl", "double"))),
                                   *(F.lit(n).cast("long").alias(c) for c, n in layout._asdict().items()))
    write_table(corpus, f"{path}/corpus")
    index = LexicalIndex(spark, path)
    write_table(lx.block_term_statistics(index.blocks, index.n_docs), f"{path}/terms")
    return index


def abstract_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> LexicalIndex:
    out = out_dir or run_dir(spark, "lexical_index")
    return write_lexical_index(lx.abstract_corpus(feed(spark, tables_dir)), out)


def bm25_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Postings ``(term, paper_id, tf, dl)`` of the abstract corpus (index written to ``out_dir``)."""
    return abstract_index(spark, tables_dir, out_dir).postings.select("term", "paper_id", "tf", "dl")


def term_document_frequency(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(term, df, cf, idf)`` of the abstract corpus."""
    return abstract_index(spark, tables_dir, out_dir).terms.select("term", "df", "cf", "idf")


def queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_queries").select("query_id", "text")


def lexical_run(spark: SparkSession, tables_dir: str, k: int = 100, k1: float = lx.DEFAULT_K1,
                b: float = lx.DEFAULT_B, out_dir: str | None = None) -> DataFrame:
    index = abstract_index(spark, tables_dir, out_dir)
    return index.search(queries(spark, tables_dir), k, k1, b)


def bm25_search(spark: SparkSession, tables_dir: str, k: int = 100, k1: float = lx.DEFAULT_K1,
                b: float = lx.DEFAULT_B, index_dir: str | None = None) -> DataFrame:
    """Top-k BM25 results of every search query over the abstracts.

    ``index_dir`` names an index that an earlier job wrote (``bm25_index`` with that ``out_dir``);
    without it the abstracts are indexed first.
    """
    if index_dir:
        return LexicalIndex(spark, index_dir).search(queries(spark, tables_dir), k, k1, b)
    return lexical_run(spark, tables_dir, k, k1, b)


def generate_queries(spark: SparkSession, tables_dir: str, n_terms: int = 5) -> DataFrame:
    """A synthetic query per paper from its top TF-IDF terms, judged relevant to that paper."""
    index = abstract_index(spark, tables_dir)
    return lx.top_tfidf_terms(index.postings, index.n_docs, n_terms)


def embed_texts(spark: SparkSession, tables_dir: str, dims: int = 64) -> DataFrame:
    """Hashing-embedder vector of each paper's title and abstract."""
    return dn.embed_texts(lx.abstract_corpus(feed(spark, tables_dir)), dims)


def paper_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dn.usable_vectors(read_table(spark, tables_dir, "paper_vectors"), "paper_id")


def query_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dn.usable_vectors(read_table(spark, tables_dir, "query_vectors"), "query_id")


def truncate_embeddings(spark: SparkSession, tables_dir: str, dim: int = 64) -> DataFrame:
    """Paper vectors cut to their first ``dim`` values and renormalised."""
    return dn.truncate_embeddings(paper_vectors(spark, tables_dir), dim).select("paper_id", "embedding")


def dense_search(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Exact top-k cosine retrieval of papers for every query vector."""
    return dn.exact_search(paper_vectors(spark, tables_dir), query_vectors(spark, tables_dir), k)


def dense_search_truncated(spark: SparkSession, tables_dir: str, k: int = 100, dim: int = 64) -> DataFrame:
    """Exact top-k cosine retrieval on the leading ``dim`` dimensions only."""
    def prefix(v: DataFrame) -> DataFrame:
        cut = v.withColumn("embedding", F.slice("embedding", 1, dim))
        return cut.where(~dn.is_zero(F.col("embedding")))
    return dn.exact_search(prefix(paper_vectors(spark, tables_dir)), prefix(query_vectors(spark, tables_dir)), k)


def _unit_paper_vectors(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Usable paper vectors scaled to unit length and as encoded, written once and read back.

    Training, assignment and indexing all read this table instead of recomputing the
    selection of each paper's latest encoding.
    """
    unit = dn.unit_vectors(paper_vectors(spark, tables_dir).withColumn("original", F.col("embedding"))).select(
        "paper_id", "embedding", "original")
    return spark.read.parquet(write_table(unit, f"{out_dir}/unit_vectors"))


def write_vector_index(spark: SparkSession, tables_dir: str, out_dir: str, n_cells: int | None = None):
    """Write ``<out_dir>/cells`` and ``<out_dir>/vectors`` (partitioned by cell); return both."""
    vecs = _unit_paper_vectors(spark, tables_dir, out_dir)
    model, n = dn.train_cells(vecs, n_cells)
    vectors = spark.read.parquet(write_table(dn.assign_cells(model, vecs), f"{out_dir}/vectors", ["cell"]))
    cells = spark.read.parquet(write_table(dn.cell_table(model, vectors, n), f"{out_dir}/cells"))
    return cells, vectors


def train_vector_cells(spark: SparkSession, tables_dir: str, n_cells: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Cell centroids and member counts learned from the paper vectors."""
    out = out_dir or run_dir(spark, "vector_cells")
    cells, _ = write_vector_index(spark, tables_dir, out, n_cells)
    return cells.select("cell", "n_members", "centroid")


def build_vector_index(spark: SparkSession, tables_dir: str, n_cells: int | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """The cell index of the paper vectors: each usable vector under its nearest cell."""
    out = out_dir or run_dir(spark, "vector_index")
    _, vectors = write_vector_index(spark, tables_dir, out, n_cells)
    return vectors.select("paper_id", F.col("cell").cast("int"), "embedding")


def ann_search(spark: SparkSession, tables_dir: str, k: int = 100, n_cells: int | None = None,
               n_probe: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Approximate top-k retrieval probing the cells nearest each query.

    Each query probes exactly ``n_probe`` cells; see ``default_probes`` for the default.
    """
    out = out_dir or run_dir(spark, "vector_index")
    cells, vectors = write_vector_index(spark, tables_dir, out, n_cells)
    size = cells.agg(F.count(F.lit(1)).alias("cells"), F.sum("n_members").alias("vectors")).first()
    probe = n_probe or dn.default_probes(size["cells"], size["vectors"] or 0, k)
    return dn.cell_search(vectors, cells, query_vectors(spark, tables_dir), k, min(probe, size["cells"]))


def validate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health report of stored paper and query encodings per model."""
    p = dn.vector_health(read_table(spark, tables_dir, "paper_vectors"), "paper_vectors", "paper_id")
    q = dn.vector_health(read_table(spark, tables_dir, "query_vectors"), "query_vectors", "query_id")
    return p.unionByName(q)


def hybrid_search_run(spark: SparkSession, tables_dir: str, k: int = 10, depth: int = 100,
                      out_dir: str | None = None) -> DataFrame:
    """BM25 and dense top-``depth`` lists fused by reciprocal rank; the top ``k`` is written."""
    out = out_dir or run_dir(spark, "hybrid_search_run")
    lexical = lexical_run(spark, tables_dir, depth, out_dir=f"{out}/lexical_index")
    dense = dn.exact_search(paper_vectors(spark, tables_dir), query_vectors(spark, tables_dir), depth)
    fused = fu.reciprocal_rank_fusion([lexical, dense], k)
    return spark.read.parquet(write_table(fused, f"{out}/run"))


def chunk_bm25_search(spark: SparkSession, tables_dir: str, k: int = 100, k1: float = lx.DEFAULT_K1,
                      b: float = lx.DEFAULT_B, out_dir: str | None = None) -> DataFrame:
    """Top-k BM25 passages per query over the semantic chunks of the cached texts.

    Output: ``(query_id, chunk_id, paper_id, score, rank)``. The chunks are indexed like
    abstracts (one document per chunk), so passages for prompts can be retrieved directly.
    """
    from paperlake.operators.segments import chunk_pages
    from paperlake.plans.texts import page_cache
    out = out_dir or run_dir(spark, "chunk_index")
    chunks = chunk_pages(page_cache(spark, tables_dir)).select(
        F.col("chunk_id").alias("paper_id"), "text")
    index = write_lexical_index(materialize(chunks, f"{out}/chunks"), out)
    hits = index.search(queries(spark, tables_dir), k, k1, b)
    return hits.select("query_id", F.col("paper_id").alias("chunk_id"),
                       F.substring_index(F.col("paper_id"), "::chunk_", 1).alias("paper_id"), "score", "rank")
