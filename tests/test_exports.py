"""Metadata export round trips and chunk-level search."""

from paperlake.plans import ingest, retrieval
from paperlake.session import run_dir


def test_jsonl_and_parquet_exports_agree(spark, sf001):
    a = ingest.export_metadata(spark, sf001, "parquet", run_dir(spark, "export_test"))
    b = ingest.export_metadata(spark, sf001, "jsonl", run_dir(spark, "export_test"))
    assert a.columns == b.columns
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_chunk_search_returns_chunks_of_cached_papers(spark, sf001):
    hits = retrieval.chunk_bm25_search(spark, sf001, k=5).collect()
    assert hits and all(h.chunk_id.startswith(h.paper_id + "::chunk_") for h in hits)
    per_query: dict[int, list] = {}
    for h in hits:
        per_query.setdefault(h.query_id, []).append(h.rank)
    assert all(sorted(r) == list(range(1, len(r) + 1)) and len(r) <= 5 for r in per_query.values())
