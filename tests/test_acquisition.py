"""Download, extraction and papers jobs against a replay of the recorded answers."""

import pyarrow.parquet as pq
import pytest

from paperlake.plans import acquisition
from paperlake.plans.acquisition import Fetch
from tests import rules as ref
from tests.compare import duckdb_result

NO_WAIT = Fetch(sleep=lambda seconds: None)

LATEST_JOBS = """
WITH e AS (SELECT *, regexp_extract(entry_id, '^.*/abs/(.*)$', 1) AS sid FROM feed_entries),
i AS (SELECT *, regexp_replace(sid, 'v[0-9]+$', '') AS base_id,
             CASE WHEN regexp_matches(sid, 'v[0-9]+$') THEN CAST(regexp_extract(sid, 'v([0-9]+)$', 1) AS INTEGER) END AS version FROM e)
SELECT sid AS paper_id, pdf_url FROM i QUALIFY row_number() OVER (PARTITION BY base_id ORDER BY version DESC NULLS LAST, updated DESC, harvested_at DESC) = 1
"""


def expected_fetches(tables_dir):
    jobs = duckdb_result(tables_dir, LATEST_JOBS).to_dict("records")
    answers: dict[str, dict[int, dict]] = {}
    for r in pq.read_table(f"{tables_dir}/url_responses.parquet").to_pylist():
        answers.setdefault(r["url"], {})[r["attempt"]] = r
    out = {}
    for j in jobs:
        if j["pdf_url"] is None:
            out[j["paper_id"]] = {"attempts": 0, "ok": False, "content": None, "last_status": None}
        else:
            a = answers.get(j["pdf_url"])
            out[j["paper_id"]] = ref.fetch([a[k] for k in sorted(a)] if a else None)
    return out


def cached_ids(tables_dir):
    return set(pq.read_table(f"{tables_dir}/page_texts.parquet", columns=["paper_id"]).column(0).to_pylist())


def test_fetch_documents_replays_answers(spark, sf001):
    want = expected_fetches(sf001)
    got = {r.paper_id: {"attempts": r.attempts, "ok": r.ok, "content": bytes(r.content) if r.content is not None else None,
                        "last_status": r.last_status}
           for r in acquisition.fetch_documents(spark, sf001, settings=NO_WAIT).collect()}
    assert got == want


def test_acquisition_summary_counts(spark, sf001):
    want = expected_fetches(sf001)
    hits = cached_ids(sf001)
    todo = {p: f for p, f in want.items() if p not in hits}
    row = acquisition.acquisition_summary(spark, sf001, settings=NO_WAIT).first()
    assert row.n_jobs == len(want)
    assert row.n_cache_hits == len(want) - len(todo)
    assert row.n_fetched == sum(f["ok"] for f in todo.values())
    assert row.n_failed == sum(not f["ok"] for f in todo.values())
    assert row.n_requests == sum(f["attempts"] for f in todo.values())


def test_extract_pages_split_form_feeds(spark, sf001):
    want = set()
    hits = cached_ids(sf001)
    for pid, f in expected_fetches(sf001).items():
        if pid in hits or not f["ok"] or len(f["content"]) == 0:
            continue
        for i, page in enumerate(f["content"].decode("utf-8").split("\f")):
            want.add((pid, i + 1, page))
    got = {(r.paper_id, r.page_no, r.text) for r in acquisition.extract_pages(spark, sf001, settings=NO_WAIT).collect()}
    assert got == want


def test_build_papers_prefers_cache(spark, sf001):
    papers = acquisition.build_papers(spark, sf001, settings=NO_WAIT).collect()
    hits = cached_ids(sf001)
    fetched = {p for p, f in expected_fetches(sf001).items() if f["ok"]}
    assert {r.paper_id for r in papers} == {p for p in expected_fetches(sf001) if p in hits or p in fetched}
    assert all(r.cache_hit == (r.paper_id in hits) for r in papers)


@pytest.mark.parametrize("which", ["odd"])
def test_jobs_survive_odd_rows(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert acquisition.acquisition_summary(spark, tables_dir, settings=NO_WAIT).count() == 1
