"""Chunking jobs against the plain-Python statement of the rules, on real and odd tables."""

import pyarrow.parquet as pq
import pytest

from paperlake.plans import chunk
from tests import rules as ref


def cached_texts(tables_dir):
    rows = pq.read_table(f"{tables_dir}/page_texts.parquet", columns=["paper_id", "page_no", "text"]).to_pylist()
    papers: dict[str, dict[int, str]] = {}
    for r in rows:
        papers.setdefault(r["paper_id"], {})[r["page_no"]] = r["text"]
    return {pid: ref.assemble(pages) for pid, pages in papers.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_semantic_chunks_match_rules(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want = []
    for pid, (text, starts, nos) in cached_texts(tables_dir).items():
        if not ref.has_content(text):
            continue
        for i, c in enumerate(ref.chunks(text, starts, nos)):
            want.append((pid, i, c["text"], c["start_char"], c["end_char"], c["start_page"], c["end_page"]))
    got = [(r.paper_id, r.chunk_index, r.text, r.start_char, r.end_char, r.start_page, r.end_page)
           for r in chunk.semantic_chunks(spark, tables_dir).join(
               chunk.chunk_page_spans(spark, tables_dir).select("chunk_id", "start_page", "end_page"), "chunk_id").collect()]
    assert sorted(got) == sorted(want)


def test_chunks_tile_text_and_respect_limits(spark, sf001):
    texts = cached_texts(sf001)
    rows = chunk.semantic_chunks(spark, sf001).collect()
    by_paper: dict[str, list] = {}
    for r in rows:
        by_paper.setdefault(r.paper_id, []).append(r)
    for pid, cs in by_paper.items():
        cs.sort(key=lambda r: r.chunk_index)
        assert [r.chunk_index for r in cs] == list(range(len(cs)))
        assert "".join(r.text for r in cs) == texts[pid][0]
        assert all(len(r.text) <= 2000 for r in cs)
        assert all(r.chunk_id == f"{pid}::chunk_{r.chunk_index:04d}" for r in cs)


def test_sentences_tile_text(spark, odd):
    texts = cached_texts(odd)
    rows = chunk.split_sentences(spark, odd).collect()
    by_paper: dict[str, list] = {}
    for r in rows:
        by_paper.setdefault(r.paper_id, []).append(r)
    for pid, text_starts in texts.items():
        text = text_starts[0]
        if not ref.has_content(text):
            assert pid not in by_paper
            continue
        ss = sorted(by_paper[pid], key=lambda r: r.sent_no)
        assert "".join(r.text for r in ss) == text
        assert all(text[r.start_char:r.end_char] == r.text for r in ss)
