"""Near copies, chunk sizes and the whole category run against plain statements of the rules."""

import datetime as dt
import os
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from paperlake.operators.near_copies import RANK_BUCKETS, _rarest, near_copies
from paperlake.plans import chunk, corpus
from paperlake.session import run_dir
from tests.conftest import data_root


def _terms(text):
    return frozenset(re.findall(r"[^\W_]+", (text or "").lower()))


def _similarity(a, b):
    return len(a & b) / len(a | b)


def test_near_copies_match_all_comparisons(spark):
    tables = os.path.join(data_root(), "sf0.1")
    docs = [(r.date, r.doc_id, _terms(r.text)) for r in corpus.abstracts(spark, tables).collect()]
    docs = sorted(d for d in docs if d[2])
    at = {d[1]: i for i, d in enumerate(docs)}
    copies = {doc for i, (_, doc, terms) in enumerate(docs) if any(_similarity(terms, e[2]) >= 0.8 for e in docs[:i])}
    got = corpus.dedupe_near_copies(spark, tables).collect()
    assert {r.doc_id for r in got} <= copies and len(got) >= 0.95 * len(copies) > 0
    for r in got:
        assert at[r.copy_of] < at[r.doc_id]
        assert abs(r.similarity - _similarity(docs[at[r.copy_of]][2], docs[at[r.doc_id]][2])) < 1e-12


def test_one_notice_many_times_and_odd_texts(spark):
    day = dt.datetime(2024, 1, 1)
    words = " ".join(f"word{i}" for i in range(30))
    rows = [(f"n{i:03d}", day, f"{words} {i}") for i in range(300)]
    rows += [("empty", day, ""), ("null", day, None), ("other", day, "something else entirely")]
    got = near_copies(spark.createDataFrame(rows, "doc_id string, date timestamp, text string"), run_dir(spark, "test")).collect()
    assert {r.doc_id for r in got} == {f"n{i:03d}" for i in range(1, 300)}
    none = near_copies(spark.createDataFrame([], "doc_id string, date timestamp, text string"), run_dir(spark, "test"))
    assert none.count() == 0


def test_near_copies_among_many_loose_relatives(spark, monkeypatch):
    """Made-up records of one form: all are 0.79 alike, only the planted pairs are near copies."""
    monkeypatch.setattr("paperlake.operators.near_copies.CELL_ROWS", 100)
    day = dt.datetime(2024, 1, 1)
    form = " ".join(f"form{i}" for i in range(88))
    own = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    rows = [(f"a{i:03d}", day, f"{form} {own(f'a{i}', 12)}") for i in range(300)]
    for i in range(60):
        rows += [(f"p{i:03d}{side}", day, f"{form} {own(f'both{i}', 2)} {own(f'{side}{i}', 10)}") for side in "bc"]
    got = near_copies(spark.createDataFrame(rows, "doc_id string, date timestamp, text string"), run_dir(spark, "test")).collect()
    assert {(r.doc_id, r.copy_of) for r in got} == {(f"p{i:03d}c", f"p{i:03d}b") for i in range(60)}
    assert len(got) == 60 and all(abs(r.similarity - 90 / 110) < 1e-12 for r in got)


def test_rare_tokens_are_filed_without_the_other_tokens():
    """Made-up hashes: 3000 texts of 300 tokens, 61 of them rare, so copying every text for each takes 440 MB."""
    hashes = np.random.default_rng(1).integers(0, 2**62, 900_000)
    texts = pa.RecordBatch.from_arrays([pa.array([str(i) for i in range(3000)]), pa.array(range(3000)),
                                        pa.ListArray.from_arrays(pa.array(range(0, 900_001, 300), pa.int32()), hashes)], ["doc_id", "at", "hashes"])
    counts = SimpleNamespace(value=np.full(RANK_BUCKETS, 2, np.int64).tobytes())
    usual, counted = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(counted)
    try:
        filed = [(b.num_rows, b.column(0)[-1].as_py()) for b in _rarest(counts, 0.8)([texts])]
    finally:
        pa.set_memory_pool(usual)
    assert sum(n for n, _ in filed) == 3000 * 61 and filed[-1][1] == "2999"
    assert counted.max_memory() < 40e6


def test_chunk_stats_add_up(spark, sf001):
    chunks = chunk.semantic_chunks(spark, sf001).select("paper_id", "text").collect()
    lengths = [len(r.text) for r in chunks]
    stats = corpus.chunk_stats_by_category(spark, sf001).collect()
    assert sum(r.n_chunks for r in stats) == len(lengths)
    assert sum(r.n_papers for r in stats) == len({r.paper_id for r in chunks})
    assert all(r.q10 <= r.q50 <= r.q90 <= r.q99 <= max(lengths) for r in stats)
    biggest = max(stats, key=lambda r: r.n_chunks)
    assert np.isin([biggest.q10, biggest.q50, biggest.q90, biggest.q99], lengths).all()
