"""Hand-worked cases of the scalar rules, chunking, retrieval scores and metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.functions import chunk_id, has_content, join_authors, safe_name, strip_text
from paperlake.operators import chunking as ch
from paperlake.operators import metadata as md
from paperlake.operators import texts as tx
from paperlake.plans import retrieval as rt
from paperlake.schemas import FEED_ENTRY
from paperlake.session import run_dir
from paperlake.sources.feed import ids_from_lines

T0 = dt.datetime(2024, 1, 1)


def test_safe_name(spark):
    df = spark.createDataFrame([("cs/0112017v1",), ("a //é b",), ("2401.00001v2",)], "s string")
    assert [r[0] for r in df.select(safe_name("s")).collect()] == ["cs_0112017v1", "a_b", "2401.00001v2"]


def test_join_authors_and_chunk_id(spark):
    df = spark.createDataFrame([([{"name": "A"}, {"name": "B"}],), ([],)], "a array<struct<name:string>>")
    assert [r[0] for r in df.select(join_authors("a")).collect()] == ["A, B", ""]
    ids = spark.createDataFrame([("p", 7), ("p", 12345)], "p string, j int").select(chunk_id("p", "j")).collect()
    assert [r[0] for r in ids] == ["p::chunk_0007", "p::chunk_12345"]


def test_strip_and_blank(spark):
    # Made-up lines with assorted white space, including the zero-width space (content).
    df = spark.createDataFrame([(" a ",), ("",), ("\t",), ("a",), ("​",), ("\u001c",)], "line string")
    assert [r[0] for r in df.select(strip_text("line")).collect()] == ["a", "", "", "a", "​", ""]
    assert [r[0] for r in df.select(has_content("line")).collect()] == [True, False, False, True, True, False]
    lines = df.select(F.lit("l").alias("list_name"), F.monotonically_increasing_id().alias("line_no"), "line")
    assert [r.id for r in ids_from_lines(lines).collect()] == ["a", "a", "​"]


def test_normalize_pieces(spark):
    pieces = [[{"text": "", "chunk": "x", "title": None, "section_title": None, "start_page": None, "end_page": None},
               {"text": None, "chunk": None, "title": "", "section_title": "S", "start_page": None, "end_page": None}]]
    df = spark.createDataFrame([("p", pieces[0])], T.StructType([
        T.StructField("paper_id", T.StringType()), T.StructField("pieces", T.ArrayType(ch.PIECE))]))
    rows = ch.chunks_from_pieces(df).orderBy("chunk_index").collect()
    assert [(r.section_title, r.text, r.start_page) for r in rows] == [("Chunk 0", "x", None), ("S", "", None)]


def test_assemble_pages(spark):
    pages = spark.createDataFrame([("p", 1, "a"), ("p", 2, ""), ("p", 3, "b")], "paper_id string, page_no int, text string")
    r = tx.assemble_text(pages).first()
    assert (r.raw_text, r.page_starts, r.n_pages) == ("a\n\nb", [0, 2, 3], 3)


def test_sentences_keep_offsets(spark):
    texts = spark.createDataFrame([("p", "a\U0001F600.\r\nb")], "paper_id string, raw_text string")
    rows = ch.split_sentences(texts).orderBy("sent_no").collect()
    assert [(r.text, r.start_char) for r in rows] == [("a\U0001F600.", 0), ("\r\n", 3), ("b", 5)]


def test_chunks_cut_on_similarity_and_size(spark):
    texts = spark.createDataFrame([("p", "cat cat. cat cat. dog dog."), ("q", "x" * 25)], "paper_id string, raw_text string")
    a = ch.semantic_chunks(texts.where("paper_id = 'p'"), 0.05, 1, 2000).orderBy("chunk_index").collect()
    assert [r.text for r in a] == ["cat cat. cat cat. ", "dog dog."]
    b = ch.semantic_chunks(texts.where("paper_id = 'q'"), 0.05, 200, 10).orderBy("chunk_index").collect()
    assert [len(r.text) for r in b] == [10, 10, 5]


def test_page_span(spark):
    texts = spark.createDataFrame([("p", "ab\n\ncd", [0, 2, 3], [1, 2, 3])],
                                  "paper_id string, raw_text string, page_starts array<int>, page_nos array<int>")
    r = ch.semantic_chunks(texts, 0.05, 200, 4).orderBy("chunk_index").first()
    assert (r.start_char, r.end_char, r.start_page, r.end_page) == (0, 4, 1, 3)


def test_highest_version_is_numeric(spark):
    rows = [(f"http://x/abs/2401.00001v{v}", "t", [], "s", "cs.CL", ["cs.CL"], T0, T0, None, None, None, None, T0)
            for v in (2, 10)]
    raw = spark.createDataFrame(rows, FEED_ENTRY)
    assert md.dedupe_papers(raw).first().paper_id == "2401.00001v10"


def test_bm25_single_match(spark):
    docs = spark.createDataFrame([("d1", "a b"), ("d2", "b c")], "paper_id string, text string")
    q = spark.createDataFrame([(1, "a")], "query_id bigint, text string")
    rows = rt.write_lexical_index(docs, run_dir(spark, "test")).search(q).collect()
    assert [(r.paper_id, round(r.score, 6)) for r in rows] == [("d1", 0.693147)]


def test_date_bounds_are_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [(f"http://x/abs/2401.0000{i}v1", "t", [], "s", "cs.CL", ["cs.CL"], p, p, None, None, None, None, p)
                for i, p in enumerate([dt.datetime(2024, 1, 1, 2, 0), dt.datetime(2024, 1, 2, 12, 0)])]
        raw = spark.createDataFrame(rows, FEED_ENTRY)
        kept = md.filter_date_range(raw, "2024-01-01", "2024-01-02T00:00:00").collect()
        assert [r.entry_id[-12:] for r in kept] == ["2401.00000v1"]
        assert md.filter_date_range(raw, "2024-01-02T00:00:00+00:00").count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
