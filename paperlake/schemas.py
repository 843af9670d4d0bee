"""Declared schemas of the input tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS, B = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.TimestampType(), T.BooleanType())
F32 = T.ArrayType(T.FloatType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Harvested feed entries, one per entry seen by a harvest.
FEED_ENTRY = _struct(
    ("entry_id", S), ("title", S),
    ("authors", T.ArrayType(_struct(("name", S)))),
    ("summary", S), ("primary_category", S), ("categories", T.ArrayType(S)),
    ("published", TS), ("updated", TS), ("pdf_url", S), ("comment", S),
    ("journal_ref", S), ("doi", S), ("harvested_at", TS),
)

ID_LINE = _struct(("list_name", S), ("line_no", L), ("line", S))

# Answers of the document server, one row per (url, attempt).
URL_RESPONSE = _struct(
    ("url", S), ("attempt", I), ("status", I), ("error", S), ("content", T.BinaryType()),
    ("content_length", L), ("received_at", TS),
)

# The page-level text cache.
PAGE_TEXT = _struct(("paper_id", S), ("page_no", I), ("text", S), ("extractor", S),
                    ("extracted_at", TS))

SEARCH_QUERY = _struct(("query_id", L), ("text", S), ("origin", S), ("created_at", TS))

JUDGMENT = _struct(("query_id", L), ("paper_id", S), ("rel", I), ("judge", S), ("judged_at", TS))

PAPER_VECTOR = _struct(("paper_id", S), ("model", S), ("embedding", F32),
                       ("token_embeddings", T.ArrayType(F32)), ("encoded_at", TS))

QUERY_VECTOR = _struct(("query_id", L), ("model", S), ("embedding", F32),
                       ("token_embeddings", T.ArrayType(F32)), ("encoded_at", TS))

SYSTEM_RUN = _struct(("run_name", S), ("query_id", L), ("paper_id", S), ("score", D),
                     ("rank", I), ("produced_at", TS))

# Records of partner repositories, indexed beside the feed.
PARTNER_ENTRY = _struct(("record_id", L), ("repository", S), ("title", S), ("summary", S), ("deposited_at", TS))

# Encodings of single pages.
CHUNK_VECTOR = _struct(("paper_id", S), ("page_no", I), ("model", S), ("embedding", F32),
                       ("token_embeddings", T.ArrayType(F32)), ("encoded_at", TS))

TABLES = {
    "feed_entries": FEED_ENTRY,
    "id_lines": ID_LINE,
    "url_responses": URL_RESPONSE,
    "page_texts": PAGE_TEXT,
    "search_queries": SEARCH_QUERY,
    "judgments": JUDGMENT,
    "paper_vectors": PAPER_VECTOR,
    "query_vectors": QUERY_VECTOR,
    "system_runs": SYSTEM_RUN,
    "partner_entries": PARTNER_ENTRY,
    "chunk_vectors": CHUNK_VECTOR,
}

# The eleven-column metadata record of one paper.
METADATA = _struct(
    ("paper_id", S), ("title", S), ("authors", S), ("abstract", S), ("primary_category", S),
    ("categories", S), ("published", TS), ("updated", TS), ("pdf_url", S), ("entry_id", S),
    ("source", S),
)

PAPERS = T.StructType(METADATA.fields + [T.StructField("raw_text", S, True),
                                          T.StructField("cache_hit", B, True)])

JOBS = _struct(("paper_id", S), ("pdf_url", S), ("pdf_path", S), ("txt_path", S))

ERRORS = _struct(("paper_id", S), ("stage", S), ("error", S))

TEXTS = _struct(("paper_id", S), ("raw_text", S), ("n_pages", I), ("page_starts", T.ArrayType(I)))

DOC_PAGES = _struct(("paper_id", S), ("page_no", I), ("text", S))

CHUNKS = _struct(
    ("paper_id", S), ("chunk_id", S), ("chunk_index", I), ("section_title", S), ("text", S),
    ("start_page", I), ("end_page", I), ("start_char", I), ("end_char", I),
)

RUN = _struct(("query_id", L), ("paper_id", S), ("score", D), ("rank", I))

POSTINGS = _struct(("term", S), ("paper_id", S), ("tf", L), ("dl", L))
