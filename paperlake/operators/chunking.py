"""Semantic chunking: sentences with offsets, similarity of neighbours, and size-bounded cuts.

A sentence is a run of characters other than ``.``, ``!``, ``?`` and line feed, then one or
more of those four, then any spaces and tabs; text after the last delimiter is a final
sentence. Sentences tile the text exactly. One longer than ``max_chars`` is cut into
consecutive ``max_chars`` pieces. Offsets count code points.

The work per paper stays in one row. A short Python helper cuts the text, since SQL cannot do the
sequential fold that places cuts in linear time; each distinct word is hashed once per worker.
Papers are processed in parallel across tasks; no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from hashlib import md5
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.functions.hashing import DEFAULT_DIMS, token_bucket
from paperlake.functions.text import chunk_id, has_content, tokens
from paperlake.operators.texts import with_page_position

SENTENCE_PATTERN = r"[^.!?\n]*[.!?\n]+[ \t]*|[^.!?\n]+"
DEFAULT_THRESHOLD = 0.05
DEFAULT_MIN_CHARS = 200
DEFAULT_MAX_CHARS = 2000

Embedder = Callable[[list[str]], np.ndarray]


def sentence_pieces(text: Column, max_chars: int = DEFAULT_MAX_CHARS) -> Column:
    """Sentences of ``text`` with any sentence longer than ``max_chars`` cut into pieces."""
    sents = F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0)
    return F.flatten(F.transform(sents, lambda s: F.transform(
        F.sequence(F.lit(0), F.floor((F.length(s) - 1) / max_chars).cast("int")),
        lambda i: F.substring(s, i * max_chars + 1, max_chars))))


def explode_positions(df: DataFrame, arr: Column, pos: str, value: str) -> DataFrame:
    """``(paper_id, pos, value)`` per array element.

    Uses the outer form and drops the empty rows afterwards: the plain form makes the
    optimizer add a ``size(arr) > 0`` filter that would evaluate the array's (Python)
    producer a second time.
    """
    rows = df.select("paper_id", F.posexplode_outer(arr).alias(pos, value))
    return rows.where(F.col(pos).isNotNull())


def _starts(lens: np.ndarray) -> np.ndarray:
    out = np.zeros(len(lens), dtype=np.int64)
    if len(lens) > 1:
        np.cumsum(lens[:-1], out=out[1:])
    return out


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _start_offsets(lens: pd.Series) -> pd.Series:
    return lens.map(lambda a: _starts(np.asarray(a, dtype=np.int64)).astype(np.int32))


def hashed_similarity(buckets, dims: int) -> list:
    """Cosine of each piece's bucket counts with the previous piece's (None when undefined)."""
    n = len(buckets)
    sizes = np.fromiter((len(b) for b in buckets), dtype=np.int64, count=n)
    cols = np.fromiter(chain.from_iterable(buckets), dtype=np.int64, count=int(sizes.sum()))
    cells = np.repeat(np.arange(n) * dims, sizes) + cols
    return _neighbour_cosine(np.bincount(cells, minlength=n * dims).astype(np.float64).reshape(n, dims))


def _neighbour_cosine(vectors: np.ndarray) -> list:
    n = vectors.shape[0]
    out: list = [None] * n
    if n < 2:
        return out
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    dots = (vectors[1:] * vectors[:-1]).sum(axis=1)
    denom = norms[1:] * norms[:-1]
    ok = denom > 0
    sims = np.where(ok, dots / np.where(ok, denom, 1.0), np.nan)
    for i in range(1, n):
        if ok[i - 1]:
            out[i] = float(sims[i - 1])
    return out


def _hashed_similarity_udf(dims: int):
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def similarity(buckets: pd.Series) -> pd.Series:
        return buckets.map(lambda b: hashed_similarity(list(b), dims))
    return similarity


_SIMS = T.StructType([T.StructField("sims", T.ArrayType(T.DoubleType())),
                     T.StructField("error", T.StringType())])


def _model_similarity_udf(embedder_factory: Callable[[], Embedder]):
    @F.pandas_udf(_SIMS)
    def similarity(pieces: pd.Series) -> pd.DataFrame:
        embed = embedder_factory()
        sims, errors = [], []
        for texts in pieces:
            texts = list(texts)
            try:
                vecs = np.asarray(embed(texts), dtype=np.float64) if texts else np.zeros((0, 1))
                sims.append(_neighbour_cosine(vecs.reshape(len(texts), -1)))
                errors.append(None)
            except Exception as e:
                sims.append(None)
                errors.append(f"embedding failed: {type(e).__name__}: {e}")
        return pd.DataFrame({"sims": sims, "error": errors})
    return similarity


def with_sentences(texts: DataFrame, max_chars: int = DEFAULT_MAX_CHARS,
                   embedder_factory: Callable[[], Embedder] | None = None,
                   dims: int = DEFAULT_DIMS) -> DataFrame:
    """Add ``pieces``, ``lens``, ``starts`` and ``sims`` arrays and ``error`` to each non-blank text.

    ``sims[i]`` is the cosine of piece ``i`` and piece ``i - 1`` (null for the first piece or a
    zero vector). Without ``embedder_factory`` the built-in hashing embedder is used: tokens
    are hashed in the JVM and counted per piece in a vectorised helper. A supplied factory is
    called once per batch and maps a list of texts to an ``(n, d)`` array.
    """
    base = texts.where(has_content("raw_text")).withColumn("pieces", sentence_pieces(F.col("raw_text"), max_chars))
    base = base.withColumn("lens", F.transform("pieces", lambda p: F.length(p)))
    base = base.withColumn("starts", _start_offsets("lens"))
    if embedder_factory is None:
        buckets = F.transform("pieces", lambda p: F.transform(tokens(p), lambda t: token_bucket(t, dims)))
        return (base.withColumn("sims", _hashed_similarity_udf(dims)(buckets))
                .withColumn("error", F.lit(None).cast("string")))
    out = base.withColumn("_s", _model_similarity_udf(embedder_factory)(F.col("pieces")))
    return out.withColumn("sims", F.col("_s.sims")).withColumn("error", F.col("_s.error")).drop("_s")


def split_sentences(texts: DataFrame, max_chars: int = DEFAULT_MAX_CHARS) -> DataFrame:
    """One row per sentence piece: ``(paper_id, sent_no, start_char, end_char, text)``."""
    s = texts.where(has_content("raw_text")).select(
        "paper_id", sentence_pieces(F.col("raw_text"), max_chars).alias("pieces"))
    s = s.withColumn("starts", _start_offsets(F.transform("pieces", lambda p: F.length(p))))
    rows = explode_positions(s, F.arrays_zip("pieces", "starts"), "sent_no", "z")
    return rows.select(
        "paper_id", F.col("sent_no").cast("int").alias("sent_no"),
        F.col("z.starts").cast("int").alias("start_char"),
        (F.col("z.starts") + F.length("z.pieces")).cast("int").alias("end_char"),
        F.col("z.pieces").alias("text"))


def sentence_similarity(texts: DataFrame, max_chars: int = DEFAULT_MAX_CHARS,
                        embedder_factory: Callable[[], Embedder] | None = None) -> DataFrame:
    """One row per sentence piece: ``(paper_id, sent_no, similarity)`` to the previous piece."""
    s = with_sentences(texts, max_chars, embedder_factory).where("error IS NULL").select("paper_id", "sims", "lens")
    # Zipping keeps the explode from consuming the Python result directly, which the planner
    # does not always separate from the Python evaluation.
    rows = explode_positions(s, F.arrays_zip("sims", "lens"), "sent_no", "z")
    return rows.select("paper_id", F.col("sent_no").cast("int").alias("sent_no"),
                       F.col("z.sims").alias("similarity"))


_CUT_SCHEMA = T.StructType([
    T.StructField("first", T.ArrayType(T.IntegerType())),
    T.StructField("count", T.ArrayType(T.IntegerType())),
    T.StructField("start_char", T.ArrayType(T.IntegerType())),
    T.StructField("end_char", T.ArrayType(T.IntegerType())),
    T.StructField("start_page", T.ArrayType(T.IntegerType())),
    T.StructField("end_page", T.ArrayType(T.IntegerType())),
])


def is_low(similarity: float | None, threshold: float) -> bool:
    """Whether a similarity is below ``threshold``; a null one never is."""
    return similarity is not None and not np.isnan(similarity) and similarity < threshold


def cuts_before(size: int, length: int, similarity: float | None, threshold: float, min_chars: int, max_chars: int) -> bool:
    """Whether a chunk of ``size`` characters ends before a piece of ``length``: with the piece it would
    exceed ``max_chars``, or it has ``min_chars`` and the similarity is low."""
    return size + length > max_chars or (size >= min_chars and is_low(similarity, threshold))


def place_cuts(lens: np.ndarray, sims, threshold: float, min_chars: int, max_chars: int, size: int | None = None) -> np.ndarray:
    """Indices of the pieces that open a chunk, scanning left to right.

    ``size`` is that of a chunk already open before the first piece, if there is one.
    """
    cuts = []
    for i in range(len(lens)):
        n = int(lens[i])
        if size is None or cuts_before(size, n, sims[i], threshold, min_chars, max_chars):
            cuts.append(i)
            size = 0
        size += n
    return np.asarray(cuts, dtype=np.int64)


class _WordBuckets(dict):
    """``token_bucket`` of each word, worked out when the word is first met."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = int(md5(word.encode()).hexdigest()[:8], 16) % DEFAULT_DIMS
        return self[word]


_CHUNK_ARRAY = "array<struct<text:string,start_char:int,end_char:int,start_page:int,end_page:int>>"


def _hashed_chunks_udf(threshold: float, min_chars: int, max_chars: int):
    """The chunks of each text, its sentences compared by the built-in hashing embedder."""
    sentence, word = re.compile(SENTENCE_PATTERN), re.compile(r"[^\W_]+")
    known = _WordBuckets()

    @F.pandas_udf(_CHUNK_ARRAY)
    def chunks(texts: pd.Series, page_starts: pd.Series, page_nos: pd.Series) -> pd.Series:
        out = []
        for text, starts, nos in zip(texts, page_starts, page_nos):
            pieces = [s[i:i + max_chars] for s in sentence.findall(text) for i in range(0, len(s), max_chars)]
            buckets = [list(map(known.__getitem__, word.findall(p.lower()))) for p in pieces]
            lens = np.fromiter(map(len, pieces), np.int64, len(pieces))
            cuts = place_cuts(lens, hashed_similarity(buckets, DEFAULT_DIMS), threshold, min_chars, max_chars)
            begins = _starts(lens)[cuts]
            ends = np.append(begins[1:], len(text))
            pages = [[None] * len(cuts)] * 2
            if starts is not None and nos is not None:
                pages = [[int(nos[i]) if 0 <= i < len(nos) else None for i in np.searchsorted(starts, at, side="right") - 1]
                         for at in (begins, ends - 1)]
            out.append([(text[a:z], a, z, p, q) for a, z, p, q in zip(begins.tolist(), ends.tolist(), *pages)])
        return pd.Series(out, dtype=object)
    return chunks


def _cut_udf(threshold: float, min_chars: int, max_chars: int):
    """Cuts per text from the lengths and similarities of its pieces."""
    @F.pandas_udf(_CUT_SCHEMA)
    def cut(lens: pd.Series, sims: pd.Series, page_starts: pd.Series) -> pd.DataFrame:
        rows = {k: [] for k in _CUT_SCHEMA.fieldNames()}
        for ln, sm, ps in zip(lens, sims, page_starts):
            if ln is None:
                for k in rows:
                    rows[k].append(None)
                continue
            ln = np.asarray(ln, dtype=np.int64)
            cuts = place_cuts(ln, list(sm), threshold, min_chars, max_chars)
            starts = _starts(ln)
            ends_idx = np.append(cuts[1:], len(ln))
            start_char = starts[cuts] if len(cuts) else np.zeros(0, dtype=np.int64)
            end_char = (starts[ends_idx - 1] + ln[ends_idx - 1]) if len(cuts) else np.zeros(0, dtype=np.int64)
            if ps is None:
                sp = ep = [None] * len(cuts)
            else:
                ps = np.asarray(ps, dtype=np.int64)
                sp = (np.searchsorted(ps, start_char, side="right") - 1).astype(np.int32).tolist()
                ep = (np.searchsorted(ps, end_char - 1, side="right") - 1).astype(np.int32).tolist()
            rows["first"].append(cuts.astype(np.int32).tolist())
            rows["count"].append((ends_idx - cuts).astype(np.int32).tolist())
            rows["start_char"].append(start_char.astype(np.int32).tolist())
            rows["end_char"].append(end_char.astype(np.int32).tolist())
            rows["start_page"].append(sp)
            rows["end_page"].append(ep)
        return pd.DataFrame(rows)
    return cut


def chunk_arrays(texts: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                 min_chars: int = DEFAULT_MIN_CHARS, max_chars: int = DEFAULT_MAX_CHARS,
                 embedder_factory: Callable[[], Embedder] | None = None) -> DataFrame:
    """``(paper_id, chunks, error)`` with one ordered array of chunk structs per non-blank text.

    ``texts`` holds ``(paper_id, raw_text)`` and optionally ``page_starts`` and ``page_nos``;
    with them each chunk gets the page numbers of its first and last character (the joining
    newline after a page belongs to that page). Each chunk struct has ``text``,
    ``start_char``, ``end_char``, ``start_page`` and ``end_page``. A text whose embedding
    failed has null ``chunks`` and the failure in ``error``.
    """
    has_pages = "page_starts" in texts.columns
    cols = ["paper_id", "raw_text"] + (["page_starts", "page_nos"] if has_pages else [])
    page_starts = F.col("page_starts") if has_pages else F.lit(None).cast("array<int>")
    page_nos = F.col("page_nos") if has_pages else F.lit(None).cast("array<int>")
    if embedder_factory is None:
        cut = _hashed_chunks_udf(threshold, min_chars, max_chars)
        return texts.select(*cols).where(has_content("raw_text")).select(
            "paper_id", cut("raw_text", page_starts, page_nos).alias("chunks"), F.lit(None).cast("string").alias("error"))
    ok = F.col("error").isNull()
    s = with_sentences(texts.select(*cols), max_chars, embedder_factory)
    s = s.withColumn("cuts", F.when(ok, _cut_udf(threshold, min_chars, max_chars)(
        F.when(ok, F.col("lens")), F.coalesce(F.col("sims"), F.array().cast("array<double>")), page_starts)))
    chunk_arr = F.transform(
        F.arrays_zip(F.col("cuts.first").alias("first"), F.col("cuts.count").alias("count"),
                     F.col("cuts.start_char").alias("start_char"), F.col("cuts.end_char").alias("end_char"),
                     F.col("cuts.start_page").alias("sp"), F.col("cuts.end_page").alias("ep")),
        lambda c: F.struct(
            F.array_join(F.slice("pieces", c["first"] + 1, c["count"]), "").alias("text"),
            c["start_char"].alias("start_char"), c["end_char"].alias("end_char"),
            F.get(page_nos, c["sp"]).cast("int").alias("start_page"),
            F.get(page_nos, c["ep"]).cast("int").alias("end_page")))
    return s.select("paper_id", F.when(ok, chunk_arr).alias("chunks"), "error")


def semantic_chunks(texts: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    min_chars: int = DEFAULT_MIN_CHARS, max_chars: int = DEFAULT_MAX_CHARS,
                    embedder_factory: Callable[[], Embedder] | None = None) -> DataFrame:
    """Cut each non-blank text into ordered chunks where similarity drops, within size limits.

    One row per chunk, with the columns of the chunks table (see ``chunk_arrays``).
    """
    per_paper = chunk_arrays(texts, threshold, min_chars, max_chars, embedder_factory).where("error IS NULL")
    rows = explode_positions(per_paper, F.col("chunks"), "chunk_index", "c")
    idx = F.col("chunk_index").cast("int")
    return rows.select(
        "paper_id",
        chunk_id("paper_id", idx).alias("chunk_id"),
        idx.alias("chunk_index"),
        F.concat(F.lit("Chunk "), idx.cast("string")).alias("section_title"),
        F.col("c.text").alias("text"),
        F.col("c.start_page").alias("start_page"),
        F.col("c.end_page").alias("end_page"),
        F.col("c.start_char").cast("int").alias("start_char"),
        F.col("c.end_char").cast("int").alias("end_char"),
    )


def chunk_pieces(texts: DataFrame, **kwargs) -> DataFrame:
    """The chunker's output as raw pieces ``(paper_id, pieces array<PIECE>)``.

    Pieces carry ``text`` and page numbers but no title, as a third-party chunker might;
    ``normalize_pieces`` turns them into chunk rows.
    """
    per_paper = chunk_arrays(texts, **kwargs).where("error IS NULL")
    return per_paper.select("paper_id", F.transform("chunks", lambda c: F.struct(
        c["text"].alias("text"), F.lit(None).cast("string").alias("chunk"),
        F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("section_title"),
        c["start_page"].alias("start_page"), c["end_page"].alias("end_page"))).alias("pieces"))


def explode_chunks(pages: DataFrame, chunkable: DataFrame) -> DataFrame:
    """Page-level chunking baseline: one chunk per distinct page of each chunkable paper.

    ``pages`` holds distinct ``(paper_id, page_no, text)``; ``chunkable`` holds
    ``(paper_id, chunkable)``. The index is the page's position in ``page_no`` order.
    """
    keep = pages.join(chunkable.where("chunkable").select("paper_id"), "paper_id", "left_semi")
    out = with_page_position(keep, "chunk_index")
    return out.select(
        "paper_id", chunk_id("paper_id", "chunk_index").alias("chunk_id"), "chunk_index",
        F.concat(F.lit("Chunk "), F.col("chunk_index").cast("string")).alias("section_title"),
        "text", F.col("page_no").alias("start_page"), F.col("page_no").alias("end_page"))


PIECE = T.StructType([
    T.StructField("text", T.StringType()), T.StructField("chunk", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("section_title", T.StringType()),
    T.StructField("start_page", T.IntegerType()), T.StructField("end_page", T.IntegerType()),
])


def normalize_pieces(pieces: Column, first: Column | None = None) -> Column:
    """Map chunker pieces to ``(text, section_title, start_page, end_page)`` structs.

    Text is ``text``, else ``chunk``, else ``''``; the title is ``title``, else
    ``section_title``, else ``Chunk <i>``. Empty strings count as missing; pages pass through.
    ``first`` is the number of the first piece, 0 unless the paper's pieces come in several arrays.
    """
    first = F.lit(0) if first is None else first
    return F.transform(pieces, lambda p, i: F.struct(
        F.coalesce(F.nullif(p["text"], F.lit("")), F.nullif(p["chunk"], F.lit("")), F.lit("")).alias("text"),
        F.coalesce(F.nullif(p["title"], F.lit("")), F.nullif(p["section_title"], F.lit("")),
                   F.concat(F.lit("Chunk "), (first + i).cast("string"))).alias("section_title"),
        p["start_page"].alias("start_page"), p["end_page"].alias("end_page")))


def chunks_from_pieces(papers_with_pieces: DataFrame) -> DataFrame:
    """One chunk row per normalised piece, numbered from 0 within its paper.

    A paper with very many pieces may have several rows, each with the number of its ``first`` piece.
    """
    if "first" not in papers_with_pieces.columns:
        papers_with_pieces = papers_with_pieces.withColumn("first", F.lit(0))
    rows = papers_with_pieces.select(
        "paper_id", "first", F.posexplode(normalize_pieces(F.col("pieces"), F.col("first"))).alias("position", "c"))
    idx = (F.col("first") + F.col("position")).cast("int")
    return rows.select(
        "paper_id", chunk_id("paper_id", idx).alias("chunk_id"), idx.alias("chunk_index"),
        F.col("c.section_title").alias("section_title"), F.col("c.text").alias("text"),
        F.col("c.start_page").alias("start_page"), F.col("c.end_page").alias("end_page"))
