"""Page texts: assembly into full texts, size statistics, blank checks and cache upkeep.

A text is its pages in ``page_no`` order joined by ``'\\n'``; ``page_starts`` holds the
code-point offset of each page. Copies of a page (same ``paper_id`` and ``page_no``) count
once and a null page text counts as ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.functions.ids import base_id, version
from paperlake.functions.text import has_content
from paperlake.functions.vectors import per_element
from paperlake.operators.metadata import latest_rows

# Pages are first assembled in blocks of this many page numbers, then blocks per paper, so
# that no single group has to order and offset all pages of a very long document.
PAGES_PER_BLOCK = 256


def distinct_pages(page_texts: DataFrame) -> DataFrame:
    """One row per ``(paper_id, page_no)`` with null text as ``''``.

    The shuffle is keyed on both columns, so a document with very many pages spreads over
    all tasks instead of landing in one.
    """
    # Copies of a page are identical rows, so a distinct over the three columns keeps one
    # row per page and plans as a hash aggregate without a per-group buffer.
    return (page_texts.select("paper_id", "page_no", F.coalesce(F.col("text"), F.lit("")).alias("text"))
            .distinct())


def prefix_sums(values: Column) -> Column:
    """Exclusive running sums of an integer array (``[a, b, c] -> [0, a, a+b]``).

    ``values`` should be a column: an expression would be evaluated again for every element.
    """
    return F.transform(values, lambda _x, i: F.aggregate(F.slice(values, 1, i), F.lit(0), lambda s, y: s + y))


def assemble_text(pages: DataFrame, distinct: bool = False) -> DataFrame:
    """Full text per paper: ``(paper_id, raw_text, n_pages, page_starts, page_nos)``.

    ``pages`` holds ``(paper_id, page_no, text)`` with one row per page, or identical
    copies of pages when ``distinct`` is set.
    """
    gather = F.collect_set if distinct else F.collect_list
    blocks = (pages
              .groupBy("paper_id", F.floor(F.col("page_no") / PAGES_PER_BLOCK).alias("block"))
              .agg(F.array_sort(gather(F.struct("page_no", "text"))).alias("p"))
              .withColumn("lens", F.transform("p", lambda x: F.length(x["text"]) + 1)))
    blocks = blocks.select(
        "paper_id", "block",
        F.struct(
            F.col("block").alias("block"),
            F.array_join(F.transform("p", lambda x: x["text"]), "\n").alias("text"),
            prefix_sums(F.col("lens")).alias("starts"),
            F.transform("p", lambda x: x["page_no"]).alias("page_nos"),
        ).alias("b"))
    blocks = blocks.withColumn("b", F.col("b").withField("len", F.length(F.col("b.text")) + 1))
    # What follows (cutting, hashing) costs far more than its bytes suggest. A named number of
    # partitions keeps adaptive execution from merging them into a few tasks; the aggregation
    # reuses this shuffle.
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_paper = (blocks.repartition(partitions, "paper_id").groupBy("paper_id")
                 .agg(F.array_sort(F.collect_list("b")).alias("bs")))
    offsets = prefix_sums(F.transform("bs", lambda b: b["len"]))
    # Each block's offset reaches its pages through zip_with, so the offsets are computed
    # once per paper rather than once per block.
    starts = F.flatten(F.zip_with(
        "bs", offsets, lambda b, off: F.zip_with(b["starts"], per_element(b["starts"], off), lambda s, o: s + o)))
    return per_paper.select(
        "paper_id",
        F.array_join(F.transform("bs", lambda b: b["text"]), "\n").alias("raw_text"),
        F.size(F.flatten(F.transform("bs", lambda b: b["page_nos"]))).cast("int").alias("n_pages"),
        starts.cast("array<int>").alias("page_starts"),
        F.flatten(F.transform("bs", lambda b: b["page_nos"])).alias("page_nos"),
    )


def texts_from_cache(page_texts: DataFrame) -> DataFrame:
    """Assembled texts of every paper in the page cache.

    Copies of a page are identical rows, so collecting a set per block drops them in the
    same aggregation that gathers the block's pages (one shuffle fewer than a distinct).
    """
    pages = page_texts.select("paper_id", "page_no", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return assemble_text(pages, distinct=True)


def document_stats(page_texts: DataFrame) -> DataFrame:
    """Per paper: pages, empty pages, characters and UTF-8 bytes of the assembled text.

    Computed from page sizes with partial aggregation; the text itself is never assembled.
    The ``n_pages - 1`` joining newlines are added to both sizes.
    """
    size = F.struct(F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
                    F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"))
    pages = page_texts.groupBy("paper_id", "page_no").agg(F.max(size).alias("size")).select("paper_id", "page_no", "size.*")
    agg = pages.groupBy("paper_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("chars") == 0).cast("int")).alias("n_empty"),
        F.sum("chars").alias("chars"),
        F.sum("bytes").alias("bytes"),
        F.max("page_no").alias("max_page_no"))
    return agg.select(
        "paper_id",
        F.col("n").cast("int").alias("n_pages"),
        F.col("n_empty").cast("int").alias("n_empty_pages"),
        (F.col("chars") + F.col("n") - 1).cast("bigint").alias("n_chars"),
        (F.col("bytes") + F.col("n") - 1).cast("bigint").alias("n_bytes"),
        F.col("max_page_no").cast("int").alias("max_page_no"))


def drop_blank_text(texts: DataFrame) -> DataFrame:
    """Flag texts worth chunking: those with a character other than Unicode white space."""
    return texts.withColumn("chunkable", has_content("raw_text"))


def chunkable_papers(page_texts: DataFrame) -> DataFrame:
    """``(paper_id, chunkable)`` per cached paper, from page-level checks.

    A text has content exactly when one of its pages has, since the joining newlines are
    white space; so this needs no assembly and aggregates partially per task.
    """
    return (page_texts.groupBy("paper_id")
            .agg(F.max(has_content("text")).alias("chunkable")))


def stale_cached_versions(page_texts: DataFrame, raw: DataFrame) -> DataFrame:
    """Cached texts stored under an older version than the paper's latest known version."""
    cached = (page_texts.select("paper_id").distinct()
              .select(F.col("paper_id").alias("cached_id"),
                      base_id("paper_id").alias("base_id"),
                      version("paper_id").alias("cached_version")))
    latest = latest_rows(raw, columns=[]).select("base_id", F.col("short_id").alias("latest_id"),
                                     F.col("version").alias("latest_version"))
    return (cached.join(latest, "base_id")
            .where(F.coalesce(F.col("cached_version"), F.lit(-1)) < F.col("latest_version"))
            .select("cached_id", "latest_id",
                    F.col("cached_version").cast("int").alias("cached_version"),
                    F.col("latest_version").cast("int").alias("latest_version")))


def merge_page_cache(cache: DataFrame, new_pages: DataFrame) -> DataFrame:
    """Page cache after adding ``new_pages``: existing papers are never replaced.

    ``cache`` and ``new_pages`` hold ``(paper_id, page_no, text)``. Copies in the cache count
    once; new pages of papers already cached are ignored, so merging twice changes nothing.
    """
    old = cache.select("paper_id", "page_no", "text").dropDuplicates(["paper_id", "page_no"])
    fresh = new_pages.select("paper_id", "page_no", "text").join(
        cache.select("paper_id").distinct(), "paper_id", "left_anti")
    return old.unionByName(fresh.dropDuplicates(["paper_id", "page_no"]))



def with_page_position(pages: DataFrame, name: str = "position") -> DataFrame:
    """Add the 0-based position of each page in ``page_no`` order within its paper.

    Computed in two levels so that no window holds all pages of one paper: the position
    within blocks of ``PAGES_PER_BLOCK`` page numbers, plus the page count of earlier blocks
    (a window over one row per block).
    """
    from pyspark.sql import Window
    blocked = pages.withColumn("_block", F.floor(F.col("page_no") / PAGES_PER_BLOCK))
    local = F.row_number().over(Window.partitionBy("paper_id", "_block").orderBy("page_no")) - 1
    counts = blocked.groupBy("paper_id", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(
        Window.partitionBy("paper_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("paper_id", "_block", before.alias("_before"))
    return (blocked.withColumn("_local", local)
            .join(offsets, ["paper_id", "_block"])
            .withColumn(name, (F.col("_before") + F.col("_local")).cast("int"))
            .drop("_block", "_local", "_before"))
