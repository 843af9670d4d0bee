"""Metadata selection, flattening, version handling and validation of harvested entries.

Every operator here works on the raw feed (one row per entry seen by a harvest). The same
paper arrives many times: in later harvests (identical rows) and under new versions. The
"latest" row of a paper is the one with the highest version, then the latest ``updated``,
then the latest ``harvested_at``; remaining ties are identical rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions.ids import base_id, short_id, version
from paperlake.functions.text import has_content, join_authors, join_categories, safe_name
from paperlake.schemas import FEED_ENTRY, METADATA

FEED_COLUMNS = [f.name for f in FEED_ENTRY.fields]
METADATA_COLUMNS = [f.name for f in METADATA.fields]
DEFAULT_SOURCE = "arxiv"

# Order of preference among the rows of one paper.
_LATEST_KEY = ("version", "updated", "harvested_at")


def with_ids(raw: DataFrame) -> DataFrame:
    """Add ``short_id``, ``base_id`` and ``version`` derived from ``entry_id``."""
    sid = short_id("entry_id")
    return (raw.withColumn("short_id", sid)
               .withColumn("base_id", base_id(sid))
               .withColumn("version", version(sid)))


def search_metadata(raw: DataFrame, categories: Iterable[str] = ("cs.CL",),
                    where: Column | None = None) -> DataFrame:
    """Entries listed in any of ``categories`` (cross-lists count), optionally filtered further."""
    cats = F.array(*[F.lit(c) for c in categories])
    out = raw.where(F.coalesce(F.arrays_overlap(F.col("categories"), cats), F.lit(False)))
    return out.where(where) if where is not None else out


def _utc_bound(value) -> Column:
    """A bound as a timestamp: datetimes as given, strings in UTC unless they carry an offset."""
    if isinstance(value, str):
        has_offset = re.search(r"(Z|[+-][0-9]{2}:?[0-9]{2})$", value)
        text = value if has_offset else (value if "T" in value or " " in value else value + "T00:00:00") + "Z"
        return F.lit(text).cast("timestamp")
    return F.lit(value).cast("timestamp")


def filter_date_range(df: DataFrame, start=None, end=None, on: str = "published") -> DataFrame:
    """Rows with ``start <= on < end``; a missing bound is not checked, a null ``on`` is dropped.

    Comparisons stay on the raw column, so they are pushed into the Parquet scan.
    """
    cond = F.col(on).isNotNull()
    if start is not None:
        cond = cond & (F.col(on) >= _utc_bound(start))
    if end is not None:
        cond = cond & (F.col(on) < _utc_bound(end))
    return df.where(cond)


def normalize_metadata(raw: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Flatten entries into the eleven-column metadata record; nothing is deduplicated."""
    return raw.select(
        short_id("entry_id").alias("paper_id"),
        "title",
        join_authors("authors").alias("authors"),
        F.col("summary").alias("abstract"),
        "primary_category",
        join_categories("categories").alias("categories"),
        "published",
        "updated",
        "pdf_url",
        "entry_id",
        F.lit(source).alias("source"),
    )


def latest_rows(raw: DataFrame, extra: dict[str, Column] | None = None,
                columns: Iterable[str] = FEED_COLUMNS) -> DataFrame:
    """One feed row per paper (base id): highest version, then latest updated, then harvest.

    Uses ``max_by`` in a grouped aggregation, so each map task keeps only its best row per
    paper before the shuffle; a paper harvested millions of times costs one row per task.
    ``extra`` adds further aggregates over all rows of the paper. Only ``columns`` of the feed
    are carried along, so the others are never read.
    """
    ided = with_ids(raw)
    row = F.struct(*[F.col(c) for c in columns], "short_id", "version")
    key = F.struct(*[F.col(c) for c in _LATEST_KEY])
    aggs = [F.max_by(row, key).alias("_row")]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    out = ided.groupBy("base_id").agg(*aggs)
    return out.select("base_id", "_row.*", *(extra or {}).keys())


def latest_metadata(raw: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """The metadata record of each paper's latest row."""
    return normalize_metadata(latest_rows(raw).select(*FEED_COLUMNS), source)


def dedupe_papers(raw: DataFrame) -> DataFrame:
    """One row per paper: the kept version, with the number of versions and feed rows seen."""
    kept = latest_rows(raw, extra={
        "n_versions": F.size(F.collect_set("version")),
        "n_rows": F.count(F.lit(1)),
    }, columns=["updated"])
    return kept.select(
        "base_id",
        F.col("short_id").alias("paper_id"),
        F.col("version").cast("int").alias("version"),
        "updated",
        F.col("n_versions").cast("int").alias("n_versions"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def paper_versions(raw: DataFrame) -> DataFrame:
    """One row per paper version: its updated time, harvest span, row count and latest flag."""
    per_version = (with_ids(raw)
                   .groupBy("base_id", F.col("short_id").alias("paper_id"), "version")
                   .agg(F.max_by("updated", "harvested_at").alias("updated"),
                        F.min("harvested_at").alias("first_harvested"),
                        F.max("harvested_at").alias("last_harvested"),
                        F.count(F.lit(1)).alias("n_rows")))
    # Versions of one paper are few, so this window is bounded per base id.
    top = F.max("version").over(Window.partitionBy("base_id"))
    return per_version.select(
        "base_id", "paper_id", F.col("version").cast("int").alias("version"), "updated",
        "first_harvested", "last_harvested", "n_rows",
        F.coalesce(F.col("version") == top, F.lit(False)).alias("is_latest"),
    )


def has_version_suffix(c: Column) -> Column:
    return c.rlike(r"v[0-9]+$")


def resolve_ids(ids: DataFrame, raw: DataFrame) -> DataFrame:
    """Resolve listed ids to short ids: versioned ids exactly, bare ids to the latest version.

    ``ids`` has ``(list_name, line_no, id)``. Adds ``matched_id`` (null if nothing matches)
    and ``found``. Both lookups are equi-joins on small distinct tables of the feed.
    """
    known = with_ids(raw).select(F.col("short_id").alias("_exact")).distinct()
    latest = latest_rows(raw, columns=[]).select(F.col("base_id").alias("_base"), F.col("short_id").alias("_latest"))
    versioned = has_version_suffix(F.col("id"))
    keyed = (ids.withColumn("_k_exact", F.when(versioned, F.col("id")))
                .withColumn("_k_base", F.when(~versioned, F.col("id"))))
    out = (keyed.join(known, keyed["_k_exact"] == known["_exact"], "left")
                .join(latest, keyed["_k_base"] == latest["_base"], "left"))
    matched = F.coalesce(F.col("_exact"), F.col("_latest"))
    return out.select(*ids.columns, matched.alias("matched_id"), matched.isNotNull().alias("found"))


def lookup_by_ids(ids: DataFrame, raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split resolved id lines into ``(found, missing)``."""
    resolved = resolve_ids(ids, raw)
    return resolved.where("found"), resolved.where("NOT found")


def metadata_for_ids(resolved: DataFrame, raw: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Metadata of each found id line, from the latest harvest of the matched version."""
    per_version = (with_ids(raw).groupBy(F.col("short_id").alias("_sid"))
                   .agg(F.max_by(F.struct(*[F.col(c) for c in FEED_COLUMNS]), "harvested_at").alias("_row"))
                   .select("_sid", "_row.*"))
    meta = normalize_metadata(per_version.select("_sid", *FEED_COLUMNS).withColumnRenamed("_sid", "_sid_keep")
                              .select(*FEED_COLUMNS, "_sid_keep"), source)
    meta = meta.withColumn("_sid", F.col("paper_id"))
    found = resolved.where("found")
    joined = found.join(meta, found["matched_id"] == meta["_sid"], "inner")
    return joined.select("list_name", "line_no", *METADATA_COLUMNS)


_NEW_STYLE_ID = r"^[0-9]{4}\.[0-9]{4,5}v[0-9]+$"
_OLD_STYLE_ID = r"^[a-z-]+/[0-9]{7}v[0-9]+$"


def feed_checks() -> dict[str, Column]:
    """Named checks of one feed row; each is true when the row fails it."""
    sid = short_id("entry_id")
    return {
        "bad_id": ~(sid.rlike(_NEW_STYLE_ID) | sid.rlike(_OLD_STYLE_ID)),
        "no_authors": F.coalesce(F.size("authors") == 0, F.lit(True)),
        "no_pdf_url": F.col("pdf_url").isNull(),
        "no_summary": ~has_content("summary"),
        "no_title": ~has_content("title"),
        "primary_not_listed": ~F.coalesce(F.array_contains("categories", F.col("primary_category")), F.lit(False)),
        "updated_before_published": F.coalesce(F.col("updated") < F.col("published"), F.lit(False)),
    }


def failed_checks(checks: dict[str, Column]) -> Column:
    """Sorted names of the failed checks."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in sorted(checks.items())])
    return F.filter(flagged, lambda x: x.isNotNull())


def validate_feed_entries(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed rows into ``(quarantine, clean)``.

    ``quarantine`` has one row per distinct ``(entry_id, harvested_at)`` failing any check, with
    the sorted failure names and the number of identical copies. ``clean`` keeps every row
    (copies included) that passes all checks, for ingestion.
    """
    flagged = raw.withColumn("_reasons", failed_checks(feed_checks()))
    quarantine = (flagged.where(F.size("_reasons") > 0)
                  .groupBy("entry_id", "harvested_at")
                  .agg(F.first("_reasons").alias("reasons"), F.count(F.lit(1)).alias("n_copies")))
    clean = flagged.where(F.size("_reasons") == 0).drop("_reasons")
    return quarantine, clean


def newest_first(papers: DataFrame) -> list[Column]:
    return [F.col("published").desc_nulls_last(), F.col("paper_id").asc()]


def latest_papers(raw: DataFrame, max_results: int = 1000,
                  categories: Iterable[str] | None = None) -> DataFrame:
    """The newest ``max_results`` papers by first submission date, ranked from 1.

    The sort and limit plan as a map-side top-N, so only ``max_results`` rows per task are
    shuffled; the final numbering runs over at most ``max_results`` rows.
    """
    rows = search_metadata(raw, categories) if categories else raw
    papers = latest_rows(rows, columns=["published", "primary_category"]).select(
        F.col("short_id").alias("paper_id"), "published", "primary_category")
    top = papers.orderBy(*newest_first(papers)).limit(max_results)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*newest_first(top)))
    return top.select(rank.cast("int").alias("rank"), "paper_id", "published", "primary_category")


def page_results(raw: DataFrame, page: int = 0, page_size: int = 100) -> DataFrame:
    """Positions ``page*page_size+1`` to ``(page+1)*page_size`` of the newest-first paper list."""
    papers = latest_rows(raw, columns=["published"]).select(F.col("short_id").alias("paper_id"), "published")
    start = page * page_size
    window = papers.orderBy(*newest_first(papers)).offset(start).limit(page_size)
    pos = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*newest_first(window)))
    return window.select((pos + F.lit(start)).cast("bigint").alias("position"), "paper_id", "published")


def safe_name_collisions(raw: DataFrame) -> DataFrame:
    """File-safe names shared by two or more distinct short ids."""
    ids = with_ids(raw).select(F.col("short_id").alias("paper_id")).distinct()
    return (ids.groupBy(safe_name("paper_id").alias("safe_name"))
               .agg(F.array_sort(F.collect_list("paper_id")).alias("paper_ids"))
               .where(F.size("paper_ids") >= 2)
               .select("safe_name", "paper_ids", F.size("paper_ids").cast("int").alias("n")))
