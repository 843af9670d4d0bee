"""Ingestion jobs: select harvested entries, flatten them, keep latest versions, write metadata."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import metadata as md
from paperlake.schemas import ERRORS, METADATA
from paperlake.session import run_dir, write_table
from paperlake.sources.feed import export_metadata as _export, ids_from_lines, read_metadata as _read
from paperlake.sources.tables import read_table, table_path


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, table_path(tables_dir, "feed_entries"), "parquet")


def read_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested entries exactly as stored, read with the declared schema."""
    return feed(spark, tables_dir)


def read_id_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id lines stripped of white space, blank lines dropped, duplicates kept."""
    return ids_from_lines(read_table(spark, tables_dir, "id_lines"))


def search_metadata(spark: SparkSession, tables_dir: str,
                    categories: Iterable[str] = ("cs.CL",)) -> DataFrame:
    """Entries listed in any of ``categories``, cross-lists included."""
    return md.search_metadata(feed(spark, tables_dir), categories).select(
        "entry_id", "primary_category", "categories", "harvested_at")


def filter_date_range(spark: SparkSession, tables_dir: str, start=None, end=None,
                      on: str = "published") -> DataFrame:
    """Entries with ``start <= on < end``."""
    return md.filter_date_range(feed(spark, tables_dir), start, end, on).select(
        "entry_id", "published", "updated", "harvested_at")


def normalize_metadata(spark: SparkSession, tables_dir: str, source: str = md.DEFAULT_SOURCE) -> DataFrame:
    """Every entry flattened to the metadata record."""
    return md.normalize_metadata(feed(spark, tables_dir), source)


def dedupe_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept version of each paper with version and row counts."""
    return md.dedupe_papers(feed(spark, tables_dir))


def paper_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of every paper."""
    return md.paper_versions(feed(spark, tables_dir))


def lookup_by_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-blank id line resolved to a harvested short id, or not found."""
    return md.resolve_ids(read_id_list(spark, tables_dir), feed(spark, tables_dir))


def validate_feed_entries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine failing entries (written with the clean rows) and return the quarantine."""
    out = out_dir or run_dir(spark, "validate_feed_entries")
    quarantine, clean = md.validate_feed_entries(feed(spark, tables_dir))
    version = write_table(quarantine, f"{out}/quarantine")
    write_table(clean, f"{out}/clean_entries")
    return spark.read.parquet(version)


def latest_papers(spark: SparkSession, tables_dir: str, max_results: int = 1000,
                  categories: Iterable[str] | None = None) -> DataFrame:
    """Newest papers by first submission, ranked."""
    return md.latest_papers(feed(spark, tables_dir), max_results, categories)


def page_results(spark: SparkSession, tables_dir: str, page: int = 0, page_size: int = 100) -> DataFrame:
    """One page of the newest-first paper list."""
    return md.page_results(feed(spark, tables_dir), page, page_size)


def safe_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct short ids whose file-safe names collide."""
    return md.safe_name_collisions(feed(spark, tables_dir))


def export_metadata(spark: SparkSession, tables_dir: str, format: str = "parquet",
                    out_dir: str | None = None, source: str = md.DEFAULT_SOURCE) -> DataFrame:
    """Latest metadata per paper written by primary category and read back."""
    out = out_dir or run_dir(spark, "export_metadata")
    return _export(md.latest_metadata(feed(spark, tables_dir), source), f"{out}/metadata", format)


def select_metadata(raw: DataFrame, categories: Iterable[str] = ("cs.CL",), start=None, end=None,
                    source: str = md.DEFAULT_SOURCE) -> DataFrame:
    """Category and date selection, then the latest metadata record per paper."""
    rows = md.filter_date_range(md.search_metadata(raw, categories), start, end, "published")
    return md.latest_metadata(rows, source)


def ingest_feed_metadata(spark: SparkSession, tables_dir: str, categories: Iterable[str] = ("cs.CL",),
                         start=None, end=None, source: str = md.DEFAULT_SOURCE,
                         out_dir: str | None = None) -> DataFrame:
    """Select, flatten and deduplicate harvested entries; write and return the metadata table."""
    out = out_dir or run_dir(spark, "ingest_feed_metadata")
    meta = select_metadata(feed(spark, tables_dir), categories, start, end, source)
    version = write_table(meta.select(*[f.name for f in METADATA.fields]), f"{out}/metadata")
    return spark.read.schema(METADATA).parquet(version)


def ingest_id_list_metadata(spark: SparkSession, tables_dir: str, source: str = md.DEFAULT_SOURCE,
                            out_dir: str | None = None) -> DataFrame:
    """Metadata per found id line (written), with an error row per id not found."""
    out = out_dir or run_dir(spark, "ingest_id_list_metadata")
    raw = feed(spark, tables_dir)
    resolved = md.resolve_ids(read_id_list(spark, tables_dir), raw)
    found = md.metadata_for_ids(resolved, raw, source)
    missing = resolved.where("NOT found").select(
        F.col("id").alias("paper_id"), F.lit("lookup").alias("stage"),
        F.concat(F.lit("no harvested entry for id in "), F.col("list_name"),
                 F.lit(" line "), F.col("line_no").cast("string")).alias("error"))
    version = write_table(found, f"{out}/metadata")
    write_table(missing.select(*[f.name for f in ERRORS.fields]), f"{out}/errors")
    return spark.read.parquet(version)
