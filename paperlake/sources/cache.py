"""File caches: documents and texts stored one file per paper, keyed by the file stem."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.session import path_exists

SUFFIXES = {"pdfs": ".pdf", "texts": ".txt"}


def cached_names(spark: SparkSession, raw_dir: str, kind: str = "pdfs") -> DataFrame:
    """``name`` of every file below ``<raw_dir>/<kind>``, empty ones too; no file is opened."""
    if kind not in SUFFIXES:
        raise ValueError(f"unknown cache kind: {kind}")
    if not path_exists(spark, raw_dir):
        raise FileNotFoundError(raw_dir)
    root = f"{raw_dir.rstrip('/')}/{kind}"
    if not path_exists(spark, root):
        return spark.createDataFrame([], "name string")
    # Readers give no row for an empty file, but their list of files has it.
    paths = _files(spark, root, kind).inputFiles()
    return spark.createDataFrame([(unquote(p.rsplit("/", 1)[-1]),) for p in paths], "file string").select(_stem("file").alias("name"))


def _files(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIXES[kind]}").load(root)


def _stem(file):
    """File name without its last extension."""
    return F.regexp_extract(file, r"^(.*?)(\.[^.]*)?$", 1)


def read_raw_cache(spark: SparkSession, raw_dir: str, kind: str = "pdfs", names: DataFrame | None = None) -> DataFrame:
    """Cached files below ``<raw_dir>/<kind>`` as ``(name, content)`` or ``(name, raw_text)``.

    ``kind`` is ``pdfs`` (binary documents, ``*.pdf``) or ``texts`` (UTF-8 texts, ``*.txt``,
    read whole and unchanged, line ends included). ``name`` is the file stem, which is the
    file-safe form of the paper id. Empty files give empty contents, and a folder without
    ``kind`` gives no rows. ``names`` is what ``cached_names`` gives, if known. Names starting with ``_`` or ``.`` are hidden files to Spark and are skipped.
    """
    names = cached_names(spark, raw_dir, kind) if names is None else names
    root = f"{raw_dir.rstrip('/')}/{kind}"
    value = F.col("content") if kind == "pdfs" else F.col("content").cast("string").alias("raw_text")
    if not path_exists(spark, root):
        return names.select("name", F.lit(None).cast("binary").alias("content")).select("name", value)
    filled = _files(spark, root, kind).select(_stem(F.regexp_extract("path", r"([^/]*)$", 1)).alias("name"), "content")
    empty = names.join(filled.select("name"), "name", "left_anti").select("name", F.lit(b"").alias("content"))
    return filled.unionByName(empty).select("name", value)
