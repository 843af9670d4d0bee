"""Harvested metadata: feed snapshots (Parquet, JSON lines or Atom XML) and id lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.functions.text import has_content, strip_text
from paperlake.schemas import FEED_ENTRY
from paperlake.session import write_table

# Atom <entry> elements as the XML reader sees them (attributes are prefixed with '_').
ATOM_ENTRY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("published", T.TimestampType()),
    T.StructField("updated", T.TimestampType()),
    T.StructField("author", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("link", T.ArrayType(T.StructType([
        T.StructField("_href", T.StringType()), T.StructField("_title", T.StringType())]))),
    T.StructField("arxiv:primary_category", T.StructType([T.StructField("_term", T.StringType())])),
    T.StructField("category", T.ArrayType(T.StructType([T.StructField("_term", T.StringType())]))),
    T.StructField("arxiv:comment", T.StringType()),
    T.StructField("arxiv:journal_ref", T.StringType()),
    T.StructField("arxiv:doi", T.StringType()),
])


def read_metadata(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read harvested entries exactly as stored, with the declared feed schema.

    ``format`` is ``parquet``, ``json`` (JSON lines) or ``atom`` (saved Atom pages, one
    ``<entry>`` per paper). A field missing from the files reads as null.
    """
    if format == "parquet":
        return spark.read.schema(FEED_ENTRY).parquet(path)
    if format in ("json", "jsonl"):
        return spark.read.schema(FEED_ENTRY).json(path)
    if format in ("atom", "xml"):
        raw = spark.read.format("xml").option("rowTag", "entry").schema(ATOM_ENTRY).load(path)
        pdf = F.filter(F.col("link"), lambda l: l["_title"] == "pdf")
        return raw.select(
            F.col("id").alias("entry_id"),
            F.col("title"),
            F.coalesce(F.col("author"), F.array().cast(FEED_ENTRY["authors"].dataType)).alias("authors"),
            F.col("summary"),
            F.col("`arxiv:primary_category`._term").alias("primary_category"),
            F.coalesce(F.transform("category", lambda c: c["_term"]),
                       F.array().cast("array<string>")).alias("categories"),
            F.col("published"),
            F.col("updated"),
            F.get(pdf, 0)["_href"].alias("pdf_url"),
            F.col("`arxiv:comment`").alias("comment"),
            F.col("`arxiv:journal_ref`").alias("journal_ref"),
            F.col("`arxiv:doi`").alias("doi"),
            F.col("_metadata.file_modification_time").alias("harvested_at"),
        )
    raise ValueError(f"unknown metadata format: {format}")


def ids_from_lines(lines: DataFrame) -> DataFrame:
    """Strip each id line of Unicode white space and drop blank lines; duplicates stay."""
    return (lines
            .where(has_content("line"))
            .select("list_name", "line_no", strip_text("line").alias("id")))


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read id-list text files (one id per line) as ``(list_name, line_no, id)``.

    ``list_name`` is the file name and ``line_no`` the 1-based line position. Each file is
    read whole, which suits hand-made lists; very large id sets belong in a table.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_name").alias("list_name"), F.col("value")))
    lines = files.select(
        "list_name",
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"),
    )
    lines = lines.select("list_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
    return ids_from_lines(lines)


def export_metadata(metadata: DataFrame, path: str, format: str = "parquet") -> DataFrame:
    """Write metadata partitioned by primary category as a new version, and read it back.

    ``format`` is ``parquet`` or ``jsonl``. The new version replaces earlier output for
    readers (``paperlake.session.read_table_version``) without deleting it. Timestamps are
    written and read in UTC. Rows with a null primary category land in Spark's default null
    partition and read back as null.
    """
    spark = metadata.sparkSession
    if format == "parquet":
        fmt, options = "parquet", {}
    elif format in ("jsonl", "json"):
        fmt, options = "json", {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    else:
        raise ValueError(f"unknown export format: {format}")
    version = write_table(metadata, path, ["primary_category"], fmt, options)
    reader = spark.read.schema(metadata.schema).format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(version).select(*metadata.columns)
