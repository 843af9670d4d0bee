"""Continuous metadata upsert: harvested entries streamed into a table keyed by paper.

An incoming row replaces the stored row of its base id only when its ``(version, updated,
harvested_at)`` is greater, so rows are never dropped for arriving late and the final table
equals the batch choice of each paper's latest row whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paperlake.operators import metadata as md
from paperlake.schemas import FEED_ENTRY
from paperlake.streaming import state


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Feed rows of the current table merged with a batch: one best row per base id."""
    return md.latest_rows(current.select(*md.FEED_COLUMNS).unionByName(batch.select(*md.FEED_COLUMNS))).select(
        *md.FEED_COLUMNS)


def upsert_metadata(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None, source: str = md.DEFAULT_SOURCE) -> DataFrame:
    """Process every file now in ``source_dir`` and return the metadata table.

    The table's state (one feed row per paper) lives in ``<target_dir>/rows`` as hash
    buckets of the base id; a micro-batch rewrites only the buckets its rows fall into.
    """
    reader = spark.readStream.schema(FEED_ENTRY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    table = _state(spark, target_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = md.with_ids(batch).select(*md.FEED_COLUMNS, "base_id")
        touched = table.touched(rows)
        if not touched:
            return
        merged = merge_latest(table.old(batch_id, touched), rows)
        table.write(batch_id, touched, md.with_ids(merged).select(*md.FEED_COLUMNS, "base_id"))

    q = (stream.writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return metadata_table(spark, target_dir, source)


ROWS = T.StructType(FEED_ENTRY.fields + [T.StructField("base_id", T.StringType())])


def _state(spark: SparkSession, target_dir: str) -> state.BucketedState:
    return state.BucketedState(spark, f"{target_dir}/rows", ROWS, "base_id")


def metadata_table(spark: SparkSession, target_dir: str, source: str = md.DEFAULT_SOURCE) -> DataFrame:
    """The current metadata table of an upsert target."""
    return md.normalize_metadata(_state(spark, target_dir).current().select(*md.FEED_COLUMNS), source)
