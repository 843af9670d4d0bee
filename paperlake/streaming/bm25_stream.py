"""Continuous lexical index: postings kept current as harvested entries stream in.

The index keeps one document per paper (its latest feed row) and the postings of exactly
those documents, both as hash buckets of the base id. A batch rewrites only the buckets
its rows fall into, recomputes postings only for papers whose document changed, and
carries every other paper's postings in those buckets over unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paperlake.functions.ids import base_id
from paperlake.operators import lexical as lx
from paperlake.operators import metadata as md
from paperlake.schemas import FEED_ENTRY
from paperlake.streaming import state

POSTINGS = T.StructType([
    T.StructField("base_id", T.StringType()), T.StructField("term", T.StringType()),
    T.StructField("paper_id", T.StringType()), T.StructField("tf", T.LongType()),
    T.StructField("dl", T.LongType()),
])


def update_index(docs: DataFrame, postings: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New ``(docs, postings)`` after a batch of feed rows."""
    new_docs = md.latest_rows(docs.select(*md.FEED_COLUMNS).unionByName(batch.select(*md.FEED_COLUMNS)))
    new_docs = new_docs.select(*md.FEED_COLUMNS)
    key = ["entry_id", "harvested_at"]
    changed = (md.with_ids(new_docs).join(docs.select(*key), key, "left_anti")
               .select("base_id", *md.FEED_COLUMNS))
    changed_docs = lx.abstract_corpus(changed.select(*md.FEED_COLUMNS))
    fresh = lx.postings(changed_docs).withColumn("base_id", base_id("paper_id"))
    kept = postings.join(changed.select("base_id"), "base_id", "left_anti")
    return new_docs, kept.unionByName(fresh.select(*POSTINGS.fieldNames()))


def index_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in ``source_dir`` and return the postings ``(term, paper_id, tf, dl)``."""
    reader = spark.readStream.schema(FEED_ENTRY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    docs_state, post_state = _states(spark, target_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = md.with_ids(batch).select(*md.FEED_COLUMNS, "base_id")
        touched = docs_state.touched(rows)
        if not touched:
            return
        docs = docs_state.old(batch_id, touched)
        post = post_state.old(batch_id, touched)
        new_docs, new_post = update_index(docs, post, rows)
        docs_state.write(batch_id, touched, md.with_ids(new_docs).select(*md.FEED_COLUMNS, "base_id"))
        post_state.write(batch_id, touched, new_post)

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return current_postings(spark, target_dir)


DOCS = T.StructType(FEED_ENTRY.fields + [T.StructField("base_id", T.StringType())])


def _states(spark: SparkSession, target_dir: str):
    """Documents and postings, both bucketed by base id, so a batch rewrites the same buckets."""
    return (state.BucketedState(spark, f"{target_dir}/docs", DOCS, "base_id"),
            state.BucketedState(spark, f"{target_dir}/postings", POSTINGS, "base_id"))


def current_postings(spark: SparkSession, target_dir: str) -> DataFrame:
    return _states(spark, target_dir)[1].current().select("term", "paper_id", "tf", "dl")
