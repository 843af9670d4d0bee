"""Runs that select nothing still write tables with their full schemas."""

from paperlake.plans import ingest
from paperlake.schemas import METADATA
from paperlake.session import read_table_version, run_dir


def test_no_category_match_writes_schema(spark, sf001):
    out = run_dir(spark, "empty_test")
    df = ingest.ingest_feed_metadata(spark, sf001, categories=["no.such-category"], out_dir=out)
    assert df.count() == 0
    assert read_table_version(spark, f"{out}/metadata").schema.fieldNames() == METADATA.fieldNames()
