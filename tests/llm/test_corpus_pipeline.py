import os

import pytest

import corpus_pipeline
from paperlake.session import materialize, run_dir

pytestmark = pytest.mark.skipif(not os.path.isfile(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")), reason="TOKENIZER_DIR names no tokenizer files")


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_stages_keep_columns_and_only_drop_or_repeat_documents(spark, request, tables):
    folder = request.getfixturevalue(tables)
    given = spark.read.parquet(f"{folder}/documents.parquet")
    docs, sizes = given, [given.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), run_dir(spark, "test"))
        assert docs.columns == given.columns, name
        assert docs.join(given, "doc_id", "left_anti").where("doc_id is not null").isEmpty(), name
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] >= sizes[2] >= sizes[3] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == sizes[-1]


def test_empty_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).isEmpty()
