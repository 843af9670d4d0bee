import os
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from paperlake.llm.quality import LineField, fit_line_field, keep_good, score, train

SCHEMA = "doc_id long, text string, score string, quality int"


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(1)
    field = LineField(rng.standard_normal(3), rng.standard_normal((2, 2)))
    lengths = np.array([4, 1, 6])
    x = rng.standard_normal((11, 3))
    good, pairs = field.marginals(x, lengths)
    want, all_pairs, at = [], np.zeros((2, 2)), 0
    for n in lengths:
        emit = x[at:at + n] @ field.emit
        total, ones, met = 0.0, np.zeros(n), np.zeros((2, 2))
        for labels in product((0, 1), repeat=int(n)):
            weight = np.exp(sum(e * (y - 0.5) for e, y in zip(emit, labels)) + sum(field.step[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            ones += weight * np.array(labels)
            for a, b in zip(labels, labels[1:]):
                met[a, b] += weight
        want += (ones / total).tolist()
        all_pairs += met / total
        at += n
    assert np.allclose(good, want) and np.allclose(pairs, all_pairs)


def test_held_out_documents_are_told_apart(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    field = train(docs, labels, F.col("doc_id") % 4 != 0)
    rows = score(docs, field).join(labels, "doc_id").where("doc_id % 4 = 0 and quality is not null").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9


def test_odd_texts_have_scores_and_rows_keep_their_columns(spark):
    field = fit_line_field(["A plain sentence about rivers.\nAnother one follows it here."] * 9 + ["$$$ BUY NOW $$$\n@@@ ### 111 222"] * 9, [1] * 9 + [0] * 9)
    docs = spark.createDataFrame([(1, None, "x", 1), (2, "", "x", 1), (None, "\n\n😀", "x", 1), (3, "word " * 200_000, "x", 1), (4, "$$$ BUY NOW $$$", "x", 1),
                                  (5, "A plain sentence about hills.", "x", 1)], SCHEMA)
    scores = {r.doc_id: r.score for r in score(docs, field).collect()}
    assert len(scores) == 6 and all(0 <= s <= 1 for s in scores.values()) and scores[4] < 0.3 < scores[5]
    kept = keep_good(docs, field)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s >= 0.3}


def test_without_labels_every_score_is_a_half(spark):
    none = spark.createDataFrame([], SCHEMA)
    field = train(none, none)
    assert field.scores(["text", None]).tolist() == [0.5, 0.5]
    assert score(none, field).count() == 0 and keep_good(none, field).count() == 0
    assert fit_line_field(["text"], [1]).scores(["other"])[0] > 0.9
