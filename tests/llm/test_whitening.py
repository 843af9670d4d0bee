import numpy as np
import pytest

from paperlake.llm.queries import whitened_vectors
from paperlake.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string, whitened int"


def direct(vectors, components):
    """Integers, eigenvalues and whitened rows (up to signs) from a whole eigendecomposition."""
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    deviation = ((len(x) * x.astype(object) - x.sum(axis=0)) ** 2).sum(axis=1)
    return deviation, values / centred.var(axis=0).sum(), centred @ directions / np.sqrt(values)


@pytest.mark.parametrize("scale", [1.0, 30_000.0])
def test_components_equal_a_whole_decomposition(spark, scale):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((900, 24)) * np.linspace(1, 3, 24) + 5).astype(np.float32) * np.float32(scale)
    rows = [(i, v.tolist(), None, 1) for i, v in enumerate(vectors)]
    got = sorted(whiten(spark.createDataFrame(rows, SCHEMA), components=6).collect(), key=lambda r: r.vec_id)
    deviation, explained, white = direct(vectors, 6)
    made = np.array([r.whitened for r in got])
    assert np.abs(made * np.sign((made * white).sum(axis=0)) - white).max() < 1e-9
    assert np.allclose(got[0].explained, explained, rtol=1e-10) and got[0].identity_error < 1e-10
    assert [r.deviation for r in got] == [d if d < 2**63 else None for d in deviation] and {r.n for r in got} == {900}


def test_unusable_vectors_and_other_lengths(spark):
    rng = np.random.default_rng(4)
    long, short = rng.standard_normal((40, 5)).tolist(), rng.standard_normal((30, 2)).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [3e38] * 5]
    rows = [(7 if i < 2 else i or None, v, "x", 1) for i, v in enumerate(long + short + odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA), components=9).collect()
    assert len(got) == 70 and sum(r.vec_id == 7 for r in got) == 3
    for size, vectors in ((5, long), (2, short)):
        of = [r for r in got if len(r.whitened) == size]
        assert len(of) == len(vectors) and {r.n for r in of} == {len(vectors)}
        white = np.array([r.whitened for r in of])
        assert np.allclose(np.cov(white.T, bias=True), np.eye(size), atol=1e-9)


def test_directions_without_variance_are_left_out(spark):
    equal = spark.createDataFrame([(i, [1.0, 2.0, 3.0], "x", 1) for i in range(4)], SCHEMA)
    assert [(r.n, r.deviation, r.whitened) for r in whiten(equal).collect()] == [(4, 0, [])] * 4
    flat = spark.createDataFrame([(i, [float(i), 5.0, float(-i)] + [0.0] * 30, "x", 1) for i in range(9)], SCHEMA)
    assert {len(r.whitened) for r in whiten(flat, components=4).collect()} == {1}
    assert whiten(equal.where("false")).count() == 0


def test_embeddings_table(spark, sf001):
    usable = [r for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect() if r.embedding is not None]
    deviation, explained, white = direct([r.embedding for r in usable], 32)
    got = {(r.vec_id, r.component): r for r in whitened_vectors(spark, sf001).collect()}
    assert len(got) == 32 * len(usable)
    made = np.array([[got[r.vec_id, c].whitened for c in range(1, 33)] for r in usable])
    assert np.abs(made * np.sign((made * white).sum(axis=0)) - white).max() < 1e-9
    assert all(got[r.vec_id, 1].deviation == d for r, d in zip(usable, deviation))
    assert np.allclose([got[usable[0].vec_id, c].explained for c in range(1, 33)], explained)
