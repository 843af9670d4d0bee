"""Cell index laws and approximate search against exact search on the sf0.01 tables."""

import numpy as np
from paperlake.plans import retrieval
from paperlake.session import run_dir


def test_cells_are_a_converged_partition(spark, sf001):
    cells, vectors = retrieval.write_vector_index(spark, sf001, run_dir(spark, "test_cells"))
    c = {r.cell: (r.n_members, np.asarray(r.centroid, dtype=np.float64)) for r in cells.collect()}
    rows = vectors.collect()
    assert sum(n for n, _ in c.values()) == len(rows) == retrieval.paper_vectors(spark, sf001).count()
    ids = sorted(c)
    cent = np.stack([c[i][1] for i in ids])
    members: dict[int, list] = {}
    for r in rows:
        v = np.asarray(r.embedding, dtype=np.float64)
        d = ((cent - v) ** 2).sum(axis=1)
        assert d[ids.index(r.cell)] <= d.min() + 1e-6
        members.setdefault(r.cell, []).append(v)
    for cell, vs in members.items():
        assert np.allclose(np.mean(vs, axis=0), c[cell][1], atol=1e-5)


def test_default_probing_recall(spark, sf001):
    got = {(r.query_id, r.paper_id) for r in retrieval.ann_search(spark, sf001).collect()}
    exact = retrieval.dense_search(spark, sf001).collect()
    want = {(r.query_id, r.paper_id) for r in exact}
    queries = {r.query_id for r in exact}
    k = min(100, retrieval.paper_vectors(spark, sf001).count())
    assert len(got & want) / (len(queries) * k) >= 0.9
