import numpy as np
from pyspark.sql import functions as F

from paperlake.llm.vectors import near_vectors

SCHEMA = "vec_id long, label string, embedding array<float>, node string, copies int"


def groups(rows, least=0.98):
    """Links and components by comparing all pairs."""
    usable = {}
    for name, label, vector in rows:
        if label is not None and vector is not None and all(v is not None and np.isfinite(v) for v in vector) and any(vector):
            x = np.array(vector, np.float32).astype(np.float64)
            usable[name] = (label, x / np.linalg.norm(x))
    names = list(usable)
    links, root = {name: 0 for name, _, _ in rows}, {name: name for name, _, _ in rows}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(names):
        for b in names[:i]:
            if usable[a][0] == usable[b][0] and len(usable[a][1]) == len(usable[b][1]) and usable[a][1] @ usable[b][1] >= least:
                links[a] += 1
                links[b] += 1
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return sorted((n, links[n], top(n), top(n) == n) for n in links)


def test_links_and_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for base in rng.standard_normal((40, 16)):
        for spread in (0, 0, 0.02, 0.03, 0.05, 0.2):
            rows.append((len(rows), "ab"[len(rows) % 2], (base + spread * rng.standard_normal(16)).tolist()))
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], [1e-30] * 16, [1e30] * 16]
    rows += [(1000 + i, "a", v) for i, v in enumerate(odd)] + [(2000, None, [1.0] * 16), (2001, "a", [1.0] * 16)]
    other = [[3.0], [1e-3], [-1.0], [1.0, 2.0, 3.0], [2.0, 4.0, 6.1], [3.0, 2.0, 1.0], [1.0, 2.0, 3.0]]  # of other lengths
    rows += [(3000 + i, "a", v) for i, v in enumerate(other)]
    found = near_vectors(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == groups(rows)


def test_many_copies_count_as_links(spark):
    copies = spark.range(30_000).select(F.col("id").alias("vec_id"), F.lit("a").alias("label"), F.array(F.lit(1.0), F.lit(2.0)).cast("array<float>").alias("embedding"))
    assert near_vectors(copies).distinct().where("n_links = 29999 and component_id = 0").count() == 30_000


def test_no_usable_vectors(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_vectors(spark.createDataFrame([(1, "a", None, "x", 1)], SCHEMA)).collect() == [(1, 0, 1, True)]


def test_links_at_the_limit_count_at_both_ends(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((10_000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.standard_normal(x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    near = rng.uniform(0.98, 0.984, (len(x), 1))
    x = np.concatenate([x, near * x + np.sqrt(1 - near**2) * aside]).astype(np.float32)
    found = near_vectors(spark.createDataFrame([(i, "a", v.tolist(), "x", 1) for i, v in enumerate(x)], SCHEMA)).collect()
    unit = x.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = np.concatenate([(unit[i:i + 2000] @ unit.T >= 0.98).sum(axis=1) - 1 for i in range(0, len(x), 2000)])
    got = np.zeros(len(x), int)
    for r in found:
        got[r.vec_id] = r.n_links
    assert (links >= got).all()  # the walk may miss a link, but then at both ends
    missing = int((links - got).sum())
    assert missing % 2 == 0 and missing <= 0.0002 * links.sum()


def test_null_and_repeated_ids(spark):
    rows = [(None, "a", [1.0, 2.0], "x", 1), (5, "a", [1.0, 2.0], "x", 1), (5, "a", [1.0, 2.01], "x", 1), (6, "a", [2.0, -1.0], "x", 1)]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in found) == [(0, 2, 5), (5, 2, 5), (5, 2, 5), (6, 0, 6)]
