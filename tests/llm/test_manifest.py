import hashlib
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paperlake.llm import manifest
from paperlake.llm.queries import dataset_manifest

FIELDS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, path string, tree int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def grow(level):
    """The top of a tree, and the siblings (left, right) of each lowest node on the way up."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            first = i - i % 3
            path.append(("".join(level[first:i]), "".join(level[i + 1:first + 3])))
        at = [i // 3 for i in at]
        level = [h(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], paths


def plain_manifest(rows, fields):
    """By id: leaf, subroot, root and proof of (id, source, ...) rows with distinct ids."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        groups["" if row[1] is None else "+" + row[1]].append((row[0], plain_leaf(*row[:fields])))
    names = sorted(groups, key=str.encode)
    tops = {name: grow([x for _, x in groups[name]]) for name in names}
    root, upper = grow([tops[name][0] for name in names])
    return {i: (x, tops[name][0], root, h(*(a + b for a, b in path + above)))
            for name, above in zip(names, upper) for (i, x), path in zip(groups[name], tops[name][1])}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, "b": 4, None: 1, "é": 10}, {"": 2200, "big": 731, "one": 1, "z": 729}])
def test_tree_equals_plain_hashing(spark, sizes):
    numbers = iter(range(10_000))
    rows = [(next(numbers) * 7 % 10_007, name, None if i % 5 == 0 else f"text {i}\n", "own", 1)
            for name, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    made = manifest.build_manifest(docs, FIELDS).withColumn("folded", manifest.folded_root(F.col("claimed"), F.col("path")))
    got = made.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")), "folded").collect()
    assert {r[0]: tuple(r[1:5]) for r in got} == plain_manifest(rows, 3) and len(got) == len(rows)
    assert all(r.folded == r.root for r in got)


def test_nulls_repeated_and_long_rows(spark):
    rows = [(None, None, None, None, None), (None, "a", "x", "p", 2), (1, "a", "same", "p", 2), (1, "a", "same", "q", 3),
            (1, "a", "other", "p", 2), (2, "a", "long " * 300_000, "p", 2), (3, "a", "", "p", 2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest.build_manifest(docs, FIELDS).withColumn("folded", manifest.folded_root(F.col("claimed"), F.col("path"))).collect()
    assert len(got) == 7 and len({r.root for r in got}) == 1 and all(r.folded == r.root for r in got)
    assert sorted(r.leaf for r in got) == sorted(plain_leaf(*r[:3]) for r in rows)
    assert manifest.build_manifest(docs.where("false"), FIELDS).count() == 0


def test_changed_texts_fail_their_proof(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    got = {r.doc_id: r for r in dataset_manifest(spark, sf001).collect()}
    want = plain_manifest([(d.doc_id, d.source, d.lang, d.n_chars, d.text) for d in docs], 5)
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in got.items()} == want
    for d in docs:
        changed = zlib.crc32(str(d.doc_id).encode()) % 2 == 0 and "\n" in (d.text or "")
        assert got[d.doc_id].verified != changed
