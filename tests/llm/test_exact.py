import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from paperlake.llm.exact import PatriciaTrie, drop_exact_copies, exact_copies

BLANKS = {ord(c): None for c in " \t\n\x0b\x0c\r"}
SCHEMA = "doc_id long, text string, keep_id string, sha string"


def rows_of(texts):
    """Rows with two more columns whose names the operator uses itself."""
    return [(i, t, "x", None) for i, t in texts]


def expected(texts):
    groups = defaultdict(list)
    for name, text in texts:
        groups[(text or "").translate(BLANKS)].append((-len(text or ""), name is None, name or 0, name))
    out = []
    for key, members in groups.items():
        keep = min(members)[3]
        sha = hashlib.sha256(key.encode()).hexdigest()
        out += [(m[3], keep, len(members), m[3] == keep, sha) for m in members]
    return sorted(out, key=str)


def test_copies_equal_a_plain_grouping(spark):
    rng = random.Random(3)
    texts = [(i, "".join(rng.choice(["a", "b", " ", "\n", "é", " "]) for _ in range(rng.randint(0, 6)))) for i in range(600)]
    texts += [(900, None), (901, ""), (902, " \t"), (None, "only without id"), (None, "ab"), (903, "long " * 200_000), (904, "long" * 200_000)]
    texts += [(905, "same row"), (905, "same row")]
    found = exact_copies(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert sorted((tuple(r) for r in found), key=str) == expected(texts)


def test_dropping_keeps_one_row_per_text_with_all_columns(spark):
    docs = spark.createDataFrame(rows_of([(3, "a b"), (1, "ab"), (2, "a b"), (4, None), (5, "")]), SCHEMA)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_copies(docs).count() == 0
    assert drop_exact_copies(docs).count() == 0


def test_a_large_group_of_copies_stays_whole(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("text"))
    found = exact_copies(docs)
    assert found.where("keep_id = 0").select("group_size").distinct().collect() == [(6667,)]
    assert found.where("kept").count() == 20_000 - 6666


def test_trie_splits_labels_and_keeps_the_smallest_owner():
    trie = PatriciaTrie()
    for rank, text in enumerate([b"abcd", b"abef", b"ab", b"", b"abcd", b"b"]):
        trie.insert(text, [rank, 1, text])
    assert sorted((o[2], o[0], o[1]) for o in trie.owners()) == [(b"", 3, 1), (b"ab", 2, 1), (b"abcd", 0, 2), (b"abef", 1, 1), (b"b", 5, 1)]
    assert trie.size == len(b"abcd" + b"ef" + b"b")
