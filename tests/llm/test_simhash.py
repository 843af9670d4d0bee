import random

import numpy as np
import xxhash

from paperlake.llm.simhash import drop_near_copies, fingerprint, near_copies, near_fingerprints

SCHEMA = "doc_id long, text string, component_id string, value int"


def plain_fingerprint(text):
    """Bit by bit from the words of the text."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, values):
    """Smallest id reachable over links of at most three bits, by comparing all pairs."""
    root = list(range(len(ids)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= 3:
                root[top(i)] = top(j)
    least = {}
    for i, name in enumerate(ids):
        least[top(i)] = min(name, least.get(top(i), name))
    return {name: least[top(i)] for i, name in enumerate(ids)}


def test_fingerprints_and_components_equal_all_pairs(spark):
    rng = random.Random(1)
    words = [f"W{i}" for i in range(200)]
    texts = []
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.randint(1, 300))]
        texts.append(" ".join(base))
        for _ in range(3):
            near = list(base)
            near[rng.randrange(len(near))] = "changed"
            texts.append("\n".join(near))
    texts += [None, "", " \t ", "one", "ONE", "two words", "  nbsp stays a word", "é É"]
    rows = list(enumerate(texts, 5))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    found = {r.doc_id: r for r in near_copies(docs).collect()}
    prints = [plain_fingerprint(t) for _, t in rows]
    assert [found[i].fingerprint % 2**64 for i, _ in rows] == prints
    assert {i: r.component_id for i, r in found.items()} == components([i for i, _ in rows], prints)


def test_all_links_within_the_distance_are_found(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values):
        for bits in range(1, 6):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), bits)))
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = near_fingerprints(spark.createDataFrame([(v,) for v in signed], "value long"), 3).collect()
    root = {v: v for v in signed}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for r in links:
        root[top(r.a)] = top(r.b)
    got, want = {}, components(range(len(values)), values)
    for i, v in enumerate(signed):
        got.setdefault(top(v), i)
    assert {i: got[top(v)] for i, v in enumerate(signed)} == want


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(2000))
    rows = [(4, long), (2, long + " end"), (7, "something else here"), (None, long), (9, None), (8, "")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 7, 8]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_copies(docs).count() == 0
    assert drop_near_copies(docs).count() == 0


def test_very_long_text():
    text = " ".join(f"w{i % 9973}" for i in range(70_000))
    assert fingerprint(text) == plain_fingerprint(text)
