import os
import random
import zlib

import numpy as np
import pytest

from paperlake.llm import packing
from paperlake.llm.packing import fullest_combination, pack_documents, pack_pieces, plan_sequences

SCHEMA = "doc_id long, text string, length string, piece int"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.isfile(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")


def best_fill(room, lengths):
    """Fullest sum of some of the lengths, by trying every subset."""
    sums = {0}
    for n in lengths:
        sums |= {s + n for s in sums if s + n <= room}
    return max(sums)


def test_fullest_combination_equals_all_subsets():
    rng = random.Random(4)
    for _ in range(300):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(0, 8))]
        left = {k: lengths.count(k) for k in sorted(set(lengths), reverse=True)}
        room = rng.randint(0, 60)
        taken = fullest_combination(room, left)
        assert all(n <= left[k] for k, n in taken.items())
        assert sum(k * n for k, n in taken.items()) == best_fill(room, lengths)


def test_plan_places_every_piece_once():
    counts = {100: 3, 60: 5, 40: 4, 33: 7, 1: 2, 0: 3}
    plan = plan_sequences(counts, 100)
    assert plan.sequence.max() + 1 <= -(-sum(k * n for k, n in counts.items()) // 100) + 1
    with pytest.raises(ValueError):
        plan_sequences({101: 1}, 100)


def check_sequences(rows, capacity):
    """Pieces lie in their sequences without gap or overlap."""
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset, r.length or 0)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + (r.length or 0)
    assert max(ends.values(), default=0) <= capacity
    return len(ends)


def first_fit(capacity, lengths):
    """Sequences that a plain first fit of the longest pieces needs."""
    room = []
    for n in sorted(lengths, reverse=True):
        at = next((i for i, r in enumerate(room) if r >= n), None)
        if at is None:
            room.append(capacity - n)
        else:
            room[at] -= n
    return len(room)


def test_sequences_are_gapless_and_full(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([17, 17, 17, rng.randint(1, 64)]), "x") for i in range(3000)] + [(3000, None, "null"), (3001, 0, "none"), (3002, 64, None)]
    rows += [(5, 9, "repeated")] * 3
    packed = pack_pieces(spark.createDataFrame(rows, "id long, length long, offset string"), 64, ["id"]).collect()
    assert sorted((r.id, r.length or 0) for r in packed) == sorted((i, n or 0) for i, n, _ in rows)
    assert check_sequences(packed, 64) <= first_fit(64, [n or 0 for _, n, _ in rows])


def test_common_lengths_are_numbered_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    lengths = [10] * 700 + [54] * 400 + [64] * 300 + [3] * 20
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long").repartition(5)
    packed = pack_pieces(pieces, 64, ["id"]).collect()
    assert sorted((r.id, r.length) for r in packed) == list(enumerate(lengths))
    monkeypatch.setattr(packing, "GROUP_PIECES", 10_000)
    assert check_sequences(packed, 64) == check_sequences(pack_pieces(pieces, 64, ["id"]).collect(), 64)
    with pytest.raises(ValueError):
        pack_pieces(pieces, 63, ["id"])


def test_no_pieces(spark):
    assert pack_pieces(spark.createDataFrame([], "id long, length long"), 64, ["id"]).count() == 0


@needs_tokenizer
def test_documents_come_back_from_their_sequences(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = [None, "", "a", "Some words, and more of them.", "word " * 1000, "x" * 5000, "same", "same"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = pack_documents(docs, TOKENIZER, 256, end_id=1, keep_ids=True).collect()
    check_sequences(rows, 256)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in pieces] == list(range(0, len(ids), 256))
        assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in pieces)
    assert pack_documents(docs.limit(0), TOKENIZER, 256, end_id=1).count() == 0
