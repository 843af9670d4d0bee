import os
import random

import numpy as np
import pytest

from paperlake.llm.encoding import TextEncoder
from paperlake.llm.tokenfiles import (Segment, build_segment, id_bits, pack_ids, read_token_files, token_stream_positions, unpack_ids,
                                      write_token_files)
from paperlake.session import run_dir

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizer = pytest.mark.skipif(not os.path.isfile(f"{FOLDER}/byte_bpe_50k.json"), reason="TOKENIZER_DIR names no tokenizer files")
PARTS = ["a", "B", "É", "İ", "ž", "1", "²", "'s", "'", '"', "(", ".", "-", " ", "  ", "\n", "\t", "\xa0", "漢", "́", "<|endoftext|>", "[SEP]", "\x01", "\x85", "😀", "Hello"]


@needs_tokenizer
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_equals_whole_texts(name):
    with open(f"{FOLDER}/{name}", encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    rng = random.Random(1)
    texts = [None, "", "x" * 10_000, *("".join(rng.choices(PARTS, k=rng.randint(0, 20))) for _ in range(5000))]
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_packed_ids_come_back():
    rng = np.random.default_rng(2)
    for bits in (1, 7, 16, 17, 31, 32):
        for n in (0, 1, 63, 64, 65, 5000):
            ids = rng.integers(0, 2**bits, n, np.uint64)
            packed = pack_ids(ids, bits)
            assert len(packed) == -(-n // 64) * 8 * bits
            assert np.array_equal(unpack_ids(packed, bits, n), ids)
    assert [id_bits(n) for n in (1, 2, 3, 50_257, 65_536, 65_537)] == [1, 1, 2, 16, 16, 17]


def test_any_range_of_a_segment_is_read():
    ids = np.random.default_rng(3).integers(0, 50_000, 20_000).astype("<u4")
    segment = Segment(build_segment([None, -5, 7], [b"", ids[:12_000].tobytes(), ids[12_000:].tobytes()], 16))
    assert segment.doc_ids == [None, -5, 7] and segment.begins.tolist() == [0, 0, 12_000, 20_000]
    for a, b in ((0, 20_000), (4095, 4097), (8192, 8192), (11_999, 12_001), (19_999, 20_000)):
        assert np.array_equal(segment.ids(a, b), ids[a:b])
    with pytest.raises(ValueError):
        Segment(b"something else entirely, made up for the test")


@needs_tokenizer
def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    rows = [(9, None), (3, "Some text.\n\nMore <|endoftext|> of it"), (5, ""), (-2, "word " * 20_000), (3, "the id again"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, ids string, segment int")
    path = f"{run_dir(spark, 'test')}/ids"
    write_token_files(docs, path, f"{FOLDER}/byte_bpe_50k.json", end_id=2)
    tokenizer.encode_special_tokens = True
    want = sorted(((i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows), key=str)
    read = read_token_files(spark, path).collect()
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in read), key=str) == want
    places = sorted(token_stream_positions(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in places] == [None, -2, 3, 3, 5, 9]
    assert [r.start for r in places] == [sum(p.n_tokens for p in places[:i]) for i in range(len(places))]


@needs_tokenizer
def test_thousands_of_files_keep_their_order(spark):
    path = f"{run_dir(spark, 'test')}/ids"
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('a ', cast(id % 7 as int)) as text").repartition(1)
    write_token_files(docs.coalesce(1), path, f"{FOLDER}/byte_bpe_50k.json", end_id=2, segment_ids=1)
    places = sorted(token_stream_positions(spark, path).collect(), key=lambda r: r.doc_id)
    assert len({r.segment for r in read_token_files(spark, path).select("segment").collect()}) == 3000
    assert [r.start for r in places] == np.cumsum([0, *(r.n_tokens for r in places[:-1])]).tolist()


@needs_tokenizer
def test_words_without_blanks_are_not_remembered(monkeypatch):
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    list(encoder.encode_all([chr(0x4E00 + i) * 2000 for i in range(300)]))
    assert not encoder.known and not encoder.held
    monkeypatch.setattr("paperlake.llm.encoding.REMEMBERED_BYTES", 100_000)
    for i in range(0, 20_000, 100):
        list(encoder.encode_all([f"w{j}" for j in range(i, i + 100)]))
        assert encoder.held == sum(190 + 4 * len(w) + len(ids) for w, ids in encoder.known.items()) < 130_000
    assert "0" in encoder.known  # what came first, as common words do, stays


@needs_tokenizer
def test_no_documents(spark):
    path = f"{run_dir(spark, 'test')}/ids"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, f"{FOLDER}/byte_bpe_50k.json", end_id=2)
    assert token_stream_positions(spark, path).count() == 0
