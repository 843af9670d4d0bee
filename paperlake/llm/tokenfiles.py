"""Token ids in compact binary files: every id takes the fewest bits the vocabulary allows.

A file holds one segment and ends with a line feed. All numbers are little-endian::

    4s  b"PID2"       u32 bits per id     u32 ids per block     u32 blocks
    u64 number        u64 documents       u64 ids
    i64[documents]    document ids        u8[documents]  1 where the document id is null
    u64[documents+1]  where each document's ids begin in the segment
    u64[blocks]       where each block begins, in bytes from the first block
    u64[...]          the ids, 64 of them in as many words as an id has bits

Blocks are packed on their own, so any range of ids is read from the blocks it touches.
Spark writes and reads the files itself: they can lie in any store it knows, and a failed task
leaves none behind. Segments in the order of their numbers hold ascending document ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.llm.encoding import share_tokenizer, text_encoder, vocabulary_size
from paperlake.session import materialize, run_dir

BLOCK_IDS = 4096
SEGMENT_IDS = 8_000_000
PACKED_IDS = 64 * BLOCK_IDS  # packed at a time, since packing takes several times their memory
_HEAD = "<4sIIIQQQ"


def id_bits(vocabulary: int) -> int:
    """Bits that tell ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The ids side by side, ``bits`` each; zeros fill the last 64."""
    lanes = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(lanes), bits), np.uint64)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        words[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack_ids(packed: bytes | memoryview, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids that ``pack_ids`` packed."""
    words = np.frombuffer(packed, "<u8").reshape(-1, bits)
    lanes = np.empty((len(words), 64), np.uint32)
    low = np.uint64((1 << bits) - 1)
    for lane in range(64):
        word, shift = divmod(lane * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        lanes[:, lane] = value & low
    return lanes.reshape(-1)[:count]


def build_segment(doc_ids: list[int | None], ids: list[bytes], bits: int, number: int = 0) -> bytes:
    """A segment of the documents' ids, given as little-endian unsigned 32-bit integers."""
    begins = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype="<u8")
    stream = np.frombuffer(b"".join(ids), "<u4")
    blocks = -(-len(stream) // BLOCK_IDS)
    return b"".join([
        struct.pack(_HEAD, b"PID2", bits, BLOCK_IDS, blocks, number, len(doc_ids), len(stream)),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array([d is None for d in doc_ids], "u1").tobytes(),
        begins.tobytes(),
        (np.arange(blocks, dtype="<u8") * (BLOCK_IDS * bits // 8)).tobytes(),
        *(pack_ids(stream[i:i + PACKED_IDS], bits) for i in range(0, len(stream), PACKED_IDS)),
    ])


class Segment:
    """Random access to one file's documents and ids."""

    def __init__(self, content: bytes):
        self.data = memoryview(content)
        magic, self.bits, self.block_ids, blocks, self.number, documents, self.n_ids = struct.unpack_from(_HEAD, self.data)
        if magic != b"PID2":
            raise ValueError("not a token file")
        at = struct.calcsize(_HEAD)

        def table(kind: str, n: int) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(self.data, kind, n, at)
            at += part.nbytes
            return part

        numbers, missing = table("<i8", documents), table("u1", documents)
        self.doc_ids = [None if m else int(d) for d, m in zip(numbers, missing)]
        self.begins = table("<u8", documents + 1).astype(np.int64)
        self.blocks = table("<u8", blocks)
        self.body = at

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids ``start`` to ``stop`` of the segment, from the blocks that hold them."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        a = self.body + int(self.blocks[first])
        begin = first * self.block_ids
        held = min(self.n_ids, (last + 1) * self.block_ids) - begin
        b = a + -(-held // 64) * 8 * self.bits
        return unpack_ids(self.data[a:b], self.bits, held)[start - begin:stop - begin]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text", segment_ids: int = SEGMENT_IDS) -> None:
    """Tokenize whole texts and write them to ``path`` in ascending order of their ids.

    ``end_id`` follows each document, and a file ends with the document that brings it to
    ``segment_ids`` ids. A null or empty text is that id alone, documents without
    an id come first, repeated rows are written as often as they occur, other columns are not
    read, and an empty table makes no segment.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)
    bits = id_bits(max(vocabulary_size(tokenizer), end_id + 1))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(shared)
        end = struct.pack("<I", end_id)
        names, streams, held = [], [], 0
        number = TaskContext.get().partitionId() << 32

        def segment() -> pa.RecordBatch:
            return pa.record_batch({"segment": pa.array([build_segment(names, streams, bits, number)], pa.binary())})

        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1).to_pylist())):
                names.append(name)
                streams.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= segment_ids:
                    yield segment()
                    number += 1
                    names, streams, held = [], [], 0
        if names:
            yield segment()

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(segments, "segment binary")
     .select(F.col("segment").cast("string").alias("value"))  # the text writer copies bytes as they are
     .write.option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, segment, segment_start, ids)`` per document of the files in ``path``.

    ``ids`` holds little-endian unsigned 32-bit integers, ``segment`` the file's number and
    ``segment_start`` how many ids the file has before them.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                if not content.as_py():
                    continue
                segment = Segment(content.as_py())
                a = 0
                while a < len(segment.doc_ids):  # about a million ids at a time
                    b = max(a + 1, int(np.searchsorted(segment.begins, segment.begins[a] + 1_000_000)) - 1)
                    b = min(b, len(segment.doc_ids))
                    cuts = segment.begins[a:b + 1] - segment.begins[a]
                    raw = segment.ids(int(segment.begins[a]), int(segment.begins[b])).astype("<u4").tobytes()
                    yield pa.record_batch({
                        "doc_id": pa.array(segment.doc_ids[a:b], pa.int64()),
                        "segment": pa.array([segment.number] * (b - a), pa.int64()),
                        "segment_start": pa.array(segment.begins[a:b], pa.int64()),
                        "ids": pa.array([raw[4 * x:4 * y] for x, y in zip(cuts, cuts[1:])], pa.binary()),
                    })
                    a = b

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(
        documents, "doc_id long, segment long, segment_start long, ids binary")


def token_stream_positions(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)``: each document's place in the stream of all files."""
    read = read_token_files(spark, path).select(
        "doc_id", "segment", "segment_start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    read = materialize(read, f"{run_dir(spark, 'token-positions')}/documents")
    files = read.groupBy("segment").agg(F.sum("n_tokens").alias("n"))
    # one row per file: a window over all of them stays small
    before = files.selectExpr("segment", "sum(n) over (order by segment) - n as before")
    return read.join(before, "segment").select(
        "doc_id", (F.col("before") + F.col("segment_start")).alias("start"), "n_tokens", "ids_crc32")
