"""Exact copies, found by inserting whole texts into compressed radix (Patricia) tries.

Texts are equal if they are the same bytes without ASCII white space. They meet in partitions
dealt by length and content hash, sorted by both. A task keeps the texts of the keys it is at
in a trie, whose end nodes hold the document that stays, and empties the trie between two keys
once it is large: what is still to come waits in Spark's sort, which spills to disk. Before the
shuffle each task drops copies within its own rows, so a text copied a million times sends a
few rows per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.session import materialize, run_dir

#: Bytes of text in a trie before it is emptied.
TRIE_BYTES = 16_000_000
_BLANKS = b"\t\n\x0b\x0c\r "


def normalised(text: str | None) -> bytes:
    """UTF-8 of the text without ASCII white space; a null text is empty."""
    return (text or "").encode("utf-8", "replace").translate(None, _BLANKS)


def _content_hash(key: bytes) -> int:
    return xxhash.xxh64_intdigest(key) - 2**63


class Node:
    __slots__ = ("label", "below", "owner")

    def __init__(self, label: bytes, owner: list | None = None):
        self.label, self.owner, self.below = label, owner, {}


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes ``label`` and ``text`` from ``at`` on have in common, by halving."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Byte strings, each with the owner of smallest rank and the number of its copies."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def insert(self, text: bytes, owner: list) -> list:
        """Add ``owner`` ``[rank, copies, ...]`` and return the owner that ``text`` has now."""
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                self.size += len(text) - at
            common = len(child.label) if text.startswith(child.label, at) else _shared(child.label, text, at)
            if common < len(child.label):
                upper = node.below[text[at]] = Node(child.label[:common])
                child.label = child.label[common:]
                upper.below[child.label[0]] = child
                child = upper
            node, at = child, at + common
        if node.owner is None:
            node.owner = owner
        else:
            copies = node.owner[1] + owner[1]
            if owner[0] < node.owner[0]:
                node.owner = owner
            node.owner[1] = copies
        return node.owner

    def owners(self) -> Iterator[list]:
        nodes = [self.root]
        while nodes:
            node = nodes.pop()
            if node.owner is not None:
                yield node.owner
            nodes.extend(node.below.values())


def _owner_rows(owners: list[list], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([o[1] for o in owners], pa.int64()), pa.array([o[2].as_py() for o in owners], kind)],
                                      ["copies", "row"])


def _owner_digests(owners: list[list], kind: pa.DataType) -> pa.RecordBatch:
    """Of rows that are an id and a text."""
    rows = [list(o[2].as_py().values()) for o in owners]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([hashlib.sha256(normalised(r[1])).digest() for r in rows], pa.binary()),
         pa.array([o[1] for o in owners], pa.int64())], ["keep_id", "sha", "group_size"])


def _merge_copies(id_at: int, text_at: int, finish, sorted_keys: bool):
    """Of rows ``(copies, row)``, what ``finish`` makes of the one that stays of equal texts."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, seen, last, kind = PatriciaTrie(), 0, None, None

        def emptied() -> Iterator[pa.RecordBatch]:
            out = list(trie.owners())
            for i in range(0, len(out), 500):
                yield finish(out[i:i + 500], kind)

        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            copies, rows = batch.column(0).to_pylist(), batch.column(1)
            kind = rows.type
            for row, name, text, n in zip(rows, rows.field(id_at).to_pylist(), rows.field(text_at).to_pylist(), copies):
                key = normalised(text)
                mark = len(key), _content_hash(key)
                if seen > TRIE_BYTES and (not sorted_keys or mark != last):
                    yield from emptied()
                    trie, seen = PatriciaTrie(), 0
                trie.insert(key, [(-len(text or ""), name is None, name), n, row])
                seen, last = seen + len(key) + 200, mark
        if kind is not None:
            yield from emptied()
    return merged


def _with_keys(text_at: int):
    """Rows with the length and content hash of their texts in front."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [normalised(t.as_py()) for t in batch.column(1).field(text_at)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(len, keys), pa.int64()), pa.array(map(_content_hash, keys), pa.int64()), *batch.columns],
                ["length", "hash", "copies", "row"])
    return keyed


def _owners(docs: DataFrame, id_col: str, text_col: str, finish, out: T.StructType | str | None = None) -> DataFrame:
    names = docs.columns
    rows = docs.select(F.lit(1).cast("long").alias("copies"), F.struct(*(docs[c] for c in names)).alias("row"))
    at = names.index(id_col), names.index(text_col)
    keyed = T.StructType([T.StructField("length", T.LongType()), T.StructField("hash", T.LongType()), *rows.schema])
    local, keys = _merge_copies(*at, _owner_rows, False), _with_keys(at[1])
    dealt = (rows.mapInArrow(lambda batches: keys(local(batches)), keyed).repartition("length", "hash")
             .sortWithinPartitions("length", "hash").select("copies", "row"))
    return dealt.mapInArrow(_merge_copies(*at, finish, True), out or rows.schema)


def owners_of_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(copies, row)`` per distinct text: how often it occurs and the whole row that stays.

    The longest original text stays, then the smallest id; a null text counts as empty, a null
    id as the largest. Rows that repeat an id and text are copies like any other.
    """
    return _owners(docs, id_col, text_col, _owner_rows)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, chosen as in ``owners_of_texts``."""
    return owners_of_texts(docs, id_col, text_col).select("row.*")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Rows that repeat the id and text that stays are all marked kept.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sha = [hashlib.sha256(normalised(t.as_py())).digest() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sha, pa.binary())], ["doc_id", "sha"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kept = materialize(_owners(texts, "doc_id", "text", _owner_digests, "keep_id long, sha binary, group_size long"),
                       f"{run_dir(docs.sparkSession, 'exact-copies')}/owners")
    return texts.mapInArrow(digests, "doc_id long, sha binary").join(kept, "sha").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))
