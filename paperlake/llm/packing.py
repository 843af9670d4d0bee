"""Best-fit packing of pieces into sequences of one length.

A sequence takes the longest piece left and then the lengths that fill the rest best, found by
subset sums over the lengths still available, held as the bits of one integer. What counts is
only how many pieces have each length, so the plan is made from one count per length and each
combination is used as often as the counts allow: its cost depends on the sequence length, not
on the number of documents.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.llm.encoding import share_tokenizer, text_encoder
from paperlake.session import materialize, run_dir

#: The pieces of one length are dealt into groups of about this many before they are numbered.
GROUP_PIECES = 1 << 18


class Plan(NamedTuple):
    """Where pieces go: those of ``length`` numbered ``first`` and up take ``each`` places per
    sequence from ``sequence`` on, the first at ``offset``. Rows are sorted by length and first."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray


def fullest_combination(room: int, left: dict[int, int]) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; ``left``: pieces by length, longest first."""
    full, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length, count in left.items():
        if length > room:
            continue
        count, part = min(count, room // length), 1
        while count:
            part = min(part, count)
            steps.append((length, part, reach))
            reach |= (reach << (part * length)) & full
            count -= part
            part *= 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, part, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + part
            total -= part * length
    return taken


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Places for ``counts`` pieces by length, none longer than ``capacity``."""
    left = {k: counts[k] for k in sorted(counts, reverse=True) if k > 0 and counts[k]}
    if left and next(iter(left)) > capacity:
        raise ValueError(f"a piece is longer than {capacity}")
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        taken = fullest_combination(capacity - longest, left)
        left[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in taken.items()), 0
        for length, each in taken.items():
            rows.append((length, used[length], sequence, each, offset))
            used[length] += each * times
            offset += length * each
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    if counts.get(0):  # pieces without tokens take no room
        rows.append((0, 0, 0, counts[0], 0))
    return Plan(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def pack_pieces(pieces: DataFrame, capacity: int, keys: list[str], length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in as few sequences as the plan finds.

    ``keys`` tell pieces apart; pieces equal in them may take each other's place. A null length
    counts as 0, and a length over ``capacity`` raises. A piece of just that length is a sequence
    of its own, with a negative number, and is not shuffled. ``pieces`` is read several times, so
    pass a written table. The driver gets one count per length and group of ``GROUP_PIECES``.
    """
    names, spark = pieces.columns, pieces.sparkSession
    rows = pieces.select(F.coalesce(F.col(length_col).cast("long"), F.lit(0)).alias("size"), F.xxhash64(*keys).alias("hash"),
                         F.struct(*names).alias("piece"))
    counts = {r.size: r.n for r in rows.groupBy(F.least("size", F.lit(capacity + 1)).alias("size")).agg(F.count("*").alias("n")).collect()}
    if capacity + 1 in counts:
        raise ValueError(f"a piece is longer than {capacity}")
    counts.pop(capacity, None)
    plan = plan_sequences(counts, capacity)
    groups = np.zeros(capacity, np.int64)
    for size, n in counts.items():
        groups[size] = -(-n // GROUP_PIECES)
    by_length = spark.createDataFrame([(k, int(groups[k])) for k in counts], "size long, groups long")
    dealt = rows.where(F.col("size") < capacity).join(F.broadcast(by_length), "size").select(
        "size", F.pmod("hash", "groups").alias("group"), "piece")
    counted = dealt.groupBy("size", "group").agg(F.count("*").alias("n")).toPandas().astype("int64")
    base = groups.cumsum() - groups
    table = np.zeros(groups.sum(), np.int64)
    table[base[counted["size"]] + counted["group"]] = counted["n"]
    before = table.cumsum() - table
    before -= np.repeat(before[base[groups > 0]], groups[groups > 0])
    number = F.row_number().over(Window.partitionBy("size", "group").orderBy(*[F.col("piece")[k] for k in keys]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = int(plan.first.max(initial=0)) + 1
        index = plan.length * width + plan.first
        for batch in batches:
            size, group, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 2))
            rank = before[base[size] + group] + rank - 1
            at = np.searchsorted(index, size * width + np.minimum(rank, width - 1), side="right") - 1
            turn = rank - plan.first[at]
            rest = batch.column(3)
            yield pa.RecordBatch.from_arrays(
                [rest, pa.array(plan.sequence[at] + turn // plan.each[at]),
                 pa.array(plan.offset[at] + turn % plan.each[at] * size)], ["piece", "sequence_id", "offset"])

    numbered = dealt.select("size", "group", number.cast("long").alias("number"), "piece")
    kind = numbered.schema["piece"].dataType.simpleString()
    placed = numbered.mapInArrow(place, f"piece {kind}, sequence_id long, offset long")
    full = rows.where(F.col("size") == capacity).select(
        "piece", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return placed.unionByName(full).select(*[F.col("piece")[c].alias(c) for c in names if c not in ("sequence_id", "offset")],
                                           "sequence_id", "offset")


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = False,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` per piece, with ``ids`` on request.

    A document is its tokens and ``end_id``; only one longer than ``capacity`` is cut. A null or
    empty text is ``end_id`` alone; rows without an id are packed like others.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(shared), struct.pack("<I", end_id)
        for batch in batches:
            rows = []
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1).to_pylist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((name, piece, start // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    cuts = rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")
    return cuts if keep_ids else cuts.drop("ids")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece with its sequence and offset.

    ``ids`` (little-endian unsigned 32-bit integers) come along on request; joined in order of
    ``offset`` they are the sequence ``sequence_id``.
    """
    pieces = cut_documents(docs, tokenizer, capacity, end_id, keep_ids)
    pieces = materialize(pieces, f"{run_dir(docs.sparkSession, 'packing')}/pieces")
    return pack_pieces(pieces, capacity, ["doc_id", "piece"])
