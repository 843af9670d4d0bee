"""Near copies by SimHash fingerprints, found exactly through the code words of a covering code.

Two fingerprints of at most ``max_bits`` differing bits have a half (32 bits) in which at most
half as many differ. In each half the anchors are the words of the Hamming code of length 31:
every value lies within one bit of exactly one anchor. A fingerprint is filed under its own
anchor and visits every anchor within that radius plus the half's distance (16 anchors for
three bits), where it meets all fingerprints that close. Nothing is missed, and the rows grow
with the number of fingerprints alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.graph import linked_components, spanning_links
from paperlake.session import materialize, run_dir

#: Fingerprints filed under one anchor before they are dealt to several tasks.
ANCHOR_ROWS = 20_000
_PAIRS_AT_ONCE = 2_000_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority of each bit over the XXH64 values (seed 42) of all word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), 42) for r in rows), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[i:i + 65536].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint's 64 bits as a signed long."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        of, "doc_id long, fingerprint long")


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Which of 31 bits (1 to 31) parts each value from its anchor; 0 if it is one."""
    out = np.zeros(len(values), np.int64)
    for bit in range(31):
        out ^= np.where(values >> bit & 1, bit + 1, 0)
    return out


def _visited(distance: int) -> list[np.ndarray]:
    """By syndrome, what turns a value into each anchor of the values within ``distance`` bits."""
    fix = [0, *(1 << bit for bit in range(31))]
    flips = [(sum(1 << b for b in bits), int(np.bitwise_xor.reduce([b + 1 for b in bits] or [0])))
             for n in range(distance + 1) for bits in combinations(range(31), n)]
    return [np.unique([flip ^ fix[s ^ of] for flip, of in flips]) for s in range(32)]


def anchor_rows(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, whether the fingerprint visits (or is filed there), and the fingerprints' places."""
    visited, out = _visited(max_bits // 2), []
    for half in (0, 1):
        part = (values >> np.uint64(32 * half) & np.uint64(0x7FFFFFFF)).astype(np.int64)
        syndrome, place = _syndromes(part), np.arange(len(values))
        own = np.where(syndrome, part ^ (1 << np.maximum(syndrome - 1, 0)), part)
        out.append((own | half << 32, np.zeros(len(own), bool), place))
        for s in range(32):
            at = np.flatnonzero(syndrome == s)
            anchors = (part[at][:, None] ^ visited[s]).reshape(-1)
            out.append((anchors | half << 32, np.ones(len(anchors), bool), np.repeat(at, len(visited[s]))))
    return tuple(np.concatenate(x) for x in zip(*out))


def _file_and_visit(max_bits: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for i in range(0, len(values), 20_000):
                part = values[i:i + 20_000]
                anchor, visits, place = anchor_rows(part.view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(visits), pa.array(part[place])], ["anchor", "visits", "value"])
    return rows


def _compare(max_bits: int):
    """Links among rows sorted by anchor and part, filed ones first, as few as connect them."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, bool), np.zeros(0, np.int64)]
        for batch in batches:
            rows = [np.concatenate([a, batch.column(i).to_numpy(zero_copy_only=False)]) for i, a in enumerate(open_rows)]
            anchor, part, visits, value = rows
            if not len(anchor):
                continue
            new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(part) != 0)) + 1
            begins = np.concatenate([[0], new])
            group = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(anchor))))
            filed = np.add.reduceat(~visits, begins, dtype=np.int64)
            last = slice(begins[-1], begins[-1] + filed[-1])
            open_rows = [x[last] for x in rows]
            callers = np.flatnonzero(visits)
            callers = callers[filed[group[callers]] > 0]
            many = filed[group[callers]]
            ends, at, found = np.cumsum(many), 0, []
            while at < len(callers):
                stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _PAIRS_AT_ONCE, "right")))
                n, who = many[at:stop], callers[at:stop]
                x = np.repeat(who, n)
                y = np.arange(len(x)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(begins[group[who]], n)
                a, b = value[x], value[y]
                hit = (a < b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits)
                if hit.any():
                    found.append(spanning_links(a[hit], b[hit]))
                at = stop
            for a, b in found:
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return links


def near_fingerprints(values: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``values (value)`` within ``max_bits`` bits."""
    rows = values.mapInArrow(_file_and_visit(max_bits), "anchor long, visits boolean, value long")
    spark = values.sparkSession
    crowded = (rows.where("not visits").groupBy("anchor").count().where(F.col("count") > ANCHOR_ROWS)
               .select("anchor", F.ceil(F.col("count") / ANCHOR_ROWS).alias("parts")))
    crowded = materialize(crowded, f"{run_dir(spark, 'simhash')}/crowded")
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(crowded, "anchor", "left").select(
        "anchor", "visits", "value",
        F.explode(F.when(F.col("visits"), F.sequence(F.lit(0).cast("long"), parts - 1))
                  .otherwise(F.array(F.pmod(F.xxhash64("value"), parts)))).alias("part"))
    return (dealt.select("anchor", "part", "visits", "value").repartition("anchor", "part")
            .sortWithinPartitions("anchor", "part", "visits").mapInArrow(_compare(max_bits), "a long, b long"))


def near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links. Null and blank texts have
    fingerprint 0 and are linked like any other; equal fingerprints are compared once; rows
    without an id take part but never name a component; other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-copies")
    prints = materialize(fingerprints(docs, shingle, id_col, text_col), f"{folder}/fingerprints")
    values = materialize(prints.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("first")),
                         f"{folder}/values")
    roots = linked_components(spark, near_fingerprints(values.select("value"), max_bits))
    grouped = materialize(values.join(roots.withColumnRenamed("node", "value"), "value", "left")
                          .select("value", "first", F.coalesce("root", "value").alias("root")), f"{folder}/roots")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = materialize(grouped.join(smallest, "root").select(F.col("value").alias("fingerprint"), "component_id"),
                        f"{folder}/components")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: the one of smallest id.

    Rows without an id stay; rows that repeat the id that stays all stay.
    """
    extra = near_copies(docs, shingle, max_bits, id_col, text_col).where("doc_id != component_id")
    return docs.join(extra.select(F.col("doc_id").alias(id_col)), id_col, "left_anti").select(*docs.columns)
