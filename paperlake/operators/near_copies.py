"""Near copies among short texts: every text that repeats an earlier one is found.

Two texts are near copies when the tokens they share are at least ``min_similarity`` of the
tokens in either. Texts that agree in a band of hashes meet in that band's bucket, where each
is compared with the earliest one only, so a notice repeated a million times costs a million
comparisons. The earliest may be a loose relative, though. Texts that found nothing are
therefore compared once more, with all that share one of their rarest tokens: near copies
differ in few tokens, so they cannot differ in all of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions.text import tokens
from paperlake.session import materialize

#: (number of bands, hashes in each).
BANDS = ((24, 4), (24, 8))
SEED = 20011
#: Tokens are ranked by how often their hash bucket occurs.
RANK_BUCKETS = 1 << 20
#: Texts filed under one token before they are dealt to several tasks.
CELL_ROWS = 2_000
#: Texts whose rare tokens are filed at a time, and pairs of texts compared at a time.
TEXTS, PAIRS = 1_000, 200_000


def _band_keys(bands: tuple[tuple[int, int], ...]):
    n_hashes = max(n * width for n, width in bands)
    rng = np.random.default_rng(SEED)
    factors = rng.integers(1, 2**63, n_hashes, dtype=np.uint64) | np.uint64(1)
    offsets = rng.integers(0, 2**63, n_hashes, dtype=np.uint64)

    @F.pandas_udf("array<bigint>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for hashes in batch:
                x = np.asarray(hashes).astype(np.int64).view(np.uint64)
                least = np.full(n_hashes, np.iinfo(np.uint64).max, dtype=np.uint64)
                for part in np.array_split(x, len(x) // 4096 + 1):
                    mixed = part[:, None] * factors[None, :] + offsets[None, :]
                    mixed ^= mixed >> np.uint64(32)
                    least = np.minimum(least, (mixed * factors[::-1][None, :]).min(axis=0))
                found = []
                for tag, (n, width) in enumerate(bands):
                    rows = least[:n * width].reshape(n, width)
                    key = np.arange(n, dtype=np.uint64) + np.uint64(1000 * tag)
                    for column in rows.T:
                        key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
                        key ^= key >> np.uint64(29)
                    found.append(key.view(np.int64))
                out.append(np.concatenate(found))
            yield pd.Series(out, dtype=object)
    return keys


def _rarest(counts, least: float):
    """Per text and each of its rarest tokens: the token, its place among them and a sketch of the text.

    Of ``n`` tokens in order of rarity, near copies share one of the first ``(1 - least) * n + 1``.
    A sketch holds the parity of the tokens per bit, so two texts differ in at least as many
    tokens as their sketches do in bits.
    """
    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.frombuffer(counts.value, np.int64)
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            row, term, place, size, sketch = [], [], [], [], []
            for i, hashes in enumerate(batch.column(2)):
                x = hashes.values.to_numpy()
                n = often[x & (RANK_BUCKETS - 1)]
                first = np.lexsort((x, n))[:int((1 - least) * len(x) + 1e-9) + 1]
                at = np.flatnonzero(n[first] > 1)  # others are in no second text
                bits = np.packbits(np.bincount(x.view(np.uint64) >> np.uint64(55), minlength=512).astype(np.uint8) & 1)
                row.append(np.full(len(at), i))
                term.append(x[first[at]])
                place.append(at)
                size.append(np.full(len(at), len(x)))
                sketch += [bits.tobytes()] * len(at)
            if row:
                taken = batch.select([0, 1]).take(pa.array(np.concatenate(row)))  # the hashes stay behind
                yield pa.RecordBatch.from_arrays(
                    [taken.column(0), taken.column(1), *(pa.array(np.concatenate(c).astype(np.int64)) for c in (term, place, size)),
                     pa.array(sketch, pa.binary())], ["doc_id", "at", "term", "place", "size", "sketch"])
    return filed


def _meet(least: float):
    """Of rows sorted by cell, filed ones first: the pairs that may be near copies, later text first."""
    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(8)]
            rows.append(np.frombuffer(b"".join(batch.column(8).to_pylist()), np.uint64).reshape(-1, 8))
            if held:
                rows = [np.concatenate(c) for c in zip(held, rows)]
            term, zone, part, calls, doc, at, place, size, sketch = rows
            new = np.ones(len(term), bool)
            new[1:] = (term[1:] != term[:-1]) | (zone[1:] != zone[:-1]) | (part[1:] != part[:-1])
            starts, cell = np.flatnonzero(new), np.cumsum(new) - 1
            filed = np.bincount(cell[~calls], minlength=len(starts))
            callers = np.flatnonzero(calls)
            ends = np.cumsum(filed[cell[callers]])
            for who in np.split(callers, np.searchsorted(ends, np.arange(PAIRS, ends[-1] if len(ends) else 0, PAIRS))):
                many = filed[cell[who]]
                a = np.repeat(who, many)
                b = np.arange(len(a)) + np.repeat(starts[cell[who]] - np.cumsum(many) + many, many)
                # what the two must share, if this is the rarest token they share
                wanted = least / (1 + least) * (size[a] + size[b]) - 1e-6
                near = (at[b] <= at[a]) & (np.minimum(size[a] - place[a], size[b] - place[b]) >= wanted)
                a, b, wanted = a[near], b[near], wanted[near]
                near = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1) <= size[a] + size[b] - 2 * wanted
                a, b = a[near], b[near]
                near = (at[b] < at[a]) | (doc[b] < doc[a]).astype(bool)
                yield pa.RecordBatch.from_arrays([pa.array(doc[a[near]], pa.string()), pa.array(doc[b[near]], pa.string())],
                                                 ["doc_id", "copy_of"])
            held = [c[starts[-1]:starts[-1] + filed[-1]] for c in rows]
    return met


def _sharing_rare_tokens(sets: DataFrame, found: DataFrame, out_dir: str, least: float) -> DataFrame:
    """``(doc_id, copy_of)``: for texts not in ``found``, every earlier text that may be a near copy.

    Of equal token sets only the earliest is met. Texts under a crowded token are dealt to several
    tasks by the token's place, and others visit only places from which enough tokens can be shared.
    """
    spark = sets.sparkSession
    single = sets.join(found.where("similarity = 1").select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", F.coalesce(F.unix_micros(F.col("date").cast("timestamp")), F.lit(-2**63)).alias("at"),
        F.transform("terms", lambda t: F.xxhash64(t)).alias("hashes"))
    single = materialize(single, f"{out_dir}/single_sets")
    buckets = single.select(F.explode("hashes").alias("h")).select(F.col("h").bitwiseAND(F.lit(RANK_BUCKETS - 1)).alias("b"))
    often = np.zeros(RANK_BUCKETS, np.int64)
    counted = buckets.groupBy("b").count().toArrow()
    often[counted.column(0).to_numpy()] = counted.column(1).to_numpy()
    counts = spark.sparkContext.broadcast(often.tobytes())
    filed = materialize(single.mapInArrow(
        _rarest(counts, least), "doc_id string, at long, term long, place long, size long, sketch binary"), f"{out_dir}/rare_tokens")
    shared = filed.groupBy("term").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    zoned = filed.join(shared, "term").withColumn("zone", F.when(F.col("n") > CELL_ROWS, F.col("place")).otherwise(F.lit(0)))
    cells = materialize(zoned.groupBy("term", "zone").agg(
        F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("parts"), F.min("place").alias("least_place")), f"{out_dir}/cells")
    columns = ["term", "zone", "part", "calls", "doc_id", "at", "place", "size", "sketch"]
    stay = zoned.join(cells, ["term", "zone"]).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")))
    call = (filed.join(found.select("doc_id"), "doc_id", "left_anti").join(cells, "term")
            .where(F.col("place") + least * F.col("least_place") <= (1 - least) * F.col("size") + 1e-6)
            .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    dealt = stay.withColumn("calls", F.lit(False)).select(columns).unionByName(call.withColumn("calls", F.lit(True)).select(columns))
    return (dealt.repartition("term", "zone", "part").sortWithinPartitions("term", "zone", "part", "calls")
            .mapInArrow(_meet(least), "doc_id string, copy_of string").distinct())


def _best(met: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """``(doc_id, copy_of, similarity)``: the nearest of the texts that each one met, if near enough."""
    terms = sets.select("doc_id", "terms")
    both = (met.join(terms, "doc_id")
            .join(terms.select(F.col("doc_id").alias("copy_of"), F.col("terms").alias("other")), "copy_of"))
    shared = F.size(F.array_intersect("terms", "other")).cast("double")
    scored = both.select("doc_id", "copy_of", F.size("terms").alias("a"), F.size("other").alias("b"), shared.alias("shared"))
    scored = scored.select("doc_id", "copy_of", (F.col("shared") / (F.col("a") + F.col("b") - F.col("shared"))).alias("similarity"))
    best = (scored.where(F.col("similarity") >= least)
            .groupBy("doc_id").agg(F.max(F.struct("similarity", "copy_of")).alias("best")))
    return best.select("doc_id", "best.copy_of", "best.similarity")


def near_copies(docs: DataFrame, out_dir: str, min_similarity: float = 0.8) -> DataFrame:
    """``(doc_id, copy_of, similarity)``: each text that repeats an earlier one, with one of those.

    ``docs`` holds ``(doc_id string, date, text)`` with one row per ``doc_id``; of equal dates
    the smaller id is the earlier. Texts without tokens are left out. ``similarity`` is exact.
    """
    sets = docs.select("doc_id", "date", F.array_sort(F.array_distinct(tokens("text"))).alias("terms")).where(F.size("terms") > 0)
    hashed = F.transform("terms", lambda t: F.xxhash64(t))
    # equal sets have a bucket of their own
    bands = F.concat(_band_keys(BANDS)(hashed), F.array(F.xxhash64("terms")))
    sets = materialize(sets.withColumn("bands", bands), f"{out_dir}/token_sets")
    filed = sets.select("doc_id", "date", F.explode("bands").alias("band"))
    earliest = filed.groupBy("band").agg(F.min(F.struct("date", "doc_id")).alias("first"), F.count(F.lit(1)).alias("n"))
    met = (filed.join(earliest.where("n > 1"), "band")
           .where(F.col("first.doc_id") != F.col("doc_id"))
           .select("doc_id", F.col("first.doc_id").alias("copy_of")).distinct())
    found = materialize(_best(met, sets, min_similarity), f"{out_dir}/found")
    return found.unionByName(_best(_sharing_rare_tokens(sets, found, out_dir, min_similarity), sets, min_similarity))
