"""Near copies among embeddings, through an inverted multi-index.

Vectors of unit length are cut in halves and each half has a codebook of its own, so a pair of
code words is a cell of a product grid. A vector is filed under its nearest cell. It then walks
the cells in order of the least shift that would carry it there, and stops where the wanted
share of all vectors at the similarity limit lies in the cells behind it. Vectors that meet in
a cell are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.graph import bounded_sample, linked_components, spanning_links
from paperlake.session import materialize, run_dir

#: Vectors the codebooks are fitted on, at least, and for each word.
SAMPLE_VECTORS, SAMPLE_PER_WORD = 20_000, 16
#: Vectors filed under one cell before they are dealt to several tasks.
CELL_ROWS = 2_000


def fit_codebook(x: np.ndarray, words: int, seed: int = 0, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from distinct random rows; words that lose all rows stay where they are."""
    rows = np.unique(x, axis=0)
    book = rows[np.random.default_rng(seed).permutation(len(rows))[:words]]
    for _ in range(rounds):
        near = np.argmin((book**2).sum(axis=1) - 2 * x @ book.T, axis=1)
        many = np.bincount(near, minlength=len(book))
        sums = np.zeros_like(book)
        np.add.at(sums, near, x)
        book = np.where(many[:, None] > 0, sums / np.maximum(many, 1)[:, None], book)
    return np.unique(book, axis=0)


def shifts(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distance of each row to the region of each code word; 0 for the nearest."""
    square = (x**2).sum(axis=1)[:, None] - 2 * x @ book.T + (book**2).sum(axis=1)
    near = np.argmin(square, axis=1)
    apart = np.sqrt(np.maximum(((book[near][:, None, :] - book[None]) ** 2).sum(axis=2), 1e-30)) if len(x) * len(book) < 500_000 \
        else np.vstack([np.sqrt(np.maximum(((book[n] - book) ** 2).sum(axis=1), 1e-30)) for n in near])
    out = (np.maximum(square - square[np.arange(len(x)), near][:, None], 0) / (2 * apart)) ** 2
    out[np.arange(len(x)), near] = 0
    return out


class Grid:
    """Two codebooks and how far (in squared shift) a vector walks from its own cell."""

    def __init__(self, sample: np.ndarray, words: int, least: float, recall: float, seed: int = 0):
        self.half = sample.shape[1] // 2
        self.books = fit_codebook(sample[:, :self.half], words, seed), fit_codebook(sample[:, self.half:], words, seed + 1)
        # neighbours at the similarity limit in random directions: the hardest ones to meet
        random = np.random.default_rng(seed)
        x = sample[random.integers(0, len(sample), 4000)]
        aside = random.standard_normal(x.shape)
        aside -= (aside * x).sum(axis=1, keepdims=True) * x
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        y = least * x + np.sqrt(max(0.0, 1 - least**2)) * aside
        first, second = self.shifts(x)
        there, at = self.own(y), np.arange(len(x))
        self.reach = float(np.quantile(first[at, there // len(self.books[1])] + second[at, there % len(self.books[1])], recall))

    def shifts(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return shifts(x[:, :self.half], self.books[0]), shifts(x[:, self.half:], self.books[1])

    def own(self, x: np.ndarray) -> np.ndarray:
        first, second = (np.argmin((b**2).sum(axis=1) - 2 * part @ b.T, axis=1)
                         for part, b in zip((x[:, :self.half], x[:, self.half:]), self.books))
        return first * len(self.books[1]) + second

    def walk(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``x`` and the cells they visit: both shift lists are walked together, nearest
        first, until their sum is out of reach."""
        first, second = self.shifts(x)
        by_first, by_second = np.argsort(first, axis=1), np.argsort(second, axis=1)
        first, second = np.take_along_axis(first, by_first, 1), np.take_along_axis(second, by_second, 1)
        rows, cells = [], []
        for i in range(first.shape[1]):
            within = second <= (self.reach - first[:, i])[:, None]
            row, j = np.nonzero(within)
            if not len(row):
                break
            rows.append(row)
            cells.append(by_first[row, i] * len(self.books[1]) + by_second[row, j])
        return np.concatenate(rows), np.concatenate(cells)


def _unit(column: pa.Array, width: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _visits(grid: Grid, width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                x = _unit(part.column(3), width)
                row, cell = grid.walk(x)
                at = np.concatenate([np.arange(len(x)), row])
                taken = part.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(np.concatenate([grid.own(x), cell]).astype(np.int64)),
                     pa.array(np.arange(len(at)) >= len(x))], ["label", "node", "copies", "vector", "cell", "visits"])
    return rows


def _compare(grid: Grid, width: int, least: float):
    """Of rows sorted by cell, filed ones first: ``(a, null, links of a)`` and connecting ``(a, b, 0)``.

    A link counts for the vector that comes to visit, and for the filed one only where that one's
    own walk does not lead to the visitor's cell, so that each link counts once at either end.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, copies, x, shift = None, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, width)), None
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in (0, 1, 2))))
            visits = batch.column(3).to_numpy(zero_copy_only=False)
            node, many, unit = batch.column(4).to_numpy(), batch.column(5).to_numpy(), _unit(batch.column(6), width)
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            found = [], [], []
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if keys[a] != key:
                    key, nodes, copies, x = keys[a], nodes[:0], copies[:0], x[:0]
                middle = a + int((~visits[a:b]).sum())
                nodes, copies = np.concatenate([nodes, node[a:middle]]), np.concatenate([copies, many[a:middle]])
                if middle > a:
                    x, shift = np.concatenate([x, unit[a:middle]]), None
                step = max(1, 2_000_000 // max(1, len(x)))
                for i in range(middle, b if len(x) else middle, step):
                    who = node[i:min(b, i + step)]
                    hit = (unit[i:min(b, i + step)] @ x.T >= least) & (who[:, None] != nodes)
                    linked = np.flatnonzero(hit.any(axis=1))
                    if len(linked):
                        p, q = np.nonzero(hit)
                        one, other = spanning_links(who[p], nodes[q])
                        shift = grid.shifts(x) if shift is None else shift
                        home = grid.own(unit[i:min(b, i + step)][linked])
                        first, second = home // len(grid.books[1]), home % len(grid.books[1])
                        missed = hit[linked] & ~(shift[1][:, second] <= grid.reach - shift[0][:, first]).T
                        unseen = np.flatnonzero(missed.any(axis=0))
                        for out, part in zip(found, (
                                [who[linked], nodes[unseen], one], [np.full(len(linked) + len(unseen), -1), other],
                                [hit[linked] @ copies, many[i:min(b, i + step)][linked] @ missed[:, unseen], np.zeros(len(one), np.int64)])):
                            out.extend(part)
            if found[0]:
                a, b, n = (np.concatenate(f).astype(np.int64) for f in found)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, mask=n > 0), pa.array(n)], ["a", "b", "n"])
    return links


def _links(nodes: DataFrame, width: int, count: int, least: float, recall: float, folder: str) -> DataFrame:
    """``_compare`` over all ``count`` nodes, whose vectors have ``width`` values, through a grid of their own."""
    words = max(2, round((count / 64) ** 0.5))
    sample = bounded_sample(nodes.select("vector"), max(SAMPLE_VECTORS, SAMPLE_PER_WORD * words), "vector").toArrow()
    sample = _unit(sample.column(0).combine_chunks(), width)
    grid = Grid(sample, words, least, recall)
    label, vector = nodes.schema["label"].dataType.simpleString(), nodes.schema["vector"].dataType.simpleString()
    filed = nodes.select("label", "node", "copies", "vector").mapInArrow(
        _visits(grid, width), f"label {label}, node long, copies long, vector {vector}, cell long, visits boolean")
    held = filed.where("not visits").groupBy("label", "cell").count().select(
        "label", "cell", F.ceil(F.col("count") / CELL_ROWS).alias("parts"))
    held = materialize(held, f"{folder}/cells")
    dealt = filed.join(held, ["label", "cell"]).withColumn(
        "part", F.explode(F.when(F.col("visits"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
                          .otherwise(F.array(F.pmod(F.xxhash64("node"), F.col("parts"))))))
    met = (dealt.select("label", "cell", "part", "visits", "node", "copies", "vector").repartition("label", "cell", "part")
           .sortWithinPartitions("label", "cell", "part", "visits").mapInArrow(_compare(grid, width, least), "a long, b long, n long"))
    return materialize(met, f"{folder}/links")


def near_vectors(vectors: DataFrame, least: float = 0.98, recall: float = 0.999, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors of one label are linked if their cosine is at least ``least``; ``recall`` is the
    share of links at that limit the walk is laid out for (links above it are met more often).
    ``component_id`` is the smallest id reachable over links, which is the one kept. Vectors
    that are null, zero, hold null or non-finite values or lack a label link with nothing. Each
    length of vectors has a grid of its own. Equal vectors are compared once, so copies cost
    nothing. Rows that share an id are linked like any others, and a null id is never the
    smallest one of a group unless all are null, and is kept; other columns are not read.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "near-vectors")
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                        & F.exists("vector", lambda v: v != 0))
    nodes = (usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
             .withColumn("node", F.monotonically_increasing_id()))
    nodes = materialize(nodes, f"{folder}/nodes")
    widths = nodes.groupBy(F.size("vector").alias("width")).count().orderBy("width").collect()
    links = [_links(nodes.where(F.size("vector") == w.width), w.width, w["count"], least, recall, f"{folder}/{w.width}") for w in widths]
    if not links:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    met = reduce(DataFrame.unionByName, links)
    roots = linked_components(spark, met.where("n = 0").select("a", "b"))
    links = met.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    grouped = (nodes.join(roots, "node", "left").join(links, "node", "left")
               .select("label", "vector", "first", F.coalesce("root", "node").alias("root"),
                       (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links")))
    grouped = materialize(grouped, f"{folder}/grouped")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("smallest"))
    named = materialize(grouped.join(smallest, "root").drop("root", "first"), f"{folder}/named")
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("smallest", "vec_id").alias("component_id"),
        F.coalesce(F.col("smallest") == F.col("vec_id"), F.lit(True)).alias("kept"))
