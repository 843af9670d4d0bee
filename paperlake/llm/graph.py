"""Helpers of several operators: connected components of link tables, bounded samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.session import materialize, run_dir


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that connects the same nodes as the links ``a[i] - b[i]``.

    Tasks use it to hand on a group of mutually linked rows as a star instead of all its pairs.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while len(x):
        low = np.minimum(root[x], root[y])
        before = root.copy()
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            break
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def linked_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``; nodes of one component share a root.

    Every round each node joins its neighbour of lowest hash and the links are redrawn between
    the joined groups, which leaves a constant fraction of the nodes; the rounds grow with the
    logarithm of the longest chain. Each round is written to the shared folder, so a lost
    executor costs one round. Links with a null end and links of a node to itself are ignored.
    """
    folder = run_dir(spark, "components")
    edges = materialize(links.select("a", "b").where("a != b").distinct(), f"{folder}/links-0")
    joined: DataFrame | None = None
    step = 0
    while joined is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("n"))
        parents = both.groupBy("a").agg(F.min(order("b")).alias("low")).select(
            F.col("a").alias("node"), F.least(order("a"), F.col("low"))["n"].alias("parent"))
        parents = materialize(parents, f"{folder}/parents-{step}")
        if joined is None:
            joined = parents.withColumnRenamed("parent", "root")
        else:
            up = parents.select(F.col("node").alias("root"), "parent")
            joined = joined.join(up, "root", "left").select("node", F.coalesce("parent", "root").alias("root"))
        step += 1
        redrawn = (edges.join(parents.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
                   .join(parents.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
                   .where("pa != pb")
                   .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct())
        edges = materialize(redrawn, f"{folder}/links-{step}")
    return joined


def bounded_sample(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """About ``rows`` rows of ``df``, never more: those of lowest hash of ``keys``.

    Tasks drop the others where they read them, so no task sends more than its share.
    """
    share = min(1.0, 0.95 * rows / max(1, df.count()))
    place = F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") / 2.0**53
    return df.where(place <= share).limit(rows)
