"""A Merkle tree over a dataset: one root digest vouches for every row, and every row has a proof.

Each row is a leaf. The leaves of a group, in order, form a tree whose runs of three neighbours are
hashed into their parent until one node is left; the groups' tops form another such tree, whose top
is the root. Digests are lower-case hexadecimal SHA-256, 64 characters each.

Whole levels of a tree lie side by side in one string per block of ``3 ** LEVELS`` neighbours: the
parents of a level are the digests of its 192-character substrings, and what flanks a node within
its substring are its siblings. The tops of the blocks are hashed in blocks again, so no task holds
more than one block, however large a group is. Everything is SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.session import materialize, run_dir

ARITY, DIGEST = 3, 64
#: Levels hashed within one block, which holds 729 nodes.
LEVELS = 6


def digest(*values: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of strings or bytes put together."""
    return F.sha2(F.concat(*(v.cast("binary") for v in values)), 256)


def leaf(*fields: Column) -> Column:
    """The digest of a row: each field's size in bytes, a colon and its value, or ``-`` for null."""
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                    for v in (f.cast("string") for f in fields)))


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their place ``pos`` within each ``tree`` by ``order``, and the tree's size ``n``.

    Range partitions are numbered on their own and shifted by the sizes of those before them, so
    a tree of any size is spread over tasks.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = materialize(dealt.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()),
                        f"{folder}/dealt")
    runs = dealt.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")  # one row per range partition
    runs = runs.select("tree", "part", "first", F.sum("rows").over(whole).alias("n"),
                       (F.sum("rows").over(whole.orderBy("part")) - F.col("rows")).alias("before"))
    return dealt.join(runs, ["tree", "part"]).withColumn("pos", F.col("row") - F.col("first") + F.col("before")).drop(
        "part", "row", "first", "before")


def _parents(level: Column) -> Column:
    """The level above: digests of the runs of three digests in ``level``, side by side."""
    width = ARITY * DIGEST
    runs = F.sequence(F.lit(0), F.floor((F.octet_length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)), "").cast("binary")


def _siblings(level: Column, place: Column) -> Column:
    """The digests left and right of the node at ``place`` within its run of three."""
    begin = F.floor(place / ARITY).cast("int") * ARITY
    cut = lambda first, count: F.substring(level, first * DIGEST + 1, count * DIGEST)
    return F.struct(cut(begin, place - begin).alias("left"), cut(place + 1, begin + ARITY - 1 - place).alias("right"))


def _grow(nodes: DataFrame, levels: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """Hash ``nodes (tree, pos, digest, height, item)`` up to one node per tree, block by block.

    ``levels`` is the height of the tallest tree. Returns the blocks of every layer and the tops.
    """
    layers = []
    for layer in range(max(1, -(-levels // LEVELS))):
        size = ARITY**LEVELS
        blocks = nodes.groupBy("tree", "height", F.floor(F.col("pos") / size).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct((F.col("pos") % size).cast("int").alias("place"), "digest", "item"))).alias("nodes"))
        blocks = blocks.withColumn("level0", F.array_join("nodes.digest", "").cast("binary"))
        for i in range(LEVELS):
            below = F.col(f"level{i}")
            blocks = blocks.withColumn(f"level{i + 1}", F.when(F.col("height") > i, _parents(below)).otherwise(below))
        blocks = materialize(blocks, f"{folder}/layer-{layer}")
        layers.append(blocks)
        nodes = blocks.select("tree", F.col("block").alias("pos"), F.col(f"level{LEVELS}").cast("string").alias("digest"),
                              F.greatest(F.col("height") - LEVELS, F.lit(0)).alias("height"), F.lit(None).cast("string").alias("item"))
    return layers, nodes


def _descend(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(tree, pos, digest, item, path, ...)`` for the lowest layer's nodes.

    ``above`` has a row per tree with the siblings ``path`` from its top on; its other columns are
    handed down.
    """
    handed = [c for c in above.columns if c not in ("tree", "pos", "path")]
    for blocks in reversed(layers):
        upper = above.select("tree", F.col("pos").alias("block"), "path", *handed)
        place = F.col("node.place")
        own = F.array(*(_siblings(F.col(f"level{i}"), F.floor(place / ARITY**i).cast("int")) for i in range(LEVELS)))
        own = F.slice(own, F.lit(1), F.least("height", F.lit(LEVELS)))
        above = blocks.join(upper, ["tree", "block"]).withColumn("node", F.explode("nodes")).select(
            "tree", (F.col("block") * ARITY**LEVELS + place).alias("pos"), "node.digest", "node.item",
            F.concat(own, "path").alias("path"), *handed)
        handed = [c for c in above.columns if c not in ("tree", "pos", "path", "digest", "item")]
    return above


def _height(n: Column) -> Column:
    """Levels above ``n`` nodes until one is left."""
    return F.size(F.filter(F.array(*(F.lit(ARITY**i) for i in range(39))), lambda p: p < n))


def build_manifest(docs: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "source",
                   claimed: Column | None = None) -> DataFrame:
    """``(doc_id, leaf, subroot, root, path, claimed)`` for every row of ``docs``.

    ``leaf`` is the digest of ``fields``, ``subroot`` the top of the row's group, ``root`` that of all
    groups. ``path`` holds the siblings ``left`` and ``right`` of the row's node and of each node above
    it. ``claimed``, by default the leaf, is a digest to be held against the tree (``folded_root``).

    Rows of a group are ordered by id, groups by the bytes of their name; nulls come first and
    form a group of their own. Rows that share an id are ordered by their leaf. A group of one row
    has that row's leaf as its top. Other columns are not read, and an empty table gives no rows.
    """
    folder = run_dir(docs.sparkSession, "manifest")
    own = leaf(*(F.col(f) for f in fields))
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"), own.alias("digest"), (own if claimed is None else claimed).alias("claimed"))
    placed = _numbered(materialize(leaves, f"{folder}/leaves"), ["id", "digest", "claimed"], f"{folder}/rows")
    nodes = placed.select("tree", "pos", "digest", _height(F.col("n")).alias("height"), F.struct("id", "claimed").alias("item"))
    tallest = lambda df: df.agg(F.max("height")).first()[0] or 0
    rows, tops = _grow(nodes, tallest(nodes), f"{folder}/rows")

    groups = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest"), ["item"], f"{folder}/groups")
    groups = groups.select("tree", "pos", "digest", _height(F.col("n")).alias("height"), "item")
    upper, root = _grow(groups, tallest(groups), f"{folder}/groups")
    none = F.array().cast("array<struct<left:binary,right:binary>>")
    above = _descend(upper, root.select("tree", "pos", none.alias("path"), F.col("digest").alias("root")))
    above = above.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", F.col("digest").alias("subroot"), "root")
    return _descend(rows, above).select(F.col("item.id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "path",
                                        F.col("item.claimed").alias("claimed"))


def proof_digest(path: Column) -> Column:
    """The digest of all siblings in ``path``, from left to right and from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"]).cast("string")), ""), 256)


def folded_root(claimed: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its siblings; another one than the tree's
    shows that the row was changed."""
    return F.aggregate(path, claimed, lambda node, s: digest(s["left"], node, s["right"]))
