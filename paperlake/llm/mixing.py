"""Mixing sources to target weights by Poisson replication.

Each document is repeated as often as a Poisson distribution says whose mean is its source's
repetition rate. The draw inverts the distribution at a hash of the document's id, so a rerun
or a lost executor repeats the same copies, and no source has to be counted off or cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.session import materialize, run_dir

#: Larger rates are drawn as a sum of several Poisson numbers.
LARGEST_MEAN = 50.0


def _uniform(*cols: Column) -> Column:
    """A hash of the columns as a number in (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") + 0.5) / F.lit(2.0**53)


def source_sizes(docs: DataFrame, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``(source, size)``: the characters of each source and one more per document."""
    size = F.sum(F.coalesce(F.length(text_col), F.lit(0)) + 1.0)
    return docs.groupBy(F.col(source_col).alias("source")).agg(size.alias("size"))


def tempered_weights(sizes: DataFrame, power: float = 0.7) -> DataFrame:
    """``(source, weight)``: each source's size to ``power``, which lifts small sources."""
    return sizes.select("source", F.pow("size", F.lit(power)).alias("weight"))


def repetition_rates(sizes: DataFrame, weights: DataFrame, epochs: float = 1.0) -> DataFrame:
    """``(source, rate)`` that give each source its weight's share of ``epochs`` times the text.

    Sources without a weight get rate 0; a null source is a source of its own.
    """
    wanted = weights.select(F.col("source").alias("of"), "weight")
    joined = sizes.join(wanted, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    size, weight = joined.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(weight or 1.0)
    return joined.select("source", (share * F.lit(epochs * (size or 0.0)) / F.col("size")).alias("rate"))


def replicate_by_rate(docs: DataFrame, rates: DataFrame, seed: int = 1, source_col: str = "source",
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every row repeated by its Poisson number, in a global random order.

    Adds ``copy_no`` (from 1; it replaces a column of that name). Rows equal in id are repeated
    equally often; rows without an id are told apart by their text; a null or unknown source
    is matched like any other value and dropped if it has no rate.
    """
    spark = docs.sparkSession
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    mean = F.col("rate") / F.col("draws")
    # cumulated probabilities of 0, 1, 2, ... repetitions, to where nothing is left
    steps = F.aggregate(
        F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 12).cast("int")),
        F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums")),
        lambda a, k: F.struct((a["p"] * mean / k).alias("p"),
                              F.concat(a["sums"], F.array(F.element_at(a["sums"], -1) + a["p"] * mean / k)).alias("sums")))
    table = rates.where("rate > 0").withColumn("draws", draws).select(F.col("source").alias("of"), "draws", steps["sums"].alias("sums"))
    table = materialize(table, f"{run_dir(spark, 'mixing')}/rates")
    name = F.coalesce(F.col("doc")[id_col].cast("string"), F.col("doc")[text_col])
    number = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")), F.lit(0),
        lambda total, draw: total + F.size(F.filter("sums", lambda s: s < _uniform(F.lit(seed), draw, name))))
    columns = [c for c in docs.columns if c != "copy_no"]
    rows = docs.select(F.struct(*columns).alias("doc")).join(table, F.col("doc")[source_col].eqNullSafe(F.col("of")))
    copies = rows.select("doc", number.alias("n"), name.alias("name")).where("n > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy_no"), "name")
    return (copies.withColumn("place", F.xxhash64(F.lit(~seed), "copy_no", "name")).drop("name")
            .repartition("place").sortWithinPartitions("place").select("doc.*", "copy_no"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = 1) -> DataFrame:
    """``docs`` replicated to the weights (tempered source sizes unless given) and shuffled."""
    sizes = materialize(source_sizes(docs), f"{run_dir(docs.sparkSession, 'mixing')}/sizes")
    rates = repetition_rates(sizes, weights if weights is not None else tempered_weights(sizes), epochs)
    return replicate_by_rate(docs, rates, seed)
