from pyspark.sql import functions as F

from paperlake.llm.mixing import mix_sources, replicate_by_rate

SCHEMA = "doc_id long, source string, text string, place string, n int"


def corpus(spark):
    return spark.range(12_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 12 < 8, "big").when(F.col("id") % 12 < 11, "small").alias("source"),
                                      F.lit("ten letters").alias("text"), F.lit("x").alias("place"), F.lit(1).alias("n"))


def test_sources_get_their_share(spark):
    docs = corpus(spark)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 2.0)], "source string, weight double")
    mixed = mix_sources(docs, weights, epochs=2.0)
    many = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, share in (("big", 0.25), ("small", 0.25), (None, 0.5)):
        assert abs(many[source] / 24_000 - share) < 0.03
    assert mixed.columns == [*docs.columns, "copy_no"]


def test_repetitions_follow_a_poisson_distribution(spark):
    for rate in (0.5, 120.0):
        docs = corpus(spark).where("source = 'big'")
        rates = spark.createDataFrame([("big", rate)], "source string, rate double")
        times = replicate_by_rate(docs, rates).groupBy("doc_id").agg(F.max("copy_no").alias("k"), F.count("*").alias("n"))
        assert times.where("k != n").count() == 0
        mean, square = times.agg(F.sum("n") / 8000, F.sum(F.col("n") * F.col("n")) / 8000).first()
        assert abs(mean - rate) < 0.05 * rate and abs(square - mean**2 - rate) < 0.1 * rate


def test_a_rerun_gives_the_same_copies_in_random_order(spark):
    first, again = (mix_sources(corpus(spark).repartition(n)).select("doc_id", "copy_no").collect() for n in (3, 11))
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    ids = [r.doc_id for r in first]
    assert sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) < 0.55


def test_odd_rows_and_unknown_sources(spark):
    rows = [(None, None, None, "x", 1), (1, "a", "", "x", 1), (1, "a", "", "x", 1), (2, "unknown", "text", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    rates = spark.createDataFrame([(None, 40.0), ("a", 40.0)], "source string, rate double")
    many = {r.source: r["count"] for r in replicate_by_rate(docs, rates).groupBy("source").count().collect()}
    assert set(many) == {None, "a"} and many["a"] % 2 == 0
    assert mix_sources(docs.limit(0)).count() == 0
