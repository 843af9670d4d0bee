import math
import random
from collections import Counter

import pytest
from paperlake.plans import retrieval as rt
from paperlake.session import run_dir


def corpus(n):
    """Papers of common words; a few also hold rare ones."""
    rng = random.Random(4)
    common = [f"w{i}" for i in range(12)]
    return [(f"p{i:05d}", " ".join(rng.choices(common, k=rng.randint(3, 60)) + [f"rare{i % 5}"] * (i % 97 == 0) * rng.randint(1, 3)))
            for i in range(n)]


def plain_top(papers, query, k, k1, b):
    bags = {p: Counter(text.split()) for p, text in papers}
    mean = sum(sum(bag.values()) for bag in bags.values()) / len(bags)
    df = Counter(t for bag in bags.values() for t in bag)
    scores = {}
    for p, bag in bags.items():
        length = sum(bag.values())
        met = [t for t in set(query.split()) if t in bag]
        if met:
            scores[p] = sum(math.log(1 + (len(bags) - df[t] + 0.5) / (df[t] + 0.5)) * bag[t] * (k1 + 1)
                            / (bag[t] + k1 * (1 - b + b * length / mean)) for t in met)
    return sorted(((round(s, 6), p) for p, s in scores.items()), key=lambda x: (-x[0], x[1]))[:k]


def test_no_join_of_many_queries_with_postings(spark):
    """Such a join makes a row for every query and paper that share a term."""
    index = rt.write_lexical_index(spark.createDataFrame(corpus(300), "paper_id string, text string"), run_dir(spark, "test"))
    hits = index.search(spark.range(100).selectExpr("id AS query_id", "concat('w', id % 12) AS text"), 10)
    assert hits.count() == 1000
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "inline(postings" not in plan and "functions=[sum" not in plan


def test_scores_are_summed_where_the_blocks_lie(spark):
    index = rt.write_lexical_index(spark.createDataFrame(corpus(3000), "paper_id string, text string"), run_dir(spark, "test"))
    queries = spark.createDataFrame([(i, f"w{i} w{i + 1} rare{i}") for i in range(5)], "query_id long, text string")
    scores = index.scores(queries)
    scores.collect()
    plan = scores._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "hashpartitioning(region" in plan and "hashpartitioning(query_id" not in plan


def test_more_results_than_matches_reads_every_shard(spark):
    papers = corpus(6000)
    index = rt.write_lexical_index(spark.createDataFrame(papers, "paper_id string, text string"), run_dir(spark, "test"))
    got = index.search(spark.createDataFrame([(1, "rare2")], "query_id long, text string"), k=100).collect()
    assert [(round(r.score, 6), r.paper_id) for r in sorted(got, key=lambda r: r.rank)] == plain_top(papers, "rare2", 100, 1.2, 0.75)


def test_empty_corpus_and_written_index(spark, sf0001):
    none = rt.write_lexical_index(spark.createDataFrame([("p", " ")], "paper_id string, text string"), run_dir(spark, "test"))
    assert none.search(spark.createDataFrame([(1, "a")], "query_id long, text string")).count() == 0
    out = run_dir(spark, "test")
    rt.bm25_index(spark, sf0001, out)
    rows = lambda df: sorted((r.query_id, r.rank, r.paper_id) for r in df.collect())
    assert rows(rt.bm25_search(spark, sf0001, index_dir=out)) == rows(rt.bm25_search(spark, sf0001))
