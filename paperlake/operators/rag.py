"""Retrieval-augmented generation: pack top passages into prompts, answer with a generator."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Prompt(str):
    """A prompt's text, with the passages packed into it."""

    passages: list[str]


Generator = Callable[[list[str]], list[str]]

PROMPT_HEAD = "Answer the question using only the passages below.\n\nQuestion: "


def pack_prompts(run: DataFrame, passages: DataFrame, queries: DataFrame, k: int = 5,
                 max_chars: int = 4000) -> DataFrame:
    """One prompt per query of ``run``: its top passages in rank order within ``max_chars``.

    ``passages`` is ``(paper_id, passage)``; papers without a passage are skipped before the
    top ``k`` are taken. The longest prefix whose passage lengths sum to at most ``max_chars``
    is kept (possibly none). Output: ``(query_id, paper_ids, n_chars, prompt, passages)``.
    """
    with_text = run.join(passages, "paper_id")
    order = Window.partitionBy("query_id").orderBy("rank", "paper_id")
    top = with_text.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k)
    top = top.withColumn("len", F.length("passage").cast("bigint"))
    running = F.sum("len").over(Window.partitionBy("query_id").orderBy("r")
                                .rowsBetween(Window.unboundedPreceding, 0))
    kept = top.withColumn("total", running).where(F.col("total") <= max_chars)
    packed = kept.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("r", "paper_id", "passage"))).alias("p"))
    all_q = run.select("query_id").distinct()
    out = all_q.join(packed, "query_id", "left").join(
        queries.select("query_id", F.col("text").alias("question")), "query_id", "left")
    p = F.coalesce(F.col("p"), F.array().cast(packed.schema["p"].dataType))
    numbered = F.transform(p, lambda x, i: F.concat(F.lit("["), (i + 1).cast("string"), F.lit("] "), x["passage"]))
    prompt = F.concat(F.lit(PROMPT_HEAD), F.coalesce(F.col("question"), F.lit("")),
                      F.lit("\n\nPassages:\n"), F.array_join(numbered, "\n\n"))
    return out.select(
        "query_id",
        F.transform(p, lambda x: x["paper_id"]).alias("paper_ids"),
        F.coalesce(F.aggregate(p, F.lit(0).cast("bigint"), lambda s, x: s + F.length(x["passage"])),
                   F.lit(0)).cast("bigint").alias("n_chars"),
        prompt.alias("prompt"),
        F.transform(p, lambda x: x["passage"]).alias("passages"))


def first_passage_generator() -> Generator:
    """Offline generator: answers with the first passage of the prompt (or '' without one).

    A plain string does not tell its passages apart; there the first ends where a second seems to begin.
    """
    def first(p: str) -> str:
        if isinstance(p, Prompt):
            return p.passages[0] if p.passages else ""
        body = p.split("\n\nPassages:\n", 1)[1] if "\n\nPassages:\n" in p else ""
        text = body.split("\n\n[2] ", 1)[0]
        return text.split("] ", 1)[1] if text.startswith("[") and "] " in text else text
    return lambda prompts: [first(p) for p in prompts]


def answer(prompts: DataFrame, generator_factory: Callable[[], Generator] | None = None) -> DataFrame:
    """Add ``answer`` to each row of ``pack_prompts`` with a generator made once per task.

    The generator is given each ``prompt`` as a ``Prompt``, so it need not search the text for its passages.
    """
    factory = generator_factory or first_passage_generator

    @F.pandas_udf(T.StringType())
    def gen(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        fn = factory()
        for texts, passages in batches:
            given = [Prompt(t) for t in texts]
            for p, packed in zip(given, passages):
                p.passages = list(packed)
            yield pd.Series(fn(given), dtype=object)

    return prompts.withColumn("answer", gen("prompt", "passages"))
