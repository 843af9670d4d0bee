"""Plug points: a supplied extractor, embedder and pair scorer, including failures."""

import numpy as np

from paperlake.operators import chunking as ch


def upper_pages():
    def extract(content: bytes) -> list[str]:
        if content.startswith(b"BAD"):
            raise ValueError("unreadable document")
        return content.decode("utf-8").upper().split("\f")
    return extract


def failing_embedder():
    def embed(texts):
        if any("boom" in t for t in texts):
            raise RuntimeError("model failed")
        return np.array([[len(t), 1.0] for t in texts])
    return embed


def test_embedder_failure_drops_only_that_paper(spark):
    texts = spark.createDataFrame([("ok", "One. Two. Three."), ("bad", "boom. again.")], "paper_id string, raw_text string")
    arrays = {r.paper_id: r for r in ch.chunk_arrays(texts, embedder_factory=failing_embedder).collect()}
    assert arrays["ok"].error is None and "".join(c.text for c in arrays["ok"].chunks) == "One. Two. Three."
    assert arrays["bad"].chunks is None and "model failed" in arrays["bad"].error


def length_scorer():
    return lambda qs, ds: [float(len(d)) for d in ds]
