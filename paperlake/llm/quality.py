"""Text quality by a linear-chain conditional random field over a document's lines.

The field labels every line good or bad from its own and its neighbours' features and from the
label beside it. Forward and backward passes give each line's probability of being good; their
mean, weighted by line length, is the document's share of good text, which a logistic curve
turns into the probability that the document is labelled good.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled documents the field is fitted on; the driver holds their texts.
SAMPLE_DOCUMENTS = 3000
_SIGNS = b"!\"#$%&*+/<=>@[\\]^_`{|}~"
_DIGITS = b"0123456789"
_UPPER = bytes(range(65, 91))


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line, with those of the lines beside it, and the lines' weights.

    A null or empty text is one empty line.
    """
    lines = (text or "").split("\n")
    times = Counter(lines)
    rows = []
    for line in lines:
        raw, words = line.encode("utf-8", "replace"), line.split()
        size, n = len(raw) or 1, len(words) or 1
        signs = size - len(raw.translate(None, _SIGNS)) if raw else 0
        upper = size - len(raw.translate(None, _UPPER)) if raw else 0
        repeated = 1 - len(set(words)) / n if words else 0.0
        rows.append((
            1.0, min(1.0, 5 * signs / size), float(signs * n > 0 and signs >= n / 2), min(1.0, 2 * upper / size),
            float(len(words) > 2 and upper > size / 2), repeated, float(n > 7 and repeated > 0.6),
            (size - len(raw.translate(None, _DIGITS))) / size if raw else 0.0, min(2.0, size / n / 10),
            math.log1p(n) / 5, float(len(line) > 20 and times[line] > 1), float(not words)))
    own = np.array(rows)
    edge = np.zeros((1, own.shape[1]))
    beside = np.hstack([np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])
    return np.hstack([own, beside]), np.array([len(x) + 1.0 for x in lines])


@dataclass
class LineField:
    """``emit``: weights of the features for a good line; ``step[a, b]``: for label b after a;
    ``curve``: slope and shift of the logistic curve over the share of good text."""

    emit: np.ndarray
    step: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected label pairs (2 x 2) in all.

        ``lengths`` are the documents' numbers of lines; all documents advance line by line.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[order]
        sizes = lengths[order]
        score = np.clip(features @ self.emit, -30, 30)
        emit = np.stack([np.exp(-score / 2), np.exp(score / 2)], axis=1)
        step = np.exp(self.step)
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(int(sizes.max(initial=0)))]
        for t, n in enumerate(active):  # the n longest documents have a line t
            at = starts[:n] + t
            now = emit[at] if t == 0 else emit[at] * (ahead[at - 1] @ step)
            ahead[at] = now / now.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(active) - 1, 0, -1):
            at = starts[:active[t]] + t
            later = emit[at] * behind[at]
            both = ahead[at - 1][:, :, None] * step * later[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            now = later @ step.T
            behind[at - 1] = now / now.sum(axis=1, keepdims=True)
        both = ahead * behind
        return both[:, 1] / both.sum(axis=1), pairs

    def good_shares(self, texts: list[str | None]) -> np.ndarray:
        """The share of good text in each document."""
        parts = [line_features(t) for t in texts]
        lengths = np.array([len(w) for _, w in parts], np.int64)
        if not len(lengths):
            return np.zeros(0)
        good, _ = self.marginals(np.vstack([x for x, _ in parts]), lengths)
        weight, begins = np.concatenate([w for _, w in parts]), np.cumsum(lengths) - lengths
        return np.add.reduceat(good * weight, begins) / np.add.reduceat(weight, begins)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        slope, shift = self.curve
        return 1 / (1 + np.exp(-np.clip(slope * self.good_shares(texts) + shift, -50, 50)))


def _fit_lines(field: LineField, x: np.ndarray, lengths: np.ndarray, y: np.ndarray, rounds: int) -> None:
    """Adam steps up the likelihood of the line labels ``y``."""
    inner = np.ones(len(y), bool)
    inner[np.cumsum(lengths) - lengths] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[at - 1], y[at]), 1)
    value = np.concatenate([field.emit, field.step.ravel()])
    first, second = np.zeros_like(value), np.zeros_like(value)
    for t in range(1, rounds + 1):
        field.emit, field.step = value[:-4], value[-4:].reshape(2, 2)
        good, pairs = field.marginals(x, lengths)
        slope = np.concatenate([x.T @ (y - good), (seen - pairs).ravel()]) / len(y) - 1e-3 * value
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        value = value + 0.15 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    field.emit, field.step = value[:-4], value[-4:].reshape(2, 2)


def _fit_curve(share: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve (Newton steps, a light pull to 0)."""
    x, value = np.stack([share, np.ones_like(share)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ value, -50, 50)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.02 * np.eye(2), x.T @ (y - p) - 0.02 * value)
        value = value + step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
    return float(value[0]), float(value[1])


def fit_line_field(texts: list[str | None], labels: list[int], rounds: int = 60) -> LineField:
    """Fit on documents labelled good (1) or bad (0).

    A document's lines start with its label; lines of bad documents that look good are then
    relabelled, so that good lines in bad documents do not blur the field. Without documents,
    or with one label only, every score is that label's share, or 0.5.
    """
    parts = [line_features(t) for t in texts]
    field = LineField(np.zeros(line_features("")[0].shape[1]), np.zeros((2, 2)))
    if len(set(labels)) < 2:
        field.curve = (0.0, 4.0 * (2 * labels[0] - 1) if labels else 0.0)
        return field
    lengths = np.array([len(w) for _, w in parts], np.int64)
    x, of = np.vstack([p for p, _ in parts]), np.array(labels, np.int64)
    y = np.repeat(of, lengths)
    _fit_lines(field, x, lengths, y, rounds)
    for _ in range(2):
        good, _ = field.marginals(x, lengths)
        begins = np.cumsum(lengths) - lengths
        worst = np.repeat(np.minimum.reduceat(good, begins), lengths)
        y = np.where(np.repeat(of, lengths) == 1, 1, (good > 0.5) & (good > worst)).astype(np.int64)
        _fit_lines(field, x, lengths, y, rounds // 2)
    field.curve = _fit_curve(field.good_shares(texts), of)
    return field


def train(docs: DataFrame, labels: DataFrame, where: Column | None = None, sample: int = SAMPLE_DOCUMENTS) -> LineField:
    """Fit on the at most ``sample`` labelled documents of lowest id hash for which ``where`` holds.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown).
    """
    known = labels.where("quality in (0, 1) and doc_id is not null")
    if where is not None:
        known = known.where(where)
    known = known.select("doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").orderBy("doc_id").collect()
    return fit_line_field([r.text for r in rows], [r.quality for r in rows])


def score(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row: the probability that its whole text is good."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(field.scores(part.column(1).to_pylist()))], ["doc_id", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        scored, T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("score", T.DoubleType())]))


def keep_good(docs: DataFrame, field: LineField, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    at = docs.columns.index(text_col)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                yield part.filter(pa.array(field.scores(part.column(at).to_pylist()) >= least))

    return docs.mapInArrow(kept, docs.schema)
