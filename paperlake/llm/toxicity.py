"""Toxicity of texts by a bidirectional gated recurrent network with attention.

Every word enters with two inputs: the sum of vectors for its runs of characters, which also
reads words never seen before, and a vector for the word itself. The network runs over windows of
``WINDOW`` words in both directions, and attention picks the places that count. Windows overlap by
half and cover the whole text; a text is as toxic as its most toxic window.

Labels hold for whole texts, while often a single word is what they mean. So training starts with
random windows of each text and then goes on with the one that the network finds most toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.llm.graph import bounded_sample

#: Toxic texts that the network is fitted on, with twice as many others, and the most bytes of one text.
SAMPLE_TEXTS, SAMPLE_BYTES = 1000, 12_000
WINDOW, STEP = 32, 16
#: Values per input vector and per direction's state; rows of the two vector tables.
WIDTH, STATE, ROWS = 8, 8, 1 << 16
LONGEST_WORD = 32
#: Characters of a text read at once; the next part begins so many characters before the end.
PART, OVERLAP = 500_000, 1_000
_LETTER = np.zeros(256, np.uint64)
_LETTER[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]


def _spread(codes: np.ndarray) -> np.ndarray:
    """Well mixed 64-bit values."""
    codes = codes * np.uint64(0x9E3779B97F4A7C15)
    return (codes ^ (codes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class Words:
    """Words of some texts: what each distinct one is made of, and the texts as runs of them."""

    runs: np.ndarray  # table rows of the character runs, distinct word after distinct word
    begins: np.ndarray  # where each distinct word's runs begin
    rows: np.ndarray  # table row of each distinct word
    tokens: np.ndarray  # the texts' words, as numbers of distinct ones
    sizes: np.ndarray  # words per text


def read_words(texts: list[str]) -> Words:
    """Lower-cased words of letters and digits; longer ones than ``LONGEST_WORD`` bytes are parted."""
    raw = [t.lower().encode("utf-8", "replace") for t in texts]
    code = _LETTER[np.frombuffer(b" " + b" ".join(raw) + b"    ", np.uint8)]
    ends = np.cumsum([len(r) + 1 for r in raw])
    inside = code > 0
    at = np.flatnonzero(inside)
    begin = np.maximum.accumulate(np.where(~inside[at - 1], at, 0)) if len(at) else at
    starts = np.flatnonzero((at - begin) % LONGEST_WORD == 0)
    sizes = np.bincount(np.searchsorted(ends, at[starts], side="right"), minlength=len(texts)) if len(at) else np.zeros(len(texts), np.int64)
    if not len(at):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none, sizes)
    short = code[at - 1] << np.uint64(16) | code[at] << np.uint64(8) | code[at + 1]
    third = np.where(code[at + 1] > 0, code[at + 2], np.uint64(0))
    long = short << np.uint64(16) | third << np.uint64(8) | np.where(third > 0, code[at + 3], np.uint64(0))
    mixed = _spread(long + np.uint64(1 << 42))
    words, first, tokens = np.unique(np.add.reduceat(mixed, starts), return_index=True, return_inverse=True)
    count = np.diff(starts, append=len(at))[first]
    begins = np.cumsum(count) - count
    chars = np.repeat(starts[first] - begins, count) + np.arange(count.sum())
    bits = np.uint64(64 - (ROWS.bit_length() - 1))
    runs = np.stack([_spread(short[chars]) >> bits, mixed[chars] >> bits], axis=1).astype(np.int64).ravel()
    return Words(runs, 2 * begins, (_spread(words) >> bits).astype(np.int64), tokens, sizes)


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and number of words of every window, and the text it belongs to."""
    count = np.maximum(1, -(-(sizes - WINDOW) // STEP) + 1)
    of = np.repeat(np.arange(len(sizes)), count)
    place = (np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    return (np.cumsum(sizes) - sizes)[of] + place, np.minimum(WINDOW, sizes[of] - place), of


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Weights by name; both directions share an array whose first axis tells them apart."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.weights = {
            "runs": np.zeros((ROWS, WIDTH), np.float32), "words": np.zeros((ROWS, WIDTH), np.float32),
            "enter": draw(2, 2 * WIDTH, 3 * STATE), "shift": np.zeros((2, 1, 3 * STATE), np.float32),
            "keep": draw(2, STATE, 3 * STATE), "look": draw(2 * STATE, 1)[:, 0], "out": draw(2 * STATE, 1)[:, 0],
            "bias": np.zeros(1, np.float32)}

    def inputs(self, words: Words) -> np.ndarray:
        """The vector of each distinct word; a last one of zeros fills short windows."""
        w, count = self.weights, np.diff(words.begins, append=len(words.runs))
        made = np.zeros((len(count) + 1, 2 * WIDTH), np.float32)
        if len(count):
            made[:-1, :WIDTH] = np.add.reduceat(w["runs"][words.runs], words.begins) / np.sqrt(count)[:, None]
            made[:-1, WIDTH:] = w["words"][words.rows]
        return made

    def forward(self, entered: np.ndarray, ids: np.ndarray, filled: np.ndarray, kept: list | None = None) -> np.ndarray:
        """A logit per window. ``entered``: gate inputs ``(direction, word, 3 * STATE)``; ``ids`` and
        ``filled``: words of the windows and which places have one, ``(WINDOW, windows)``."""
        w, n = self.weights, ids.shape[1]
        state, states = np.zeros((2, n, STATE), np.float32), np.zeros((WINDOW, n, 2 * STATE), np.float32)
        for t in range(WINDOW):
            back = WINDOW - 1 - t
            now = np.stack([entered[0][ids[t]], entered[1][ids[back]]])
            held = np.stack([filled[t], filled[back]])[:, :, None]
            past = state @ w["keep"]
            gates = _sigmoid(now[:, :, :2 * STATE] + past[:, :, :2 * STATE])
            stay, reset = gates[:, :, :STATE], gates[:, :, STATE:]
            new = np.tanh(now[:, :, 2 * STATE:] + reset * past[:, :, 2 * STATE:])
            if kept is not None:
                kept.append((state, held, stay, reset, new, past[:, :, 2 * STATE:]))
            state = state + held * (1 - stay) * (new - state)
            states[t, :, :STATE], states[back, :, STATE:] = state
        weight = np.where(filled > 0, np.clip(states @ w["look"], -30, 30), -60)
        weight = np.exp(weight - weight.max(axis=0)) * filled
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = (weight[:, :, None] * states).sum(axis=0)
        if kept is not None:
            kept.append((states, weight, pooled))
        return pooled @ w["out"] + w["bias"]

    def backward(self, slope: np.ndarray, kept: list) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights behind the inputs, and of the gate inputs ``(WINDOW, 2, windows, ...)``
        in each direction's own order, for the logits' gradient ``slope``."""
        w = self.weights
        states, weight, pooled = kept[-1]
        onto = slope[:, None] * w["out"]
        pull = (states * onto).sum(axis=2)
        pull = weight * (pull - (weight * pull).sum(axis=0))
        down = weight[:, :, None] * onto + pull[:, :, None] * w["look"]
        found = {"out": pooled.T @ slope, "bias": slope.sum(keepdims=True), "look": np.einsum("tn,tns->s", pull, states),
                 "keep": np.zeros_like(w["keep"])}
        gates = np.zeros((WINDOW, 2, len(slope), 3 * STATE), np.float32)
        later = np.zeros((2, len(slope), STATE), np.float32)
        turned = w["keep"].transpose(0, 2, 1)
        for t in range(WINDOW - 1, -1, -1):
            state, held, stay, reset, new, past = kept[t]
            later = later + np.stack([down[t, :, :STATE], down[WINDOW - 1 - t, :, STATE:]])
            moved = held * later
            inner = moved * (1 - stay) * (1 - new**2)
            gates[t] = np.concatenate([moved * (state - new) * stay * (1 - stay), inner * past * reset * (1 - reset), inner], axis=2)
            before = gates[t].copy()
            before[:, :, 2 * STATE:] *= reset
            found["keep"] += state.transpose(0, 2, 1) @ before
            later = later - moved * (1 - stay) + before @ turned
        return found, gates

    def window_logits(self, words: Words, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        entered = self.inputs(words) @ self.weights["enter"] + self.weights["shift"]
        out = np.zeros(len(first), np.float32)
        for i in range(0, len(first), 2048):
            out[i:i + 2048] = self.forward(entered, *_laid_out(words, first[i:i + 2048], size[i:i + 2048]))
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic. A null, empty or wordless text is one empty window."""
        parts, of = [], []
        for i, text in enumerate(texts):
            for part in _parts(text or ""):
                parts.append(part)
                of.append(i)
        worst = np.full(len(texts), -np.inf)
        a = 0
        while a < len(parts):
            b, size = a, 0
            while b < len(parts) and (b == a or size + len(parts[b]) <= PART):
                size += len(parts[b])
                b += 1
            words = read_words(parts[a:b])
            first, held, text = windows(words.sizes)
            np.maximum.at(worst, np.array(of[a:b])[text], self.window_logits(words, first, held))
            a = b
        return _sigmoid(worst)


def _parts(text: str) -> Iterator[str]:
    """A long text in overlapping parts that begin and end at blanks, if it has any near."""
    begin = 0
    while len(text) - begin > PART:
        end = text.rfind(" ", begin + PART - OVERLAP, begin + PART)
        end = begin + PART if end < 0 else end
        yield text[begin:end]
        begin = max(text.rfind(" ", end - 2 * OVERLAP, end - OVERLAP), end - 2 * OVERLAP)
    yield text[begin:]


def _laid_out(words: Words, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows' words, one row per place, and which places are filled."""
    place = np.arange(WINDOW)[:, None]
    filled = place < size
    ids = np.full(filled.shape, len(words.rows), np.int64)
    ids[filled] = words.tokens[(first + place)[filled]]
    return ids, filled.astype(np.float32)


def _add_rows(to: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to its place in ``to``; places may repeat."""
    order = np.argsort(places, kind="stable")
    places = places[order]
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    to[places[starts]] += np.add.reduceat(rows[order], starts)


def _learn(net: Network, words: Words, first: np.ndarray, size: np.ndarray, label: np.ndarray,
           memory: dict[str, list], rate: float) -> None:
    """One Adam step on some windows."""
    w = net.weights
    ids, filled = _laid_out(words, first, size)
    used, ids = np.unique(ids, return_inverse=True)
    real = used[used < len(words.rows)]
    count = np.diff(words.begins, append=len(words.runs))[real]
    begins = np.cumsum(count) - count
    runs = words.runs[np.repeat(words.begins[real] - begins, count) + np.arange(count.sum())]
    part = Words(runs, begins, words.rows[real], ids, size)
    vectors = net.inputs(part)
    kept: list = []
    logits = net.forward(vectors @ w["enter"] + w["shift"], ids.reshape(filled.shape), filled, kept)
    found, gates = net.backward(((_sigmoid(logits) - label) / len(label)).astype(np.float32), kept)
    ids, into = ids.reshape(filled.shape), np.zeros_like(vectors)
    found["shift"] = gates.sum(axis=(0, 2))[:, None]
    found["enter"] = np.zeros_like(w["enter"])
    for way, order in enumerate((ids, ids[::-1])):
        flat = gates[:, way].reshape(-1, 3 * STATE)
        found["enter"][way] = vectors[order.ravel()].T @ flat
        _add_rows(into, order.ravel(), flat @ w["enter"][way].T)
    into = into[:len(real)]
    found["runs"], found["words"] = np.zeros_like(w["runs"]), np.zeros_like(w["words"])
    if len(real):
        _add_rows(found["runs"], runs, np.repeat(into[:, :WIDTH] / np.sqrt(count)[:, None], count, axis=0))
        _add_rows(found["words"], part.rows, into[:, WIDTH:])
    memory["steps"] = step = memory.get("steps", 0) + 1
    for name, slope in found.items():
        mean, square = memory.setdefault(name, [np.zeros_like(w[name]), np.zeros_like(w[name])])
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        w[name] -= (rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)) * mean / (np.sqrt(square) + 1e-6)


def fit_network(texts: list[str | None], labels: list[int], rounds: int = 12, seed: int = 0) -> Network:
    """Fit on texts labelled toxic (1) or not (0).

    Without texts, or with one label only, every score is that label's share, or 0.5.
    """
    net, rng, memory = Network(seed), np.random.default_rng(seed), {}
    of = np.array(labels, np.float32)
    if len(set(labels)) < 2:
        net.weights["out"][:] = 0
        net.weights["bias"][:] = 4 * (2 * of[0] - 1) if labels else 0
        return net
    words = read_words([t or "" for t in texts])
    first, size, text = windows(words.sizes)
    ends = np.searchsorted(text, np.arange(len(of)), side="right")
    count = np.diff(ends, prepend=0)
    for step in range(rounds):
        random = ends - 1 - rng.integers(0, count)
        if step < 3:  # nothing is known yet: any windows
            chosen = np.concatenate([random, *(ends - 1 - rng.integers(0, count) for _ in range(3))])
        else:
            logit = net.window_logits(words, first, size)
            order = np.lexsort((logit, text))
            chosen = np.concatenate([order[ends - 1], order[np.maximum(ends - 2, ends - count)][of == 0], random[of == 0]])
        chosen = rng.permutation(chosen)
        for i in range(0, len(chosen), 128):
            at = chosen[i:i + 128]
            _learn(net, words, first[at], size[at], of[text[at]], memory, rate=0.01)
    return net


def train(docs: DataFrame, labels: DataFrame, where: Column | None = None, sample: int = SAMPLE_TEXTS,
          largest: int = SAMPLE_BYTES) -> Network:
    """Fit on at most ``sample`` toxic texts and twice as many others for which ``where`` holds.

    ``labels`` has ``doc_id`` and ``toxic`` (1 toxic, 0 not, null unknown). The sample has the ids of
    lowest hash; texts of more than ``largest`` bytes are left out, which bounds what the driver
    holds.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null")
    if where is not None:
        known = known.where(where)
    known = known.select("doc_id", "toxic").distinct()
    chosen = [bounded_sample(known.where(F.col("toxic") == kind), sample * (2 - kind), "doc_id") for kind in (0, 1)]
    texts = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= largest).select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").orderBy("toxic", "doc_id", "text").collect()
    return fit_network([r.text for r in rows], [r.toxic for r in rows])


def score(docs: DataFrame, net: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row: the probability that its whole text is toxic.

    Null and empty texts score as a text without words; null and repeated ids stay as they are,
    other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)  # two tables of fixed size, 4 MB

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(shared.value.scores(part.column(1).to_pylist()), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        scored, T.StructType().add("doc_id", docs.schema[id_col].dataType).add("score", "double"))
