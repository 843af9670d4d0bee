import numpy as np
import pytest

from paperlake.llm import toxicity
from paperlake.llm.queries import document_toxicity

SCHEMA = "doc_id long, text string, score string, toxic int"
PLAIN = "river stone morning window garden letter market winter bridge candle forest harbour".split()


def made_up_texts(n, seed):
    """Half of the texts hold one invented word of abuse, each time with another ending."""
    rng = np.random.default_rng(seed)
    texts, labels = [], []
    for i in range(n):
        words = rng.choice(PLAIN, rng.integers(5, 150)).tolist()
        if i % 2:
            words.insert(rng.integers(len(words)), "zorgul" + "".join(rng.choice(list("aeioumnt"), 3)))
        texts.append(" ".join(words))
        labels.append(i % 2)
    return texts, labels


@pytest.fixture(scope="module")
def fitted():
    return toxicity.fit_network(*made_up_texts(400, 1))


def test_gradients_equal_differences():
    net, rng = toxicity.Network(1), np.random.default_rng(0)
    for name, value in net.weights.items():
        net.weights[name] = value.astype(float) + (rng.standard_normal(value.shape) / 2 if name in ("runs", "words") else 0)
    words = toxicity.read_words(["one two three four " * 12, "a bad word here", "", "x y"])
    first, size, _ = toxicity.windows(words.sizes)
    label = np.arange(len(first)) % 2

    def loss():
        p = 1 / (1 + np.exp(-net.window_logits(words, first, size).astype(float)))
        return -np.log(np.where(label == 1, p, 1 - p)).mean()

    memory = {}
    toxicity._learn(net, words, first, size, label, memory, rate=0.0)
    for name, value in net.weights.items():
        slope = 10 * memory[name][0]  # the first step's mean holds a tenth of the gradient
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value[at] += 0.01
        above = loss()
        value[at] -= 0.02
        below = loss()
        value[at] += 0.01
        assert np.isclose(slope[at], (above - below) / 0.02, rtol=1e-3)


def test_windows_cover_every_word():
    sizes = np.array([0, 1, 32, 33, 48, 49, 1000])
    first, held, of = toxicity.windows(sizes)
    begins = np.cumsum(sizes) - sizes
    for i, n in enumerate(sizes):
        seen = [np.arange(a, a + k) - begins[i] for a, k in zip(first[of == i], held[of == i])]
        assert set(np.concatenate(seen).tolist()) == set(range(n)) and all(len(s) <= toxicity.WINDOW for s in seen)


def test_abuse_with_unseen_endings_is_found(fitted):
    texts, labels = made_up_texts(300, 2)
    assert ((fitted.scores(texts) >= 0.7) == np.array(labels, bool)).mean() > 0.98


def test_one_word_in_a_very_long_text_counts(fitted):
    calm = " ".join(PLAIN * 20_000)
    for text in ("zorguluma " + calm, calm[:700_000] + " zorguluma " + calm[700_000:], calm + " zorguluma"):
        assert fitted.scores([text, calm]).round().tolist() == [1, 0]


def test_odd_rows_have_scores(spark, fitted):
    docs = spark.createDataFrame([(1, None, "x", 1), (1, "", "x", 1), (None, " \n!", "x", 1), (2, "漢字" * 400_000, "x", 1), (3, "ZORGULuma", "x", 1)], SCHEMA)
    rows = toxicity.score(docs, fitted).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 for r in rows) and len({r.score for r in rows[:3]}) == 1
    assert rows[4].score >= 0.7
    none = docs.where("false")
    assert toxicity.score(none, fitted).count() == 0
    assert toxicity.train(none, none).scores(["text", None]).tolist() == [0.5, 0.5]
    assert toxicity.fit_network(["text"], [1]).scores(["other"])[0] > 0.9


def test_held_out_documents_are_told_apart(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("toxic is not null")
    scored = document_toxicity(spark, sf001)
    rows = scored.join(labels, "doc_id").where("held_out").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.9
    assert np.mean([s < 0.7 for s in clean]) > 0.95
