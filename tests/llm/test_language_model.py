"""Language-model scores against plain counting, a plain recurrent network and held-out texts made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from duosync.llm import gated_network as network
from duosync.llm import language_model
from duosync.llm.language_model import Vocabulary, score_texts, tokens_of, vocabulary_of
from duosync.llm.word_hashes import Powers

# The columns beside the text clash with names the operator uses.
SCHEMA = "doc_id long, text string, learned int, token string, n int"
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)) + [None]


def two_languages(seed, n):
    """Texts in one of two made-up languages, whose words never mix."""
    draw = random.Random(seed)
    words = [[f"{a}{b}{end}" for a in "bdgk" for b in "aeiou" for _ in range(2)] for end in ("sk", "lo")]
    return [" ".join(draw.choice(words[i % 2]) for _ in range(draw.randint(20, 60))) for i in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.mark.parametrize("known_words", [1 << 18, 5, 0])
def test_counts_and_base_scores_equal_plain_counting(spark, known_words):
    texts = [None, "", " \n", "One one ONE two", "x", "Ärger ärger é", "one\x00two three", "word " * 3000, "one two", "one two"] + two_languages(1, 20)
    got = {r["doc_id"]: r for r in score_texts(table(spark, texts), F.col("doc_id") % 3 != 1, known_words).collect()}
    c = Counter(t for i, x in enumerate(texts) if i % 3 != 1 for t in tokens(x))
    total = sum(c.values())
    assert len(got) == len(texts)
    for i, x in enumerate(texts):
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens(x)), sum(t in c for t in tokens(x)), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((c[t] + 1) / (total + len(c) + 1)) for t in tokens(x)))
        assert -1e9 < r["score"] < 0


def test_context_makes_held_out_texts_likelier(spark):
    rows = score_texts(table(spark, two_languages(2, 300)), F.col("doc_id") % 7 != 2).where("NOT learned").collect()
    # Knowing the language halves the words to choose from, which is 0.3 a token.
    assert sum(r["score"] - r["base_score"] for r in rows) / sum(r["n_tokens"] for r in rows) > 0.2


def test_the_network_is_fitted_to_every_training_text(spark, monkeypatch):
    read, mean = [], language_model._mean_weights

    def recorded(trained, trainers):
        read.append(trained.agg(F.sum("size")).first()[0])
        return mean(trained, trainers)

    monkeypatch.setattr(language_model, "TOKENS_PER_TRAINER", 64)
    monkeypatch.setattr(language_model, "_mean_weights", recorded)
    first = score_texts(table(spark, two_languages(4, 300)), F.col("doc_id") % 7 != 2).first()
    assert len(read) == language_model.ROUNDS and sum(read) == first["train_tokens"]


def test_nothing_to_learn_from_and_no_texts(spark):
    rows = score_texts(table(spark, ["a b", None]), F.lit(None)).collect()
    assert [(r["n_known"], r["train_tokens"], r["base_score"]) for r in rows] == [(0, 0, 0.0)] * 2
    assert all(math.isfinite(r["score"]) for r in rows)
    assert score_texts(table(spark, ["a"]).limit(0), F.lit(True)).collect() == []


def weights(seed=3):
    draw = np.random.default_rng(seed)
    return draw.normal(0, 0.3, network.SIZE).astype(np.float32)


def plain_probabilities(flat, text):
    """One symbol after the other, for one text."""
    p, h, last, said = network.views(flat), np.zeros(network.UNITS), None, []
    u, sigmoid = network.UNITS, lambda x: 1 / (1 + np.exp(-x))
    for symbol in text:
        if last is not None:
            own, given = h @ p["u"], p["x"][last]
            reset, stay = sigmoid(given[:u] + own[:u]), sigmoid(given[u:2 * u] + own[u:2 * u])
            new = np.tanh(given[2 * u:] + reset * own[2 * u:])
            h = stay * h + (1 - stay) * new
        classes = np.exp(h @ p["c"] + p["c0"])
        k = int(network.class_of(np.array([symbol]))[0])
        said.append(np.log(classes[k] / classes.sum()))
        if symbol < network.WORDS:
            words = np.exp(h @ p["w"][k] + p["w0"][k])
            said[-1] += np.log(words[symbol % network.WORDS_IN_CLASS] / words.sum())
        last = symbol
    return said


def test_texts_side_by_side_score_as_one_after_the_other():
    draw = np.random.default_rng(1)
    sizes = [1, 700, 3, 40, 1, 290, 12]
    bounds, symbols = np.cumsum([0, *sizes]), draw.integers(0, network.SYMBOLS, sum(sizes))
    want = np.concatenate([plain_probabilities(weights(), symbols[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])
    for width in (1, 3, 100):
        assert network.log_probabilities(weights(), symbols, bounds, width) == pytest.approx(want, abs=2e-3)


def test_gradients_equal_differences():
    flat, step = weights().astype(np.float64), 1e-5
    symbols, bounds = np.random.default_rng(2).integers(0, network.SYMBOLS, 30), np.array([0, 11, 30])

    class Recorded(network.Trainer):
        def _step(self, gradient, part):
            self.gradient = gradient * len(symbols)

    trainer = Recorded(flat, 0.1)
    trainer.read(symbols, bounds, width=2, length=50)
    for i in [*np.argsort(-np.abs(trainer.gradient))[:20], *np.flatnonzero(trainer.gradient)[::997]]:
        moved = [flat.copy(), flat.copy()]
        moved[0][i] += step
        moved[1][i] -= step
        up, down = (sum(sum(plain_probabilities(m, symbols[a:b])) for a, b in ((0, 11), (11, 30))) for m in moved)
        assert trainer.gradient[i] == pytest.approx((down - up) / (2 * step), abs=1e-3)


def test_probabilities_of_all_words_add_up_to_one(spark):
    counts = spark.createDataFrame([(k * 64 + k % 64, 1 + 9000 // (k + 1)) for k in range(5000)], "token long, n long")
    known = vocabulary_of(counts)
    assert isinstance(known, Vocabulary) and known.n_distinct == 5000
    own = known.symbols < network.WORDS
    for e in range(network.ENDINGS):
        rare = ~own & (known.tokens % 64 == e)
        assert (known.n[rare] + 1).sum() + 1 == known.room[e]
    every = [plain_probabilities(weights(), [5, s])[1] for s in range(network.SYMBOLS)]
    assert np.exp(every).sum() == pytest.approx(1, abs=1e-3)


def test_a_word_is_the_same_token_wherever_it_stands():
    texts = pa.array(["a", "b a", None, "xa", "A a"])
    (found,) = tokens_of(texts, Powers())
    a = found.tokens[0]
    assert found.bounds.tolist() == [0, 2, 5, 6, 8, 11]
    assert (found.tokens == a).tolist() == [True, False, False, True, False, False, False, False, True, True, False]
