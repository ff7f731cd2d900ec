from __future__ import annotations

import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import prose
from vendorlens.llm import language_model as lm


def small_model(rng, states=3, classes=5):
    def shares(*shape):
        values = rng.random(shape) + 0.1
        return values / values.sum(-1, keepdims=True)
    return lm.HiddenStates(shares(states), shares(states, states), rng.random((classes, states)) + 0.2)


def paths(model, text):
    for states in itertools.product(range(3), repeat=len(text)):
        p = model.start[states[0]] * model.factor[text[0], states[0]]
        for (a, b), word in zip(itertools.pairwise(states), text[1:]):
            p *= model.move[a, b] * model.factor[word, b]
        yield states, p


def test_recursions_equal_the_sum_over_all_paths():
    model = small_model(np.random.default_rng(1))
    texts = [np.array(t, np.uint16) for t in ([1, 2, 3, 4], [2], [4, 4, 0, 1, 2])]
    sums = [sum(p for _, p in paths(model, t)) for t in texts]
    assert np.allclose(model.log10_factors(texts), np.log10(sums))
    starts, moves, seen = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text, total in zip(texts, sums):
        for states, p in paths(model, text):
            starts[states[0]] += p / total
            np.add.at(moves, (states[:-1], states[1:]), p / total)
            np.add.at(seen, (text.astype(int), states), p / total)
    found = lm.expected_counts(model, texts)
    assert np.allclose(found, np.concatenate([starts, moves.ravel(), seen.ravel()]), atol=1e-4)


def test_scores(spark, odd, empty):
    # Texts in two made-up languages: the states should tell them apart.
    rows = [(i, prose(i % 7, 80) if i % 2 else " ".join(f"q{w}" for w in prose(i % 5, 80).split())) for i in range(120)]
    scored = lm.sequence_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    held = [r for r in scored if r["held_out"]]
    assert held and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    found = lm.sequence_scores(odd).collect()
    assert len(found) == odd.count()
    total = found[0]["train_tokens"]
    nothing = next(r for r in found if r["doc_id"] == 4)
    assert nothing["n_tokens"] == 1 and nothing["base_score"] == pytest.approx(
        next(r for r in found if r["doc_id"] == 5)["base_score"]) and nothing["base_score"] > math.log10(1 / total)
    assert lm.sequence_scores(empty).count() == 0


def test_base_columns_equal_plain_python(spark):
    rows = [(i, text) for i, text in enumerate(["A a b", "", None, *(prose(i % 9, i % 30) for i in range(90))])]
    found = {r["doc_id"]: r for r in lm.sequence_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    tokens = {i: [*(text or "").lower().split(), None] for i, text in rows}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    counts = Counter(t for i, own in tokens.items() if not held[i] for t in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (found[i]["held_out"], found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (
            held[i], len(own), sum(counts[t] > 0 for t in own), total)
        assert found[i]["base_score"] == pytest.approx(base, abs=1e-6)


def test_word_probabilities_add_up_to_one_in_every_state(spark):
    rng = np.random.default_rng(3)
    model = lm.HiddenStates(np.full(lm.STATES, 1 / lm.STATES), np.full((lm.STATES, lm.STATES), 1 / lm.STATES),
                            np.tile(rng.random((lm.CLASSES, 1)) + 0.1, lm.STATES))
    # A frequent word of the first state, one that the first two share, and rare ones.
    rows = [(-7, 900, 3, 127), (12, 60, 2, 64 | 63 << 7), *((w, 1 + w % 4, 1, -1) for w in range(100, 160))]
    counts = spark.createDataFrame(rows, "word long, count long, chunks long, shares long")
    factors = lm.fit_word_factors(counts, model, np.full(lm.STATES, 1 / lm.STATES))
    word, count, _, shares = np.array(rows).T
    found = factors.of(lm._classes_of(word), count, shares)
    assert np.allclose((count + lm.ADDED) @ found / (count + lm.ADDED).sum(), 1)
    assert found[0, 0] / found[0, 1] > 10 * found[1, 0] / found[1, 1]
    assert (found[1, :2] / found[2, :2] > found[1, 2:].max() / found[2, 2:].max()).all()
    assert (factors.of(np.array([5]), np.array([0]), np.array([-1])) == 1).all()


def test_every_word_is_counted_with_its_states(spark):
    # Made-up words of two kinds, 40 of each, and the end of a text.
    rows = [(i, " ".join(f"{'ab'[i % 2]}{(i * 7 + j * j) % 40}" for j in range(60))) for i in range(200)]
    chunks = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id", "false AS held_out", "text").mapInArrow(lm._chunks, lm._CHUNK)
    factor = np.ones((lm.CLASSES, lm.STATES))
    model = lm.HiddenStates(np.full(lm.STATES, 1 / lm.STATES), np.eye(lm.STATES) * 0.9 + 0.0125, factor)
    counts = lm.word_counts(chunks, model).collect()
    assert len(counts) == 81 and sum(r["count"] for r in counts) == 200 * 61
    assert all(r["shares"] >= 0 for r in counts)
