"""Toxicity scores on held-out texts; the insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from brewlake.llm import toxicity


def texts(prose, first: int, n: int) -> list[tuple[int, str, int]]:
    """Every third text has an insult of one stem with a changing ending."""
    rows = []
    for i in range(first, first + n):
        words = prose(i, 20 + i % 200).split()
        if i % 3 == 0:
            rng = random.Random(i)
            words[rng.randrange(len(words))] = "grobbl" + rng.choice(["er", "ig", "ung", "haft", "isch", "ling", "o"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows


def test_held_out_texts_are_told_apart(spark, documents, prose):
    labelled = spark.createDataFrame([*texts(prose, 0, 600), (None, None, 1), (3, "x", None)],
                                     "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    new = texts(prose, 9000, 200)
    docs = documents([(i, t) for i, t, _ in new] + [(None, None), (1, ""), (1, prose(9, 150000) + " grobbler")])
    found = toxicity.score_toxicity(docs, model).collect()
    right = sum(r.predicted == label for r, (_, _, label) in zip(found, new))
    assert right >= 190
    assert [r.score for r in found[200:202]] == [0, 0] and found[202].predicted == 1 and found[202].component == "kept"
    assert toxicity.score_toxicity(documents([]), model).count() == 0


def test_one_label_gives_its_share():
    assert toxicity.fit(["a b", "c"], [0, 0]).score(["a b c"])[0] < 0.01
    assert 0 <= toxicity.fit([], []).score(["a b c"])[0] <= 1


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    weights = toxicity.fit(["a b", "c d"] * 4, [0, 1] * 4, steps=1).weights
    weights = {k: v.astype(float) for k, v in weights.items()}
    x, y = rng.normal(size=(5, toxicity.WINDOW, 3)), np.array([0, 1, 1, 0, 1])

    def loss() -> float:
        odds = toxicity.forward(weights, x)[0]
        return float(np.mean(np.log1p(np.exp(odds)) - y * odds))

    for name, slope in toxicity.gradients(weights, x, y).items():
        at = np.unravel_index(int(np.argmax(np.abs(slope))), slope.shape)
        weights[name][at] += 1e-2
        above = loss()
        weights[name][at] -= 2e-2
        assert slope[at] == pytest.approx((above - loss()) / 2e-2, rel=0.05, abs=1e-5)
        weights[name][at] += 1e-2
