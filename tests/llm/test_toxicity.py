"""Training steps, sample bounds and held-out accuracy of toxicity scores."""

from __future__ import annotations

import numpy as np
import pytest

from perpflow.llm import toxicity


def made_up_texts(count: int, seed: int) -> list[tuple[str, int]]:
    """Made up for the test: syllable words; every third text holds an invented insult, often misspelt."""
    rng = np.random.default_rng(seed)
    syllables = ["ba", "ne", "ti", "lo", "ru", "sha", "mon", "per"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 4)))
    out = []
    for i in range(count):
        words = [word() for _ in range(rng.integers(5, 60))]
        if i % 3 == 0:
            insult = list("vrazzgoblik")
            insult[rng.integers(len(insult))] = "x"
            words.insert(int(rng.integers(len(words))), "".join(insult))
        out.append((" ".join(words), int(i % 3 == 0)))
    return out


def test_steps_in_blocks_equal_plain_sums(monkeypatch):
    monkeypatch.setattr(toxicity, "WORD_BLOCK", 3)
    words = [[5, 1], [2], [1, 1, 7], [0, 3], [4, 4, 4, 6], [2, 5], [7]]
    grams, sizes = np.concatenate(words), np.array([len(w) for w in words])
    first = np.cumsum(sizes) - sizes
    shares, pulls = np.arange(8) / 4, np.arange(7) - 2.5
    assert toxicity.word_scores(shares, grams, first, sizes) == pytest.approx([np.mean([shares[g] for g in w]) for w in words])
    plain = np.zeros(8)
    for w, pull in zip(words, pulls, strict=True):
        for g in w:
            plain[g] += pull / len(w)
    assert toxicity.subword_pulls(pulls, grams, first, sizes, 8) == pytest.approx(plain)


def test_unseen_misspellings_are_found(spark):
    learned = spark.createDataFrame(made_up_texts(600, 1), "text string, toxic int")
    model = toxicity.learn_toxicity(learned)
    texts, truth = zip(*made_up_texts(300, 2), strict=True)
    found = model.score(list(texts)) >= 0.5
    assert (found == np.array(truth, bool)).mean() > 0.97


def test_the_longest_texts_stay_out_of_a_bounded_sample(spark, monkeypatch):
    rows = made_up_texts(30, 3) + [("long " * 50_000, 0), (None, 1), ("", None)]
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: seen.extend(texts))
    toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"), characters=100_000)
    assert sorted(seen) == sorted(t for t, _ in rows[:30])
    spared = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"), characters=1)
    assert spared.score(["any"])[0] == pytest.approx(10.5 / 32)
