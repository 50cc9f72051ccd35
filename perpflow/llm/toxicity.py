"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is the average of the vectors of its character n-grams and of the whole word,
so an unseen misspelling shares most of its vector with the word it comes from. Vectors
of a few neighbouring words are averaged and classified; a text is as toxic as its worst
passage, however long it is. Vectors and softmax weights are trained together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.llm.common import blocks_of, bound_batches, sampled_share
from perpflow.llm.language import BLOCK_CHARS, split_words

BITS = 18
ORDERS = (3, 4, 5)
PASSAGE_WORDS = 3
#: Distinct words whose subwords are expanded at a time in training.
WORD_BLOCK = 1 << 15


@dataclass
class Bags:
    """Words of some texts in order: their text, a 32-bit key, and their subword buckets, one after another."""

    text: np.ndarray
    key: np.ndarray
    grams: np.ndarray
    first: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.first, len(self.grams)))


def subword_bags(texts: list[str]) -> Bags:
    """Buckets below 2**BITS are n-grams; the next 2**BITS are whole words."""
    w = split_words(texts, ORDERS, BITS)
    if not len(w.first):
        return Bags(w.text, np.zeros(0, np.uint32), np.zeros(0, np.int32), w.first)
    mixed = (w.grams.astype(np.uint32) ^ np.uint32(0x5BD1E995)) * np.uint32(0x9E3779B1)
    key = np.add.reduceat(mixed ^ (mixed >> np.uint32(15)), w.first, dtype=np.uint32)
    whole = (1 << BITS) + ((key * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS)).astype(np.int32)
    return Bags(w.text, key, np.insert(w.grams, w.first, whole), w.first + np.arange(len(w.first)))


def passage_scores(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Mean of each word and up to ``PASSAGE_WORDS - 1`` words that follow it in its text."""
    total, n = words.astype(np.float64), np.ones(len(words))
    for k in range(1, PASSAGE_WORDS):
        same = text[k:] == text[:-k]
        total[:-k] += np.where(same, words[k:], 0)
        n[:-k] += same
    return total / n


@dataclass
class ToxicityModel:
    """What is left of the vectors after the softmax: each bucket's share of the class score, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; one without words has that of the bias alone."""
        texts = [t or "" for t in texts]
        worst = np.zeros(len(texts))
        for lo, hi in blocks_of(texts, BLOCK_CHARS):
            b = subword_bags(texts[lo:hi])
            if len(b.first):
                passages = passage_scores(np.add.reduceat(self.weights[b.grams], b.first) / b.sizes, b.text)
                begins = np.flatnonzero(np.append(True, b.text[1:] != b.text[:-1]))
                worst[b.text[begins] + lo] = np.maximum.reduceat(passages, begins)
        return 1 / (1 + np.exp(-np.clip(worst + self.bias, -50, 50)))


def _distinct_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and word number of each word, and the buckets of the distinct words with where they begin."""
    text, keys, grams, sizes, known = [], [], [], [], np.zeros(0, np.uint32)
    for lo, hi in blocks_of(texts, BLOCK_CHARS):
        b = subword_bags(texts[lo:hi])
        text.append((b.text + lo).astype(np.int32))
        keys.append(b.key)
        own, at = np.unique(b.key, return_index=True)
        new = ~np.isin(own, known, assume_unique=True)
        known = np.concatenate((known, own[new]))
        n = b.sizes[at[new]]
        place = np.repeat(b.first[at[new]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        grams.append(b.grams[place])
        sizes.append(n)
    order = np.argsort(known)
    word = order[np.searchsorted(known, np.concatenate(keys), sorter=order)].astype(np.int32)
    n = np.concatenate(sizes)
    return np.concatenate(text), word, np.concatenate(grams), np.cumsum(n) - n


def _word_blocks(grams: np.ndarray, first: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Blocks of distinct words: their place, their subwords, and where each word's begin in those."""
    for lo in range(0, len(first), WORD_BLOCK):
        own = slice(lo, min(lo + WORD_BLOCK, len(first)))
        end = first[own.stop] if own.stop < len(first) else len(grams)
        yield own, grams[first[lo] : end], first[own] - first[lo]


def word_scores(shares: np.ndarray, grams: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mean share of each distinct word's subwords."""
    return np.concatenate([np.add.reduceat(shares[g], f) for _, g, f in _word_blocks(grams, first)]) / sizes


def subword_pulls(by_word: np.ndarray, grams: np.ndarray, first: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """What each subword gets when every word hands its pull on in equal parts."""
    total, each = np.zeros(count), by_word / sizes
    for own, g, _ in _word_blocks(grams, first):
        total += np.bincount(g, np.repeat(each[own], sizes[own]), count)
    return total


def train(texts: list[str], toxic: np.ndarray, dimensions: int = 8, rounds: int = 40, rate: float = 0.1, seed: int = 7) -> ToxicityModel:
    """Fits vectors and softmax together by gradient descent (Adam) on whole texts.

    A text's score weighs its passages by how toxic they look, first evenly and in
    the end the worst one alone, so a label finds the passage that it is due to.
    """
    texts, toxic = [t or "" for t in texts], np.asarray(toxic, np.float64)
    text, word, grams, first = _distinct_words(texts)
    sizes = np.diff(np.append(first, len(grams)))
    begins = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    present = text[begins]
    lengths = np.diff(np.append(begins, len(text)))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (2 << BITS, dimensions)).astype(np.float32)
    softmax = np.stack([-np.ones(dimensions), np.ones(dimensions)], axis=1) * 0.5
    bias, moments = 0.0, [[0.0, 0.0] for _ in range(3)]
    truth = toxic[present]
    for t in range(1, rounds + 1):
        direction = softmax[:, 1] - softmax[:, 0]
        words = word_scores(vectors @ direction.astype(np.float32), grams, first, sizes)
        z = passage_scores(words[word], text)
        top = np.maximum.reduceat(z, begins)
        share = np.exp(np.minimum(20.0, 0.5 * t) * (z - np.repeat(top, lengths)))
        share /= np.repeat(np.add.reduceat(share, begins), lengths)
        error = 1 / (1 + np.exp(-np.clip(np.add.reduceat(share * z, begins) + bias, -50, 50))) - truth
        pull = share * np.repeat(error, lengths) / len(truth)
        by_word = np.zeros(len(word))
        for k in range(PASSAGE_WORDS):
            same = text[k:] == text[: len(text) - k]
            by_word[k:] += np.where(same, pull[: len(text) - k], 0) / PASSAGE_WORDS
        by_gram = subword_pulls(np.bincount(word, by_word, len(first)), grams, first, sizes, len(vectors))
        slope = by_gram @ vectors
        gradients = [by_gram[:, None].astype(np.float32) * direction.astype(np.float32), np.stack([-slope, slope], axis=1), error.mean()]
        steps = []
        for m, g in zip(moments, gradients, strict=True):
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
            steps.append(rate * (m[0] / (1 - 0.9**t)) / (np.sqrt(m[1] / (1 - 0.99**t)) + 1e-5))
        vectors, softmax, bias = vectors - steps[0], softmax - steps[1], bias - float(steps[2])
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), bias)


def same_for_all(sizes: dict[int, int]) -> ToxicityModel:
    """Gives every text the share of toxic ones among those counted."""
    return ToxicityModel(np.zeros(2 << BITS, np.float32), float(np.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5))))


def learn_toxicity(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", texts_per_class: int = 1200, characters: int = 30_000_000) -> ToxicityModel:
    """Trains on up to about ``texts_per_class`` toxic and twice as many clean texts, drawn by a hash of the text.

    Only this sample reaches the driver. It holds whole texts; where they have more than
    ``characters`` together, the longest are left out. Rows with a null text or label are left out.
    Without texts of both classes in the sample, every text gets the share of toxic ones.
    """
    rows = labelled.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull()).select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("toxic"))
    sizes = {r[0]: r[1] for r in rows.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return same_for_all(sizes)
    drawn = rows.where((F.col("toxic") == 1) & sampled_share(sizes[1], texts_per_class, F.col("text")) | (F.col("toxic") == 0) & sampled_share(sizes[0], 2 * texts_per_class, F.col("text")))
    lengths = np.sort(drawn.select(F.length("text").alias("n")).toPandas()["n"].to_numpy(np.int64))
    if lengths.sum() > characters:
        drawn = drawn.where(F.length("text") < int(lengths[np.cumsum(lengths) > characters][0]))
    drawn = drawn.toPandas()
    if drawn["toxic"].nunique() < 2:
        return same_for_all(sizes)
    return train(drawn["text"].tolist(), drawn["toxic"].to_numpy())


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column | str) -> Column:
    """The score of a text column, 0 to 1; null counts as empty."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return score(text)
