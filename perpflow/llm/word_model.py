"""Log-probabilities of texts by a log-bilinear neural word model.

The two words before a token are turned into vectors, weighted by their position and
summed; the product with a token's own vector, plus its bias, is its score. Vectors are
trained by noise-contrastive estimation, which needs no sum over the vocabulary. Scoring
does need it: batched matrix products give that sum for every pair of context classes
once, and then every token's probability is normalised.

Frequent words are classes of their own; the others share classes by how they end, and
within a class follow their counts. So every word, known or not, has a probability, and
all of them sum to one. Counts cover all learned texts and training visits all of them:
each partition trains on its own texts and the results are averaged, round by round.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpflow.llm.common import blocks_of, bound_batches
from perpflow.session import shared_root

#: The end of a text, as a token; no word contains white space.
END = b"\n"
HEAD, TAIL = 512, 512
START = HEAD + TAIL  # the class before the first token
DIMENSIONS = 16
#: Words that make up at least one in so many tokens are looked up in the tasks; there can be no more of them than this.
FREQUENT = 100_000
PRIOR = 0.1
BLOCK_BYTES = 1 << 20
MINIBATCH, NOISE = 1024, 24
#: Distinct words that a task counts before it hands them on.
COUNTED = 500_000


def split_tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space, then the end.

    Words of more than 64 bytes are named by their digest, so that a table of words stays small.
    """
    words = (text or b"").lower().split()
    if words and max(map(len, words)) > 64:
        words = [w if len(w) <= 64 else b" " + hashlib.sha256(w).digest() for w in words]
    words.append(END)
    return words


def tail_class(word: bytes) -> int:
    return HEAD + zlib.crc32(word[-3:]) % TAIL


class Places(dict):
    """Place of each frequent word in the arrays of a vocabulary; -1 for others."""

    def __missing__(self, word: bytes) -> int:
        return -1


@dataclass
class Vocabulary:
    """Frequent words with their classes and counts (and a 0 at the end, for others), the size of each class, and the totals."""

    words: list[bytes]
    classes: np.ndarray
    counts: np.ndarray  # tokens of each frequent word in the learned texts
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    distinct: int

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_places"}

    @property
    def places(self) -> Places:
        if "_places" not in self.__dict__:
            self._places = Places(zip(self.words, range(len(self.words)), strict=True))
        return self._places

    def look_up(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Place and class of each token."""
        place = np.fromiter(map(self.places.__getitem__, tokens), np.int64, len(tokens))
        rare = np.flatnonzero(place < 0)
        classes = self.classes[place]
        classes[rare] = [tail_class(tokens[i]) for i in rare.tolist()]
        return place, classes

    def class_log_shares(self) -> np.ndarray:
        shares = self.class_tokens + PRIOR
        return np.log(shares / shares.sum()).astype(np.float32)


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n, learned`` of ``text`` (binary) and ``learned``: tokens in all texts and in the learned ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {True: Counter(), False: Counter()}

        def flush() -> Iterator[pa.RecordBatch]:
            for learned, own in found.items():
                if own:
                    n = pa.array(own.values(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(own.keys(), pa.binary()), n, n if learned else pa.array(np.zeros(len(own), np.int64))], ["word", "n", "learned"])
                    own.clear()

        for batch in batches:
            for text, learned in zip(batch["text"], batch["learned"].to_pylist(), strict=True):
                found[bool(learned)].update(split_tokens(text.as_py()))
                if sum(map(len, found.values())) > COUNTED:
                    yield from flush()
        yield from flush()

    parts = docs.select("text", "learned").mapInArrow(count, "word binary, n bigint, learned bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))


def build_vocabulary(words: DataFrame, frequent: int = FREQUENT) -> Vocabulary:
    """The driver gets the frequent words, at most ``frequent`` rows, and one row per class."""
    total, tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0)).first()
    top = words.where(F.col("n") * frequent >= total).toPandas()
    top["word"] = top["word"].map(bytes)
    top = top.assign(end=top["word"] == END).sort_values(["end", "learned", "word"], ascending=[False, False, True], ignore_index=True)
    names, counts = top["word"].tolist(), top["learned"].to_numpy(np.int64)
    classes = np.array([*[i if i < HEAD else tail_class(w) for i, w in enumerate(names)], 0])
    sizes = words.where("learned > 0").groupBy((F.crc32(F.substring("word", -3, 3)) % TAIL).alias("tail")).agg(F.sum("learned").alias("tokens"), F.count("*").alias("words")).toPandas()
    class_tokens, class_words = np.zeros(START), np.zeros(START)
    class_tokens[HEAD + sizes["tail"].to_numpy(np.int64)] = sizes["tokens"]
    class_words[HEAD + sizes["tail"].to_numpy(np.int64)] = sizes["words"]
    for i, word in enumerate(names[:HEAD]):  # these were counted with their endings
        class_tokens[tail_class(word)] -= counts[i]
        class_words[tail_class(word)] -= counts[i] > 0
        class_tokens[i] = counts[i]
    return Vocabulary(names, classes, np.append(counts, 0), class_tokens, class_words, tokens, distinct)


@dataclass
class WordModel:
    """Vectors of context classes, weights of the two positions, and vectors and biases of predicted classes."""

    context: np.ndarray
    position: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, vocabulary: Vocabulary, seed: int = 3) -> WordModel:
        """A model that predicts the classes' shares whatever the context."""
        random = np.random.default_rng(seed)
        vectors = random.normal(0, 0.1, (2 * START + 1, DIMENSIONS)).astype(np.float32)
        return cls(vectors[: START + 1], np.ones((2, DIMENSIONS), np.float32), vectors[START + 1 :], vocabulary.class_log_shares()[:, None])

    def arrays(self) -> list[np.ndarray]:
        return [self.context, self.position, self.target, self.bias]

    def predicted(self, last: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.context[last] * self.position[0] + self.context[second] * self.position[1]

    def log_totals(self) -> np.ndarray:
        """For each pair of classes before a token: the logarithm of the sum over all classes that may follow."""
        out = np.empty((START + 1, START + 1), np.float32)
        target, bias = self.target.T, self.bias[:, 0]
        everything = np.arange(START + 1)
        for last in everything:
            scores = self.predicted(np.full(START + 1, last), everything) @ target + bias
            top = scores.max(axis=1)
            scores -= top[:, None]
            out[last] = np.log(np.exp(scores, out=scores).sum(axis=1)) + top
        return out


def _sums(rows: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Sum of the values of equal rows."""
    return np.stack([np.bincount(rows, v, count) for v in values.T], axis=1).astype(np.float32)


def contrast(model: WordModel, shares: np.ndarray, token: np.ndarray, last: np.ndarray, second: np.ndarray, noise: np.ndarray) -> list[np.ndarray]:
    """Gradients of one minibatch's mean loss: tell each token from the ``noise`` classes, drawn by ``shares`` (logarithms)."""
    q, scale = model.predicted(last, second), np.float32(np.log(len(noise)))
    own = 1 / (1 + np.exp(-np.clip(np.einsum("ij,ij->i", q, model.target[token]) + model.bias[token, 0] - shares[token] - scale, -30, 30))) - 1
    other = 1 / (1 + np.exp(-np.clip(q @ model.target[noise].T + model.bias[noise, 0] - shares[noise] - scale, -30, 30)))
    pull = own[:, None] * model.target[token] + other @ model.target[noise]
    context = _sums(last, pull * model.position[0], START + 1) + _sums(second, pull * model.position[1], START + 1)
    position = np.stack([(pull * model.context[last]).sum(axis=0), (pull * model.context[second]).sum(axis=0)])
    target = _sums(token, own[:, None] * q, START) + _sums(noise, other.T @ q, START)
    bias = _sums(token, own[:, None], START) + _sums(noise, other.sum(axis=0)[:, None], START)
    return [g / np.float32(len(token)) for g in (context, position, target, bias)]


def chains(classes: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of every token of some texts, and those of the two tokens before it."""
    padded = [np.concatenate(([START, START], c)) for c in classes]
    joined = np.concatenate(padded) if padded else np.full(2, START)
    at = np.flatnonzero(joined != START)
    return joined[at], joined[at - 1], joined[at - 2]


def train_on(model: WordModel, shares: np.ndarray, tokens: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float, seed: int = 5) -> int:
    """Trains a model in place (Adagrad) on blocks of token classes with their contexts; returns the number of tokens."""
    random, seen = np.random.default_rng(seed), 0
    squares = [np.full(a.shape, 1e-6, np.float32) for a in model.arrays()]
    sums = np.cumsum(np.exp(shares, dtype=np.float64))
    for token, last, second in tokens:
        order = random.permutation(len(token))
        seen += len(token)
        for i in range(0, len(order), MINIBATCH):
            at = order[i : i + MINIBATCH]
            noise = np.minimum(np.searchsorted(sums, random.random(NOISE) * sums[-1]), START - 1)
            for value, square, gradient in zip(model.arrays(), squares, contrast(model, shares, token[at], last[at], second[at], noise), strict=True):
                square += gradient * gradient
                value -= np.float32(rate) * gradient / np.sqrt(square)
    return seen


def train(texts: DataFrame, vocabulary: Vocabulary, rounds: int = 1, rate: float = 0.05) -> WordModel:
    """Trains on every text (``text``, binary), ``rounds`` times, from the average of the last round's partitions.

    The average is taken where the results are, so the driver gets one row per vector and round.
    """
    sc = texts.sparkSession.sparkContext
    known, model = sc.broadcast(vocabulary), WordModel.start(vocabulary)
    widths = [a.shape for a in model.arrays()]
    columns = [f"v{i}" for i in range(DIMENSIONS)]
    for round_ in range(rounds):
        begun = sc.broadcast(model)

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
            words, own = known.value, WordModel(*(a.copy() for a in begun.value.arrays()))

            def blocks() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
                for batch in batches:
                    rows = batch["text"].tolist()
                    for lo, hi in blocks_of([t or b"" for t in rows], BLOCK_BYTES):
                        yield chains(words.look_up(split_tokens(t))[1] for t in rows[lo:hi])

            if seen := train_on(own, words.class_log_shares(), blocks(), rate / (round_ + 1)):
                values = np.concatenate([np.pad(a, ((0, 0), (0, DIMENSIONS - a.shape[1]))) for a in own.arrays()])
                yield pd.DataFrame(values * seen, columns=columns).assign(place=np.arange(len(values)), seen=seen)

        parts = texts.select("text").mapInPandas(fit, ", ".join(f"{c} double" for c in columns) + ", place int, seen bigint")
        found = parts.groupBy("place").agg(*[(F.sum(c) / F.sum("seen")).alias(c) for c in columns]).toPandas().sort_values("place")
        begun.unpersist()
        if len(found):
            cuts = np.cumsum([rows for rows, _ in widths])[:-1]
            model = WordModel(*(a[:, : shape[1]] for a, shape in zip(np.split(found[columns].to_numpy(np.float32), cuts), widths, strict=True)))
    return model


@dataclass
class Scorer:
    """A vocabulary and model ready to score tokens."""

    vocabulary: Vocabulary
    model: WordModel
    totals: np.ndarray

    def score(self, texts: list[bytes | None]) -> tuple[pd.DataFrame, list[list[bytes]]]:
        """Tokens, known ones and log10 probability of each text, but for the counts of its rare words, which are listed.

        ``counted`` is the sum of log10 (count + prior) of the frequent words; ``shared`` is all that the neural model adds.
        """
        v, m = self.vocabulary, self.model
        tokens = [split_tokens(t) for t in texts]
        found = [v.look_up(t) for t in tokens]
        sizes = np.array([len(t) for t in tokens])
        text = np.repeat(np.arange(len(texts)), sizes)
        place = np.concatenate([p for p, _ in found])
        token, last, second = chains(c for _, c in found)
        score = np.einsum("ij,ij->i", m.predicted(last, second), m.target[token]) + m.bias[token, 0] - self.totals[last, second]
        within = np.append(np.zeros(HEAD), np.log(v.class_tokens[HEAD:] + PRIOR * (v.class_words[HEAD:] + 1)))
        score -= within[token]
        counts = v.counts[place]
        logs = np.log10(v.counts + PRIOR)[place]
        frequent = place >= 0
        counted = np.bincount(text, np.where(frequent, logs, 0), len(texts))
        shared = np.bincount(text, score, len(texts)) / np.log(10) - np.bincount(text, np.where(token < HEAD, logs, 0), len(texts))
        known = np.bincount(text, frequent & (counts > 0), len(texts)).astype(np.int64)
        rare: list[list[bytes]] = [[] for _ in texts]
        at = np.flatnonzero(~frequent)
        first = np.cumsum(sizes) - sizes
        for t, i in zip(text[at].tolist(), (at - first[text[at]]).tolist(), strict=True):
            rare[t].append(tokens[t][i])
        return pd.DataFrame({"n_tokens": sizes.astype(np.int64), "known": known, "counted": counted, "shared": shared}), rare


def score_texts(docs: DataFrame, learned: Column, id_column: str = "doc_id", text_column: str = "text", frequent: int = FREQUENT, rounds: int = 1) -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score``: one row per document.

    The model learns from the texts where ``learned`` is true. ``score`` is its log10
    probability of the text and its end; ``base_score`` is that of the words' smoothed
    counts alone. Null and empty texts are the end alone, very long ones count whole, and
    repeated rows are scored each. Without learned texts, no token is known. Other
    columns are ignored.

    Words too rare for the tasks' table meet their counts in a join. Each of them is one
    in ``frequent`` tokens at most, so no key of that join is large.
    """
    spark = docs.sparkSession
    shared_root(spark)
    bound_batches(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))
    words = count_words(rows).checkpoint()
    vocabulary = build_vocabulary(words, frequent)
    model = train(rows.where("learned"), vocabulary, rounds)
    scorer = spark.sparkContext.broadcast(Scorer(vocabulary, model, model.log_totals()))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for lo, hi in blocks_of([t or b"" for t in texts], BLOCK_BYTES):
                found, rare = scorer.value.score(texts[lo:hi])
                yield found.assign(id=batch["id"].to_numpy()[lo:hi], rare=rare)

    id_type = rows.schema["id"].dataType.simpleString()
    scored = rows.select("id", "text").mapInPandas(score, f"id {id_type}, n_tokens bigint, known bigint, counted double, shared double, rare array<binary>")
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("row", F.explode("rare").alias("word")).join(words.select("word", "learned"), "word")
    more = rare.groupBy("row").agg(F.count_if(F.col("learned") > 0).alias("more_known"), F.sum(F.log10(F.col("learned") + PRIOR)).alias("more_counted"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    counted = F.col("counted") + zero("more_counted")
    return scored.drop("rare").join(more, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("known") + zero("more_known")).alias("n_known"), F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(vocabulary.tokens + PRIOR * (vocabulary.distinct + 1)))).alias("base_score"), (counted + F.col("shared")).alias("score"),
    )
