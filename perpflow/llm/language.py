"""Language identification of mixed-language text.

A text is cut into words (runs of letters). The script of a word leaves only the
languages that are written in it, and hashed character n-grams score the word for
each of those. Viterbi then labels the whole word sequence at once: changing the
language between two words costs a penalty, so a foreign name does not split a
sentence while a foreign sentence becomes a span of its own.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.llm.common import blocks_of, bound_batches, sampled_share

UNDETERMINED = "und"
BUCKETS = 1 << 16
ORDERS = (2, 3, 4)
#: Characters whose n-grams, and whose word scores, are held at a time.
BLOCK_CHARS = 1 << 18
BATCH_CHARS = 1 << 21
SMOOTHING = 0.5
#: First code points of script ranges and their scripts; letters elsewhere belong to script 0.
SCRIPTS = (
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"),
)
SCRIPT_NAMES = ("other", "latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "devanagari", "indic", "thai", "georgian", "hangul", "kana", "han")
#: No letters are assigned from here on.
LAST_PLANE = 0x40000


@functools.cache
def _letters() -> np.ndarray:
    """For each code point: 0 for no letter, else 1 + the number of its script."""
    found = np.array([unicodedata.category(chr(i))[0] == "L" for i in range(LAST_PLANE)])
    firsts, names = zip(*SCRIPTS, strict=True)
    script = np.array([0, *[SCRIPT_NAMES.index(n) for n in names]])[np.searchsorted(firsts, np.arange(len(found)), "right")]
    return np.where(found, script + 1, 0).astype(np.uint8)


@dataclass
class Words:
    """Words of some texts in order: the text each is from, its letters, script and place in the text."""

    text: np.ndarray
    length: np.ndarray
    script: np.ndarray
    start: np.ndarray
    grams: np.ndarray  # n-gram buckets of all words, one after another
    first: np.ndarray  # where each word's n-grams begin


def _lower(text: str) -> str:
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) != 1 else c.lower() for c in text)


def split_words(texts: list[str], orders: tuple[int, ...] = ORDERS, bits: int = 16) -> Words:
    """The words of lower-cased texts with their n-grams of some orders, edges included, hashed to ``bits`` bits."""
    joined = "\n" + "".join(_lower(t) + "\n" for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _letters()[np.minimum(codes, LAST_PLANE - 1)]
    letter = kind > 0
    edge = np.diff(letter.view(np.int8))
    starts, ends = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
    text_starts = np.cumsum([1, *[len(t) + 1 for t in texts]])
    text = np.searchsorted(text_starts, starts, "right") - 1
    # Non-letters count as one and the same edge sign; an n-gram lies in a word when it ends in it or just behind it.
    signs = np.where(letter, codes, 0).astype(np.uint32)
    in_word = letter.copy()
    in_word[ends] = True
    at = np.flatnonzero(in_word)
    grams = np.empty((len(at), len(orders)), np.int32)
    value = signs[at].copy()
    for back in range(1, max(orders)):
        value = value * np.uint32(0x01000193) ^ np.where(at >= back, signs[np.maximum(at - back, 0)], 0).astype(np.uint32)
        if back + 1 in orders:
            grams[:, orders.index(back + 1)] = ((value * np.uint32(0x9E3779B1)) ^ np.uint32(back * 0x85EB)) >> np.uint32(32 - bits)
    first = np.searchsorted(at, starts) * len(orders)
    return Words(text, ends - starts, kind[starts] - 1, starts - text_starts[text], grams.reshape(-1), first)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log-probability of each n-gram bucket by language, less the mean of the languages
    scripts: np.ndarray  # by script and language: whether the language is written in it

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.first):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.weights[words.grams], words.first, axis=0)
        allowed = self.scripts[words.script]
        return np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, np.float32(-1e4))


def viterbi(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word, over whole texts; ``text`` numbers the words' texts in ascending order.

    All texts advance together, one word at a time, so the time taken is that of the longest one.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    firsts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    lengths = np.diff(np.append(firsts, len(text)))
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # texts with more than t words
    own = np.arange(scores.shape[1], dtype=np.uint8)
    came = np.empty(scores.shape, np.uint8)
    total = np.zeros((len(firsts), scores.shape[1]), np.float32)
    for t, n in enumerate(active.tolist()):
        at, now = firsts[:n] + t, total[:n]
        best = now.argmax(axis=1)
        moved = now[np.arange(n), best][:, None] - penalty
        came[at] = np.where(now >= moved, own, best[:, None])
        now[:] = np.maximum(now, moved) + scores[at]
    labels, state = np.empty(len(text), np.int64), total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = firsts[:n] + t
        labels[at] = state[:n]
        state[:n] = came[at, state[:n]]
    return labels


def label_texts(model: LanguageModel, texts: list[str | None], penalty: float) -> pd.DataFrame:
    """For each text: ``lang``, ``score`` (share of its letters labelled so) and ``spans`` of one language each."""
    if not model.languages:
        return pd.DataFrame({"lang": UNDETERMINED, "score": 0.0, "spans": [[] for _ in texts]})
    texts = [t or "" for t in texts]
    parts = []
    for lo, hi in blocks_of(texts, BLOCK_CHARS):
        w = split_words(texts[lo:hi])
        parts.append((w.text + lo, w.length, w.start, model.word_scores(w)))
    text, length, start, scores = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 3 + (np.zeros((0, len(model.languages)), np.float32),)
    label = viterbi(scores, text, penalty)
    letters = np.bincount(text * len(model.languages) + label, length, len(texts) * len(model.languages)).reshape(len(texts), -1)
    total = letters.sum(axis=1)
    out = pd.DataFrame({"lang": [model.languages[i] if n else UNDETERMINED for i, n in zip(letters.argmax(axis=1), total, strict=True)], "score": letters.max(axis=1, initial=0) / np.maximum(total, 1)})
    new = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (label[1:] != label[:-1])))) if len(text) else np.zeros(0, np.int64)
    last = np.append(new[1:], len(text)) - 1
    spans: list[list[dict]] = [[] for _ in texts]
    for t, a, b, k in zip(text[new].tolist(), start[new].tolist(), (start[last] + length[last]).tolist() if len(new) else [], label[new].tolist(), strict=True):
        spans[t].append({"start": a, "end": b, "lang": model.languages[k]})
    out["spans"] = spans
    return out


def learn_languages(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang", texts_per_language: int = 3000) -> LanguageModel:
    """Fits n-gram and script statistics on up to about ``texts_per_language`` texts of each language.

    The sample is drawn by a hash of the text. Rows without text or language are
    left out. Counting runs where the texts are; the driver gets one row per
    language and n-gram bucket that occurs. Without any labelled text, the model
    knows no language and finds every text undetermined.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang_column).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool))
    wanted = F.lit(False)
    for lang, n in sizes.items():
        wanted = wanted | ((F.col(lang_column) == lang) & sampled_share(n, texts_per_language, F.col(text_column)))
    sample = rows.where(wanted).select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    counted = sample.mapInPandas(_count_grams, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(sizes)
    code = counted["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    counts = np.zeros((len(languages), BUCKETS + len(SCRIPT_NAMES)))
    np.add.at(counts, (code, counted["bucket"].to_numpy(np.int64)), counted["n"].to_numpy(np.float64))
    grams, scripts = counts[:, :BUCKETS] + SMOOTHING, counts[:, BUCKETS:]
    logs = np.log(grams / grams.sum(axis=1, keepdims=True))
    return LanguageModel(languages, (logs - logs.mean(axis=0)).T.astype(np.float32).copy(), (scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)).T.copy())


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram counts by language; buckets from ``BUCKETS`` on hold the letters of each script."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            own = totals.setdefault(lang, np.zeros(BUCKETS + len(SCRIPT_NAMES), np.int64))
            texts = texts.tolist()
            for lo, hi in blocks_of(texts, BLOCK_CHARS):
                w = split_words(texts[lo:hi])
                own[:BUCKETS] += np.bincount(w.grams, minlength=BUCKETS)
                own[BUCKETS:] += np.bincount(w.script, w.length, len(SCRIPT_NAMES)).astype(np.int64)
    for lang, own in totals.items():
        at = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "bucket": at.astype(np.int32), "n": own[at]})


def has_letters(spark: SparkSession, text: Column | str) -> Column:
    """Whether a text has a letter, and so a language; false for null."""
    bound_batches(spark)

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        kind = _letters()
        return pd.Series([any(kind[min(ord(c), len(kind) - 1)] for c in t) for t in texts.fillna("")], dtype=bool)

    return found(text)


def identify(spark: SparkSession, model: LanguageModel, text: Column | str, penalty: float = 12.0) -> Column:
    """``struct<lang, score, spans>`` of a text column.

    ``lang`` holds the most letters and ``score`` is their share, 0 to 1. A null
    text or one without letters is ``und`` with score 0 and no spans. Span ends
    are exclusive and count code points. A word in a script that no language was
    learned in is scored for all of them.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, spans array<struct<start: int, end: int, lang: string>>")
    def languages(texts: pd.Series) -> pd.DataFrame:
        rows = texts.fillna("").tolist()
        parts = [label_texts(shared.value, rows[lo:hi], penalty) for lo, hi in blocks_of(rows, BATCH_CHARS)]
        return pd.concat(parts, ignore_index=True) if parts else label_texts(shared.value, [], penalty)

    return languages(text)

