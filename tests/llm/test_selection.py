"""Hard negatives, word-model scores and importance resampling against brute force."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from perpflow.llm import hard_negatives, queries, resampling, word_model
from perpflow.llm.common import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Made up for the test: no words, odd white space, other scripts, a very long word.
ODD_TEXTS = [None, "", " \n\t", "One two, ONE two 42x!", "Ünï cödé ÄB привет мир привет мир", "x" * 5000 + " y " + "x" * 5000, "one two\x0bthree\x1ffour"]


def _plain_negatives(rows, percent=80, count=5):
    """``rows``: id, whole-numbered vector, label and whether it asks."""
    out = []
    for n, (i, v, label, asks) in enumerate(rows):
        if not asks:
            continue
        scored = [(-sum(a * b for a, b in zip(v, w, strict=True)), j, m) for m, (j, w, _, _) in enumerate(rows) if len(w) == len(v)]
        for positive, p, _ in sorted(s for s in scored if s[2] != n and rows[s[2]][2] == label)[:count]:
            near = sorted(s for s in scored if rows[s[2]][2] != label and percent * -positive <= 100 * -s[0] <= 100 * -positive)[:count]
            out += [(i, p, k + 1, j, -positive, -s) for k, (s, j, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("size", [3, 64, 100])
def test_score_intervals_hold_every_score(size):
    rng = np.random.default_rng(size)
    rows = np.floor(256 * rng.normal(size=(300, size)) / np.sqrt(size))
    rows[0] = 0
    low, high = hard_negatives.score_intervals(hard_negatives.encode(rows), rows[:40])
    exact = rows[:40] @ rows.T
    assert (low <= exact).all() and (exact <= high).all()
    lengths = np.linalg.norm(rows, axis=1)
    assert np.mean((high - low) / 2 / np.maximum(np.outer(lengths[:40], lengths), 1)) < 0.3


def test_hard_negatives_equal_all_pairs_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 50)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 16))
    made = [(int(i % 190), [float(x) for x in (centres[rng.integers(6)] + 0.4 * rng.normal(size=16)) / 5], int(rng.integers(3))) for i in range(200)]
    made += [(500 + i, made[0][1], i % 3) for i in range(30)]  # copies, with ties in every label
    made += [(600, [1.0, 2.0], 0), (601, [1.0, 2.5], 0), (602, [1.0, 2.2], 1), (603, [0.0] * 16, 1), (604, [-1e12] * 16, 2)]
    odd = [(700, None, 0), (701, [], 0), (702, made[0][1], None), (703, [None] * 16, 0), (704, [math.nan] * 16, 0), (705, [math.inf] * 16, 0), (None, made[0][1], 0)]
    table = spark.createDataFrame([(*r, "x") for r in made + odd], "vec_id long, embedding array<double>, label int, row string")
    got = hard_negatives.mine(table, F.col("vec_id") % 5 == 0).collect()
    rows = [(i, [math.floor(256 * x) for x in v], label, i % 5 == 0) for i, v, label in made]
    assert sorted(map(tuple, got)) == _plain_negatives(rows)
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(table, F.lit(False)).count() == 0


def test_one_gradient_step_follows_the_loss():
    rng = np.random.default_rng(4)
    counts = np.arange(word_model.START) + 1.0
    words = word_model.Vocabulary([], np.zeros(1, int), np.zeros(1, int), counts, counts, 1, 1)
    model, shares = word_model.WordModel.start(words), words.class_log_shares().astype(np.float64)
    for name in ("context", "position", "target", "bias"):
        setattr(model, name, getattr(model, name).astype(np.float64))
    token, last, second = rng.integers(0, word_model.START, (3, 9))
    noise = rng.integers(0, word_model.START, 5)

    def loss() -> float:
        total = 0.0
        for t, a, b in zip(token, last, second, strict=True):
            q = model.context[a] * model.position[0] + model.context[b] * model.position[1]
            odds = lambda c: q @ model.target[c] + model.bias[c, 0] - shares[c] - math.log(len(noise))
            total += math.log1p(math.exp(-odds(t))) + sum(math.log1p(math.exp(odds(c))) for c in noise)
        return total / len(token)

    gradients = word_model.contrast(model, shares, token, last, second, noise)
    for value, gradient, at in zip(model.arrays(), gradients, [(last[0], 2), (1, 3), (noise[1], 1), (token[2], 0)], strict=True):
        before = value[at]
        value[at] = before + 1e-4
        above = loss()
        value[at] = before - 1e-4
        below = loss()
        value[at] = before
        assert gradient[at] == pytest.approx((above - below) / 2e-4, rel=1e-3, abs=1e-6)


def _tokens(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOWER)) if w] + ["\n"]


@pytest.mark.parametrize("frequent", [100_000, 300])
def test_word_scores_count_all_tokens_and_beat_counts_alone(spark, small_dir, frequent):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")
    odd = spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS)], "doc_id long, text string")
    docs = docs.unionByName(odd).withColumn("rare", F.lit(1))
    got = word_model.score_texts(docs, F.col("doc_id") % 4 != 0, frequent=frequent).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    counts = Counter(w for i, t in texts.items() if i % 4 for w in _tokens(t))
    total = sum(counts.values())
    assert len(got) == len(texts)
    for r in got:
        words = _tokens(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
    unseen = [r for r in got if r.doc_id % 4 == 0]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_word_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(1, "a b a c"), (2, "b a d d")], "doc_id long, text string").withColumn("text", F.col("text").cast("binary"))
    counted = word_model.count_words(docs.withColumn("learned", F.lit(True)))
    words = word_model.build_vocabulary(counted)
    model = word_model.train(docs, words)
    scorer = word_model.Scorer(words, model, model.log_totals())
    # After "a", next comes a known word, the end, or an unknown word of any tail class.
    start = scorer.score([b"a"])[0]["shared"][0] + scorer.score([b"a"])[0]["counted"][0]
    ended = start - _log10_next(scorer, [b"a"], word_model.END)
    chances = [_log10_next(scorer, [b"a"], w) for w in words.words]
    unknown = sum(10 ** _class_log10(scorer, b"a", c) for c in range(word_model.HEAD, word_model.START))
    spare = sum(10 ** _class_log10(scorer, b"a", c) for c in range(len(words.words), word_model.HEAD))
    assert math.isfinite(ended) and sum(10**c for c in chances) + unknown + spare == pytest.approx(1, rel=1e-4)


def _class_log10(scorer, word, following):
    last = scorer.vocabulary.look_up([word])[1][0]
    q = scorer.model.predicted(np.array([last]), np.array([word_model.START]))[0]
    return float(q @ scorer.model.target[following] + scorer.model.bias[following, 0] - scorer.totals[last, word_model.START]) / math.log(10)


def _log10_next(scorer, before, word):
    return _class_log10(scorer, before[-1], scorer.vocabulary.look_up([word])[1][0])


def test_no_learned_texts_know_no_words(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in word_model.score_texts(docs, F.lit(False)).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens, got[1].base_score) == (3, 0, 0, 0)
    assert got[None].n_tokens == 1 and math.isfinite(got[1].score)
    assert word_model.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_grams_share_a_slot_only_with_equal_bytes():
    grams = resampling.split_grams([t.encode() if t else None for t in ODD_TEXTS])
    keys = resampling.gram_keys(grams)
    cuts = [grams.cut(i) for i in range(len(keys))]
    assert keys.tolist() == [xxhash.xxh64_intdigest(c) for c in cuts]
    assert resampling.gram_crcs(grams, np.arange(len(cuts))).tolist() == [zlib.crc32(c) for c in cuts]
    for tried in (keys, np.zeros_like(keys)):  # also where all keys collide
        table = resampling.intern_grams(grams, tried)
        assert len({*zip(cuts, table.slot.tolist(), strict=True)}) == len({*cuts}) == len({*table.slot.tolist()})
        assert table.count[table.slot].tolist() == [cuts.count(c) for c in cuts]


def _features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(g.encode()) % 10000 for g in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]


def _plain_resample(docs, target, percent, least):
    docs = [(i, *_features(t)) for i, t in docs]
    s, t = Counter(b for _, _, f in docs for b in f), Counter(b for x in target for b in _features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    rows = []
    for i, words, f in docs:
        weight = sum(map(gain, f)) // len(f) if f else 0
        share = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(share))), None, words])
    open_ = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(open_[: percent * len(open_) // 100]):
        row[4] = rank + 1
    return sorted(tuple(r[:5]) for r in rows)


def test_resampling_equals_a_plain_version(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in read_table(spark, small_dir, "documents").collect()] + [(10**6 + i, t) for i, t in enumerate(ODD_TEXTS)]
    target = [r.text for r in read_table(spark, small_dir, "benchmark").collect()] + [None]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int")
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, least in ((25, 20), (100, 0)):
        got = resampling.resample(docs, texts, percent, least)
        assert sorted(map(tuple, got.collect())) == _plain_resample(rows, target, percent, least)


def test_resampling_without_texts(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, None)], "doc_id long, text string")
    got = resampling.resample(docs, docs.limit(0), percent=100, least_words=3).collect()
    assert sorted((r.doc_id or 0, r.n_features, r["rank"] or 0) for r in got) == [(0, 0, 0), (1, 5, 1), (1, 5, 2)]
    assert resampling.resample(docs.limit(0), docs).count() == 0


def test_queries_hold_out_by_id(spark, small_dir):
    held = {r.doc_id: r.held_out for r in queries.document_word_scores(spark, small_dir).collect()}
    assert all(h == (zlib.crc32(str(i).encode()) % 10 == 0) for i, h in held.items())
