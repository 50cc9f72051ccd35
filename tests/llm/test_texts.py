"""Languages, tokens, benchmark passages and toxicity of texts."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from perpflow.llm import decontamination, language, sentencepieces, toxicity
from perpflow.llm.common import id_remainder, read_table

ENGLISH = "the cat sat on the mat and then it was there with the other cats"
GERMAN = "der hund ist nicht mit dem ball und sie schreiben noch einen brief"
RUSSIAN = "это письмо было написано вчера вечером"


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(t, lang) for t, lang in ((ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru")) for _ in range(3)] + [(None, "en"), ("x", None)]
    return language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_mixed_text_is_cut_into_spans(languages):
    text = f"{ENGLISH}. {GERMAN}! {RUSSIAN}"
    spans = language.label_texts(languages, [text], 5.0)["spans"][0]
    assert [s["lang"] for s in spans] == ["en", "de", "ru"]
    assert [text[s["start"] : s["end"]] for s in spans] == [ENGLISH, GERMAN, RUSSIAN]


def test_languages_of_odd_rows(spark, languages):
    rows = [(1, None), (2, ""), (3, "12 % -- 3"), (4, "письмо"), (5, "字"), (6, ENGLISH * 3000), (6, ENGLISH)]
    got = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", language.identify(spark, languages, "text").alias("p")).select("doc_id", "p.lang", "p.score").collect()
    assert [r.lang for r in got[:4]] == ["und", "und", "und", "ru"]
    assert got[4].lang in languages.languages
    assert [(r.lang, r.score) for r in got[5:]] == [("en", 1.0), ("en", 1.0)]


def test_no_labelled_text_means_no_language(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = language.learn_languages(empty)
    assert language.label_texts(model, ["some text"], 1.0)["lang"].tolist() == ["und"]
    assert empty.select(language.identify(spark, model, "text")).count() == 0


def test_viterbi_equals_search_over_all_labelings():
    rng = np.random.default_rng(3)
    text = np.repeat([0, 1, 3], [5, 1, 4])
    scores = rng.normal(size=(10, 3)).astype(np.float32)
    got = language.viterbi(scores, text, 0.7)
    for t in (0, 1, 3):
        own, labels = scores[text == t], got[text == t]
        worth = lambda path, own=own: sum(own[i, k] for i, k in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:], strict=False))
        best = max(worth(p) for p in np.ndindex(*[3] * len(own)))
        assert worth(labels) == pytest.approx(best, abs=1e-5)


def test_held_out_languages(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    model = language.learn_languages(docs.where(~held_out))
    judged = docs.where(held_out & F.col("lang").isNotNull()).select((F.col("lang") == language.identify(spark, model, "text")["lang"]).cast("int").alias("right"))
    assert judged.agg(F.avg("right")).first()[0] > 0.97


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.mark.parametrize("table_rows", [200_000, 3])
def test_chunks_give_the_librarys_ids(model_path, table_rows):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    with open(model_path, "rb") as file:
        encoder = sentencepieces.Encoder(file.read(), table_rows)
    assert encoder.splits
    texts = ["", " ", "  ", "\n", "a\n b", "a \nb\n\nc", "▁x▁▁y\n▁", " lead", "trail ", "\t tab\r\nx", "é̀ 𝔘n日本 語\0x", "<s></s><unk> a<0x0A>", "x" * 5000, "a    b  \n\n   c", "the the\nthe"]
    for text in texts + texts[::-1]:
        ids, decoded = encoder.encode(text)
        assert ids.tolist() == library.encode(text)
        assert decoded == (library.decode(library.encode(text)) if text else "")


def test_pieces_of_documents(spark, odd_dir, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for row in read_table(spark, odd_dir, "documents").select("text", sentencepieces.encode_pieces(spark, "text", model_path).alias("e")).collect():
        assert row.e.ids == library.encode(row.text or "")
        assert row.e.decoded == (row.text or "")


def _passages(text, items, size):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hits, found = words(text), set(), set()
    for item, item_text in items:
        parts = words(item_text)
        for k in range(max(1, len(parts) - size + 1)) if parts else ():
            window = parts[k : k + size]
            for i in range(len(own) - len(window) + 1):
                if own[i : i + len(window)] == window:
                    hits |= set(range(i, i + len(window)))
                    found |= {str(item)} - {"None"}
    return len(own), sorted(hits), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 10])
def test_passages_equal_word_by_word_search(spark, block_bytes):
    items = [(1, "one Two three four five"), (2, "of"), (3, "über den, BERG und"), (4, "x"), (4, None), (None, "in the"), (5, "three four five six"), (5, "three four five six"), (10, "--")]
    texts = ["One two, three! four five six", "three four", "Über den Berg - und in  the x", "of", "", None, "ofof of", "one two three " * 3000 + "four", "x x x"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    found = decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string"), window=3, block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, sorted(r.hits), r["items"]) for r in found.collect()}
    assert got == {i: _passages(t, items, 3) for i, t in enumerate(texts)}


def test_no_benchmark_hits_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = decontamination.find_passages(docs, spark.createDataFrame([], "item_id long, text string")).first()
    assert (row.n_words, row.hits, row["items"]) == (2, [], [])


def test_misspelt_words_share_their_subwords():
    # Insults are made up for the test.
    rng = np.random.default_rng(1)
    words = ["table", "river", "green", "walking", "paper", "seven", "music", "window", "garden", "bread"]
    texts = [" ".join(rng.choice(words, rng.integers(5, 300))) for _ in range(300)]
    toxic = np.arange(300) % 3 == 0
    texts = [f"{t} you blockhead {t}" if bad else t for t, bad in zip(texts, toxic, strict=True)]
    model = toxicity.train(texts, toxic)
    assert ((model.score(texts) >= 0.5) == toxic).all()
    low, high = model.score(["green river " * 2000, "green river " * 2000 + "blockheads"])
    assert low < 0.5 <= high
    assert model.score([None, "", "!"]).tolist() == [model.score([""])[0]] * 3


def test_toxicity_without_both_classes(spark):
    one = spark.createDataFrame([("a", 0), ("b", 0), (None, 1), ("c", None)], "text string, toxic int")
    assert toxicity.learn_toxicity(one).score(["a"])[0] < 0.5


def test_toxicity_learns_from_all_of_a_modest_table(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic: toxic)
    table = spark.range(3600).select(F.concat(F.lit("text "), F.col("id").cast("string")).alias("text"), (F.col("id") % 3 == 0).cast("int").alias("toxic"))
    toxic = toxicity.learn_toxicity(table)
    assert (toxic.sum(), len(toxic)) == (1200, 3600)
