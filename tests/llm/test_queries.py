"""Digests and counts of the corpus jobs against plain Python over a small table with odd rows."""

from __future__ import annotations

import hashlib
import os
import re

import sentencepiece
from pyspark.sql import functions as F

from perpflow.llm import decontamination, hosts, language, queries

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
PASSAGE = "Alpha beta gamma delta epsilon zeta eta theta iota kappa"
#: Made up for the test, credentials included.
TEXTS = [None, "", "  ", f"so {PASSAGE}, lambda", PASSAGE.upper(), "alpha beta", "Password: 'hunter22' AKIA" + "A1" * 10, "token=abc and " + "0f" * 14, "\u6f22\U00030000 x\n y  z", "short item"]


def _documents(spark, folder):
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b", PASSAGE), ("a", PASSAGE), ("c", "Short item"), ("d", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pieces(spark, scratch):
    _documents(spark, scratch)
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = set()
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        want.add((i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids) if ids else "")))
    assert set(map(tuple, queries.document_pieces(spark, scratch).collect())) == want


def test_contamination(spark, scratch):
    _documents(spark, scratch)
    words = lambda text: re.findall(r"[a-z0-9\u0080-\U0010ffff]+", (text or "").lower())
    items = {"a": words(PASSAGE), "b": words(PASSAGE), "c": ["short", "item"]}
    want = set()
    for i, text in enumerate(TEXTS):
        own, hit, found = words(text), set(), []
        for name, item in items.items():
            at = [k for k in range(len(own)) if own[k : k + len(item)] == item]
            hit |= {k + j for k in at for j in range(len(item))}
            found += [name] * bool(at)
        want.add((i, len(own), len(hit), len(found), sha(",".join(found)), bool(hit)))
    assert set(map(tuple, queries.contaminated_documents(spark, scratch).collect())) == want
    assert sum(w[-1] for w in want) == 3


def test_secrets(spark, scratch):
    _documents(spark, scratch)
    got = {r.doc_id: r for r in queries.document_secrets(spark, scratch).collect()}
    assert len(got) == len(TEXTS)
    want = {6: [("assign", 0, 19), ("access", 21, 45)], 7: [("hex", 14, 42)]}
    for i, r in got.items():
        spans = ",".join(f"{k}:{a}:{b}" for k, a, b in want.get(i, []))
        assert (r.spans, r.base_sha256) == (spans, sha(spans))
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[0] == k for s in want.get(i, [])) for k in ("assign", "access", "hex")]


def test_conversations(spark):
    rows = [(1, 0, "user", "Hi\n<|turn|>"), (1, 1, "assistant", None), (1, 2, "assistant", "</s> yes"), (2, 0, "user", "")]
    got = {r.conv_id: r for r in queries.formatted_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    for conv in (1, 2):
        own = [(role, text or "") for c, _, role, text in rows if c == conv]
        trained = "".join(text for role, text in own if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(trained), sha(trained))


def test_columns_with_clashing_names_are_kept(spark):
    extra = ("_found", "_text", "_doc", "_page", "_path", "_host", "lower", "prior")
    odd = spark.range(1).select(F.lit("http://a.com/x one two").alias("text"), *[F.lit(c).alias(c) for c in extra])
    passages = decontamination.find_passages(odd, spark.createDataFrame([("i", "one two")], "item_id string, text string")).first()
    judged = hosts.judge_urls(odd, spark.createDataFrame([("a.com", 0)], "host string, bad int"), url_column="text").first()
    assert len(passages["hits"]) == 2 and judged["verdict"] == "allow"
    assert all(passages[c] == judged[c] == c for c in extra)


def test_letters_of_all_planes(spark):
    texts = spark.createDataFrame([("\U00030000\U00031350",), ("\U0001f600 12",), ("\U000e0041",)], "text string")
    assert [r[0] for r in texts.coalesce(1).select(language.has_letters(spark, "text")).collect()] == [True, False, False]
