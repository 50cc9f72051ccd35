"""Corpus jobs over a folder of tables, each with the settings it runs with in production.

Every job returns one row per row of its table. Long outputs (ids, spans, texts) are
reduced to counts and SHA-256 digests, by which two runs or two engines can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.llm import chat, decontamination, embeddings, language, resampling, secrets, sentencepieces, simhash, toxicity, warc, word_model
from perpflow.llm.common import id_remainder, read_table
from perpflow.session import run_folder


def comma_digest(values: Column) -> Column:
    """Hex SHA-256 of an array's values as text, joined by commas."""
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a third of the labelled ones is held out from learning."""
    docs = read_table(spark, source_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(spark, model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.93 or more within a label."""
    return embeddings.near_duplicate_vectors(read_table(spark, source_dir, "embeddings"), threshold=0.93)


def document_pieces(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, source_dir, "documents")
    encoded = docs.select("doc_id", sentencepieces.encode_pieces(spark, "text", model_path).alias("e"))
    return encoded.select("doc_id", F.size("e.ids").cast("bigint").alias("n_tokens"), comma_digest(F.col("e.ids")).alias("ids_sha256"), F.sha2("e.decoded", 256).alias("decoded_sha256"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in four bits or fewer."""
    groups = simhash.near_duplicate_groups(read_table(spark, source_dir, "documents"), shingle_words=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, scanned through a ledger of its own."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = secrets.scan_versions(docs, run_folder(spark, "secret-ledger")).select("doc_id", "findings")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, source_dir, "benchmark"), window=10)
    hits = F.size("hits").cast("bigint")
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), comma_digest(F.col("items")).alias("items_sha256"), (hits > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages to WARC files and returns what those hold."""
    folder = f"{run_folder(spark, 'warc')}/archive"
    warc.write_archive(read_table(spark, source_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def formatted_turns(rows: DataFrame) -> DataFrame:
    """Formats conversations (``conv_id, turn, role, text``) and returns what the texts hold when read back."""
    texts = chat.format_branches(chat.single_branch(rows))
    trained = chat.trained_text(F.col("formatted"), F.col("loss_turns"))
    read = texts.select(F.col("tree").alias("conv_id"), chat.read_turns(F.col("formatted")).alias("turns"), trained.alias("trained"), F.length("formatted").cast("bigint").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labelled ones is held out from learning."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic").where("toxic is not null").dropDuplicates(["doc_id"])
    held_out = id_remainder("doc_id", 5) == 0
    model = toxicity.learn_toxicity(docs.where(~held_out).join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_word_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document; a tenth of them is held out from learning."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = id_remainder("doc_id", 10) == 0
    return word_model.score_texts(docs, learned=~held_out).withColumn("held_out", held_out).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    return resampling.resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
