"""From raw documents to token ids: the corpus pipeline.

Each stage takes what its predecessor kept and returns the columns of ``documents``;
the last one returns token ids. Stages are written as Parquet in between, so a lost
executor costs at most the stage that runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.llm import decontamination, language, secrets, sentencepieces, simhash
from perpflow.llm.common import read_table
from perpflow.session import run_folder


def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents in no language, such as null texts and those without letters; fills in missing languages.

    Where no document tells its language, none is filled in.
    """
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(language.has_letters(spark, "text"))
    found = docs.withColumn("_lang", language.identify(spark, model, "text")["lang"]).where(F.col("_lang") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "_lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle_words=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = decontamination.find_passages(docs, read_table(spark, source_dir, "benchmark"), window=10)
    return found.where(F.size("hits") == 0).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Masks secrets in the texts and corrects their lengths; no document is dropped."""
    found = secrets.scan_versions(docs, run_folder(spark, "pipeline-secrets"))
    clean = found.withColumn("text", F.when(F.size("findings") > 0, secrets.redact("text")).otherwise(F.col("text")))
    return clean.withColumn("n_chars", F.when(F.size("findings") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rest = [c for c in docs.columns if c != "text"]
    encoded = docs.select(*rest, "text", sentencepieces.encode_pieces(spark, "text", model_path).alias("e"))
    return encoded.select(*rest, F.col("e.ids").alias("ids"), F.size("e.ids").alias("n_tokens"), F.col("e.decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents`` and returns the encoded corpus."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
