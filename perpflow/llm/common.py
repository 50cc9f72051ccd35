"""Readers and small helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.session import table_path


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table of the corpus, with the columns it was stored with."""
    return spark.read.parquet(table_path(source_dir, name))


def bound_batches(spark: SparkSession, rows: int = 500) -> None:
    """Sends texts to Python workers in Arrow batches of ``rows``, unless the session has a setting of its own.

    Spark's default of 10,000 rows is meant for numbers. That many texts take tens of
    MB, which the executor and its workers hold several times over.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, str(rows))


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of an id's decimal text modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % divisor


def sampled_share(total: int, wanted: int, *key: Column) -> Column:
    """True for about ``wanted`` of ``total`` rows, chosen by a hash of the row's key."""
    share = min(1.0, wanted / max(total, 1))
    return F.pmod(F.xxhash64(F.lit("sample"), *key), F.lit(1_000_000)) < F.lit(round(share * 1_000_000))


def blocks_of(texts: list[str], chars: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``chars`` characters together; a longer text is alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
