"""Report sinks, JSON records and CSV with a header, and the file forms that deliveries come in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WRITTEN_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_json_records(df: DataFrame, path: str, single_file: bool = True) -> str:
    """JSON Lines, one record per row, NULL fields written as null.

    Reports are one row per day, account or market, so by default they are
    written as one file; large outputs pass ``single_file=False``.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> str:
    """CSV with a header row."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


def publish_json(df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Writes a report as JSON records and returns it read back with its schema.

    The written records are the result: the plan runs once, and later use
    of the result reads the files instead of recomputing the lineage.
    """
    write_json_records(df, path, single_file)
    return df.sparkSession.read.schema(df.schema).json(path)


def publish_csv(df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Stores a report and exports it as CSV with a header; returns the stored report.

    CSV cannot tell an empty string from NULL, so the result is kept as
    Parquet under ``path/table`` and the CSV under ``path/csv`` is written
    from that copy: the plan runs once and the returned rows are exact.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(f"{path}/table")
    stored = spark.read.schema(df.schema).parquet(f"{path}/table")
    write_csv(stored, f"{path}/csv", single_file)
    return stored


def _row_groups(df: DataFrame, size: int) -> tuple[DataFrame, Column]:
    """``df`` in groups of up to ``size`` rows that are read together, and each group's rows as an array."""
    numbered = df.select(F.struct("*").alias("row"), F.floor(F.monotonically_increasing_id() / size).alias("page"))
    return numbered.groupBy("page").agg(F.collect_list("row").alias("rows")), F.col("rows")


def write_entity_pages(df: DataFrame, path: str, entity: str, size: int = 1000) -> str:
    """Response pages as an indexer serves them: on each line an object whose field ``entity`` lists up to ``size`` rows."""
    pages, rows = _row_groups(df, size)
    pages.select(F.to_json(F.struct(rows.alias(entity)), WRITTEN_TIMESTAMPS)).write.mode("errorifexists").text(path)
    return path


def write_json_arrays(df: DataFrame, path: str, size: int = 1000) -> str:
    """JSON arrays of up to ``size`` records, one array on each line."""
    arrays, rows = _row_groups(df, size)
    arrays.select(F.to_json(rows, WRITTEN_TIMESTAMPS)).write.mode("errorifexists").text(path)
    return path


def write_exact_csv(df: DataFrame, path: str) -> str:
    """CSV of text columns, without a header, that keeps every text: values are quoted, NULL is an empty field without quotes."""
    quoted = [F.coalesce(F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"')), F.lit("")) for c in df.columns]
    df.select(F.concat_ws(",", *quoted)).write.mode("errorifexists").text(path)
    return path
