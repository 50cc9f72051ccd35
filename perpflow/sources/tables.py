"""Readers of landed tables and landed page files, always with explicit schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perpflow.session import table_path
from perpflow.sources.specs import EntitySpec, raw_schema

#: Times in JSON text, to the microsecond where they are that fine.
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A landed table from a folder of ``<name>.parquet`` tables."""
    return spark.read.schema(raw_schema(name)).parquet(table_path(source_dir, name))


def scan_entity_pages(spark: SparkSession, path: str, spec: EntitySpec, entity: str | None = None, lines: bool = False) -> DataFrame:
    """Rows of landed indexer response pages, JSON objects ``{entity: [rows]}``.

    A file is one pretty-printed page, read whole (multiLine), or with ``lines`` has a
    page on each line, so that large files are read by several tasks.
    """
    entity = entity or spec.name
    page = T.StructType([T.StructField(entity, T.ArrayType(spec.raw_schema()), True)])
    return spark.read.schema(page).option("multiLine", not lines).option("timestampFormat", TIMESTAMPS).json(path).select(F.inline(F.col(entity)))


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True, exact: bool = False) -> DataFrame:
    """CSV with a header, or without one using the schema's names.

    ``exact`` is for files that quote every value but NULL, and double the quotes within
    (see :func:`perpflow.sources.sinks.write_exact_csv`): ``""`` is an empty text then,
    and spaces and line breaks are kept.
    """
    reader = spark.read.schema(schema).option("header", header)
    if exact:
        # Empty fields take the NULL mark unless they are quoted; no text equals a fresh one.
        reader = reader.options(escape='"', lineSep="\n", multiLine=True, nullValue=f"null-{uuid.uuid4().hex}", emptyValue="")
    return reader.csv(path)


def scan_json_records(spark: SparkSession, path: str, schema: T.StructType, lines: bool = False) -> DataFrame:
    """A JSON array of records (or JSON Lines) with a given schema; with ``lines`` there may be an array on each line."""
    return spark.read.schema(schema).option("multiLine", not lines).option("timestampFormat", TIMESTAMPS).json(path)
