"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple of columns or SQL expressions.

    Planned as an aggregation (``max_by`` over a struct): the copies of a key that one
    task reads are sorted and reduced to one there, so a key with very many versions
    sends one row per task through the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    picked = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.expr(c) for c in order])).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct whole rows, or distinct values of some columns."""
    return df.distinct() if cols is None else df.select(*cols).distinct()
