"""Reshaping: nested market summaries to rows, long to wide and back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpflow.functions.decode import address, amount, label
from perpflow.sources.specs import FEE_RATE_FIELDS, MARKET_FIELDS, SETTING_FIELDS


def market_entries(summaries: DataFrame) -> DataFrame:
    """One raw row per (block, 0-based position) of each summary's market list."""
    return summaries.select("block", "timestamp", F.posexplode("markets").alias("position", "m"))


def flatten_market_summaries(summaries: DataFrame) -> DataFrame:
    """Nested contract output to one typed row per block and market entry."""
    e = market_entries(summaries)
    return e.select(
        "block",
        "timestamp",
        F.col("position").cast("int").alias("position"),
        address(F.col("m.market")).alias("market"),
        label(F.col("m.asset")).alias("asset"),
        label(F.col("m.key")).alias("key"),
        *[amount(F.col(f"m.{f}")).alias(f) for f in MARKET_FIELDS],
        *[amount(F.col(f"m.fee_rates.{f}")).alias(f) for f in FEE_RATE_FIELDS],
        *[amount(F.col(f"m.settings.{f}")).alias(f) for f in SETTING_FIELDS],
    )


def asset_debts(summaries: DataFrame) -> DataFrame:
    """(block, timestamp, asset, market_debt) per summary; an asset listed twice keeps the later entry."""
    e = market_entries(summaries).select(
        "block", "timestamp", "position", label(F.col("m.asset")).alias("asset"), amount(F.col("m.market_debt")).alias("market_debt")
    )
    e = e.where(F.col("asset").isNotNull())
    return e.groupBy("block", "asset").agg(
        F.max_by("timestamp", "position").alias("timestamp"), F.max_by("market_debt", "position").alias("market_debt")
    ).select("block", "timestamp", "asset", "market_debt")


def column_names(labels: Sequence[str], taken: Sequence[str]) -> list[str]:
    """A column name for each label: the label itself, numbered where it is taken (``block_2``); case doesn't tell names apart."""
    used, out = {t.lower() for t in taken}, []
    free = {name.lower() for name in labels}
    for name in labels:
        own, k = name, 2
        while own.lower() in used or (own != name and own.lower() in free):
            own, k = f"{name}_{k}", k + 1
        used.add(own.lower())
        out.append(own)
    return out


def pivot_markets(df: DataFrame, ids: Sequence[str], column: str, value: str, values: Sequence[str], taken: Sequence[str] = ()) -> DataFrame:
    """Long to wide: one column per value of ``column`` (values given, so no extra pass).

    A value that is the name of an id, of a column in ``taken`` or of an earlier value gets a number after it.
    """
    wide = df.groupBy(*ids).pivot(column, list(values)).agg(F.first(value))
    return wide.toDF(*ids, *column_names(values, [*ids, *taken]))
