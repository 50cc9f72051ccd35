"""Typed views of the landed tables shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.functions.decode import address, amount, amount_or_zero, label
from perpflow.operators.dedupe import latest_per_key
from perpflow.sources.specs import ENTITY_SPECS, MARGIN_ACCOUNTS, EntitySpec, decode_entity
from perpflow.sources.tables import read_landed


def utc_midnight(day: str | dt.date) -> int:
    """Epoch seconds of a UTC date's midnight."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())


def as_timestamp(value) -> dt.datetime | None:
    """A cutoff given as ISO text, datetime or epoch seconds, in UTC."""
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, (int, float)):
        return dt.datetime.fromtimestamp(value, tz=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(value)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def latest_typed(raw: DataFrame, spec: EntitySpec, keep_lineage: bool = False, columns: list[str] | None = None) -> DataFrame:
    """Decodes landed rows and keeps one row per key: the greatest version order.

    ``columns`` limits the typed columns: only those, the key and the version
    order are read and carried through the deduplication, so the scan prunes
    every other column.
    """
    wanted = spec.typed_columns() if columns is None else [c for c in spec.typed_columns() if c in columns or c == spec.key]
    needed = set(wanted) | set(spec.order) | {spec.key} | (set(spec.lineage) if keep_lineage else set())
    if "day" in needed:
        needed.add("timestamp")
    typed = decode_entity(raw, spec, keep_lineage=True)
    typed = typed.select(*[c for c in typed.columns if c in needed])
    one = latest_per_key(typed, spec.key, spec.order)
    cols = wanted + (list(spec.lineage) if keep_lineage else [])
    return one.select(*cols)


def typed_table(
    spark: SparkSession, source_dir: str, name: str, landed_until=None, keep_lineage: bool = False, columns: list[str] | None = None
) -> DataFrame:
    """The typed table a backfill of rows landed at or before ``landed_until`` holds."""
    spec = ENTITY_SPECS[name]
    raw = read_landed(spark, source_dir, name)
    cutoff = as_timestamp(landed_until)
    if cutoff is not None and "landed_at" in raw.columns:
        raw = raw.where(F.col("landed_at") <= F.lit(cutoff))
    return latest_typed(raw, spec, keep_lineage=keep_lineage, columns=columns)


def trades(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One decoded row per trade id (latest landing wins)."""
    return typed_table(spark, source_dir, "trades", columns=columns)


def transfers(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One decoded row per transfer id (latest landing wins)."""
    return typed_table(spark, source_dir, "transfers", columns=columns)


def latest_orders(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Each order's newest version by (timestamp, landed_at)."""
    return typed_table(spark, source_dir, "perp_orders", columns=columns)


def margin_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of margin accounts, decoded (amounts NULL when invalid)."""
    return decode_entity(read_landed(spark, source_dir, "margin_accounts"), MARGIN_ACCOUNTS)


def stats_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of trader totals, decoded."""
    return decode_entity(read_landed(spark, source_dir, "trader_stats"), ENTITY_SPECS["trader_stats"])


def position_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract valuations of open positions per snapshot block, decoded."""
    raw = read_landed(spark, source_dir, "position_details")
    return raw.select(
        "block",
        address("account").alias("account"),
        F.col("market_key").alias("market_key_raw"),
        label("market_key").alias("market_key"),
        *[amount(c).alias(c) for c in ("margin", "last_price", "size", "accrued_funding", "profit_loss", "liquidation_price")],
    )


def sub_account_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-margin sub-accounts at snapshot blocks: lower-cased id and owner, free margin as 0 when invalid."""
    raw = read_landed(spark, source_dir, "cross_margin_accounts")
    return raw.select(
        address("id").alias("sub_account"),
        "block",
        address("owner").alias("owner"),
        amount_or_zero("free_margin").alias("free_margin"),
    )


def owner_map(cma_rows: DataFrame) -> DataFrame:
    """Sub-account to the owner of its row with the greatest block."""
    return cma_rows.groupBy("sub_account").agg(F.max_by("owner", F.struct("block", "owner")).alias("owner"))
