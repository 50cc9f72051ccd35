"""Data quality and trade-flow checks: decode quarantine, key audit, load reconciliation, tracking codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perpflow.functions.decode import AMOUNT_PATTERN, LABEL_PATTERN, amount
from perpflow.functions.measures import abs_notional, dec_add
from perpflow.operators.relational import filter_entities, latest_rows, sort_report
from perpflow.operators.series import zero
from perpflow.plans.common import as_timestamp, trades
from perpflow.session import run_folder
from perpflow.sources import store
from perpflow.sources.specs import ENTITY_SPECS, MARGIN_ACCOUNTS
from perpflow.sources.tables import read_landed
from perpflow.plans.sql_parts import TYPED_TRADES, ZERO, amt, day, lbl

# perp_orders keeps its market key as raw text, so it is not checked.
UNCHECKED = {("perp_orders", "market_key")}
AUDITED_TABLES = ("trades", "transfers", "perp_orders", "funding_rates", "positions", "trader_stats")
QUARANTINE_TABLES = AUDITED_TABLES + ("margin_accounts",)

DEFAULT_RECONCILE_CUTOFF = "2024-07-01T00:00:00+00:00"


def _checked_columns(name: str) -> list[tuple[str, str]]:
    spec = MARGIN_ACCOUNTS if name == "margin_accounts" else ENTITY_SPECS[name]
    return [(c, w) for c, w in spec.columns if w in ("amount", "label") and (name, c) not in UNCHECKED]


def _bad(c: str, wire: str):
    col = F.col(c)
    if wire == "amount":
        ok = col.rlike(AMOUNT_PATTERN)
    else:
        ok = col.rlike(LABEL_PATTERN) & F.is_valid_utf8(F.unhex(F.substring(col, 3, 1 << 30)).cast("string"))
    return col.isNotNull() & ~F.coalesce(ok, F.lit(False))


def decode_errors_of(raw: DataFrame, name: str) -> DataFrame:
    """Failing (row id, column, raw text) of one landed table.

    Checks are filtered before the explode, so only failing values expand.
    """
    checks = _checked_columns(name)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), _bad(c, w).alias("bad")) for c, w in checks
    ])
    failing = raw.select(F.col("id").alias("row_key"), F.filter(cells, lambda x: x["bad"]).alias("_cells")).where(F.size("_cells") > 0)
    return failing.select(F.lit(name).alias("table_name"), "row_key", F.explode("_cells").alias("_c")).select(
        "table_name", "row_key", F.col("_c.column_name").alias("column_name"), F.col("_c.value").alias("value")
    )


def decode_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of every amount or label that cannot be decoded, one row per distinct failure."""
    parts = [decode_errors_of(read_landed(spark, source_dir, n), n) for n in QUARANTINE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def key_audit_of(raw: DataFrame, name: str) -> DataFrame:
    """Rows, distinct ids, repeated ids and exact copies of one landed table.

    Whole rows are counted first (copies collapse map-side), then ids.
    """
    rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_m"))
    ids = rows.groupBy("id").agg(F.sum("_m").alias("_n"), F.count(F.lit(1)).alias("_distinct_rows"))
    return ids.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count("id").cast("bigint").alias("id_count"),
        F.count(F.when(F.col("id").isNotNull() & (F.col("_n") > 1), F.lit(1))).cast("bigint").alias("repeated_ids"),
        F.coalesce(F.sum("_n") - F.sum("_distinct_rows"), F.lit(0)).cast("bigint").alias("exact_copies"),
    )


def key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [key_audit_of(read_landed(spark, source_dir, n), n) for n in AUDITED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tracking_code_check(raw_trades: DataFrame, cutoff) -> DataFrame:
    """Compares the load of rows landed at or before ``cutoff`` with the full load, by id.

    Both loads come from one aggregation per id (no join): the newest copy
    overall and the newest copy landed by the cutoff.
    """
    c = F.lit(as_timestamp(cutoff))
    order = F.struct("landed_at", "timestamp")
    per_id = raw_trades.groupBy("id").agg(
        F.max(F.struct(order.alias("o"), F.col("fees_paid").alias("f"))).alias("_new"),
        F.max(F.when(F.col("landed_at") <= c, F.struct(order.alias("o"), F.col("fees_paid").alias("f")))).alias("_old"),
    )
    old_fee = amount(F.col("_old.f"))
    new_fee = amount(F.col("_new.f"))
    in_old = F.col("_old").isNotNull()
    side = F.when(in_old, F.lit("both")).otherwise(F.lit("new_only"))
    out = per_id.select(
        "id",
        side.alias("side"),
        F.when(in_old, old_fee).alias("old_fees_paid"),
        new_fee.alias("new_fees_paid"),
        F.when(in_old, dec_add(new_fee, -old_fee)).alias("fee_diff"),
        in_old.alias("_in_old"),
        (~old_fee.eqNullSafe(new_fee)).alias("_differs"),
    )
    return out.where(~F.col("_in_old") | F.col("_differs")).drop("_in_old", "_differs")


def tracking_code_counts(trades_df: DataFrame) -> DataFrame:
    """Trades per decoded tracking code (the empty code included), most frequent first."""
    return (
        trades_df.where(F.col("tracking_code").isNotNull())
        .groupBy("tracking_code")
        .agg(F.count(F.lit(1)).alias("trades"))
    )


def tracking_code_daily(trades_df: DataFrame) -> DataFrame:
    """Fees and absolute notional per day and tracking code, with the day's fee total."""
    kept = trades_df.where(F.col("tracking_code").isNotNull())
    per = kept.groupBy("day", "tracking_code").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum("fees_paid"), zero()).alias("fees_paid"),
        F.coalesce(F.sum(abs_notional("size", "price")), F.lit(0.0)).alias("volume"),
    )
    daily = F.sum("fees_paid").over(Window.partitionBy("day"))
    return per.withColumn("daily_fees", daily.cast("decimal(38,18)")).select(
        "day", "tracking_code", "trades", "fees_paid", "volume", "daily_fees"
    )


def latest_trades(trades_df: DataFrame, n: int = 1000, account_type: str = "smart_margin") -> DataFrame:
    """The newest ``n`` trades of one account type; ties by smaller id (planned as top-k)."""
    kept = filter_entities(trades_df, {"account_type": account_type})
    return latest_rows(kept, n).select("id", "account", "timestamp", "asset", "size", "price", "fees_paid", "order_type")


# Runners: (spark, source_dir) -> DataFrame.


def run_decode_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the quarantine table and returns it."""
    out = decode_errors(spark, source_dir)
    path = store.write_version(out, f"{run_folder(spark, 'decode_errors')}/decode_errors")
    return spark.read.schema(out.schema).parquet(path)


def run_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_audit(spark, source_dir)


def run_tracking_code_check(spark: SparkSession, source_dir: str, cutoff=DEFAULT_RECONCILE_CUTOFF) -> DataFrame:
    return tracking_code_check(read_landed(spark, source_dir, "trades"), cutoff)


def run_tracking_code_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sort_report(tracking_code_counts(trades(spark, source_dir, ["tracking_code"])), [("trades", True), ("tracking_code", False)])


def run_tracking_code_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return tracking_code_daily(trades(spark, source_dir, ["day", "tracking_code", "fees_paid", "size", "price"]))


def run_latest_smart_margin_trades(spark: SparkSession, source_dir: str, n: int = 1000, account_type: str = "smart_margin") -> DataFrame:
    return latest_trades(trades(spark, source_dir, ["account", "timestamp", "asset", "size", "price", "fees_paid", "order_type", "account_type"]), n, account_type)





# Reference SQL (DuckDB).



def _bad_sql(c: str, wire: str) -> str:
    if wire == "amount":
        return f"{c} IS NOT NULL AND NOT regexp_full_match({c}, '-?[0-9]{{1,38}}')"
    return f"{c} IS NOT NULL AND (NOT regexp_full_match({c}, '0x([0-9a-fA-F]{{2}})*') OR try(decode(unhex(substr({c}, 3)))) IS NULL)"


DECODE_ERRORS_SQL = " UNION ".join(
    f"SELECT '{t}' AS table_name, id AS row_key, '{c}' AS column_name, {c} AS value FROM {t} WHERE {_bad_sql(c, w)}"
    for t in QUARANTINE_TABLES for c, w in _checked_columns(t)
)

KEY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, (SELECT count(DISTINCT id) FROM {t}) AS id_count, "
    f"(SELECT count(*) FROM (SELECT id FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS repeated_ids, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_copies"
    for t in AUDITED_TABLES
)

_OLD_TRADES = TYPED_TRADES.replace(
    "FROM (SELECT * FROM trades QUALIFY",
    f"FROM (SELECT * FROM trades WHERE landed_at <= TIMESTAMPTZ '{DEFAULT_RECONCILE_CUTOFF}' QUALIFY",
)

TRADE_LOAD_RECONCILIATION_SQL = f"""
WITH o AS ({_OLD_TRADES}), n AS ({TYPED_TRADES})
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'new_only' WHEN n.id IS NULL THEN 'old_only' ELSE 'both' END AS side,
       o.fees_paid AS old_fees_paid, n.fees_paid AS new_fees_paid,
       CASE WHEN o.id IS NOT NULL AND n.id IS NOT NULL THEN n.fees_paid - o.fees_paid END AS fee_diff
FROM o FULL OUTER JOIN n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.fees_paid IS DISTINCT FROM n.fees_paid
"""

TRACKING_CODE_COUNTS_SQL = f"""
SELECT tracking_code, count(*) AS trades FROM ({TYPED_TRADES}) WHERE tracking_code IS NOT NULL GROUP BY tracking_code
"""

TRACKING_CODE_DAILY_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_TRADES}) WHERE tracking_code IS NOT NULL)
SELECT day, tracking_code, count(*) AS trades, coalesce(sum(fees_paid), {ZERO}) AS fees_paid,
       coalesce(sum(abs(CAST(size AS DOUBLE) * CAST(price AS DOUBLE))), 0.0) AS volume,
       (SELECT coalesce(sum(fees_paid), {ZERO}) FROM t t2 WHERE t2.day = t.day) AS daily_fees
FROM t GROUP BY day, tracking_code
"""

LATEST_SMART_MARGIN_TRADES_SQL = f"""
SELECT id, account, timestamp, asset, size, price, fees_paid, order_type FROM ({TYPED_TRADES})
WHERE account_type = 'smart_margin' ORDER BY timestamp DESC, id ASC LIMIT 1000
"""
