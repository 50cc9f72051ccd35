"""Daily exchange statistics: volume, trades, fees and unique and cumulative traders.

The only large shuffle is the distinct (day, account) pairs; everything
after it runs on one row per day (running totals over days use a window
without partition, which is fine at a few thousand rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perpflow.functions.measures import SECONDS_PER_DAY, abs_notional, day_of, day_start
from perpflow.operators.series import zero, running_sum, trailing_rows_sum
from perpflow.plans.common import latest_orders, trades
from perpflow.session import run_folder
from perpflow.sources.sinks import publish_json
from perpflow.sources.tables import read_landed
from perpflow.functions.decode import address
from perpflow.plans.sql_parts import TYPED_ORDERS, TYPED_TRADES, ZERO, day, day_epoch, lbl, amt

REPORT_COLUMNS = [
    "report", "timestamp", "day", "volume", "trades", "fees_paid", "cumulative_trades", "unique_traders", "cumulative_traders",
]


# Columns each report needs; the deduplication carries only these.
TRADE_STATS_COLUMNS = ["day", "account", "size", "price", "fees_paid"]
ORDER_STATS_COLUMNS = ["day", "account", "size", "target_price", "status"]
VOLUME_COLUMNS = ["day", "timestamp", "size", "price"]
NOTIONAL_COLUMNS = ["day", "timestamp", "asset", "account", "size", "price"]


def daily_activity(events: DataFrame, account: str, notional_size: str, notional_price: str, fees: str | None) -> DataFrame:
    """Per UTC day: volume, count, fees (optional), unique and cumulative accounts.

    ``events`` has ``day`` and ``account``; NULL accounts are not traders. The
    events are read once and summed per (day, account); all else follows from
    those sums.
    """
    sums = [F.sum(abs_notional(notional_size, notional_price)).alias("volume"), F.count(F.lit(1)).alias("trades")]
    if fees:
        sums.append(F.sum(fees).alias("fees_paid"))
    per_account = events.groupBy("day", F.col(account).alias("account")).agg(*sums)
    first_day = F.min("day").over(Window.partitionBy("account"))
    totals = [
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        F.sum("trades").alias("trades"),
        F.count("account").alias("unique_traders"),
        F.count_if(F.col("account").isNotNull() & (F.col("day") == F.col("first_day"))).alias("new_count"),
    ]
    if fees:
        totals.append(F.coalesce(F.sum("fees_paid"), zero()).alias("fees_paid"))
    days = per_account.withColumn("first_day", first_day).groupBy("day").agg(*totals)
    days = running_sum(days, "day", {"cumulative_trades": "trades", "cumulative_traders": "new_count"})
    days = days.withColumn("timestamp", (F.unix_date("day").cast("bigint") * F.lit(SECONDS_PER_DAY)))
    cols = ["timestamp", "day", "volume", "trades"] + (["fees_paid"] if fees else []) + [
        "cumulative_trades", "unique_traders", "cumulative_traders"
    ]
    return days.select(*cols)


def daily_stats_v2(trades_df: DataFrame) -> DataFrame:
    """Published daily trade statistics, with fees."""
    return daily_activity(trades_df, "account", "size", "price", "fees_paid")


def settled_orders(orders: DataFrame) -> DataFrame:
    """Orders whose newest version is exactly 'Filled', dated by that version."""
    return orders.where(F.col("status") == "Filled")


def daily_stats_v3(orders: DataFrame) -> DataFrame:
    """Daily statistics of settled orders (volume from size and target price), no fees."""
    return daily_activity(settled_orders(orders), "account", "size", "target_price", None)


def daily_stats_notional(trades_df: DataFrame) -> DataFrame:
    """Daily long and short notional over markets with per-market trader counts summed.

    Traders are counted per market and then summed, so an account trading two
    markets on one day counts twice; that is the definition of this report.
    """
    notional = F.col("size").cast("double") * F.col("price").cast("double")
    per_market = trades_df.groupBy("day", "asset").agg(
        F.sum(F.when(F.col("size") > 0, notional)).alias("long_notional"),
        F.sum(F.when(F.col("size") < 0, F.abs(notional))).alias("short_notional"),
        F.count(F.lit(1)).alias("trades"),
        F.count_distinct("account").alias("traders"),
    )
    per_day = per_market.groupBy("day").agg(
        F.coalesce(F.sum("long_notional"), F.lit(0.0)).alias("long_notional"),
        F.coalesce(F.sum("short_notional"), F.lit(0.0)).alias("short_notional"),
        F.sum("trades").cast("bigint").alias("trades"),
        F.sum("traders").cast("bigint").alias("traders"),
    )
    per_day = per_day.withColumn("volume", F.col("long_notional") + F.col("short_notional"))
    per_day = running_sum(per_day, "day", {"cumulative_trades": "trades", "cumulative_traders": "traders"})
    per_day = per_day.withColumn("timestamp", F.unix_date("day").cast("bigint") * F.lit(SECONDS_PER_DAY))
    return per_day.select(
        "timestamp", "day", "long_notional", "short_notional", "volume", "trades", "traders", "cumulative_trades", "cumulative_traders"
    )


def daily_volume_since(trades_df: DataFrame, since: int | None = None) -> DataFrame:
    """Daily volume and trade count from minute buckets strictly after ``since``."""
    minute = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(60))
    kept = trades_df if since is None else trades_df.where(minute > F.lit(since))
    return kept.groupBy("day").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum(abs_notional("size", "price")), F.lit(0.0)).alias("volume"),
    )


def trailing_volume(trades_df: DataFrame, rows: int = 7) -> DataFrame:
    """Seven-row trailing sum of daily volume over active days (rows, not calendar days)."""
    daily = trades_df.groupBy("day").agg(F.coalesce(F.sum(abs_notional("size", "price")), F.lit(0.0)).alias("volume"))
    return trailing_rows_sum(daily, "day", "volume", rows, f"trailing_volume_{rows}").select("day", "volume", f"trailing_volume_{rows}")


def approx_daily_unique_traders(raw_trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct accounts per day, straight from landed rows.

    Repeated landings never add accounts, so no deduplication shuffle is
    needed; each task keeps one sketch per day.
    """
    acct = address("account")
    return (
        raw_trades.where(F.col("account").isNotNull())
        .groupBy(day_of("timestamp").alias("day"))
        .agg(F.approx_count_distinct(acct, rsd).cast("double").alias("traders_estimate"))
    )


def stats_report(v3: DataFrame, v2: DataFrame) -> DataFrame:
    """Both reports stacked, v3 first; v3 rows have no fees."""
    a = v3.withColumn("report", F.lit("v3")).withColumn("fees_paid", F.lit(None).cast("decimal(38,18)"))
    b = v2.withColumn("report", F.lit("v2"))
    return a.select(*REPORT_COLUMNS).unionByName(b.select(*REPORT_COLUMNS))


# Runners: (spark, source_dir) -> DataFrame.


def run_daily_stats_v2(spark: SparkSession, source_dir: str) -> DataFrame:
    out = daily_stats_v2(trades(spark, source_dir, TRADE_STATS_COLUMNS))
    return publish_json(out, f"{run_folder(spark, 'daily_stats_v2')}/report")


def run_daily_stats_v3(spark: SparkSession, source_dir: str) -> DataFrame:
    out = daily_stats_v3(latest_orders(spark, source_dir, ORDER_STATS_COLUMNS))
    return publish_json(out, f"{run_folder(spark, 'daily_stats_v3')}/report")


def run_daily_stats_notional(spark: SparkSession, source_dir: str) -> DataFrame:
    out = daily_stats_notional(trades(spark, source_dir, NOTIONAL_COLUMNS))
    return publish_json(out, f"{run_folder(spark, 'daily_stats_notional')}/report")


def run_daily_volume_since(spark: SparkSession, source_dir: str, since: int | None = None) -> DataFrame:
    return daily_volume_since(trades(spark, source_dir, VOLUME_COLUMNS), since)


def run_trailing_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return trailing_volume(trades(spark, source_dir, VOLUME_COLUMNS))


def run_approx_daily_unique_traders(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_unique_traders(read_landed(spark, source_dir, "trades"))


def run_stats_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduled statistics run: the v3 report, then the v2 report, each written as JSON records."""
    folder = run_folder(spark, "stats_report")
    v3 = publish_json(daily_stats_v3(latest_orders(spark, source_dir, ORDER_STATS_COLUMNS)), f"{folder}/v3")
    v2 = publish_json(daily_stats_v2(trades(spark, source_dir, TRADE_STATS_COLUMNS)), f"{folder}/v2")
    return stats_report(v3, v2)


__all__ = [
    "daily_activity", "daily_stats_v2", "daily_stats_v3", "daily_stats_notional", "daily_volume_since",
    "trailing_volume", "approx_daily_unique_traders", "stats_report", "day_start",
]


# Reference SQL (DuckDB, plain form: correlated running totals).


DAILY_TRADE_STATS_SQL = f"""
WITH t AS ({TYPED_TRADES}),
d AS (
  SELECT day, coalesce(sum(abs(CAST(size AS DOUBLE) * CAST(price AS DOUBLE))), 0.0) AS volume, count(*) AS trades,
         coalesce(sum(fees_paid), {ZERO}) AS fees_paid, count(DISTINCT account) AS unique_traders
  FROM t GROUP BY day
)
SELECT {day_epoch('d.day')} AS timestamp, d.day, d.volume, d.trades, d.fees_paid,
       (SELECT sum(trades) FROM d d2 WHERE d2.day <= d.day) AS cumulative_trades,
       d.unique_traders,
       (SELECT count(DISTINCT account) FROM t WHERE t.day <= d.day) AS cumulative_traders
FROM d
"""

DAILY_SETTLED_ORDER_STATS_SQL = f"""
WITH t AS (SELECT * FROM ({TYPED_ORDERS}) WHERE status = 'Filled'),
d AS (
  SELECT day, coalesce(sum(abs(CAST(size AS DOUBLE) * CAST(target_price AS DOUBLE))), 0.0) AS volume, count(*) AS trades,
         count(DISTINCT account) AS unique_traders
  FROM t GROUP BY day
)
SELECT {day_epoch('d.day')} AS timestamp, d.day, d.volume, d.trades,
       (SELECT sum(trades) FROM d d2 WHERE d2.day <= d.day) AS cumulative_trades,
       d.unique_traders,
       (SELECT count(DISTINCT account) FROM t WHERE t.day <= d.day) AS cumulative_traders
FROM d
"""

DAILY_NOTIONAL_STATS_SQL = f"""
WITH t AS ({TYPED_TRADES}),
pm AS (
  SELECT day, asset,
         sum(CASE WHEN size > 0 THEN CAST(size AS DOUBLE) * CAST(price AS DOUBLE) END) AS long_notional,
         sum(CASE WHEN size < 0 THEN abs(CAST(size AS DOUBLE) * CAST(price AS DOUBLE)) END) AS short_notional,
         count(*) AS trades, count(DISTINCT account) AS traders
  FROM t GROUP BY day, asset
),
d AS (
  SELECT day, coalesce(sum(long_notional), 0.0) AS long_notional, coalesce(sum(short_notional), 0.0) AS short_notional,
         sum(trades) AS trades, sum(traders) AS traders
  FROM pm GROUP BY day
)
SELECT {day_epoch('day')} AS timestamp, day, long_notional, short_notional, long_notional + short_notional AS volume,
       trades, traders,
       (SELECT sum(trades) FROM d d2 WHERE d2.day <= d.day) AS cumulative_trades,
       (SELECT sum(traders) FROM d d2 WHERE d2.day <= d.day) AS cumulative_traders
FROM d
"""

DAILY_VOLUME_SQL = f"""
SELECT day, count(*) AS trades, coalesce(sum(abs(CAST(size AS DOUBLE) * CAST(price AS DOUBLE))), 0.0) AS volume
FROM ({TYPED_TRADES}) GROUP BY day
"""

TRAILING_VOLUME_SQL = f"""
WITH d AS (
  SELECT day, coalesce(sum(abs(CAST(size AS DOUBLE) * CAST(price AS DOUBLE))), 0.0) AS volume FROM ({TYPED_TRADES}) GROUP BY day
)
SELECT day, volume,
       CASE WHEN (SELECT count(*) FROM d d2 WHERE d2.day <= d.day) >= 7
            THEN (SELECT sum(volume) FROM d d2 WHERE d2.day <= d.day
                  AND (SELECT count(*) FROM d d3 WHERE d3.day > d2.day AND d3.day <= d.day) < 7) END AS trailing_volume_7
FROM d
"""

STATS_REPORT_SQL = f"""
SELECT 'v3' AS report, timestamp, day, volume, trades, CAST(NULL AS DECIMAL(38,18)) AS fees_paid, cumulative_trades,
       unique_traders, cumulative_traders FROM ({DAILY_SETTLED_ORDER_STATS_SQL})
UNION ALL
SELECT 'v2' AS report, timestamp, day, volume, trades, fees_paid, cumulative_trades, unique_traders, cumulative_traders
FROM ({DAILY_TRADE_STATS_SQL})
"""
