"""Who trades, comes back and stays: retention of new traders and active traders over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perpflow.plans.common import trades
from perpflow.plans.sql_parts import TYPED_TRADES
from perpflow.session import run_folder

ACTIVITY_COLUMNS = ["day", "account"]
#: Registers of a daily summary as a power of two; estimates are off by about 1 percent.
SUMMARY_BITS = 13


def trader_retention(trades_df: DataFrame, periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Per day with new traders: how many of them trade again within each period, and their share.

    A trader's second active day tells for every period at once. A share is NULL while its
    period reaches beyond the latest trade day.
    """
    active = trades_df.select("account", "day").distinct()
    numbered = active.withColumn("nth", F.row_number().over(Window.partitionBy("account").orderBy("day")))
    # Trades without an account have no trader, but still tell the latest day.
    traders = numbered.groupBy("account").agg(F.min("day").alias("day"), F.max(F.when(F.col("nth") == 2, F.col("day"))).alias("again"), F.max("day").alias("latest"))
    returned = lambda n: F.count_if(F.col("account").isNotNull() & (F.col("again") <= F.date_add("day", n))).alias(f"returned_{n}")
    per_day = traders.groupBy("day").agg(F.count("account").alias("new_traders"), F.max("latest").alias("latest"), *map(returned, periods))
    per_day = per_day.withColumn("latest", F.max("latest").over(Window.partitionBy())).where("new_traders > 0")
    share = lambda n: F.when(F.date_add("day", n) <= F.col("latest"), F.col(f"returned_{n}") / F.col("new_traders")).alias(f"retention_{n}")
    return per_day.select("day", "new_traders", *[f"returned_{n}" for n in periods], *[share(n) for n in periods])


def daily_summaries(trades_df: DataFrame) -> DataFrame:
    """One small sketch of the traders of each day; sketches of several days can be united."""
    return trades_df.where("day is not null").groupBy("day").agg(F.hll_sketch_agg("account", SUMMARY_BITS).alias("traders"))


def active_traders(summaries: DataFrame, periods: tuple[int, ...] = (7, 30)) -> DataFrame:
    """Estimated traders active in the last days of each period, and so far, for every calendar day.

    Reads nothing but the daily summaries, a few KB for each day.
    """
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    grid = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    order = Window.orderBy("day")
    upto = lambda start: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("traders").over(order.rowsBetween(start, Window.currentRow))), F.lit(0)).cast("double")
    return grid.join(summaries, "day", "left").select("day", *[upto(1 - n).alias(f"active_{n}") for n in periods], upto(Window.unboundedPreceding).alias("active_all"))


def run_trader_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return trader_retention(trades(spark, source_dir, ACTIVITY_COLUMNS))


def run_active_traders_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores one summary per day, then answers every period from the stored ones."""
    path = f"{run_folder(spark, 'active_traders')}/daily"
    daily_summaries(trades(spark, source_dir, ACTIVITY_COLUMNS)).write.parquet(path)
    return active_traders(spark.read.schema("day date, traders binary").parquet(path))


# Reference SQL (DuckDB): exact counts from all trades.


TRADER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT account, day FROM ({TYPED_TRADES})),
f AS (SELECT account, min(day) AS first FROM a WHERE account IS NOT NULL GROUP BY account),
r AS (
  SELECT f.account, f.first, coalesce(bool_or(a.day > f.first AND a.day <= f.first + 7), false) AS r7, coalesce(bool_or(a.day > f.first AND a.day <= f.first + 30), false) AS r30
  FROM f JOIN a ON a.account = f.account GROUP BY ALL
)
SELECT first AS day, count(*) AS new_traders, count(*) FILTER (r7) AS returned_7, count(*) FILTER (r30) AS returned_30,
       CASE WHEN first + 7 <= (SELECT max(day) FROM a) THEN count(*) FILTER (r7) / count(*) END AS retention_7,
       CASE WHEN first + 30 <= (SELECT max(day) FROM a) THEN count(*) FILTER (r30) / count(*) END AS retention_30
FROM r GROUP BY first
"""

EXACT_ACTIVE_TRADERS_SQL = f"""
WITH a AS (SELECT DISTINCT account, day FROM ({TYPED_TRADES})),
g AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM a)
SELECT g.day, count(DISTINCT account) FILTER (a.day > g.day - 7) AS active_7, count(DISTINCT account) FILTER (a.day > g.day - 30) AS active_30,
       count(DISTINCT account) AS active_all
FROM g JOIN a ON a.day <= g.day GROUP BY g.day
"""
