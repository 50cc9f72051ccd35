"""What accounts earned: monthly statements, track records, and funding between trades.

One account may make a large part of all trades, so no job looks at an account's trades
in one piece. Each hour is summed up on its own, in such a way that hours can be put
together: a curve by its total, highest and lowest point, a streak by how it begins and
ends. What looks across time then reads one row per account and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perpflow.functions.measures import day_of, dec_add
from perpflow.operators.series import chunked_running, zero
from perpflow.plans.common import trades, transfers, typed_table
from perpflow.plans.portfolio import LEDGER_TRADE_COLUMNS, LEDGER_TRANSFER_COLUMNS, PORTFOLIO_VALUE_SQL, margin_steps
from perpflow.plans.sql_parts import TYPED_FUNDING, TYPED_TRADES, TYPED_TRANSFERS, ZERO, day
from perpflow.session import shared_root

PERFORMANCE_COLUMNS = ["account", "timestamp", "pnl", "fees_paid"]
HOLDING_COLUMNS = ["account", "asset", "timestamp", "position_size"]
UPDATE_COLUMNS = ["asset", "timestamp", "funding", "sequence_length"]
HOUR = 3600


def _total(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), zero())


def account_statements(trades_df: DataFrame, transfers_df: DataFrame) -> DataFrame:
    """One statement per account and UTC month with a trade or transfer; undefined amounts count 0.

    An account's margin at the end of a month is the sum of all changes up to then.
    """
    steps = margin_steps(trades_df, transfers_df, carried=("pnl", "fees_paid"))
    moved = F.when(F.col("type") == "transfer", F.col("value"))
    months = steps.groupBy("account", F.trunc(day_of("timestamp"), "month").alias("month")).agg(
        _total(F.when(moved > 0, moved)).alias("deposits"),
        _total(F.when(moved < 0, -moved)).alias("withdrawals"),
        F.count_if(F.col("type") == "trade").alias("trades"),
        _total("pnl").alias("realized_pnl"),
        _total("fees_paid").alias("fees_paid"),
        _total("delta").alias("delta"),
    )
    order = Window.partitionBy("account").orderBy("month")
    closed = months.withColumn("closing_margin", F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    opened = closed.withColumn("opening_margin", F.coalesce(F.lag("closing_margin").over(order), zero()))
    return opened.select("account", "month", "opening_margin", "deposits", "withdrawals", "trades", "realized_pnl", "fees_paid", "closing_margin")


def trader_performance(trades_df: DataFrame) -> DataFrame:
    """Track record per account: net profit, wins and losses, largest drawdown and longest losing streak.

    The profit curve starts at 0 and adds the P&L less the fee of each trade, in order of
    time and id. Trades without a P&L other than 0 neither win nor lose.
    """
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("bigint")
    change = dec_add(F.coalesce("pnl", zero()), -F.coalesce("fees_paid", zero()))
    moves = trades_df.select("account", F.floor(F.col("timestamp") / HOUR).alias("hour"), "timestamp", "id", change.alias("change"), flag(F.col("pnl") > 0).alias("win"), flag(F.col("pnl") < 0).alias("loss"))
    so_far = Window.partitionBy("account", "hour").orderBy("timestamp", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curves = moves.withColumn("curve", F.sum("change").over(so_far)).withColumn("lost", F.sum("loss").over(so_far))
    # Losses up to the last win: what was lost beyond them is the current streak.
    curves = curves.withColumn("peak", F.max("curve").over(so_far)).withColumn("settled", F.max(F.when(F.col("win") == 1, F.col("lost"))).over(so_far))
    hours = curves.groupBy("account", "hour").agg(
        F.count("*").alias("trades"), F.sum("change").alias("change"), F.sum("win").alias("wins"), F.sum("loss").alias("losses"),
        F.max("curve").alias("high"), F.min("curve").alias("low"), F.max(dec_add("peak", -F.col("curve"))).alias("fall"),
        F.max(F.col("lost") - F.coalesce("settled", F.lit(0))).alias("streak"),
        F.coalesce(F.max(F.when(F.col("settled").isNull(), F.col("lost"))), F.lit(0)).alias("first_streak"), F.max("settled").alias("settled"),
    )
    before = Window.partitionBy("account").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("start", F.coalesce(F.sum("change").over(before), zero())).withColumn("lost", F.coalesce(F.sum("losses").over(before), F.lit(0)))
    peak = F.greatest(F.max(dec_add("start", "high")).over(before), zero())
    open_streak = F.col("lost") - F.coalesce(F.max(F.col("lost") + F.col("settled")).over(before), F.lit(0))
    hours = hours.withColumn("fall_from_peak", dec_add(peak, -F.col("start"), -F.col("low"))).withColumn("joined_streak", open_streak + F.col("first_streak"))
    wins, losses = F.sum("wins"), F.sum("losses")
    return hours.groupBy("account").agg(
        F.sum("trades").alias("trades"), F.sum("change").alias("net_pnl"), F.greatest(F.max("fall"), F.max("fall_from_peak"), zero()).alias("max_drawdown"),
        wins.alias("wins"), losses.alias("losses"), F.try_divide(wins, wins + losses).alias("win_rate"),
        F.greatest(F.max("streak"), F.max("joined_streak")).alias("longest_losing_streak"),
    )


def funding_payments(trades_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Funding received and paid per account and market by the positions held between trades.

    ``funding`` is a running total per unit of position: a holding earns its size times
    the difference between its end and its start. The last holding lasts until the
    market's last update; before the first update its total applies. Funding is looked
    up once for each second in which a market traded, whoever traded then.
    """
    shared_root(trades_df.sparkSession)
    # Holdings that end in the second they begin in earn nothing, so one per second is enough.
    held = trades_df.where("asset is not null and position_size is not null").groupBy("account", "asset", "timestamp").agg(F.max_by("position_size", "id").alias("position")).checkpoint()
    known = updates.where("asset is not null and funding is not null").groupBy("asset", "timestamp").agg(F.max_by("funding", F.struct("sequence_length", "id")).alias("update"))
    moments = known.unionByName(held.select("asset", "timestamp").distinct(), allowMissingColumns=True).groupBy("asset", "timestamp").agg(F.max("update").alias("update")).checkpoint()
    at = chunked_running(moments, "asset", "timestamp", {}, {"funding": "update"}, HOUR).select("asset", "timestamp", "funding")
    # One row per market.
    ends = moments.where("update is not null").groupBy("asset").agg(F.min_by("update", "timestamp").alias("first"), F.max_by("update", "timestamp").alias("last"))
    holdings = held.join(at, ["asset", "timestamp"]).join(F.broadcast(ends), "asset", "left")
    holdings = holdings.withColumn("funding", F.coalesce("funding", "first")).withColumn("hour", F.floor(F.col("timestamp") / HOUR))
    earned = lambda position, start, end: F.col(position).cast("double") * dec_add(end, -F.col(start)).cast("double")
    received, paid = (lambda c: F.greatest(c, F.lit(0.0))), (lambda c: F.greatest(-c, F.lit(0.0)))
    within = holdings.withColumn("earned", earned("position", "funding", F.lead("funding").over(Window.partitionBy("account", "asset", "hour").orderBy("timestamp"))))
    hours = within.groupBy("account", "asset", "hour").agg(
        F.sum(received(F.col("earned"))).alias("received"), F.sum(paid(F.col("earned"))).alias("paid"),
        F.min_by("funding", "timestamp").alias("opening"), F.max_by("funding", "timestamp").alias("closing"), F.max_by("position", "timestamp").alias("position"), F.max("last").alias("last"),
    )
    following = F.coalesce(F.lead("opening").over(Window.partitionBy("account", "asset").orderBy("hour")), F.col("last"))
    joined = hours.withColumn("earned", earned("position", "closing", following))
    return joined.groupBy("account", "asset").agg(F.sum(F.col("received") + received(F.col("earned"))).alias("received"), F.sum(F.col("paid") + paid(F.col("earned"))).alias("paid"))


def run_account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    return account_statements(trades(spark, source_dir, [*LEDGER_TRADE_COLUMNS, "pnl", "fees_paid"]), transfers(spark, source_dir, LEDGER_TRANSFER_COLUMNS))


def run_trader_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return trader_performance(trades(spark, source_dir, PERFORMANCE_COLUMNS))


def run_funding_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return funding_payments(trades(spark, source_dir, HOLDING_COLUMNS), typed_table(spark, source_dir, "funding_rates", columns=UPDATE_COLUMNS))


# Reference SQL (DuckDB): each account's whole history at once.


ACCOUNT_STATEMENTS_SQL = f"""
WITH value AS ({PORTFOLIO_VALUE_SQL}),
closing AS (
  SELECT account, CAST(date_trunc('month', {day('timestamp')}) AS DATE) AS month, last(total_margin ORDER BY timestamp) AS closing_margin FROM value GROUP BY ALL
),
moves AS (
  SELECT account, day, 1 AS trade, coalesce(pnl, {ZERO}) AS pnl, coalesce(fees_paid, {ZERO}) AS fee, {ZERO} AS size FROM ({TYPED_TRADES})
  UNION ALL
  SELECT account, day, 0, {ZERO}, {ZERO}, coalesce(size, {ZERO}) FROM ({TYPED_TRANSFERS})
),
sums AS (
  SELECT account, CAST(date_trunc('month', day) AS DATE) AS month, sum(greatest(size, {ZERO})) AS deposits, sum(greatest(-size, {ZERO})) AS withdrawals,
         sum(trade) AS trades, sum(pnl) AS realized_pnl, sum(fee) AS fees_paid
  FROM moves GROUP BY ALL
)
SELECT s.*, c.closing_margin, coalesce(lag(c.closing_margin) OVER (PARTITION BY s.account ORDER BY s.month), {ZERO}) AS opening_margin
FROM sums s JOIN closing c ON c.account = s.account AND c.month = s.month
"""

TRADER_PERFORMANCE_SQL = f"""
WITH curve AS (
  SELECT account, timestamp, id, pnl, sum(coalesce(pnl, {ZERO}) - coalesce(fees_paid, {ZERO})) OVER w AS total, count(*) FILTER (pnl > 0) OVER w AS won
  FROM ({TYPED_TRADES}) WINDOW w AS (PARTITION BY account ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING)
),
falls AS (SELECT *, greatest({ZERO}, max(total) OVER (PARTITION BY account ORDER BY timestamp, id ROWS UNBOUNDED PRECEDING)) - total AS fall FROM curve),
streaks AS (SELECT account, max(n) AS longest FROM (SELECT account, won, count(*) FILTER (pnl < 0) AS n FROM curve GROUP BY ALL) GROUP BY account)
SELECT f.account, count(*) AS trades, last(total ORDER BY timestamp, id) AS net_pnl, max(fall) AS max_drawdown, count(*) FILTER (pnl > 0) AS wins,
       count(*) FILTER (pnl < 0) AS losses, count(*) FILTER (pnl > 0) / nullif(count(*) FILTER (pnl <> 0), 0) AS win_rate,
       any_value(longest) AS longest_losing_streak
FROM falls f JOIN streaks s ON s.account = f.account GROUP BY f.account
"""

FUNDING_PAYMENTS_SQL = f"""
WITH u AS (
  SELECT asset, timestamp, funding FROM ({TYPED_FUNDING}) WHERE asset IS NOT NULL AND funding IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asset, timestamp ORDER BY sequence_length DESC, id DESC) = 1
),
ends AS (SELECT asset, first(funding ORDER BY timestamp) AS opening, last(funding ORDER BY timestamp) AS closing FROM u GROUP BY asset),
t AS (
  SELECT account, asset, timestamp, position_size, lead(timestamp) OVER (PARTITION BY account, asset ORDER BY timestamp, id) AS until
  FROM ({TYPED_TRADES}) WHERE asset IS NOT NULL AND position_size IS NOT NULL
),
earnings AS (
  SELECT t.account, t.asset, coalesce(CAST(position_size AS DOUBLE) * CAST(
           CASE WHEN until IS NULL THEN closing ELSE coalesce(b.funding, opening) END - coalesce(a.funding, opening) AS DOUBLE), 0) AS earned
  FROM t ASOF LEFT JOIN u a ON a.asset = t.asset AND a.timestamp <= t.timestamp
         ASOF LEFT JOIN u b ON b.asset = t.asset AND b.timestamp <= t.until
         LEFT JOIN ends ON ends.asset = t.asset
)
SELECT account, asset, sum(greatest(earned, 0.0)) AS received, sum(greatest(-earned, 0.0)) AS paid FROM earnings GROUP BY ALL
"""
