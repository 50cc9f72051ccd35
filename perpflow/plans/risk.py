"""Risk of open positions: liquidation prices, and what a move of all prices would liquidate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.operators.reshape import market_entries
from perpflow.functions.decode import amount, label
from perpflow.operators.series import chunked_running
from perpflow.plans.common import position_details
from perpflow.sources.tables import read_landed
from perpflow.plans.sql_parts import SUMMARY_ENTRIES, TYPED_POSITIONS, amt, lbl
from perpflow.session import shared_root
from perpflow.sources.specs import POSITIONS, SETTING_FIELDS, decode_entity

# The grid: k = -500..500 basis points around the estimate (1,001 prices, +-5%).
GRID_BP = 500
# Blocks that one task looks through for the newest summary.
BLOCK_CHUNK = 100_000


def market_settings(summaries: DataFrame) -> DataFrame:
    """Liquidation settings per market key from the summary with the greatest block.

    A key listed twice keeps the later entry.
    """
    top = summaries.agg(F.max_by(F.struct("block", "timestamp", "markets"), "block").alias("s")).select("s.*")
    e = market_entries(top).select(
        "position",
        label(F.col("m.key")).alias("market_key"),
        *[amount(F.col(f"m.settings.{f}")).cast("double").alias(f) for f in SETTING_FIELDS],
    ).where(F.col("market_key").isNotNull())
    cols = [c for c in e.columns if c not in ("position", "market_key")]
    return e.groupBy("market_key").agg(F.max_by(F.struct(*cols), "position").alias("s")).select("market_key", "s.*")


def remaining_margin(p: Column) -> Column:
    """A position's margin at price ``p`` less the cost of liquidating it, in double.

    margin + accrued_funding + (p - last_price) * size
    - size^2 / skew_scale * p * liquidation_premium_multiplier
    - min(max(p * |size| * liquidation_fee_ratio, min_keeper_fee), max_keeper_fee)
    - p * |size| * liquidation_buffer_ratio; NULL if the skew scale is 0.
    """
    margin, funding, last_price, size = (F.col(c).cast("double") for c in ("margin", "accrued_funding", "last_price", "size"))
    premium = F.try_divide(size * size, F.col("skew_scale")) * p * F.col("liquidation_premium_multiplier")
    keeper = F.least(F.greatest(p * F.abs(size) * F.col("liquidation_fee_ratio"), F.col("min_keeper_fee")), F.col("max_keeper_fee"))
    stakers = p * F.abs(size) * F.col("liquidation_buffer_ratio")
    return margin + funding + (p - last_price) * size - premium - keeper - stakers


def liquidation_prices(details: DataFrame, settings: DataFrame, block: int) -> DataFrame:
    """For positions at ``block`` with size != 0: the price where remaining margin turns negative.

    Prices are (1 + k/10000) * estimate, and :func:`remaining_margin` tells what is left at each.
    The answer is the greatest such p for a long, the least for a short,
    NULL if none, or if the market's skew scale is 0. The grid is evaluated per row with higher-order functions,
    so positions are never exploded or shuffled; settings are one row per
    market and are broadcast.
    """
    pos = details.where((F.col("block") == F.lit(block)) & (F.col("size") != 0))
    pos = pos.where(
        F.col("margin").isNotNull() & F.col("accrued_funding").isNotNull() & F.col("last_price").isNotNull()
        & F.col("size").isNotNull() & F.col("liquidation_price").isNotNull()
    )
    j = pos.join(F.broadcast(settings), "market_key")
    j = j.where(F.greatest(*[F.col(c).isNull().cast("int") for c in settings.columns if c != "market_key"]) == 0)
    size, est = F.col("size").cast("double"), F.col("liquidation_price").cast("double")

    prices = F.transform(F.sequence(F.lit(-GRID_BP), F.lit(GRID_BP)), lambda k: (F.lit(1.0) + k / F.lit(10000.0)) * est)
    negative = F.filter(prices, lambda p: remaining_margin(p) < 0)
    answer = F.when(size > 0, F.array_max(negative)).otherwise(F.array_min(negative))
    return j.select(
        F.col("block"), "account", "market_key", est.alias("estimate"), answer.alias("liquidation_price")
    )


def settings_at(summaries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Price and liquidation settings per ``block`` of ``blocks`` and market key, from the newest summary up to that block.

    A key listed twice keeps the later entry. Block numbers are matched on their own first,
    so only the summaries that some block needs are unpacked.
    """
    shared_root(summaries.sparkSession)
    seen = summaries.select("block", F.col("block").alias("summary")).unionByName(blocks.select("block").distinct(), allowMissingColumns=True)
    seen = seen.groupBy(F.lit(0).alias("chain"), "block").agg(F.max("summary").alias("summary")).checkpoint()
    newest = chunked_running(seen, "chain", "block", {}, {"newest": "summary"}, BLOCK_CHUNK).select(F.col("block").alias("at"), F.col("newest").alias("block"))
    wanted = newest.join(blocks.select(F.col("block").alias("at")).distinct(), "at")
    entries = market_entries(summaries.join(wanted.select("block").distinct(), "block", "left_semi"))
    values = F.struct(amount("m.price").cast("double").alias("price"), *[amount(F.col(f"m.settings.{f}")).cast("double").alias(f) for f in SETTING_FIELDS])
    markets = entries.groupBy("block", label("m.key").alias("market_key")).agg(F.max_by(values, "position").alias("s"))
    return markets.join(wanted, "block").select(F.col("at").alias("block"), "market_key", "s.*")


def price_stress_test(details: DataFrame, summaries: DataFrame, moves: Sequence[int] = range(-50, 51, 10)) -> DataFrame:
    """What each market would see liquidated, at every valuation block, if its price moved by some percent.

    Positions of size 0, in markets without settings, with an undefined amount or with a
    skew scale of 0 are left out. ``shortfall`` is what liquidated positions lack beyond
    their margins. Each task sums up its positions by market and move before any shuffle.
    """
    positions = details.where(F.col("size") != 0).select("block", "market_key", "margin", "accrued_funding", "last_price", "size")
    valued = positions.join(settings_at(summaries, positions), ["block", "market_key"])
    moved = valued.withColumn("move", F.explode(F.array(*[F.lit(m) for m in moves]))).withColumn("p", F.col("price") * (1 + F.col("move") / 100))
    # Least and greatest skip nulls, so undefined settings are left out first.
    left = moved.dropna(subset=[*positions.columns, "price", *SETTING_FIELDS]).withColumn("remaining", remaining_margin(F.col("p"))).where("remaining is not null")
    gone = F.col("remaining") < 0
    total = lambda value: F.coalesce(F.sum(F.when(gone, value)), F.lit(0.0))
    return left.groupBy("block", F.col("market_key").alias("market"), "move").agg(
        F.count("*").alias("positions"), F.count_if(gone).alias("liquidated"),
        total(F.abs(F.col("size").cast("double")) * F.col("p")).alias("liquidated_notional"), total(-F.col("remaining")).alias("shortfall"),
    )


def run_price_stress_test(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_stress_test(position_details(spark, source_dir), read_landed(spark, source_dir, "market_summaries"))


def run_liquidation_prices(spark: SparkSession, source_dir: str, block: int | None = None) -> DataFrame:
    details = position_details(spark, source_dir)
    if block is None:
        block = details.agg(F.max("block")).first()[0]
    settings = market_settings(read_landed(spark, source_dir, "market_summaries"))
    return liquidation_prices(details, settings, int(block))


# Reference SQL (DuckDB, plain form: the 1,001-price grid as rows).


LIQUIDATION_PRICES_SQL = f"""
WITH pd AS (
  SELECT block, lower(account) AS account, {lbl('market_key')} AS market_key,
         CAST({amt('margin')} AS DOUBLE) AS margin, CAST({amt('accrued_funding')} AS DOUBLE) AS accrued_funding,
         CAST({amt('last_price')} AS DOUBLE) AS last_price, CAST({amt('size')} AS DOUBLE) AS size,
         CAST({amt('liquidation_price')} AS DOUBLE) AS est
  FROM position_details WHERE block = (SELECT max(block) FROM position_details)
),
st AS (
  SELECT {lbl('m.key')} AS market_key, {', '.join(f"CAST({amt('m.settings.' + f)} AS DOUBLE) AS {f}" for f in SETTING_FIELDS)}
  FROM ({SUMMARY_ENTRIES}) WHERE block = (SELECT max(block) FROM market_summaries) AND {lbl('m.key')} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {lbl('m.key')} ORDER BY position DESC) = 1
),
pos AS (
  SELECT pd.*, {', '.join('st.' + f for f in SETTING_FIELDS)} FROM pd JOIN st ON st.market_key = pd.market_key
  WHERE pd.size <> 0 AND pd.margin IS NOT NULL AND pd.accrued_funding IS NOT NULL AND pd.last_price IS NOT NULL
    AND pd.est IS NOT NULL AND {' AND '.join(f'st.{f} IS NOT NULL' for f in SETTING_FIELDS)}
),
g AS (SELECT pos.*, (1.0 + k / 10000.0) * est AS p FROM pos, range(-500, 501) t(k)),
r AS (
  SELECT *, margin + accrued_funding + (p - last_price) * size - size * size / skew_scale * p * liquidation_premium_multiplier
            - least(greatest(p * abs(size) * liquidation_fee_ratio, min_keeper_fee), max_keeper_fee)
            - p * abs(size) * liquidation_buffer_ratio AS remaining
  FROM g
)
SELECT block, account, market_key, any_value(est) AS estimate,
       CASE WHEN any_value(size) > 0 THEN max(p) FILTER (WHERE remaining < 0) ELSE min(p) FILTER (WHERE remaining < 0) END AS liquidation_price
FROM r GROUP BY block, account, market_key
"""


PRICE_STRESS_SQL = f"""
WITH pd AS (
  SELECT block, {lbl('market_key')} AS market, {', '.join(f"CAST({amt(c)} AS DOUBLE) AS {c}" for c in ('margin', 'accrued_funding', 'last_price', 'size'))}
  FROM position_details
),
newest AS (SELECT b.block, max(s.block) AS summary FROM (SELECT DISTINCT block FROM pd) b JOIN market_summaries s ON s.block <= b.block GROUP BY b.block),
st AS (
  SELECT block, {lbl('m.key')} AS market, CAST({amt('m.price')} AS DOUBLE) AS price, {', '.join(f"CAST({amt('m.settings.' + f)} AS DOUBLE) AS {f}" for f in SETTING_FIELDS)}
  FROM ({SUMMARY_ENTRIES}) QUALIFY row_number() OVER (PARTITION BY block, {lbl('m.key')} ORDER BY position DESC) = 1
),
r AS (
  SELECT pd.block, pd.market, CAST(move AS INTEGER) AS move, abs(size) * price * (1 + move / 100) AS notional,
         margin + accrued_funding + (price * (1 + move / 100) - last_price) * size - size * size / nullif(skew_scale, 0) * price * (1 + move / 100) * liquidation_premium_multiplier
         - least(greatest(price * (1 + move / 100) * abs(size) * liquidation_fee_ratio, min_keeper_fee), max_keeper_fee)
         - price * (1 + move / 100) * abs(size) * liquidation_buffer_ratio AS remaining
  FROM pd JOIN newest n ON n.block = pd.block JOIN st ON st.block = n.summary AND st.market = pd.market, range(-50, 51, 10) t(move)
  WHERE size <> 0 AND {' AND '.join(f'{f} IS NOT NULL' for f in SETTING_FIELDS)}
)
SELECT block, market, move, count(*) AS positions, count(*) FILTER (remaining < 0) AS liquidated,
       coalesce(sum(notional) FILTER (remaining < 0), 0) AS liquidated_notional, coalesce(sum(-remaining) FILTER (remaining < 0), 0) AS shortfall
FROM r WHERE remaining IS NOT NULL GROUP BY ALL
"""


def position_outcomes(positions: DataFrame) -> DataFrame:
    """Per market: positions opened, still open, closed and liquidated, with realized P&L and fees.

    ``realized_pnl`` sums the P&L of closed positions; invalid amounts count 0.
    """
    zero = F.lit(0).cast("decimal(38,18)")
    closed = ~F.coalesce(F.col("is_open"), F.lit(False))
    return positions.groupBy("asset").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count(F.when(F.col("is_open"), F.lit(1))).alias("open"),
        F.count(F.when(closed, F.lit(1))).alias("closed"),
        F.count(F.when(F.col("is_liquidated"), F.lit(1))).alias("liquidated"),
        F.coalesce(F.sum(F.when(closed, F.coalesce("pnl", zero))), zero).alias("realized_pnl"),
        F.coalesce(F.sum(F.coalesce("fees_paid", zero)), zero).alias("fees_paid"),
        F.coalesce(F.sum(F.coalesce("total_volume", zero)), zero).alias("total_volume"),
    )


def run_position_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return position_outcomes(decode_entity(read_landed(spark, source_dir, "positions"), POSITIONS))


POSITION_OUTCOMES_SQL = f"""
SELECT asset, count(*) AS positions, count(*) FILTER (WHERE is_open) AS open,
       count(*) FILTER (WHERE NOT coalesce(is_open, false)) AS closed, count(*) FILTER (WHERE is_liquidated) AS liquidated,
       coalesce(sum(coalesce(pnl, CAST(0 AS DECIMAL(38,18)))) FILTER (WHERE NOT coalesce(is_open, false)), CAST(0 AS DECIMAL(38,18))) AS realized_pnl,
       coalesce(sum(coalesce(fees_paid, CAST(0 AS DECIMAL(38,18)))), CAST(0 AS DECIMAL(38,18))) AS fees_paid,
       coalesce(sum(coalesce(total_volume, CAST(0 AS DECIMAL(38,18)))), CAST(0 AS DECIMAL(38,18))) AS total_volume
FROM ({TYPED_POSITIONS}) GROUP BY asset
"""
