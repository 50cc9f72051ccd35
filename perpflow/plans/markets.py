"""Market jobs: debt history on a block grid, market P&L and its trend, fee share and flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


from perpflow.functions.measures import dec_add
from perpflow.operators.grid import pending_checkpoints
from perpflow.operators.reshape import asset_debts, flatten_market_summaries, pivot_markets
from perpflow.operators.relational import sort_report, with_composite_id
from perpflow.operators.series import cumulative_asof, zero
from perpflow.operators.upsert import upsert_by_key
from perpflow.plans.common import trades, transfers, typed_table
from perpflow.session import run_folder
from perpflow.sources import store
from perpflow.sources.sinks import publish_csv
from perpflow.sources.tables import read_landed
from perpflow.plans.sql_parts import ASSET_DEBTS, SUMMARY_ENTRIES, TYPED_FUNDING, TYPED_TRADES, TYPED_TRANSFERS, ZERO, amt, lbl
from perpflow.sources.specs import FEE_RATE_FIELDS, MARKET_FIELDS, SETTING_FIELDS

DEBT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("block", T.LongType()),
    T.StructField("timestamp", T.LongType()), T.StructField("asset", T.StringType()),
    T.StructField("market_debt", T.DecimalType(38, 18)),
])
REFRESH_STEP = 25_000
BACKFILL_LO = 72_000_000
BACKFILL_STEP = 100_000


FEE_COLUMNS = ["asset", "timestamp", "fees_paid"]
FLOW_COLUMNS = ["asset", "timestamp", "size"]


def debt_at_checkpoints(summaries: DataFrame, lo: int, hi: int, step: int, stored_blocks: DataFrame | None = None) -> DataFrame:
    """Debt per market at each pending checkpoint of the grid lo + i*step.

    A checkpoint ``c`` reads the summary with the greatest block in
    ``(c - step, c]``: each summary is assigned to the one checkpoint whose
    interval holds it, so no range join is needed. Checkpoints without a
    summary, or already stored, are skipped.
    """
    n = max(0, (hi - lo) // step)
    i = F.ceil((F.col("block") - F.lit(lo)) / F.lit(step))
    assigned = summaries.withColumn("_i", i).where((F.col("_i") >= 0) & (F.col("_i") < n))
    assigned = assigned.withColumn("checkpoint", (F.lit(lo) + F.col("_i") * F.lit(step)).cast("bigint"))
    chosen = assigned.groupBy("checkpoint").agg(F.max_by(F.struct("block", "timestamp", "markets"), F.col("block")).alias("s"))
    chosen = chosen.select(F.col("checkpoint"), F.col("s.block").alias("block"), F.col("s.timestamp").alias("timestamp"), F.col("s.markets").alias("markets"))
    if stored_blocks is not None:
        chosen = chosen.join(stored_blocks.select(F.col("block").alias("checkpoint")).distinct(), "checkpoint", "left_anti")
    debts = asset_debts(chosen.drop("block").withColumnRenamed("checkpoint", "block"))
    return with_composite_id(debts, ["block", "asset"]).select("id", "block", "timestamp", "asset", "market_debt")


def market_debt_history(summaries: DataFrame, lo: int, hi: int, step: int = REFRESH_STEP, stored: DataFrame | None = None) -> DataFrame:
    """Stored debt rows plus new checkpoint rows, one per ``{block}-{asset}`` id."""
    new = debt_at_checkpoints(summaries, lo, hi, step, None if stored is None else stored.select("block"))
    if stored is None:
        return new
    return upsert_by_key(stored.select(*DEBT_SCHEMA.fieldNames()), new, "id")


def _summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landed(spark, source_dir, "market_summaries")


def _block_range(summaries: DataFrame) -> tuple[int | None, int | None]:
    r = summaries.agg(F.min("block"), F.max("block")).first()
    return r[0], r[1]


def extend_market_debt(spark: SparkSession, source_dir: str, root: str, step: int = REFRESH_STEP) -> str:
    """Extends the stored debt history over the summaries' block range and writes a new version."""
    summaries = _summaries(spark, source_dir)
    lo, hi = _block_range(summaries)
    stored = store.read_current_or_empty(spark, root, DEBT_SCHEMA)
    out = market_debt_history(summaries, lo or 0, hi or 0, step, stored)
    return store.write_version(out, root)


def latest_markets(summaries: DataFrame) -> DataFrame:
    """Debt per asset from the summary with the greatest block."""
    top = summaries.agg(F.max_by(F.struct("block", "timestamp", "markets"), "block").alias("s")).select("s.*")
    return asset_debts(top)


def market_pnl(summaries: DataFrame, trades_df: DataFrame, transfers_df: DataFrame) -> DataFrame:
    """Per asset: net_pnl = market_debt - net_transfers - fees_paid (2 places, half-even), plus a total row."""
    debt = latest_markets(summaries).select("asset", F.coalesce("market_debt", zero()).alias("market_debt"))
    fees = trades_df.groupBy("asset").agg(F.coalesce(F.sum(F.coalesce("fees_paid", zero())), zero()).alias("fees_paid"))
    flows = transfers_df.groupBy("asset").agg(F.coalesce(F.sum(F.coalesce("size", zero())), zero()).alias("net_transfers"))
    joined = debt.join(flows, "asset").join(fees, "asset")
    joined = joined.withColumn("_net", dec_add(F.col("market_debt"), -F.col("net_transfers"), -F.col("fees_paid")))
    rolled = joined.rollup("asset").agg(
        F.sum("market_debt").alias("market_debt"),
        F.sum("net_transfers").alias("net_transfers"),
        F.sum("fees_paid").alias("fees_paid"),
        F.sum("_net").alias("_net"),
        F.grouping("asset").alias("_total"),
    )
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit(None).cast("string")).otherwise(F.col("asset")).alias("asset"),
        "market_debt",
        "net_transfers",
        "fees_paid",
        F.bround("_net", 2).cast("decimal(38,2)").alias("net_pnl"),
    )


def market_pnl_trend(summaries: DataFrame, trades_df: DataFrame, transfers_df: DataFrame) -> DataFrame:
    """Market P&L at every summary: debt minus transfers and fees up to the summary's time."""
    points = asset_debts(summaries).select("asset", "timestamp", "block", F.coalesce("market_debt", zero()).alias("market_debt"))
    ev_t = transfers_df.select("asset", "timestamp", F.coalesce("size", zero()).alias("net_transfers"), zero().alias("fees_paid"))
    ev_f = trades_df.select("asset", "timestamp", zero().alias("net_transfers"), F.coalesce("fees_paid", zero()).alias("fees_paid"))
    sums = cumulative_asof(points, ev_t.unionByName(ev_f), "asset", "timestamp", ["net_transfers", "fees_paid"])
    net = dec_add(F.col("market_debt"), -F.col("net_transfers"), -F.col("fees_paid"))
    return sums.select(
        "block", "timestamp", "asset", "market_debt", "net_transfers", "fees_paid", net.alias("net_pnl"), (-net).alias("staker_pnl")
    )


def market_fee_share(trades_df: DataFrame) -> DataFrame:
    """Each asset's share of all fees (window over one row per asset)."""
    fees = trades_df.where(F.col("asset").isNotNull()).groupBy("asset").agg(
        F.coalesce(F.sum(F.coalesce("fees_paid", zero())), zero()).alias("fees_paid")
    )
    total = F.sum("fees_paid").over(Window.partitionBy())
    share = F.try_divide(F.col("fees_paid").cast("double"), total.cast("double"))
    return fees.select("asset", "fees_paid", F.when(total != 0, share).alias("share"))


def market_flow_totals(trades_df: DataFrame, transfers_df: DataFrame) -> DataFrame:
    """Net transfers and fees per asset over the whole history, one aggregation over both tables."""
    t = transfers_df.where(F.col("asset").isNotNull()).select(
        "asset", F.lit(1).alias("_tr"), F.coalesce("size", zero()).alias("_size"), F.lit(0).alias("_td"), zero().alias("_fee")
    )
    f = trades_df.where(F.col("asset").isNotNull()).select(
        "asset", F.lit(0).alias("_tr"), zero().alias("_size"), F.lit(1).alias("_td"), F.coalesce("fees_paid", zero()).alias("_fee")
    )
    return t.unionByName(f).groupBy("asset").agg(
        F.sum("_tr").cast("bigint").alias("transfers"),
        F.sum("_size").alias("net_transfers"),
        F.sum("_td").cast("bigint").alias("trades"),
        F.sum("_fee").alias("fees_paid"),
    )


def debt_assets(summaries: DataFrame) -> list[str]:
    """Decoded assets listed in any summary (bounded by the number of markets)."""
    return sorted(r[0] for r in asset_debts(summaries).select("asset").distinct().collect())


def market_debt_wide(summaries: DataFrame, assets: list[str] | None = None) -> DataFrame:
    """One row per summary block with one debt column per asset (charts and spreadsheets)."""
    assets = debt_assets(summaries) if assets is None else assets
    wide = pivot_markets(asset_debts(summaries).drop("timestamp"), ["block"], "asset", "market_debt", assets, taken=["timestamp"])
    # Every summary block gets a row, also one whose entries are all empty or invalid.
    return summaries.select("block", "timestamp").join(wide, "block", "left")


def market_debt_long(summaries: DataFrame) -> DataFrame:
    """One row per summary block and asset seen in any summary; cells without a debt are NULL.

    The assets (one per market) are listed once, so labels never become column names.
    """
    assets = F.array(*[F.lit(a) for a in debt_assets(summaries)]).cast("array<string>")
    cells = summaries.select("block", "timestamp", F.explode(assets).alias("asset"))
    return cells.join(asset_debts(summaries).drop("timestamp"), ["block", "asset"], "left").select("block", "timestamp", "asset", "market_debt")


# Runners: (spark, source_dir) -> DataFrame.


def run_flatten_market_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten_market_summaries(_summaries(spark, source_dir))


def run_market_debt_history(spark: SparkSession, source_dir: str, lo: int | None = None, hi: int | None = None, step: int = REFRESH_STEP) -> DataFrame:
    """Debt history upserted into a stored table; the grid defaults to the summaries' block range."""
    summaries = _summaries(spark, source_dir)
    if lo is None or hi is None:
        mlo, mhi = _block_range(summaries)
        lo = mlo if lo is None else lo
        hi = mhi if hi is None else hi
    root = f"{run_folder(spark, 'market_debt')}/market_debt"
    stored = store.read_current_or_empty(spark, root, DEBT_SCHEMA)
    path = store.write_version(market_debt_history(summaries, lo or 0, hi or 0, step, stored), root)
    return store.read_version(spark, path, DEBT_SCHEMA)


def run_market_debt_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debt history from scratch on the coarse grid from block 72,000,000 in steps of 100,000."""
    summaries = _summaries(spark, source_dir)
    _, hi = _block_range(summaries)
    root = f"{run_folder(spark, 'market_debt')}/market_debt"
    path = store.write_version(market_debt_history(summaries, BACKFILL_LO, hi or BACKFILL_LO, BACKFILL_STEP), root)
    return store.read_version(spark, path, DEBT_SCHEMA)


def run_pending_checkpoints(
    spark: SparkSession, source_dir: str, lo: int = BACKFILL_LO, hi: int | None = None, step: int = BACKFILL_STEP, stored: DataFrame | None = None
) -> DataFrame:
    """Grid blocks not yet in the debt history: ``stored``, or by default all that the coarse backfill stores."""
    summaries = _summaries(spark, source_dir)
    last = _block_range(summaries)[1]
    if stored is None:
        stored = market_debt_history(summaries, BACKFILL_LO, last or BACKFILL_LO, BACKFILL_STEP)
    return pending_checkpoints(spark, lo, hi or last or lo, step, stored)


def run_market_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    out = market_pnl(_summaries(spark, source_dir), trades(spark, source_dir, FEE_COLUMNS), transfers(spark, source_dir, FLOW_COLUMNS))
    return publish_csv(out, f"{run_folder(spark, 'market_pnl')}/report")


def run_market_pnl_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    out = market_pnl_trend(_summaries(spark, source_dir), trades(spark, source_dir, FEE_COLUMNS), transfers(spark, source_dir, FLOW_COLUMNS))
    return publish_csv(out, f"{run_folder(spark, 'market_pnl_trend')}/trend", single_file=False)


def run_market_fee_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return sort_report(market_fee_share(trades(spark, source_dir, FEE_COLUMNS)), [("share", True), ("asset", False)])


def run_market_flow_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_flow_totals(trades(spark, source_dir, FEE_COLUMNS), transfers(spark, source_dir, FLOW_COLUMNS))


def run_market_debt_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_debt_wide(_summaries(spark, source_dir))


def run_market_debt_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_debt_long(_summaries(spark, source_dir))





# Reference SQL (DuckDB, plain form: correlated sums per snapshot, explicit grids).



def _debt_grid_sql(lo: str, hi: str, step: int) -> str:
    return f"""
WITH r AS (SELECT {lo} AS lo, {hi} AS hi),
g AS (SELECT r.lo + i * {step} AS c FROM r, (SELECT unnest(range(0, CAST((SELECT (hi - lo) // {step} FROM r) AS BIGINT))) AS i)),
ch AS (
  SELECT c, (SELECT max(block) FROM market_summaries s WHERE s.block > g.c - {step} AND s.block <= g.c) AS sb FROM g
)
SELECT CAST(ch.c AS VARCHAR) || '-' || d.asset AS id, CAST(ch.c AS BIGINT) AS block, d.timestamp, d.asset, d.market_debt
FROM ch JOIN ({ASSET_DEBTS}) d ON d.block = ch.sb
"""


MARKET_DEBT_HISTORY_SQL = _debt_grid_sql("(SELECT min(block) FROM market_summaries)", "(SELECT max(block) FROM market_summaries)", REFRESH_STEP)
MARKET_DEBT_BACKFILL_SQL = _debt_grid_sql(str(BACKFILL_LO), "(SELECT max(block) FROM market_summaries)", BACKFILL_STEP)

PENDING_CHECKPOINTS_SQL = f"""
WITH r AS (SELECT {BACKFILL_LO} AS lo, (SELECT max(block) FROM market_summaries) AS hi)
SELECT CAST(r.lo + i * {BACKFILL_STEP} AS BIGINT) AS block
FROM r, (SELECT unnest(range(0, CAST((SELECT (hi - lo) // {BACKFILL_STEP} FROM r) AS BIGINT))) AS i)
WHERE r.lo + i * {BACKFILL_STEP} NOT IN (SELECT block FROM ({MARKET_DEBT_BACKFILL_SQL}))
"""

FLATTENED_SUMMARIES_SQL = f"""
SELECT block, timestamp, CAST(position AS INTEGER) AS position, lower(m.market) AS market, {lbl('m.asset')} AS asset,
       {lbl('m.key')} AS key,
       {', '.join(f"{amt('m.' + f)} AS {f}" for f in MARKET_FIELDS)},
       {', '.join(f"{amt('m.fee_rates.' + f)} AS {f}" for f in FEE_RATE_FIELDS)},
       {', '.join(f"{amt('m.settings.' + f)} AS {f}" for f in SETTING_FIELDS)}
FROM ({SUMMARY_ENTRIES})
"""

MARKET_PNL_SQL = f"""
WITH top AS (SELECT asset, market_debt FROM ({ASSET_DEBTS}) WHERE block = (SELECT max(block) FROM market_summaries)),
f AS (SELECT asset, sum(coalesce(fees_paid, {ZERO})) AS fees_paid FROM ({TYPED_TRADES}) GROUP BY asset),
n AS (SELECT asset, sum(coalesce(size, {ZERO})) AS net_transfers FROM ({TYPED_TRANSFERS}) GROUP BY asset),
j AS (
  SELECT top.asset, top.market_debt, n.net_transfers, f.fees_paid, top.market_debt - n.net_transfers - f.fees_paid AS net
  FROM top JOIN n ON n.asset = top.asset JOIN f ON f.asset = top.asset
)
SELECT asset, market_debt, net_transfers, fees_paid, CAST(round_even(net, 2) AS DECIMAL(38,2)) AS net_pnl FROM j
UNION ALL
SELECT NULL, sum(market_debt), sum(net_transfers), sum(fees_paid), CAST(round_even(sum(net), 2) AS DECIMAL(38,2)) FROM j
"""

MARKET_PNL_TREND_SQL = f"""
WITH p AS ({ASSET_DEBTS}), tr AS ({TYPED_TRANSFERS}), td AS ({TYPED_TRADES}),
x AS (
  SELECT p.block, p.timestamp, p.asset, p.market_debt,
         coalesce((SELECT sum(coalesce(size, {ZERO})) FROM tr WHERE tr.asset = p.asset AND tr.timestamp <= p.timestamp), {ZERO}) AS net_transfers,
         coalesce((SELECT sum(coalesce(fees_paid, {ZERO})) FROM td WHERE td.asset = p.asset AND td.timestamp <= p.timestamp), {ZERO}) AS fees_paid
  FROM p
)
SELECT block, timestamp, asset, market_debt, net_transfers, fees_paid, market_debt - net_transfers - fees_paid AS net_pnl,
       -(market_debt - net_transfers - fees_paid) AS staker_pnl
FROM x
"""

MARKET_FEE_SHARE_SQL = f"""
WITH f AS (SELECT asset, sum(coalesce(fees_paid, {ZERO})) AS fees_paid FROM ({TYPED_TRADES}) WHERE asset IS NOT NULL GROUP BY asset)
SELECT asset, fees_paid,
       CASE WHEN (SELECT sum(fees_paid) FROM f) <> 0 THEN CAST(fees_paid AS DOUBLE) / CAST((SELECT sum(fees_paid) FROM f) AS DOUBLE) END AS share
FROM f
"""

MARKET_FLOW_TOTALS_SQL = f"""
WITH n AS (SELECT asset, count(*) AS transfers, sum(coalesce(size, {ZERO})) AS net_transfers FROM ({TYPED_TRANSFERS}) WHERE asset IS NOT NULL GROUP BY asset),
f AS (SELECT asset, count(*) AS trades, sum(coalesce(fees_paid, {ZERO})) AS fees_paid FROM ({TYPED_TRADES}) WHERE asset IS NOT NULL GROUP BY asset)
SELECT coalesce(n.asset, f.asset) AS asset, coalesce(n.transfers, 0) AS transfers, coalesce(n.net_transfers, {ZERO}) AS net_transfers,
       coalesce(f.trades, 0) AS trades, coalesce(f.fees_paid, {ZERO}) AS fees_paid
FROM n FULL OUTER JOIN f ON n.asset = f.asset
"""

MARKET_DEBT_LONG_SQL = f"""
WITH d AS ({ASSET_DEBTS}), a AS (SELECT DISTINCT asset FROM d)
SELECT s.block, s.timestamp, a.asset, d.market_debt
FROM market_summaries s CROSS JOIN a LEFT JOIN d ON d.block = s.block AND d.asset = a.asset
"""


def funding_rate_daily(funding: DataFrame) -> DataFrame:
    """Funding per market and UTC day: update count, mean rate, and the day's last funding state.

    One aggregation per (market, day) with map-side combining, so a market
    with far more updates than others does not land whole in one task.
    """
    last = F.struct("timestamp", "sequence_length", "id")
    return funding.where(F.col("market_key").isNotNull()).groupBy("market_key", "day").agg(
        F.count(F.lit(1)).alias("updates"),
        F.avg(F.col("funding_rate").cast("double")).alias("mean_funding_rate"),
        F.max_by("funding_rate", last).alias("last_funding_rate"),
        F.max_by("funding", last).alias("last_funding"),
        F.max("timestamp").alias("last_timestamp"),
    )


def run_funding_rate_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = ["timestamp", "day", "market_key", "funding", "funding_rate", "sequence_length"]
    return funding_rate_daily(typed_table(spark, source_dir, "funding_rates", columns=cols))


FUNDING_RATE_DAILY_SQL = f"""
SELECT market_key, day, count(*) AS updates, avg(CAST(funding_rate AS DOUBLE)) AS mean_funding_rate,
       arg_max(funding_rate, (timestamp, sequence_length, id)) AS last_funding_rate,
       arg_max(funding, (timestamp, sequence_length, id)) AS last_funding, max(timestamp) AS last_timestamp
FROM ({TYPED_FUNDING}) WHERE market_key IS NOT NULL GROUP BY market_key, day
"""
