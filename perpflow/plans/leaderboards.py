"""Snapshots, leaderboards and quests over versioned account state.

State at block ``b`` is each entity's newest version at or before ``b``
(:func:`perpflow.operators.asof.snapshot_at_blocks`). The jobs gather every
measure at the two blocks into long rows ``(account, snap, measures...)``,
then one conditional aggregation per account yields the start values and
the differences ``d(x) = x(b1) - x(b0)`` (a missing side counts 0). Only
the final ranking uses a window, partitioned by tier, over one row per
qualifying account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.functions.measures import dec_add, pnl_return, tier
from perpflow.operators.asof import latest_block_at_or_before, snapshot_at_blocks
from perpflow.operators.grid import window_blocks
from perpflow.operators.series import dense_rank_desc, zero
from perpflow.operators.relational import filter_time_window, resolve_owner, split_signed_flows
from perpflow.operators.upsert import append_new_keys
from perpflow.plans.common import (
    margin_versions,
    owner_map,
    position_details,
    stats_versions,
    sub_account_rows,
    transfers,
    utc_midnight,
)
from perpflow.session import run_folder, shared_root
from perpflow.sources.sinks import publish_csv, publish_json
from perpflow.sources.tables import read_landed
from perpflow.plans.sql_parts import MARGIN_ORDER as _MO, MARGIN_VERSIONS, OWNERS, STATS_ORDER as _SO, STATS_VERSIONS, TYPED_TRANSFERS, ZERO, amt0

DEC = "decimal(38,18)"
MARGIN_ORDER = ("block", "timestamp", "deposits", "margin")
STATS_ORDER = ("block", "total_trades", "total_volume")
MEASURES = (
    "margin", "deposits", "withdrawals", "total_trades", "total_volume", "liquidations",
    "cross_margin_volume", "upnl", "funding", "free_margin",
)
COUNTS = ("total_trades", "liquidations")

# Default parameters of the registered runs: a one-year competition window
# and block pairs inside the data's range (blocks advance about one per 2 s).
DEFAULT_WINDOW = ("2023-07-01", "2024-06-30")
DEFAULT_B0 = 70_000_000
DEFAULT_B1 = 85_000_000
DEFAULT_SNAPSHOT_BLOCKS = (62_000_000, 70_000_000, 80_000_000, 90_000_000, 95_000_000)


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), zero())


def margin_snapshot(versions: DataFrame, blocks: Sequence[int]) -> DataFrame:
    """Every margin account's state at each requested block, stacked."""
    snap = snapshot_at_blocks(versions, "id", blocks, MARGIN_ORDER)
    return snap.select("id", "block", "version_block", "account", "market", "asset", "margin", "deposits", "withdrawals")


def trader_stats_snapshot(versions: DataFrame, blocks: Sequence[int]) -> DataFrame:
    """Every trader's totals at each requested block."""
    snap = snapshot_at_blocks(versions, "id", blocks, STATS_ORDER)
    return snap.select(
        "id", "block", "version_block", "account", "total_trades", "liquidations", "total_volume",
        "cross_margin_volume", "fees_paid", "pnl", "pnl_with_fees_paid",
    )


def margin_rows(versions: DataFrame, blocks: Sequence[int]) -> DataFrame:
    """Margin measures per (account, snap) summed over the account's markets."""
    snap = snapshot_at_blocks(versions, "id", blocks, MARGIN_ORDER, out_block="snap")
    return snap.groupBy("account", "snap").agg(
        F.count(F.lit(1)).alias("markets"),
        *[F.sum(_z(c)).alias(c) for c in ("margin", "deposits", "withdrawals")],
    )


def stats_rows(versions: DataFrame, blocks: Sequence[int]) -> DataFrame:
    snap = snapshot_at_blocks(versions, "id", blocks, STATS_ORDER, out_block="snap")
    return snap.groupBy("account", "snap").agg(
        F.sum(F.coalesce("total_trades", F.lit(0))).cast("bigint").alias("total_trades"),
        F.sum(F.coalesce("liquidations", F.lit(0))).cast("bigint").alias("liquidations"),
        F.sum(_z("total_volume")).alias("total_volume"),
        F.sum(_z("cross_margin_volume")).alias("cross_margin_volume"),
    )


def valuation_rows(details: DataFrame, blocks: Sequence[int]) -> DataFrame | None:
    """Unrealized P&L and funding per (account, snap) at the newest valuation block <= snap."""
    parts = []
    for b in blocks:
        at = latest_block_at_or_before(details, b)
        if at is None:
            continue
        parts.append(
            details.where(F.col("block") == F.lit(at))
            .groupBy("account")
            .agg(F.sum(_z("profit_loss")).alias("upnl"), F.sum(_z("accrued_funding")).alias("funding"))
            .withColumn("snap", F.lit(b).cast("bigint"))
        )
    return _union(parts)


def free_margin_rows(cma: DataFrame, owners: DataFrame, blocks: Sequence[int]) -> DataFrame | None:
    """Free margin per (owner, snap) over sub-account rows at the newest snapshot block <= snap."""
    parts = []
    for b in blocks:
        at = latest_block_at_or_before(cma, b)
        if at is None:
            continue
        rows = cma.where(F.col("block") == F.lit(at)).select("sub_account", "free_margin")
        parts.append(
            rows.join(owners, "sub_account")
            .groupBy(F.col("owner").alias("account"))
            .agg(F.sum("free_margin").alias("free_margin"))
            .withColumn("snap", F.lit(b).cast("bigint"))
        )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame | None:
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def map_accounts(rows: DataFrame, owners: DataFrame, strict: bool) -> DataFrame:
    """Replaces ``account`` by its owner; strict drops unmapped accounts, else they stand for themselves."""
    return resolve_owner(rows, owners, "strict" if strict else "fallback")


def combine(rows: DataFrame, b0: int, b1: int, present: Sequence[str] = ()) -> DataFrame:
    """One row per account: ``<x>0`` at b0 and ``d_<x>`` = x(b1) - x(b0), missing as 0.

    ``present`` names flags (``has_<name>``) that mark which sources had a row at each block.
    """
    at0 = F.col("snap") == F.lit(b0)
    at1 = F.col("snap") == F.lit(b1)
    aggs = []
    for m in MEASURES:
        if m not in rows.columns:
            continue
        if m in COUNTS:
            v = F.coalesce(F.col(m), F.lit(0)).cast("bigint")
            aggs.append(F.sum(F.when(at0, v).otherwise(F.lit(0))).alias(f"{m}0"))
            aggs.append(F.sum(F.when(at1, v).when(at0, -v).otherwise(F.lit(0))).alias(f"d_{m}"))
        else:
            v = _z(m)
            aggs.append(F.coalesce(F.sum(F.when(at0, v)), zero()).alias(f"{m}0"))
            aggs.append(F.coalesce(F.sum(F.when(at1, v).when(at0, -v)), zero()).alias(f"d_{m}"))
    for p in present:
        aggs.append(F.max(F.when(at0, F.col(f"has_{p}"))).alias(f"has_{p}0"))
        aggs.append(F.max(F.when(at1, F.col(f"has_{p}"))).alias(f"has_{p}1"))
    return rows.groupBy("account").agg(*aggs)


def _flag(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(f"has_{name}", F.lit(True))


def ranked(df: DataFrame) -> DataFrame:
    """Tier by volume and dense rank by return within the tier (1 = best).

    The scored rows are checkpointed to the shared checkpoint folder first,
    so sizing the tiers and ranking read them instead of recomputing the
    snapshots.
    """
    shared_root(df.sparkSession)
    scored = df.withColumn("tier", tier(F.col("volume"))).checkpoint(eager=True)
    return dense_rank_desc(scored, "tier", "pnl_pct", "rank")


def leaderboard_realized(versions: DataFrame, b0: int, b1: int) -> DataFrame:
    """Margin-only P&L and return per account present at b0."""
    rows = _flag(margin_rows(versions, [b0, b1]), "margin")
    c = combine(rows, b0, b1, present=["margin"]).where(F.col("has_margin0"))
    pnl = dec_add(F.col("d_margin"), -F.col("d_deposits"), F.col("d_withdrawals"))
    capital = dec_add(F.col("margin0"), F.col("d_deposits"))
    return c.select("account", pnl.alias("pnl"), pnl_return(pnl, capital).alias("pnl_pct"))


def account_rows(
    margins: DataFrame, stats: DataFrame, details: DataFrame | None, blocks: Sequence[int]
) -> DataFrame:
    parts = [margin_rows(margins, blocks).drop("markets"), stats_rows(stats, blocks)]
    if details is not None:
        v = valuation_rows(details, blocks)
        if v is not None:
            parts.append(v)
    return _union(parts)


def _scored(c: DataFrame, extra_pnl: Sequence[Column] = (), extra_capital: Sequence[Column] = ()) -> DataFrame:
    pnl = dec_add(F.col("d_margin"), -F.col("d_deposits"), F.col("d_withdrawals"), F.col("d_upnl"), F.col("d_funding"), *extra_pnl)
    capital = dec_add(F.col("margin0"), F.col("upnl0"), F.col("funding0"), F.col("d_deposits"), *extra_capital)
    return c.withColumn("pnl", pnl).withColumn("pnl_pct", pnl_return(pnl, capital))


def _ensure(c: DataFrame, names: Sequence[str]) -> DataFrame:
    for n in names:
        if n not in c.columns:
            c = c.withColumn(n, zero())
    return c


def competition(
    margins: DataFrame, stats: DataFrame, details: DataFrame, b0: int, b1: int
) -> DataFrame:
    """Per account: start values and differences of all measures between b0 and b1."""
    rows = account_rows(margins, stats, details, [b0, b1])
    c = combine(rows, b0, b1)
    return _ensure(c, ["upnl0", "d_upnl", "funding0", "d_funding"])


def leaderboard_tiered(margins: DataFrame, stats: DataFrame, details: DataFrame, b0: int, b1: int) -> DataFrame:
    """Competition ranking: accounts that traded between b0 and b1, tiered and ranked."""
    c = _scored(competition(margins, stats, details, b0, b1)).where(F.col("d_total_trades") > 0)
    c = c.select(
        "account",
        F.col("d_total_volume").alias("volume"),
        F.col("d_total_trades").alias("trades"),
        F.col("d_liquidations").alias("liquidations"),
        "pnl",
        "pnl_pct",
    )
    return ranked(c).select("account", "tier", "rank", "volume", "trades", "liquidations", "pnl", "pnl_pct")


def quest_eligibility(margins: DataFrame, stats: DataFrame, details: DataFrame, b0: int, b1: int, min_volume: int = 99) -> DataFrame:
    """Accounts with at least ``min_volume`` traded between b0 and b1, with P&L and return."""
    c = _scored(competition(margins, stats, details, b0, b1)).where(F.col("d_total_volume") >= F.lit(min_volume))
    return c.select(
        "account",
        F.col("d_total_volume").alias("volume"),
        F.col("d_total_trades").alias("trades"),
        F.col("d_liquidations").alias("liquidations"),
        "pnl",
        "pnl_pct",
    )


def owner_transfer_flows(transfers_df: DataFrame, owners: DataFrame, start_ts: int, end_ts: int) -> DataFrame:
    """Deposits, withdrawals and net size per owner of sub-accounts within [start_ts, end_ts].

    Flows are summed per sub-account first (map-side combined), so the owner
    join sees one row per sub-account however busy one sub-account is.
    """
    t = filter_time_window(transfers_df.where(F.col("abstract_account").isNotNull()), "timestamp", start_ts, end_ts)
    t = split_signed_flows(t.select(F.col("abstract_account").alias("sub_account"), "size"))
    per_sub = t.groupBy("sub_account").agg(F.sum("deposits").alias("deposits"), F.sum("withdrawals").alias("withdrawals"))
    mapped = resolve_owner(per_sub, owners, "strict", col="sub_account")
    agg = mapped.groupBy(F.col("sub_account").alias("owner")).agg(
        F.coalesce(F.sum("deposits"), zero()).alias("deposits"),
        F.coalesce(F.sum("withdrawals"), zero()).alias("withdrawals"),
    )
    return agg.select("owner", "deposits", "withdrawals", dec_add(F.col("deposits"), -F.col("withdrawals")).alias("net"))


def leaderboard_cross_margin(
    margins: DataFrame,
    stats: DataFrame,
    details: DataFrame,
    cma: DataFrame,
    transfers_df: DataFrame,
    b0: int,
    b1: int,
    start_ts: int,
    end_ts: int,
    min_volume: int = 250,
) -> DataFrame:
    """Owner-level ranking with free margin and the window's sub-account transfers."""
    owners = owner_map(cma)
    rows = map_accounts(account_rows(margins, stats, details, [b0, b1]), owners, strict=True)
    fm = free_margin_rows(cma, owners, [b0, b1])
    if fm is not None:
        rows = rows.unionByName(fm, allowMissingColumns=True)
    c = _ensure(combine(rows, b0, b1), ["upnl0", "d_upnl", "funding0", "d_funding", "free_margin0", "d_free_margin"])
    flows = owner_transfer_flows(transfers_df, owners, start_ts, end_ts).withColumnRenamed("owner", "account")
    c = c.join(flows.select("account", F.col("deposits").alias("D"), F.col("withdrawals").alias("W")), "account", "left")
    c = c.withColumn("D", F.coalesce("D", zero())).withColumn("W", F.coalesce("W", zero()))
    # The window's transfers D and W take the place of the snapshot deposit changes.
    pnl = dec_add(F.col("d_margin"), F.col("d_free_margin"), -F.col("D"), F.col("W"), F.col("d_upnl"), F.col("d_funding"))
    capital = dec_add(F.col("margin0"), F.col("free_margin0"), F.col("upnl0"), F.col("funding0"), F.col("D"))
    c = c.withColumn("pnl", pnl).withColumn("pnl_pct", pnl_return(pnl, capital))
    c = c.where(F.col("d_cross_margin_volume") >= F.lit(min_volume)).select(
        "account",
        F.col("d_cross_margin_volume").alias("volume"),
        F.col("d_total_trades").alias("trades"),
        F.col("d_liquidations").alias("liquidations"),
        "pnl",
        "pnl_pct",
    )
    return ranked(c).select("account", "tier", "rank", "volume", "trades", "liquidations", "pnl", "pnl_pct")


def quest_cross_margin(
    margins: DataFrame, stats: DataFrame, cma: DataFrame, b0: int, b1: int, roster: DataFrame | None = None, min_volume: int = 99
) -> DataFrame:
    """Owner-level quest eligibility appended to a roster; rows already in the roster keep their values.

    At each block an owner counts only if it has both margin and stats rows there.
    """
    owners = owner_map(cma)
    m = map_accounts(margin_rows(margins, [b0, b1]).drop("markets"), owners, strict=False)
    m = m.groupBy("account", "snap").agg(*[F.sum(c).alias(c) for c in ("margin", "deposits", "withdrawals")])
    s = map_accounts(stats_rows(stats, [b0, b1]), owners, strict=False)
    s = s.groupBy("account", "snap").agg(
        F.sum("total_trades").cast("bigint").alias("total_trades"),
        F.sum("liquidations").cast("bigint").alias("liquidations"),
        F.sum("total_volume").alias("total_volume"),
        F.sum("cross_margin_volume").alias("cross_margin_volume"),
    )
    both = m.join(s, ["account", "snap"], "inner")
    c = combine(both, b0, b1)
    pnl = dec_add(F.col("d_margin"), -F.col("d_deposits"), F.col("d_withdrawals"))
    capital = dec_add(F.col("margin0"), F.col("d_deposits"))
    kept = c.where(F.col("d_cross_margin_volume") >= F.lit(min_volume)).select(
        "account",
        F.col("d_total_volume").alias("volume"),
        F.col("d_total_trades").alias("trades"),
        F.col("d_liquidations").alias("liquidations"),
        pnl.alias("pnl"),
        pnl_return(pnl, capital).alias("pnl_pct"),
        F.col("d_cross_margin_volume").alias("cross_margin_volume"),
    )
    if roster is None:
        return kept
    return append_new_keys(roster, kept, "account").select(*kept.columns)


def account_margin_totals(versions: DataFrame, block: int) -> DataFrame:
    """Margin, deposits and withdrawals per account summed over its markets, as of a block."""
    r = margin_rows(versions, [block])
    return r.select("account", F.col("markets").cast("bigint").alias("markets"), "margin", "deposits", "withdrawals")


def open_position_pnl(details: DataFrame) -> DataFrame:
    """Unrealized P&L and accrued funding of open positions per account and valuation block."""
    return details.groupBy("block", "account").agg(
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum(_z("profit_loss")), zero()).alias("upnl"),
        F.coalesce(F.sum(_z("accrued_funding")), zero()).alias("funding"),
    )


def active_free_margin(stats: DataFrame, cma: DataFrame, b0: int, b1: int, min_volume: int = 250) -> DataFrame:
    """Free margin per active owner at b0 and b1; active means cross-margin volume grew by min_volume."""
    owners = owner_map(cma)
    s = map_accounts(stats_rows(stats, [b0, b1]), owners, strict=True)
    active = combine(s.select("account", "snap", "cross_margin_volume"), b0, b1).where(
        F.col("d_cross_margin_volume") >= F.lit(min_volume)
    ).select(F.col("account").alias("owner"))
    fm = free_margin_rows(cma, owners, [b0, b1])
    grid = active.withColumn("block", F.explode(F.array(F.lit(b0).cast("bigint"), F.lit(b1).cast("bigint"))))
    if fm is None:
        return grid.withColumn("free_margin", zero())
    fm = fm.select(F.col("account").alias("owner"), F.col("snap").alias("block"), "free_margin")
    return grid.join(fm, ["owner", "block"], "left").select("owner", "block", F.coalesce("free_margin", zero()).alias("free_margin"))


def sub_account_owners(cma: DataFrame) -> DataFrame:
    """Sub-account to owner map with the number of sub-accounts each owner holds."""
    owners = owner_map(cma)
    counts = owners.groupBy("owner").agg(F.count(F.lit(1)).alias("sub_accounts"))
    return owners.join(counts, "owner").select("sub_account", "owner", F.col("sub_accounts").cast("bigint"))


# Runners: (spark, source_dir) -> DataFrame.


def _window(spark: SparkSession, source_dir: str, start: str, end: str) -> tuple[int, int, int, int]:
    s, e = utc_midnight(start), utc_midnight(end)
    headers = read_landed(spark, source_dir, "block_headers")
    b0, b1 = window_blocks(headers, s, e)
    return b0, b1, s, e


def _max_header_block(spark: SparkSession, source_dir: str) -> int:
    return int(read_landed(spark, source_dir, "block_headers").agg(F.max("block")).first()[0])


def run_margin_snapshot(spark: SparkSession, source_dir: str, blocks: Sequence[int] = DEFAULT_SNAPSHOT_BLOCKS) -> DataFrame:
    return margin_snapshot(margin_versions(spark, source_dir), blocks)


def run_trader_stats_snapshot(spark: SparkSession, source_dir: str, blocks: Sequence[int] = DEFAULT_SNAPSHOT_BLOCKS) -> DataFrame:
    return trader_stats_snapshot(stats_versions(spark, source_dir), blocks)


def run_account_margin_totals(spark: SparkSession, source_dir: str, block: int = DEFAULT_B1) -> DataFrame:
    return account_margin_totals(margin_versions(spark, source_dir), block)


def run_leaderboard_realized(spark: SparkSession, source_dir: str, b0: int = DEFAULT_B0, b1: int = DEFAULT_B1) -> DataFrame:
    return leaderboard_realized(margin_versions(spark, source_dir), b0, b1)


def run_leaderboard_tiered(
    spark: SparkSession, source_dir: str, start: str = DEFAULT_WINDOW[0], end: str = DEFAULT_WINDOW[1]
) -> DataFrame:
    b0, b1, _, _ = _window(spark, source_dir, start, end)
    out = leaderboard_tiered(margin_versions(spark, source_dir), stats_versions(spark, source_dir), position_details(spark, source_dir), b0, b1)
    return publish_json(out.orderBy(F.col("tier").desc(), "rank", "account"), f"{run_folder(spark, 'leaderboard_tiered')}/ranking", single_file=False)


def run_leaderboard_cross_margin(
    spark: SparkSession, source_dir: str, start: str = DEFAULT_WINDOW[0], end: str = DEFAULT_WINDOW[1]
) -> DataFrame:
    b0, b1, s, e = _window(spark, source_dir, start, end)
    out = leaderboard_cross_margin(
        margin_versions(spark, source_dir),
        stats_versions(spark, source_dir),
        position_details(spark, source_dir),
        sub_account_rows(spark, source_dir),
        transfers(spark, source_dir, ["abstract_account", "timestamp", "size"]),
        b0, b1, s, e,
    )
    return publish_json(out.orderBy(F.col("tier").desc(), "rank", "account"), f"{run_folder(spark, 'leaderboard_cross_margin')}/ranking", single_file=False)


def run_quest_eligibility(spark: SparkSession, source_dir: str, b0: int = DEFAULT_B0, b1: int | None = None) -> DataFrame:
    b1 = _max_header_block(spark, source_dir) if b1 is None else b1
    out = quest_eligibility(margin_versions(spark, source_dir), stats_versions(spark, source_dir), position_details(spark, source_dir), b0, b1)
    return publish_csv(out, f"{run_folder(spark, 'quest_eligibility')}/eligible", single_file=False)


def run_quest_cross_margin(
    spark: SparkSession, source_dir: str, b0: int = DEFAULT_B0, b1: int | None = None, roster: DataFrame | None = None
) -> DataFrame:
    b1 = _max_header_block(spark, source_dir) if b1 is None else b1
    out = quest_cross_margin(margin_versions(spark, source_dir), stats_versions(spark, source_dir), sub_account_rows(spark, source_dir), b0, b1, roster)
    return publish_csv(out, f"{run_folder(spark, 'quest_cross_margin')}/roster", single_file=False)


def run_owner_transfer_flows(
    spark: SparkSession, source_dir: str, start: str = DEFAULT_WINDOW[0], end: str = DEFAULT_WINDOW[1]
) -> DataFrame:
    owners = owner_map(sub_account_rows(spark, source_dir))
    return owner_transfer_flows(transfers(spark, source_dir, ["abstract_account", "timestamp", "size"]), owners, utc_midnight(start), utc_midnight(end))


def run_open_position_pnl(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_position_pnl(position_details(spark, source_dir))


def run_active_free_margin(spark: SparkSession, source_dir: str, b0: int = DEFAULT_B0, b1: int = DEFAULT_B1) -> DataFrame:
    return active_free_margin(stats_versions(spark, source_dir), sub_account_rows(spark, source_dir), b0, b1)


def run_sub_account_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    return sub_account_owners(sub_account_rows(spark, source_dir))



# Reference SQL (DuckDB, plain form: one snapshot per block, outer joins per measure).



def _margin_at(b: str) -> str:
    return f"SELECT * FROM ({MARGIN_VERSIONS}) WHERE block <= {b} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_MO}) = 1"


def _stats_at(b: str) -> str:
    return f"SELECT * FROM ({STATS_VERSIONS}) WHERE block <= {b} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {_SO}) = 1"


def _mapped(sql: str, mode: str | None) -> str:
    if mode is None:
        return sql
    if mode == "strict":
        return f"SELECT o.owner AS account, x.* EXCLUDE (account) FROM ({sql}) x JOIN ({OWNERS}) o ON o.sub_account = x.account"
    return f"SELECT coalesce(o.owner, x.account) AS account, x.* EXCLUDE (account) FROM ({sql}) x LEFT JOIN ({OWNERS}) o ON o.sub_account = x.account"


def _margin_sums(b: str, mode: str | None = None) -> str:
    return (
        f"SELECT account, count(*) AS markets, sum(coalesce(margin, {ZERO})) AS margin, sum(coalesce(deposits, {ZERO})) AS deposits, "
        f"sum(coalesce(withdrawals, {ZERO})) AS withdrawals FROM ({_mapped(_margin_at(b), mode)}) GROUP BY account"
    )


def _stats_sums(b: str, mode: str | None = None) -> str:
    return (
        f"SELECT account, sum(coalesce(total_trades, 0)) AS total_trades, sum(coalesce(liquidations, 0)) AS liquidations, "
        f"sum(coalesce(total_volume, {ZERO})) AS total_volume, sum(coalesce(cross_margin_volume, {ZERO})) AS cross_margin_volume "
        f"FROM ({_mapped(_stats_at(b), mode)}) GROUP BY account"
    )


def _valuation_sums(b: str, mode: str | None = None) -> str:
    rows = (
        f"SELECT lower(account) AS account, {amt0('profit_loss')} AS upnl, {amt0('accrued_funding')} AS funding FROM position_details "
        f"WHERE block = (SELECT max(block) FROM position_details WHERE block <= {b})"
    )
    return f"SELECT account, sum(upnl) AS upnl, sum(funding) AS funding FROM ({_mapped(rows, mode)}) GROUP BY account"


def _free_margin_sums(b: str) -> str:
    rows = (
        f"SELECT lower(id) AS account, {amt0('free_margin')} AS free_margin FROM cross_margin_accounts "
        f"WHERE block = (SELECT max(block) FROM cross_margin_accounts WHERE block <= {b})"
    )
    return f"SELECT account, sum(free_margin) AS free_margin FROM ({_mapped(rows, 'strict')}) GROUP BY account"


def _window_block(s: int, e: int, last: bool) -> str:
    order = "timestamp DESC, block DESC" if last else "timestamp, block"
    return f"(SELECT block FROM block_headers WHERE timestamp BETWEEN {s} AND {e} ORDER BY {order} LIMIT 1)"


def _d(x: str, zero: str = ZERO) -> str:
    return f"(coalesce({x}1, {zero}) - coalesce({x}0, {zero}))"


def _competition_sql(b0: str, b1: str, mode: str | None = None, free_margin: bool = False) -> str:
    parts = [
        ("m", _margin_sums, ("margin", "deposits", "withdrawals")),
        ("s", _stats_sums, ("total_trades", "liquidations", "total_volume", "cross_margin_volume")),
        ("p", _valuation_sums, ("upnl", "funding")),
    ]
    ctes, cols, joins, accts = [], [], [], []
    for alias, fn, measures in parts:
        for side, b in ((0, b0), (1, b1)):
            ctes.append(f"{alias}{side} AS ({fn(b, mode)})")
            accts.append(f"SELECT account FROM {alias}{side}")
            joins.append(f"LEFT JOIN {alias}{side} ON {alias}{side}.account = a.account")
            for m in measures:
                cols.append(f"{alias}{side}.{m} AS {m}{side}")
    if free_margin:
        for side, b in ((0, b0), (1, b1)):
            ctes.append(f"f{side} AS ({_free_margin_sums(b)})")
            accts.append(f"SELECT account FROM f{side}")
            joins.append(f"LEFT JOIN f{side} ON f{side}.account = a.account")
            cols.append(f"f{side}.free_margin AS free_margin{side}")
    ctes.append(f"a AS ({' UNION '.join(accts)})")
    return f"WITH {', '.join(ctes)} SELECT a.account, {', '.join(cols)} FROM a {' '.join(joins)}"


def _scored_sql(b0: str, b1: str, keep: str, volume: str) -> str:
    c = _competition_sql(b0, b1)
    pnl = f"({_d('margin')} - {_d('deposits')} + {_d('withdrawals')} + {_d('upnl')} + {_d('funding')})"
    capital = f"(coalesce(margin0, {ZERO}) + coalesce(upnl0, {ZERO}) + coalesce(funding0, {ZERO}) + {_d('deposits')})"
    return (
        f"SELECT account, {volume} AS volume, {_d('total_trades', '0')} AS trades, {_d('liquidations', '0')} AS liquidations, "
        f"{pnl} AS pnl, CAST({pnl} AS DOUBLE) / greatest(500.0, CAST({capital} AS DOUBLE)) AS pnl_pct FROM ({c}) WHERE {keep}"
    )


def _tiered(inner: str) -> str:
    return (
        "SELECT account, tier, CAST(dense_rank() OVER (PARTITION BY tier ORDER BY pnl_pct DESC) AS INTEGER) AS rank, "
        "volume, trades, liquidations, pnl, pnl_pct FROM ("
        "SELECT *, CASE WHEN volume > 250000 THEN 'gold' WHEN volume > 50000 THEN 'silver' ELSE 'bronze' END AS tier "
        f"FROM ({inner}))"
    )


_S, _E = utc_midnight(DEFAULT_WINDOW[0]), utc_midnight(DEFAULT_WINDOW[1])
_WB0, _WB1 = _window_block(_S, _E, False), _window_block(_S, _E, True)
_MAX_HEADER = "(SELECT max(block) FROM block_headers)"

MARGIN_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT id, CAST({b} AS BIGINT) AS block, block AS version_block, account, market, asset, margin, deposits, withdrawals FROM ({_margin_at(str(b))})"
    for b in DEFAULT_SNAPSHOT_BLOCKS
)

TRADER_STATS_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT id, CAST({b} AS BIGINT) AS block, block AS version_block, account, total_trades, liquidations, total_volume, "
    f"cross_margin_volume, fees_paid, pnl, pnl_with_fees_paid FROM ({_stats_at(str(b))})"
    for b in DEFAULT_SNAPSHOT_BLOCKS
)

ACCOUNT_MARGIN_TOTALS_SQL = _margin_sums(str(DEFAULT_B1))

MARGIN_ONLY_LEADERBOARD_SQL = f"""
WITH m0 AS ({_margin_sums(str(DEFAULT_B0))}), m1 AS ({_margin_sums(str(DEFAULT_B1))}),
x AS (
  SELECT m0.account,
         (coalesce(m1.margin, {ZERO}) - m0.margin) - (coalesce(m1.deposits, {ZERO}) - m0.deposits)
           + (coalesce(m1.withdrawals, {ZERO}) - m0.withdrawals) AS pnl,
         m0.margin + (coalesce(m1.deposits, {ZERO}) - m0.deposits) AS capital
  FROM m0 LEFT JOIN m1 ON m0.account = m1.account
)
SELECT account, pnl, CAST(pnl AS DOUBLE) / greatest(500.0, CAST(capital AS DOUBLE)) AS pnl_pct FROM x
"""

TIERED_LEADERBOARD_SQL = _tiered(_scored_sql(_WB0, _WB1, f"{_d('total_trades', '0')} > 0", _d("total_volume")))

QUEST_ELIGIBILITY_SQL = _scored_sql(str(DEFAULT_B0), _MAX_HEADER, f"{_d('total_volume')} >= 99", _d("total_volume"))


def _cross_margin_sql(b0: str, b1: str, s: int, e: int) -> str:
    c = _competition_sql(b0, b1, mode="strict", free_margin=True)
    flows = f"""
      SELECT o.owner AS account,
             sum(greatest(coalesce(t.size, {ZERO}), {ZERO})) AS dep, sum(greatest(-coalesce(t.size, {ZERO}), {ZERO})) AS wd
      FROM ({TYPED_TRANSFERS}) t JOIN ({OWNERS}) o ON o.sub_account = t.abstract_account
      WHERE t.abstract_account IS NOT NULL AND t.timestamp BETWEEN {s} AND {e} GROUP BY o.owner"""
    pnl = (
        f"({_d('margin')} + {_d('free_margin')} - coalesce(fl.dep, {ZERO}) + coalesce(fl.wd, {ZERO}) + {_d('upnl')} + {_d('funding')})"
    )
    capital = (
        f"(coalesce(margin0, {ZERO}) + coalesce(free_margin0, {ZERO}) + coalesce(upnl0, {ZERO}) + coalesce(funding0, {ZERO})"
        f" + coalesce(fl.dep, {ZERO}))"
    )
    inner = (
        f"SELECT c.account, {_d('cross_margin_volume')} AS volume, {_d('total_trades', '0')} AS trades, "
        f"{_d('liquidations', '0')} AS liquidations, {pnl} AS pnl, "
        f"CAST({pnl} AS DOUBLE) / greatest(500.0, CAST({capital} AS DOUBLE)) AS pnl_pct "
        f"FROM ({c}) c LEFT JOIN ({flows}) fl ON fl.account = c.account WHERE {_d('cross_margin_volume')} >= 250"
    )
    return _tiered(inner)


CROSS_MARGIN_LEADERBOARD_SQL = _cross_margin_sql(_WB0, _WB1, _S, _E)


def _quest_cross_margin_sql(b0: str, b1: str) -> str:
    sides = []
    for side, b in ((0, b0), (1, b1)):
        sides.append(
            f"q{side} AS (SELECT m.account, m.margin, m.deposits, m.withdrawals, s.total_trades, s.liquidations, s.total_volume, "
            f"s.cross_margin_volume FROM ({_margin_sums(b, 'fallback')}) m JOIN ({_stats_sums(b, 'fallback')}) s ON s.account = m.account)"
        )
    cols = ("margin", "deposits", "withdrawals", "total_trades", "liquidations", "total_volume", "cross_margin_volume")
    sel = ", ".join(f"q0.{c} AS {c}0, q1.{c} AS {c}1" for c in cols)
    x = f"WITH {', '.join(sides)}, a AS (SELECT account FROM q0 UNION SELECT account FROM q1) SELECT a.account, {sel} FROM a LEFT JOIN q0 ON q0.account = a.account LEFT JOIN q1 ON q1.account = a.account"
    pnl = f"({_d('margin')} - {_d('deposits')} + {_d('withdrawals')})"
    capital = f"(coalesce(margin0, {ZERO}) + {_d('deposits')})"
    return (
        f"SELECT account, {_d('total_volume')} AS volume, {_d('total_trades', '0')} AS trades, {_d('liquidations', '0')} AS liquidations, "
        f"{pnl} AS pnl, CAST({pnl} AS DOUBLE) / greatest(500.0, CAST({capital} AS DOUBLE)) AS pnl_pct, "
        f"{_d('cross_margin_volume')} AS cross_margin_volume FROM ({x}) WHERE {_d('cross_margin_volume')} >= 99"
    )


QUEST_CROSS_MARGIN_SQL = _quest_cross_margin_sql(str(DEFAULT_B0), _MAX_HEADER)

OWNER_TRANSFER_FLOWS_SQL = f"""
SELECT o.owner, sum(greatest(coalesce(t.size, {ZERO}), {ZERO})) AS deposits,
       sum(greatest(-coalesce(t.size, {ZERO}), {ZERO})) AS withdrawals,
       sum(greatest(coalesce(t.size, {ZERO}), {ZERO})) - sum(greatest(-coalesce(t.size, {ZERO}), {ZERO})) AS net
FROM ({TYPED_TRANSFERS}) t JOIN ({OWNERS}) o ON o.sub_account = t.abstract_account
WHERE t.abstract_account IS NOT NULL AND t.timestamp BETWEEN {_S} AND {_E}
GROUP BY o.owner
"""

OPEN_POSITION_PNL_SQL = f"""
SELECT block, lower(account) AS account, count(*) AS positions, sum({amt0('profit_loss')}) AS upnl,
       sum({amt0('accrued_funding')}) AS funding
FROM position_details GROUP BY block, lower(account)
"""

ACTIVE_FREE_MARGIN_SQL = f"""
WITH s0 AS ({_stats_sums(str(DEFAULT_B0), 'strict')}), s1 AS ({_stats_sums(str(DEFAULT_B1), 'strict')}),
a AS (SELECT account FROM s0 UNION SELECT account FROM s1),
active AS (
  SELECT a.account FROM a LEFT JOIN s0 ON s0.account = a.account LEFT JOIN s1 ON s1.account = a.account
  WHERE coalesce(s1.cross_margin_volume, {ZERO}) - coalesce(s0.cross_margin_volume, {ZERO}) >= 250
),
f0 AS ({_free_margin_sums(str(DEFAULT_B0))}), f1 AS ({_free_margin_sums(str(DEFAULT_B1))})
SELECT active.account AS owner, CAST({DEFAULT_B0} AS BIGINT) AS block, coalesce(f0.free_margin, {ZERO}) AS free_margin
FROM active LEFT JOIN f0 ON f0.account = active.account
UNION ALL
SELECT active.account, CAST({DEFAULT_B1} AS BIGINT), coalesce(f1.free_margin, {ZERO})
FROM active LEFT JOIN f1 ON f1.account = active.account
"""

SUB_ACCOUNT_OWNERS_SQL = f"""
WITH o AS ({OWNERS})
SELECT sub_account, owner, (SELECT count(*) FROM o o2 WHERE o2.owner = o.owner) AS sub_accounts FROM o
"""
