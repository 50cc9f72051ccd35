"""DuckDB fragments shared by the reference SQL of the jobs.

The reference SQL states each job's result in plain form over views named
after the landed tables, so tests can check the Spark plans against an
independent engine.
"""

from __future__ import annotations


def amt(x: str) -> str:
    """Integer text / 10^18 exactly, by placing the decimal point in the padded digits."""
    d = f"ltrim({x}, '-')"
    p = f"(repeat('0', greatest(0, 19 - length({d}))) || {d})"
    return (
        f"(CASE WHEN regexp_full_match({x}, '-?[0-9]{{1,38}}') THEN CAST("
        f"(CASE WHEN starts_with({x}, '-') THEN '-' ELSE '' END) || left({p}, length({p}) - 18) || '.' || right({p}, 18)"
        f" AS DECIMAL(38,18)) END)"
    )


def amt0(x: str) -> str:
    return f"coalesce({amt(x)}, CAST(0 AS DECIMAL(38,18)))"


def lbl(x: str) -> str:
    """0x hex of UTF-8 with NULs removed; NULL when not even-length hex or not UTF-8."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '0x([0-9a-fA-F]{{2}})*') "
        f"THEN replace(try(decode(unhex(substr({x}, 3)))), chr(0), '') END)"
    )


def day(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({ts} / 86400.0) AS INTEGER))"


def day_epoch(d: str) -> str:
    return f"(CAST(date_diff('day', DATE '1970-01-01', {d}) AS BIGINT) * 86400)"


ZERO = "CAST(0 AS DECIMAL(38,18))"

TYPED_TRADES = f"""
SELECT id, lower(account) AS account, lower(abstract_account) AS abstract_account, account_type, timestamp,
       {day('timestamp')} AS day, {lbl('asset')} AS asset, {lbl('market_key')} AS market_key, order_type,
       {amt('price')} AS price, {amt('margin')} AS margin, position_id, {amt('fees_paid')} AS fees_paid,
       {amt('pnl')} AS pnl, {amt('size')} AS size, {amt('position_size')} AS position_size, position_closed,
       {lbl('tracking_code')} AS tracking_code
FROM (SELECT * FROM trades QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, timestamp DESC) = 1)
"""

TYPED_TRANSFERS = f"""
SELECT id, lower(account) AS account, lower(abstract_account) AS abstract_account, lower(market) AS market, tx_hash,
       timestamp, {day('timestamp')} AS day, {lbl('asset')} AS asset, {amt('size')} AS size
FROM (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, timestamp DESC) = 1)
"""

TYPED_ORDERS = f"""
SELECT id, market_key, lower(account) AS account, txn_hash, lower(abstract_account) AS abstract_account, order_id,
       timestamp, {day('timestamp')} AS day, order_type, status, lower(keeper) AS keeper, {amt('size')} AS size,
       {amt('target_price')} AS target_price, {amt('margin_delta')} AS margin_delta
FROM (SELECT * FROM perp_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, landed_at DESC, status <> 'Pending' DESC, status DESC) = 1)
"""

TYPED_FUNDING = f"""
SELECT id, timestamp, {day('timestamp')} AS day, {lbl('asset')} AS asset, {lbl('market_key')} AS market_key,
       {amt('funding')} AS funding, {amt('funding_rate')} AS funding_rate, sequence_length
FROM (SELECT * FROM funding_rates QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, timestamp DESC) = 1)
"""

POSITION_AMOUNTS = (
    "initial_margin", "size", "entry_price", "avg_entry_price", "last_price", "exit_price", "pnl", "pnl_with_fees_paid",
    "fees_paid", "net_funding", "margin", "net_transfers", "total_deposits", "total_volume",
)

TYPED_POSITIONS = f"""
SELECT id, lower(account) AS account, lower(abstract_account) AS abstract_account, account_type, {lbl('asset')} AS asset,
       last_tx_hash, {', '.join(f"{amt(c)} AS {c}" for c in POSITION_AMOUNTS)},
       timestamp, open_timestamp, close_timestamp, is_liquidated, is_open
FROM positions
"""

STATS_COLUMNS = f"""id, lower(account) AS account, block, total_trades, liquidations, {amt('total_volume')} AS total_volume,
       {amt('cross_margin_volume')} AS cross_margin_volume, {amt('fees_paid')} AS fees_paid, {amt('pnl')} AS pnl,
       {amt('pnl_with_fees_paid')} AS pnl_with_fees_paid"""

STATS_VERSIONS = f"SELECT {STATS_COLUMNS} FROM trader_stats"

TYPED_STATS = f"""
SELECT * FROM ({STATS_VERSIONS})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY block DESC, total_trades DESC NULLS LAST, total_volume DESC NULLS LAST) = 1
"""

MARGIN_VERSIONS = f"""
SELECT id, block, timestamp, lower(account) AS account, lower(market) AS market, {lbl('asset')} AS asset,
       {amt('margin')} AS margin, {amt('deposits')} AS deposits, {amt('withdrawals')} AS withdrawals
FROM margin_accounts
"""

MARGIN_ORDER = "block DESC, timestamp DESC, deposits DESC NULLS LAST, margin DESC NULLS LAST"
STATS_ORDER = "block DESC, total_trades DESC NULLS LAST, total_volume DESC NULLS LAST"

OWNERS = """
SELECT sub_account, owner FROM (
  SELECT lower(id) AS sub_account, lower(owner) AS owner, block FROM cross_margin_accounts
) QUALIFY row_number() OVER (PARTITION BY sub_account ORDER BY block DESC, owner DESC) = 1
"""

SUMMARY_ENTRIES = """
SELECT s.block, s.timestamp, u.pos - 1 AS position, s.markets[u.pos] AS m
FROM market_summaries s, LATERAL (SELECT unnest(generate_series(1, len(s.markets))) AS pos) u
"""

ASSET_DEBTS = f"""
SELECT block, timestamp, asset, market_debt FROM (
  SELECT block, timestamp, position, {lbl('m.asset')} AS asset, {amt('m.market_debt')} AS market_debt FROM ({SUMMARY_ENTRIES})
) WHERE asset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY block, asset ORDER BY position DESC) = 1
"""
