"""Entity specs: the raw (landed) schema and the typed schema of each table.

Every landed table is read with an explicit schema, never inferred. A spec
lists each column with its wire type; :func:`decode_entity` turns the raw
columns into typed ones with native expressions:

* ``text``    copied as is
* ``address`` lower-cased (addresses compare case-insensitively)
* ``amount``  integer text / 10^18, exact ``decimal(38,18)``, NULL if invalid
* ``label``   0x hex of NUL-padded UTF-8, decoded, NULL if invalid
* ``long``, ``bool`` copied
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perpflow.functions.decode import AMOUNT_TYPE, address, amount, label
from perpflow.functions.measures import day_of

WIRE_TYPES = {
    "text": T.StringType(),
    "address": T.StringType(),
    "amount": T.StringType(),
    "label": T.StringType(),
    "long": T.LongType(),
    "bool": T.BooleanType(),
    "timestamp": T.TimestampType(),
}

TYPED = {
    "text": T.StringType(),
    "address": T.StringType(),
    "amount": T.DecimalType(38, 18),
    "label": T.StringType(),
    "long": T.LongType(),
    "bool": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


@dataclass(frozen=True)
class EntitySpec:
    """One landed table: its columns with wire types, key and version order."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: str = "id"
    # Columns or SQL expressions that order versions of one key; the greatest wins.
    order: tuple[str, ...] = ("landed_at", "timestamp")
    # Typed tables of timestamped events get a UTC ``day`` column after ``timestamp``.
    with_day: bool = True
    # Name of the stored (typed) table.
    stored_as: str | None = None
    # Landed column kept in the stored table so later upserts can order versions.
    lineage: tuple[str, ...] = ("landed_at",)
    extra_raw: tuple[tuple[str, str], ...] = field(default=())

    @property
    def table(self) -> str:
        return self.stored_as or self.name

    def raw_schema(self) -> T.StructType:
        cols = list(self.columns) + list(self.extra_raw)
        return T.StructType([T.StructField(c, WIRE_TYPES[w], True) for c, w in cols])

    def typed_columns(self) -> list[str]:
        out = []
        for c, _ in self.columns:
            out.append(c)
            if c == "timestamp" and self.with_day:
                out.append("day")
        return out

    def typed_schema(self) -> T.StructType:
        wire = dict(self.columns)
        fields = []
        for c in self.typed_columns():
            dtype = T.DateType() if c == "day" else TYPED[wire[c]]
            fields.append(T.StructField(c, dtype, True))
        return T.StructType(fields)

    def amount_columns(self) -> list[str]:
        return [c for c, w in self.columns if w == "amount"]

    def label_columns(self) -> list[str]:
        return [c for c, w in self.columns if w == "label"]


def decode_column(name: str, wire: str) -> Column:
    c = F.col(name)
    if wire == "address":
        return address(c).alias(name)
    if wire == "amount":
        return amount(c).alias(name)
    if wire == "label":
        return label(c).alias(name)
    return c.alias(name)


def decode_entity(raw: DataFrame, spec: EntitySpec, keep_lineage: bool = False) -> DataFrame:
    """Types a whole raw table in one projection (no UDFs, codegen-friendly)."""
    exprs = []
    for c, w in spec.columns:
        exprs.append(decode_column(c, w))
        if c == "timestamp" and spec.with_day:
            exprs.append(day_of(F.col("timestamp")).alias("day"))
    if keep_lineage:
        exprs.extend(F.col(c) for c in spec.lineage)
    return raw.select(*exprs)


A = "amount"
L = "label"
S = "text"
ADDR = "address"
N = "long"
B = "bool"

TRADES = EntitySpec(
    "trades",
    (
        ("id", S), ("account", ADDR), ("abstract_account", ADDR), ("account_type", S),
        ("timestamp", N), ("asset", L), ("market_key", L), ("order_type", S),
        ("price", A), ("margin", A), ("position_id", S), ("fees_paid", A), ("pnl", A),
        ("size", A), ("position_size", A), ("position_closed", B), ("tracking_code", L),
    ),
    extra_raw=(("landed_at", "timestamp"),),
)

TRANSFERS = EntitySpec(
    "transfers",
    (
        ("id", S), ("account", ADDR), ("abstract_account", ADDR), ("market", ADDR),
        ("tx_hash", S), ("timestamp", N), ("asset", L), ("size", A),
    ),
    extra_raw=(("landed_at", "timestamp"),),
)

# An order's versions are ordered by event time first: a late-landed Pending
# version never replaces a final status. Versions of the same moment rank by
# status, where any other is later than Pending.
PERP_ORDERS = EntitySpec(
    "perp_orders",
    (
        ("id", S), ("market_key", S), ("account", ADDR), ("txn_hash", S),
        ("abstract_account", ADDR), ("order_id", N), ("timestamp", N), ("order_type", S),
        ("status", S), ("keeper", ADDR), ("size", A), ("target_price", A), ("margin_delta", A),
    ),
    order=("timestamp", "landed_at", "status != 'Pending'", "status"),
    lineage=("landed_at",),
    extra_raw=(("landed_at", "timestamp"),),
)

FUNDING_RATES = EntitySpec(
    "funding_rates",
    (
        ("id", S), ("timestamp", N), ("asset", L), ("market_key", L), ("funding", A),
        ("funding_rate", A), ("sequence_length", N),
    ),
    extra_raw=(("landed_at", "timestamp"),),
)

POSITIONS = EntitySpec(
    "positions",
    (
        ("id", S), ("account", ADDR), ("abstract_account", ADDR), ("account_type", S),
        ("asset", L), ("last_tx_hash", S), ("initial_margin", A), ("size", A),
        ("entry_price", A), ("avg_entry_price", A), ("last_price", A), ("exit_price", A),
        ("pnl", A), ("pnl_with_fees_paid", A), ("fees_paid", A), ("net_funding", A),
        ("margin", A), ("net_transfers", A), ("total_deposits", A), ("total_volume", A),
        ("timestamp", N), ("open_timestamp", N), ("close_timestamp", N),
        ("is_liquidated", B), ("is_open", B),
    ),
    order=("timestamp",),
    with_day=False,
    lineage=(),
)

# The newest version of a trader's totals: greatest block, then the greatest
# trade count and volume (totals never decrease between versions).
TRADER_STATS = EntitySpec(
    "trader_stats",
    (
        ("id", S), ("account", ADDR), ("block", N), ("total_trades", N), ("liquidations", N),
        ("total_volume", A), ("cross_margin_volume", A), ("fees_paid", A), ("pnl", A),
        ("pnl_with_fees_paid", A),
    ),
    order=("block", "total_trades", "total_volume"),
    with_day=False,
    stored_as="stats",
    lineage=(),
)

MARGIN_ACCOUNTS = EntitySpec(
    "margin_accounts",
    (
        ("id", S), ("block", N), ("timestamp", N), ("account", ADDR), ("market", ADDR),
        ("asset", L), ("margin", A), ("deposits", A), ("withdrawals", A),
    ),
    order=("block", "timestamp", "deposits", "margin"),
    with_day=False,
    lineage=(),
)

ENTITY_SPECS = {s.name: s for s in (TRADES, TRANSFERS, PERP_ORDERS, FUNDING_RATES, POSITIONS, TRADER_STATS)}
VERSIONED_SPECS = {"margin_accounts": MARGIN_ACCOUNTS}

FEE_RATE_FIELDS = (
    "taker_fee", "maker_fee", "taker_fee_delayed_order", "maker_fee_delayed_order",
    "taker_fee_offchain_delayed_order", "maker_fee_offchain_delayed_order", "override_commit_fee",
)
SETTING_FIELDS = (
    "min_keeper_fee", "max_keeper_fee", "liquidation_fee_ratio", "liquidation_buffer_ratio",
    "skew_scale", "liquidation_premium_multiplier",
)
MARKET_FIELDS = (
    "max_leverage", "price", "market_size", "market_skew", "market_debt",
    "current_funding_rate", "current_funding_velocity",
)


def _struct(names, dtype=T.StringType()):
    return T.StructType([T.StructField(n, dtype, True) for n in names])


MARKET_ENTRY = T.StructType(
    [T.StructField("market", T.StringType()), T.StructField("asset", T.StringType()),
     T.StructField("key", T.StringType())]
    + [T.StructField(n, T.StringType()) for n in MARKET_FIELDS]
    + [T.StructField("fee_rates", _struct(FEE_RATE_FIELDS)), T.StructField("settings", _struct(SETTING_FIELDS))]
)

OTHER_RAW_SCHEMAS = {
    "margin_accounts": MARGIN_ACCOUNTS.raw_schema(),
    "cross_margin_accounts": T.StructType([
        T.StructField("id", T.StringType()), T.StructField("block", T.LongType()),
        T.StructField("owner", T.StringType()), T.StructField("free_margin", T.StringType()),
    ]),
    "position_details": T.StructType(
        [T.StructField("block", T.LongType()), T.StructField("account", T.StringType()),
         T.StructField("market_key", T.StringType())]
        + [T.StructField(n, T.StringType()) for n in
           ("margin", "last_price", "size", "accrued_funding", "profit_loss", "liquidation_price")]
    ),
    "market_summaries": T.StructType([
        T.StructField("block", T.LongType()), T.StructField("timestamp", T.LongType()),
        T.StructField("markets", T.ArrayType(MARKET_ENTRY)),
    ]),
    "balances": T.StructType([
        T.StructField("id", T.StringType()), T.StructField("account", T.StringType()),
        T.StructField("timestamp", T.LongType()), T.StructField("token", _struct(("symbol",))),
        T.StructField("amount", T.StringType()), T.StructField("landed_at", T.TimestampType()),
    ]),
    "block_headers": T.StructType([
        T.StructField("block", T.LongType()), T.StructField("timestamp", T.LongType()),
        T.StructField("hash", T.StringType()),
    ]),
    "token_allocations": T.StructType([
        T.StructField("list", T.StringType()), T.StructField("address", T.StringType()),
        T.StructField("tokens", T.StringType()), T.StructField("pool_address", T.StringType()),
    ]),
}


def raw_schema(name: str) -> T.StructType:
    if name in ENTITY_SPECS:
        return ENTITY_SPECS[name].raw_schema()
    return OTHER_RAW_SCHEMAS[name]


__all__ = [
    "AMOUNT_TYPE",
    "EntitySpec",
    "ENTITY_SPECS",
    "TRADES",
    "TRANSFERS",
    "PERP_ORDERS",
    "FUNDING_RATES",
    "POSITIONS",
    "TRADER_STATS",
    "MARGIN_ACCOUNTS",
    "decode_entity",
    "raw_schema",
]
