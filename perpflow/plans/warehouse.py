"""Warehouse loads: backfill, incremental refresh and full reloads of the stored tables.

Backfills and reloads write a complete new version of a table before it becomes
current (see :mod:`perpflow.sources.store`), so a failed run leaves the old
table in place. Event tables are partitioned by UTC day, and a refresh rewrites
only the days it touches; keys are matched across all days, so a row may move to
another one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.plans.common import as_timestamp, latest_typed
from perpflow.operators.upsert import newest_version_upsert, upsert_by_key
from perpflow.session import run_folder, shared_root
from perpflow.sources import store
from perpflow.sources.specs import ENTITY_SPECS, EntitySpec, decode_entity
from perpflow.sources.tables import read_landed
from perpflow.functions.measures import day_of
from perpflow.plans.sql_parts import (
    TYPED_FUNDING, TYPED_ORDERS, TYPED_POSITIONS, TYPED_STATS, TYPED_TRADES, TYPED_TRANSFERS,
)
from perpflow.plans.markets import MARKET_DEBT_HISTORY_SQL

EVENT_TABLES = ("trades", "transfers", "perp_orders", "funding_rates")
RELOAD_TABLES = ("positions", "trader_stats")


def stored_schema(spec: EntitySpec):
    """Typed columns plus the landing lineage used to order later upserts."""
    schema = spec.typed_schema()
    raw = spec.raw_schema()
    for c in spec.lineage:
        schema = schema.add(raw[c])
    return schema


def _partition(spec: EntitySpec) -> str | None:
    return "day" if spec.with_day else None


def backfill_table(raw: DataFrame, spec: EntitySpec, root: str) -> str:
    """Replaces a stored table with every landed row: decode, one row per key, write."""
    table = latest_typed(raw, spec, keep_lineage=True)
    return store.write_version(table, root, partition_by=_partition(spec))


def reload_table(raw: DataFrame, spec: EntitySpec, root: str, unique_keys: bool) -> str:
    """Full reload: the new table replaces the old one as a whole once written.

    When the landed rows promise unique keys (positions) no shuffle is spent
    on deduplication.
    """
    table = decode_entity(raw, spec, keep_lineage=True) if unique_keys else latest_typed(raw, spec, keep_lineage=True)
    return store.write_version(table.select(*stored_schema(spec).fieldNames()), root, partition_by=_partition(spec))


def high_water_mark(table: DataFrame, col: str = "timestamp"):
    """Greatest stored value of ``col``; None for an empty table."""
    return table.agg(F.max(col)).first()[0]


def event_mark(table: DataFrame) -> int | None:
    """Greatest timestamp of a table stored by day: only the last day's folder is read for it."""
    last = high_water_mark(table, "day")
    return None if last is None else high_water_mark(table.where(F.col("day") == last))


def merge_rule(spec: EntitySpec):
    """How updates meet stored rows: orders keep the newest version, other tables take the update."""
    if spec.name == "perp_orders":
        return lambda stored, updates: newest_version_upsert(stored, updates, spec.key, spec.order)
    return lambda stored, updates: upsert_by_key(stored, updates, spec.key)


def refresh_table(
    spark: SparkSession, root: str, landed: DataFrame, spec: EntitySpec, lookback: int = 0, counted: Callable[[int, int], None] | None = None
) -> str:
    """Incremental load from the stored high-water mark; returns the path of the current version.

    Rows with ``timestamp >= mark - lookback`` are taken (all of them when
    the table is empty), decoded and reduced to one row per key, then
    upserted. Event tables replace stored keys outright; order versions are
    merged so the newest one wins. Only the days that the taken rows touch are
    rewritten. Rerunning the same input changes nothing. ``counted`` is told how many
    keys were taken into a stored table and how many of them it had.
    """
    schema = stored_schema(spec)
    path = store.current_version(spark, root)
    if path is None:
        return store.write_version(latest_typed(landed, spec, keep_lineage=True).select(*schema.fieldNames()), root, partition_by=_partition(spec))
    store.finish_loads(spark, path)
    mark = event_mark(store.read_version(spark, path, schema))
    taken = landed if mark is None else landed.where(F.col("timestamp") >= F.lit(mark - lookback))
    store.replace_days(spark, path, schema, latest_typed(taken, spec, keep_lineage=True), merge_rule(spec), spec.key, counted=counted)
    return path


def summarize_table(spark: SparkSession, name: str, path: str, schema, key=("id",), has_timestamp: bool = True) -> DataFrame:
    """Row count, distinct keys and greatest timestamp of a written table version."""
    df = store.read_version(spark, path, schema)
    ts = F.max("timestamp") if has_timestamp else F.lit(None).cast("bigint")
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(*[F.col(k) for k in key]).alias("key_count"),
        ts.alias("max_timestamp"),
    )


def _landed(spark, source_dir, name, until=None, after=None):
    raw = read_landed(spark, source_dir, name)
    if until is not None:
        raw = raw.where(F.col("landed_at") <= F.lit(until))
    if after is not None:
        raw = raw.where(F.col("landed_at") > F.lit(after))
    return raw


def stored_view(spark: SparkSession, path: str, spec: EntitySpec) -> DataFrame:
    return store.read_version(spark, path, stored_schema(spec)).select(*spec.typed_columns())


def run_backfill_trades(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Decodes every landed trade into the typed trades table (one row per id)."""
    root = f"{warehouse or run_folder(spark, 'warehouse')}/trades"
    path = backfill_table(read_landed(spark, source_dir, "trades"), ENTITY_SPECS["trades"], root)
    return stored_view(spark, path, ENTITY_SPECS["trades"])


def run_refresh(
    spark: SparkSession, source_dir: str, name: str, cutoff=None, lookback: int = 0, warehouse: str | None = None
) -> DataFrame:
    """Refreshes the stored table of ``warehouse`` with rows landed after ``cutoff``.

    Where nothing is stored yet, a backfill of the rows landed at or before ``cutoff``
    comes first. ``cutoff=None`` means a cutoff before all rows. Without a warehouse
    folder the run has one of its own.
    """
    spec = ENTITY_SPECS[name]
    root = f"{warehouse or run_folder(spark, 'warehouse')}/{spec.table}"
    c = as_timestamp(cutoff)
    if c is not None and store.current_version(spark, root) is None:
        backfill_table(_landed(spark, source_dir, name, until=c), spec, root)
    path = refresh_table(spark, root, _landed(spark, source_dir, name, after=c), spec, lookback)
    return stored_view(spark, path, spec)


def run_refresh_trades(spark: SparkSession, source_dir: str, cutoff=None, lookback: int = 0, warehouse: str | None = None) -> DataFrame:
    return run_refresh(spark, source_dir, "trades", cutoff, lookback, warehouse)


def run_refresh_transfers(spark: SparkSession, source_dir: str, cutoff=None, lookback: int = 0, warehouse: str | None = None) -> DataFrame:
    return run_refresh(spark, source_dir, "transfers", cutoff, lookback, warehouse)


def run_refresh_perp_orders(spark: SparkSession, source_dir: str, cutoff=None, lookback: int = 0, warehouse: str | None = None) -> DataFrame:
    return run_refresh(spark, source_dir, "perp_orders", cutoff, lookback, warehouse)


def run_refresh_funding_rates(spark: SparkSession, source_dir: str, cutoff=None, lookback: int = 0, warehouse: str | None = None) -> DataFrame:
    return run_refresh(spark, source_dir, "funding_rates", cutoff, lookback, warehouse)


def run_reload_positions(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Fully reloads positions from their landed state (ids are unique)."""
    spec = ENTITY_SPECS["positions"]
    root = f"{warehouse or run_folder(spark, 'warehouse')}/{spec.table}"
    path = reload_table(read_landed(spark, source_dir, "positions"), spec, root, unique_keys=True)
    return stored_view(spark, path, spec)


def run_reload_trader_stats(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Fully reloads the stats table from each trader's newest totals."""
    spec = ENTITY_SPECS["trader_stats"]
    root = f"{warehouse or run_folder(spark, 'warehouse')}/{spec.table}"
    path = reload_table(read_landed(spark, source_dir, "trader_stats"), spec, root, unique_keys=False)
    return stored_view(spark, path, spec)


def warehouse_backfill(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Rebuilds the six stored tables from every landed row; one summary row per table."""
    summaries = []
    for name in EVENT_TABLES + RELOAD_TABLES:
        spec = ENTITY_SPECS[name]
        root = f"{warehouse}/{spec.table}"
        raw = read_landed(spark, source_dir, name)
        if name == "positions":
            path = reload_table(raw, spec, root, unique_keys=True)
        else:
            path = backfill_table(raw, spec, root)
        summaries.append(summarize_table(spark, spec.table, path, stored_schema(spec), has_timestamp=name != "trader_stats"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def run_warehouse_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_backfill(spark, source_dir, run_folder(spark, "warehouse"))


def warehouse_refresh(
    spark: SparkSession, source_dir: str, warehouse: str, cutoff=None, lookback: int = 0, debt_step: int = 25_000
) -> DataFrame:
    """The scheduled refresh, in its fixed order, then one summary row per stored table.

    The four event tables are refreshed from their high-water marks with
    rows landed after ``cutoff`` (the stored tables being what a backfill of
    earlier landings holds), the market debt grid is extended from the
    lowest to the highest summary block, and positions and stats are fully
    reloaded. Rerunning with the same inputs changes nothing.
    """
    from perpflow.plans.markets import DEBT_SCHEMA, extend_market_debt

    c = as_timestamp(cutoff)
    summaries = []
    for name in EVENT_TABLES:
        spec = ENTITY_SPECS[name]
        root = f"{warehouse}/{spec.table}"
        if c is not None and store.current_version(spark, root) is None:
            backfill_table(_landed(spark, source_dir, name, until=c), spec, root)
        path = refresh_table(spark, root, _landed(spark, source_dir, name, after=c), spec, lookback)
        summaries.append(summarize_table(spark, spec.table, path, stored_schema(spec)))
    debt_path = extend_market_debt(spark, source_dir, f"{warehouse}/market_debt", step=debt_step)
    summaries.append(summarize_table(spark, "market_debt", debt_path, DEBT_SCHEMA, key=("block", "asset")))
    for name in RELOAD_TABLES:
        spec = ENTITY_SPECS[name]
        path = reload_table(read_landed(spark, source_dir, name), spec, f"{warehouse}/{spec.table}", unique_keys=name == "positions")
        summaries.append(summarize_table(spark, spec.table, path, stored_schema(spec), has_timestamp=name != "trader_stats"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def run_warehouse_refresh(spark: SparkSession, source_dir: str, cutoff=None, lookback: int = 0) -> DataFrame:
    return warehouse_refresh(spark, source_dir, run_folder(spark, "warehouse"), cutoff, lookback)


#: The scheduled loads of the default run: every quarter from April 2023 to January 2025.
QUARTERS = tuple(f"{2023 + q // 4}-{q % 4 * 3 + 1:02d}-01" for q in range(1, 9))
LOAD_LOG = "load int, table_name string, landed_rows bigint, mark bigint, taken_rows bigint, new_ids bigint, known_ids bigint, stored_rows bigint"


def load_history(spark: SparkSession, source_dir: str, name: str, warehouse: str, times: Sequence) -> list[tuple]:
    """Loads one table at each of ``times``, then with all later rows; a row of the log for each load.

    A load sees what landed since the one before it and takes what is not older than the
    newest stored row. Late rows that it skips stay out.
    """
    spec = ENTITY_SPECS[name]
    root, schema = f"{warehouse}/{spec.table}", stored_schema(spec)
    log, after = [], None
    for number, until in enumerate([*map(as_timestamp, times), None], 1):
        landed = _landed(spark, source_dir, name, until, after)
        before = store.current_version(spark, root)
        mark = event_mark(store.read_version(spark, before, schema)) if before else None
        seen = landed.agg(F.count("*"), F.count_if(F.lit(True) if mark is None else F.col("timestamp") >= mark)).first()
        found = []
        path = refresh_table(spark, root, landed, spec, counted=lambda *keys: found.extend(keys)) if seen[0] or before is None else before
        rows = store.read_version(spark, path, schema).count()
        taken, known = found or ((rows, 0) if before is None else (0, 0))
        log.append((number, spec.table, seen[0], mark, seen[1], taken - known, known, rows))
        after = until
    return log


def warehouse_load_history(spark: SparkSession, source_dir: str, warehouse: str, times: Sequence = QUARTERS) -> DataFrame:
    """Scheduled loads that extend one warehouse run after run, with a log of what each took, added and skipped.

    The tables don't depend on each other, so their loads run side by side.
    """
    shared_root(spark)
    with ThreadPoolExecutor(len(EVENT_TABLES)) as pool:
        logs = list(pool.map(lambda name: load_history(spark, source_dir, name, warehouse, times), EVENT_TABLES))
    return spark.createDataFrame([row for log in logs for row in log], LOAD_LOG)


def run_warehouse_load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse_load_history(spark, source_dir, run_folder(spark, "warehouse"))


__all__ = [
    "backfill_table",
    "day_of",
    "high_water_mark",
    "refresh_table",
    "reload_table",
    "warehouse_backfill",
    "warehouse_refresh",
]


# Reference SQL (DuckDB): with no stored rows every load equals one decoded row per key.


BACKFILL_TRADES_SQL = TYPED_TRADES
REFRESH_TRANSFERS_SQL = TYPED_TRANSFERS
REFRESH_ORDERS_SQL = TYPED_ORDERS
REFRESH_FUNDING_SQL = TYPED_FUNDING
RELOAD_POSITIONS_SQL = TYPED_POSITIONS
RELOAD_STATS_SQL = TYPED_STATS

WAREHOUSE_BACKFILL_SQL = f"""
SELECT 'trades' AS table_name, count(*) AS row_count, count(DISTINCT id) AS key_count, max(timestamp) AS max_timestamp FROM ({TYPED_TRADES})
UNION ALL SELECT 'transfers', count(*), count(DISTINCT id), max(timestamp) FROM ({TYPED_TRANSFERS})
UNION ALL SELECT 'perp_orders', count(*), count(DISTINCT id), max(timestamp) FROM ({TYPED_ORDERS})
UNION ALL SELECT 'funding_rates', count(*), count(DISTINCT id), max(timestamp) FROM ({TYPED_FUNDING})
UNION ALL SELECT 'positions', count(*), count(DISTINCT id), max(timestamp) FROM ({TYPED_POSITIONS})
UNION ALL SELECT 'stats', count(*), count(DISTINCT id), CAST(NULL AS BIGINT) FROM ({TYPED_STATS})
"""


WAREHOUSE_REFRESH_SQL = f"""
{WAREHOUSE_BACKFILL_SQL}
UNION ALL SELECT 'market_debt', count(*), count(DISTINCT (block, asset)), max(timestamp) FROM ({MARKET_DEBT_HISTORY_SQL})
"""
