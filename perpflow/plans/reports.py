"""Analysts' reports from a standing warehouse.

The stored tables hold typed rows, one for each key, so a report reads the columns and
days it needs and nothing is decoded or deduplicated again. Rows that landed since the
last refresh don't count until the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from perpflow.plans import adhoc, markets, portfolio, quality, stats
from perpflow.plans.sql_parts import TYPED_TRADES, TYPED_TRANSFERS
from perpflow.plans.warehouse import backfill_table
from perpflow.session import run_folder
from perpflow.sources.sinks import publish_csv, publish_json
from perpflow.sources.specs import ENTITY_SPECS
from perpflow.sources.tables import read_landed

#: Each report from the stored trades and transfers, and how it is published. One row per account and
#: moment is too much for a single file.
REPORTS: dict[str, tuple[Callable[[DataFrame, DataFrame], DataFrame], Callable[[DataFrame, str], DataFrame]]] = {
    "daily_stats_v2": (lambda trades, transfers: stats.daily_stats_v2(trades), publish_json),
    "trailing_volume": (lambda trades, transfers: stats.trailing_volume(trades), publish_json),
    "market_flow_totals": (markets.market_flow_totals, publish_csv),
    "market_fee_share": (lambda trades, transfers: markets.market_fee_share(trades), publish_csv),
    "tracking_code_daily": (lambda trades, transfers: quality.tracking_code_daily(trades), publish_csv),
    "portfolio_value": (portfolio.portfolio_value, lambda df, path: publish_csv(df, path, single_file=False)),
}


def publish_reports(spark: SparkSession, warehouse: str, folder: str) -> dict[str, DataFrame]:
    """Writes every report of a warehouse below ``folder`` and returns the published rows.

    The stored tables stay open to SQL as views of the same names.
    """
    adhoc.register_stored_tables(spark, warehouse)
    trades, transfers = spark.table("trades"), spark.table("transfers")
    return {name: publish(report(trades, transfers), f"{folder}/{name}") for name, (report, publish) in REPORTS.items()}


def warehouse_reports(spark: SparkSession, warehouse: str, folder: str) -> DataFrame:
    """Publishes the reports and lists them with their number of rows."""
    rows = [(name, df.count()) for name, df in publish_reports(spark, warehouse, folder).items()]
    return spark.createDataFrame(rows, "report string, row_count bigint")


def run_warehouse_reports(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Reports of a standing warehouse; without one, a new one is first filled from every landed row."""
    if warehouse is None:
        warehouse = run_folder(spark, "warehouse")
        for name in ("trades", "transfers"):
            spec = ENTITY_SPECS[name]
            backfill_table(read_landed(spark, source_dir, name), spec, f"{warehouse}/{spec.table}")
    return warehouse_reports(spark, warehouse, run_folder(spark, "reports"))


# Reference SQL (DuckDB): the number of rows of each report over the landed tables.


WAREHOUSE_REPORTS_SQL = f"""
WITH t AS ({TYPED_TRADES}), x AS ({TYPED_TRANSFERS})
SELECT 'daily_stats_v2' AS report, count(DISTINCT day) AS row_count FROM t
UNION ALL SELECT 'trailing_volume', count(DISTINCT day) FROM t
UNION ALL SELECT 'market_fee_share', count(*) FROM ({markets.MARKET_FEE_SHARE_SQL})
UNION ALL SELECT 'market_flow_totals', count(*) FROM ({markets.MARKET_FLOW_TOTALS_SQL})
UNION ALL SELECT 'tracking_code_daily', count(*) FROM ({quality.TRACKING_CODE_DAILY_SQL})
UNION ALL SELECT 'portfolio_value', count(*) FROM (SELECT account, timestamp FROM t UNION SELECT account, timestamp FROM x)
"""
