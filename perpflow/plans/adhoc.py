"""Ad-hoc SQL over the typed tables: every stored table is registered as a temporary view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perpflow.plans.common import typed_table
from perpflow.plans.sql_parts import TYPED_FUNDING, TYPED_ORDERS, TYPED_POSITIONS, TYPED_STATS, TYPED_TRADES, TYPED_TRANSFERS
from perpflow.plans.warehouse import stored_view
from perpflow.sources import store
from perpflow.sources.specs import ENTITY_SPECS

VIEWS = {
    "trades": "trades",
    "transfers": "transfers",
    "perp_orders": "perp_orders",
    "funding_rates": "funding_rates",
    "positions": "positions",
    "stats": "trader_stats",
}

OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{view}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS key_count FROM {view}" for view in VIEWS
)


def register_tables(spark: SparkSession, source_dir: str) -> list[str]:
    """Registers the typed tables (one row per key) as temporary views; returns their names."""
    for view, name in VIEWS.items():
        typed_table(spark, source_dir, name).createOrReplaceTempView(view)
    return list(VIEWS)


def register_stored_tables(spark: SparkSession, warehouse: str) -> list[str]:
    """Registers the tables of a standing warehouse as temporary views; returns the names of those stored so far."""
    found = []
    for view, name in VIEWS.items():
        spec = ENTITY_SPECS[name]
        if path := store.current_version(spark, f"{warehouse}/{spec.table}"):
            stored_view(spark, path, spec).createOrReplaceTempView(view)
            found.append(view)
    return found


def adhoc_query(spark: SparkSession, source_dir: str, sql: str = OVERVIEW_SQL) -> DataFrame:
    """Runs analyst SQL over the registered views; by default an overview of every table."""
    register_tables(spark, source_dir)
    return spark.sql(sql)


def run_adhoc_table_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return adhoc_query(spark, source_dir)


# Reference SQL (DuckDB): the overview over the decoded tables.


TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{v}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS key_count FROM ({sql})"
    for v, sql in (
        ("trades", TYPED_TRADES), ("transfers", TYPED_TRANSFERS), ("perp_orders", TYPED_ORDERS),
        ("funding_rates", TYPED_FUNDING), ("positions", TYPED_POSITIONS), ("stats", TYPED_STATS),
    )
)
