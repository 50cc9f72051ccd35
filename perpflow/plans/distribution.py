"""Token distribution: staker and trader allocation lists combined by address, with pool membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perpflow.functions.decode import amount_or_zero
from perpflow.functions.measures import dec_add
from perpflow.operators.relational import grouped_total
from perpflow.operators.series import zero
from perpflow.sources.tables import read_landed
from perpflow.plans.sql_parts import ZERO, amt0


def token_distribution(allocations: DataFrame, pool: str | None = None) -> DataFrame:
    """One row per address in the stakers or traders list, in one aggregation.

    ``in_pool`` says whether the address bought in the sale pool ``pool``
    (any pool when None). Addresses found only among pool deals give no row.
    """
    addr = F.lower(F.trim(F.col("address")))
    lst = F.col("list")
    tokens = amount_or_zero("tokens")
    pool_match = lst == "pool_deals"
    if pool is not None:
        pool_match = pool_match & (F.lower(F.trim(F.col("pool_address"))) == F.lit(pool.strip().lower()))
    agg = allocations.groupBy(addr.alias("address")).agg(
        F.coalesce(F.sum(F.when(lst == "stakers", tokens)), zero()).alias("staker_tokens"),
        F.coalesce(F.sum(F.when(lst == "traders", tokens)), zero()).alias("trader_tokens"),
        F.max((lst == "stakers") | (lst == "traders")).alias("_listed"),
        F.max(F.coalesce(pool_match, F.lit(False))).alias("in_pool"),
    )
    return agg.where(F.col("_listed")).select(
        "address", "staker_tokens", "trader_tokens", dec_add(F.col("staker_tokens"), F.col("trader_tokens")).alias("tokens"), "in_pool"
    )


def allocation_totals(distribution: DataFrame) -> DataFrame:
    """Token totals per pool membership plus a grand total (in_pool NULL)."""
    out = grouped_total(distribution, "in_pool", ["staker_tokens", "trader_tokens", "tokens"], count_as="addresses")
    return out.withColumn("addresses", F.col("addresses").cast("bigint"))


def run_token_distribution(spark: SparkSession, source_dir: str, pool: str | None = None) -> DataFrame:
    return token_distribution(read_landed(spark, source_dir, "token_allocations"), pool)


def run_allocation_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return allocation_totals(token_distribution(read_landed(spark, source_dir, "token_allocations"), None))


# Reference SQL (DuckDB).


TOKEN_DISTRIBUTION_SQL = f"""
WITH a AS (SELECT lower(trim(address)) AS address, list, {amt0('tokens')} AS tokens FROM token_allocations)
SELECT address,
       coalesce(sum(tokens) FILTER (WHERE list = 'stakers'), {ZERO}) AS staker_tokens,
       coalesce(sum(tokens) FILTER (WHERE list = 'traders'), {ZERO}) AS trader_tokens,
       coalesce(sum(tokens) FILTER (WHERE list = 'stakers'), {ZERO}) + coalesce(sum(tokens) FILTER (WHERE list = 'traders'), {ZERO}) AS tokens,
       coalesce(bool_or(list = 'pool_deals'), false) AS in_pool
FROM a GROUP BY address HAVING bool_or(list IN ('stakers', 'traders'))
"""

ALLOCATION_TOTALS_SQL = f"""
WITH d AS ({TOKEN_DISTRIBUTION_SQL})
SELECT in_pool, count(*) AS addresses, sum(staker_tokens) AS staker_tokens, sum(trader_tokens) AS trader_tokens, sum(tokens) AS tokens
FROM d GROUP BY in_pool
UNION ALL
SELECT NULL, count(*), sum(staker_tokens), sum(trader_tokens), sum(tokens) FROM d
"""
