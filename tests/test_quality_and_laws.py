"""Laws that tie jobs together, accuracy of the approximate count, and plan checks."""

import datetime as dt

from pyspark.sql import functions as F

from perpflow.plans import leaderboards, markets, quality, stats
from perpflow.plans.common import trades, typed_table
from perpflow.plans.quality import key_audit_of, tracking_code_check
from perpflow.sources.specs import ENTITY_SPECS
from perpflow.sources.tables import read_landed


def test_approximate_traders_within_bounds(spark, odd_dir, mid_dir):
    for d in (odd_dir, mid_dir):
        est = {r["day"]: r["traders_estimate"] for r in stats.run_approx_daily_unique_traders(spark, d).collect()}
        exact = {
            r["day"]: r["n"]
            for r in read_landed(spark, d, "trades").where(F.col("account").isNotNull())
            .groupBy(F.date_from_unix_date(F.floor(F.col("timestamp") / 86400).cast("int")).alias("day"))
            .agg(F.count_distinct(F.lower("account")).alias("n")).collect()
        }
        assert set(est) == set(exact)
        for day, n in exact.items():
            assert abs(est[day] - n) <= (1 if n < 20 else 0.05 * n), (day, n, est[day])


def test_decoded_tables_are_null_exactly_where_quarantined(spark, odd_dir):
    errors = quality.decode_errors(spark, odd_dir).where(F.col("table_name") == "trades")
    bad = {(r["row_key"], r["column_name"]) for r in errors.collect()}
    spec = ENTITY_SPECS["trades"]
    checked = spec.amount_columns() + spec.label_columns()
    raw = read_landed(spark, odd_dir, "trades")
    typed = typed_table(spark, odd_dir, "trades")
    raw_nulls = {(r["id"], c) for c in checked for r in raw.where(F.col(c).isNull()).select("id").collect()}
    typed_nulls = {(r["id"], c) for c in checked for r in typed.where(F.col(c).isNull()).select("id").collect()}
    assert typed_nulls - raw_nulls <= bad
    assert {k for k in bad} <= typed_nulls


def test_key_audit_counts_a_planted_duplicate(spark):
    rows = [("a", 1), ("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 4)]
    df = spark.createDataFrame(rows, "id string, v int")
    r = key_audit_of(df, "t").first()
    assert (r["row_count"], r["id_count"], r["repeated_ids"], r["exact_copies"]) == (6, 2, 1, 2)


def test_reconciliation_is_empty_after_last_landing(spark, odd_dir):
    raw = read_landed(spark, odd_dir, "trades")
    last = raw.agg(F.max("landed_at")).first()[0]
    assert tracking_code_check(raw, last + dt.timedelta(seconds=1)).count() == 0
    first = raw.agg(F.min("landed_at")).first()[0]
    before = tracking_code_check(raw, first - dt.timedelta(seconds=1))
    assert before.where(F.col("side") != "new_only").count() == 0
    assert before.count() == raw.select("id").distinct().count()


def test_trend_after_all_flows_equals_market_pnl(spark, mid_dir):
    summaries = read_landed(spark, mid_dir, "market_summaries")
    t, x = trades(spark, mid_dir), typed_table(spark, mid_dir, "transfers")
    latest = summaries.agg(F.max("block")).first()[0]
    pnl = {r["asset"]: r for r in markets.market_pnl(summaries, t, x).where(F.col("asset").isNotNull()).collect()}
    last_flow = max(t.agg(F.max("timestamp")).first()[0], x.agg(F.max("timestamp")).first()[0])
    # The law holds for a snapshot later than every flow; shift the latest summary past them.
    shifted = summaries.where(F.col("block") == latest).withColumn("timestamp", F.lit(last_flow + 1))
    trend = {r["asset"]: r for r in markets.market_pnl_trend(shifted, t, x).collect()}
    for asset, r in pnl.items():
        unrounded = r["market_debt"] - r["net_transfers"] - r["fees_paid"]
        assert trend[asset]["net_pnl"] == unrounded


def test_wide_debt_round_trips_to_long(spark, odd_dir):
    summaries = read_landed(spark, odd_dir, "market_summaries")
    wide = markets.market_debt_wide(summaries)
    long = markets.market_debt_long(summaries)
    assets = markets.debt_assets(summaries)
    assert wide.count() == summaries.count()
    assert long.count() == summaries.count() * len(assets)
    filled = long.where(F.col("market_debt").isNotNull()).select("block", "asset", "market_debt")
    from perpflow.operators.reshape import asset_debts

    direct = asset_debts(summaries).where(F.col("market_debt").isNotNull()).select("block", "asset", "market_debt")
    assert filled.exceptAll(direct).count() == 0 and direct.exceptAll(filled).count() == 0


def test_deposits_alone_give_zero_pnl(spark):
    dec = "decimal(38,18)"
    from decimal import Decimal

    rows = [("m-a", 10, 1, "a", "m", "x", Decimal(100), Decimal(100), Decimal(0)), ("m-a", 20, 2, "a", "m", "x", Decimal(350), Decimal(350), Decimal(0))]
    margins = spark.createDataFrame(rows, f"id string, block bigint, timestamp bigint, account string, market string, asset string, margin {dec}, deposits {dec}, withdrawals {dec}")
    r = leaderboards.leaderboard_realized(margins, 10, 20).first()
    assert r["pnl"] == 0 and r["pnl_pct"] == 0.0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_the_scan(spark, small_dir):
    raw = read_landed(spark, small_dir, "trades")
    p = _plan(raw.where(F.col("timestamp") >= 1700000000).select("id", "timestamp"))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,1700000000)]" in p
    assert "ReadSchema: struct<id:string,timestamp:bigint>" in p
    pruned = _plan(trades(spark, small_dir, ["day", "fees_paid"]))
    assert "ReadSchema: struct<id:string,timestamp:bigint,fees_paid:string,landed_at:timestamp>" in pruned
