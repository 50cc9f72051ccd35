"""Jobs on small tables built by the tests, with hand-computed answers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from perpflow.plans.leaderboards import leaderboard_realized, leaderboard_tiered
from perpflow.plans.markets import market_pnl, market_pnl_trend
from perpflow.plans.risk import liquidation_prices

D = "decimal(38,18)"
E18 = 10**18


def _amt(x) -> str:
    return str(int(Decimal(str(x)) * E18))


def _lbl(s: str) -> str:
    return "0x" + s.encode().hex().ljust(64, "0")


SETTINGS = {"min_keeper_fee": 2.0, "max_keeper_fee": 1000.0, "liquidation_fee_ratio": 0.0035, "liquidation_buffer_ratio": 0.0025, "skew_scale": 1_000_000.0, "liquidation_premium_multiplier": 1.0}


@pytest.mark.parametrize(
    "size,margin,last,est,want",
    [(10, 1000, 2000, 1900, 1911.40), (-10, 1000, 2000, 2100, 2087.61), (10, 19000, 2000, 1900, None), (10, 10, 2000, 1500, 1575.00)],
)
def test_liquidation_price_cases(spark, size, margin, last, est, want):
    details = spark.createDataFrame(
        [(7, "0xabc", "sETHPERP", Decimal(margin), Decimal(last), Decimal(size), Decimal(0), Decimal(0), Decimal(est))],
        f"block bigint, account string, market_key string, margin {D}, last_price {D}, size {D}, accrued_funding {D}, profit_loss {D}, liquidation_price {D}",
    )
    settings = spark.createDataFrame([("sETHPERP", *SETTINGS.values())], "market_key string, " + ", ".join(f"{k} double" for k in SETTINGS))
    got = liquidation_prices(details, settings, 7).first()["liquidation_price"]
    if want is None:
        assert got is None
    else:
        assert got == pytest.approx(want, abs=0.005)


def _trades(spark, rows):
    cols = "id string, account string, asset string, timestamp bigint, margin decimal(38,18), fees_paid decimal(38,18), size decimal(38,18), price decimal(38,18), day date"
    return spark.createDataFrame(rows, cols).withColumn("day", F.date_from_unix_date((F.col("timestamp") / 86400).cast("int")))


def _transfers(spark, rows):
    return spark.createDataFrame(rows, f"id string, account string, asset string, timestamp bigint, size {D}").withColumn(
        "day", F.date_from_unix_date((F.col("timestamp") / 86400).cast("int"))
    )


def _summary(spark, block, ts, debts):
    entries = []
    for asset, debt in debts:
        entries.append({
            "market": "0xM", "asset": _lbl(asset), "key": _lbl(asset + "PERP"), **{f: None for f in ("max_leverage", "price", "market_size", "market_skew", "current_funding_rate", "current_funding_velocity")},
            "market_debt": _amt(debt), "fee_rates": None, "settings": None,
        })
    from perpflow.sources.specs import raw_schema

    return spark.createDataFrame([(block, ts, entries)], raw_schema("market_summaries"))


def test_market_pnl_and_trend_agree(spark):
    summaries = _summary(spark, 5, 1000, [("sETH", 1000)])
    td = _trades(spark, [("t1", "a", "sETH", 10, None, Decimal(50), None, None, None)])
    tr = _transfers(spark, [("x1", "a", "sETH", 20, Decimal(1200))])
    pnl = {r["asset"]: r["net_pnl"] for r in market_pnl(summaries, td, tr).collect()}
    assert pnl == {"sETH": Decimal(-250), None: Decimal(-250)}
    trend = market_pnl_trend(summaries, td, tr).first()
    assert trend["net_pnl"] == Decimal(-250) and trend["staker_pnl"] == Decimal(250)


def _margin_versions(spark, rows):
    return spark.createDataFrame(rows, f"id string, block bigint, timestamp bigint, account string, market string, asset string, margin {D}, deposits {D}, withdrawals {D}")


def test_tiered_leaderboard_hand_case(spark):
    margins = _margin_versions(spark, [
        ("m-a", 10, 1, "a", "m", "sETH", Decimal(1000), Decimal(1000), Decimal(0)),
        ("m-a", 20, 2, "a", "m", "sETH", Decimal(1500), Decimal(1200), Decimal(100)),
    ])
    stats = spark.createDataFrame(
        [("a", "a", 10, 5, 0, Decimal(100), None, None, None, None), ("a", "a", 20, 6, 0, Decimal(60100), None, None, None, None)],
        f"id string, account string, block bigint, total_trades bigint, liquidations bigint, total_volume {D}, cross_margin_volume {D}, fees_paid {D}, pnl {D}, pnl_with_fees_paid {D}",
    )
    details = spark.createDataFrame(
        [(10, "a", "sETHPERP", Decimal(50), Decimal(0)), (20, "a", "sETHPERP", Decimal(20), Decimal(-5))],
        f"block bigint, account string, market_key string, profit_loss {D}, accrued_funding {D}",
    )
    r = leaderboard_tiered(margins, stats, details, 10, 20).first()
    assert r["pnl"] == Decimal(365)
    assert r["pnl_pct"] == pytest.approx(365 / 1250)
    assert (r["tier"], r["rank"], r["trades"], r["volume"]) == ("silver", 1, 1, Decimal(60000))


def test_realized_leaderboard_keeps_accounts_present_at_start(spark):
    margins = _margin_versions(spark, [
        ("m-a", 10, 1, "a", "m", "x", Decimal(100), Decimal(100), Decimal(0)),
        ("m-a", 20, 2, "a", "m", "x", Decimal(130), Decimal(100), Decimal(0)),
        ("m-b", 15, 1, "b", "m", "x", Decimal(100), Decimal(100), Decimal(0)),
    ])
    got = {r["account"]: (r["pnl"], r["pnl_pct"]) for r in leaderboard_realized(margins, 10, 20).collect()}
    assert got == {"a": (Decimal(30), 30 / 500)}


def test_market_debt_history_upserts_and_skips_stored_checkpoints(spark):
    from perpflow.plans.markets import DEBT_SCHEMA, market_debt_history
    from perpflow.sources.specs import raw_schema

    def entry(asset, debt):
        return {"market": "0xM", "asset": _lbl(asset), "key": _lbl(asset + "PERP"), "max_leverage": None, "price": None,
                "market_size": None, "market_skew": None, "market_debt": _amt(debt), "current_funding_rate": None,
                "current_funding_velocity": None, "fee_rates": None, "settings": None}

    summaries = spark.createDataFrame(
        [(95, 1000, [entry("sETH", 1), entry("sETH", 2)]), (105, 1100, [entry("sBTC", 3)]), (118, 1200, [entry("sBTC", 4)])],
        raw_schema("market_summaries"),
    )
    stored = spark.createDataFrame([("110-sOLD", 110, 900, "sOLD", Decimal(9))], DEBT_SCHEMA)
    # Grid 100, 110, 120 (hi 130 is never sampled); 110 is stored; 120 reads block 118.
    got = {r["id"]: (r["block"], r["timestamp"], r["market_debt"]) for r in market_debt_history(summaries, 100, 130, 10, stored).collect()}
    assert got == {
        "100-sETH": (100, 1000, Decimal(2)),
        "110-sOLD": (110, 900, Decimal(9)),
        "120-sBTC": (120, 1200, Decimal(4)),
    }
