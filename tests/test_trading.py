"""Open interest, order execution, price bars and trader activity on made-up trades and orders."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from perpflow.plans import reports, traders, trading
from perpflow.plans.common import trades, transfers
from perpflow.plans.warehouse import backfill_table, refresh_table
from perpflow.sources.specs import ENTITY_SPECS, PERP_ORDERS
from perpflow.sources.tables import read_landed
from tests.compare import duckdb_rows

DAY = 86_400
D = "decimal(38,18)"
EPOCH = dt.date(1970, 1, 1)


def _trades(spark, rows):
    """``rows``: id, account, day, second, asset, price, size, position."""
    full = [(i, a, EPOCH + dt.timedelta(day), day * DAY + s, asset, *[None if v is None else Decimal(v) for v in rest]) for i, a, day, s, asset, *rest in rows]
    return spark.createDataFrame(full, f"id string, account string, day date, timestamp bigint, asset string, price {D}, size {D}, position_size {D}")


def test_open_interest_over_quiet_days_and_turned_positions(spark):
    df = _trades(spark, [
        ("1", "a", 1, 0, "ETH", 10, 5, 5),
        ("2", "b", 1, 5, "ETH", 11, -2, -2),
        ("3", "a", 4, 0, "ETH", None, -8, -3),  # turns from long to short, without a price
        ("4", "b", 5, 0, "ETH", 12, 2, 0),
        ("5", "a", 5, 1, "ETH", 13, 1, None),  # an undefined position changes nothing
        ("6", "a", 2, 0, "BTC", None, 1, None),
        ("7", "c", 7, 0, None, 1, 1, 1),
    ])
    got = {(r.asset, (r.day - EPOCH).days): (int(r.long_size), int(r.short_size), r.open_positions, r.price and int(r.price), r.open_interest) for r in trading.open_interest_daily(df).collect()}
    eth = {1: (5, 2, 2, 11, 77), 2: (5, 2, 2, 11, 77), 3: (5, 2, 2, 11, 77), 4: (0, 5, 2, 11, 55), 5: (0, 3, 1, 13, 39), 6: (0, 3, 1, 13, 39), 7: (0, 3, 1, 13, 39)}
    assert got == {("ETH", d): v for d, v in eth.items()} | {("BTC", d): (0, 0, 0, None, None) for d in range(2, 8)}
    assert trading.open_interest_daily(df.limit(0)).count() == 0


def test_open_interest_of_a_dominant_market_equals_brute_force(spark):
    rng = random.Random(5)
    rows = [(f"{i:04d}", f"a{rng.randrange(12)}", rng.randrange(20), rng.randrange(4), rng.choice(["ETH"] * 9 + ["BTC"]), rng.randrange(1, 9), 1, rng.randrange(-5, 6)) for i in range(900)]
    got = {(r.asset, (r.day - EPOCH).days): (int(r.long_size), int(r.short_size), r.open_positions, int(r.price)) for r in trading.open_interest_daily(_trades(spark, rows)).collect()}
    for (asset, day), values in got.items():
        held, price = {}, None
        for r in sorted((r for r in rows if r[4] == asset and r[2] <= day), key=lambda r: (r[2], r[3], r[0])):
            held[r[1]], price = r[7], r[5]
        assert values == (sum(p for p in held.values() if p > 0), -sum(p for p in held.values() if p < 0), sum(p != 0 for p in held.values()), price)


def test_median_fill_times(spark):
    # Made-up orders: one market holds nearly all of them.
    at = lambda s: dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    row = lambda i, market, ts, status: (i, market, "0xA", "t", None, 1, ts, "Limit", status, None, "1", None, "0", at(ts))
    eth, btc, bad = "0x455448", "0x425443", "0x4"
    waits = [3, 9, 9, 40, 7] + [8] * 300
    rows = [row(f"e{i}", eth, 0, "Pending") for i in range(len(waits))] + [row(f"e{i}", eth, w, "Filled") for i, w in enumerate(waits)]
    rows += [row("b1", btc, 0, "Pending"), row("b1", btc, 2, "Pending"), row("b1", btc, 5, "Filled"), row("b2", btc, 0, "Pending"), row("b2", btc, 10, "Filled")]
    rows += [row("b3", btc, 1, "Filled"), row("b4", btc, 1, "Cancelled"), row("b5", btc, 1, "Odd"), row("x", bad, 1, "Filled"), row("y", bad, 2, "Pending")]
    got = {r.market: r for r in trading.order_execution(spark.createDataFrame(rows + rows, PERP_ORDERS.raw_schema())).collect()}
    assert (got["ETH"].orders, got["ETH"].filled, got["ETH"].median_fill_seconds) == (305, 305, 8)
    assert got["BTC"].median_fill_seconds == 7.5 and got["BTC"].fill_share == pytest.approx(3 / 5)
    assert (got["BTC"].orders, got["BTC"].pending, got["BTC"].cancelled, got["BTC"].expired) == (5, 0, 1, 0)
    assert (got[None].orders, got[None].pending, got[None].median_fill_seconds) == (2, 1, None)


def test_bars_start_on_the_hour(spark):
    df = _trades(spark, [("b", "a", 0, 3600, "ETH", 5, 2, 0), ("a", "a", 0, 3600, "ETH", 4, None, 0), ("c", "a", 0, 7199, "ETH", 9, -1, 0), ("d", "a", 0, 7200, "ETH", 1, 1, 0), ("e", "a", 0, 1, None, 1, 1, 0)])
    got = [tuple(map(int, r[1:])) for r in trading.market_candles(df).orderBy("hour").collect()]
    assert got == [(3600, 4, 9, 4, 9, 3, 19), (7200, 1, 1, 1, 1, 1, 1)]


def test_new_traders_add_up_and_return_in_order(spark, mid_dir):
    typed = trades(spark, mid_dir, traders.ACTIVITY_COLUMNS)
    rows = traders.trader_retention(typed).collect()
    assert sum(r.new_traders for r in rows) == typed.select("account").distinct().count()
    assert all(r.returned_7 <= r.returned_30 <= r.new_traders for r in rows)
    last = max(r.day for r in typed.select(F.max("day").alias("day")).collect())
    assert all((r.retention_30 is None) == (r.day + dt.timedelta(30) > last) for r in rows)


def test_active_traders_are_close_to_exact_counts(spark, mid_dir):
    got = {r.day: r for r in traders.run_active_traders_rolling(spark, mid_dir).collect()}
    _, want, _ = duckdb_rows(mid_dir, traders.EXACT_ACTIVE_TRADERS_SQL)
    assert got.keys() == {r["day"] for r in want}
    for r in want:
        for c in ("active_7", "active_30", "active_all"):
            assert abs(got[r["day"]][c] - r[c]) <= (0.05 * r[c] if r[c] >= 20 else min(r[c], 1))


def test_reports_follow_the_warehouse_not_the_landed_rows(spark, small_dir, scratch):
    cut = "2024-03-01"
    landed = {name: read_landed(spark, small_dir, name) for name in ("trades", "transfers")}
    for name, raw in landed.items():
        backfill_table(raw.where(F.col("landed_at") <= cut), ENTITY_SPECS[name], f"{scratch}/{name}")
    before = {n: df.count() for n, df in reports.publish_reports(spark, scratch, os.path.join(scratch, "r1")).items()}
    for name, raw in landed.items():
        refresh_table(spark, f"{scratch}/{name}", raw.where(F.col("landed_at") > cut), ENTITY_SPECS[name], lookback=10**10)
    after = reports.publish_reports(spark, scratch, os.path.join(scratch, "r2"))
    assert before["daily_stats_v2"] < after["daily_stats_v2"].count()
    both = trades(spark, small_dir), transfers(spark, small_dir)
    for name, (report, _) in reports.REPORTS.items():
        want = report(*both)
        doubles = [c for c, t in want.dtypes if t == "double"]
        rounded = lambda df: df.withColumns({c: F.round(c, 4) for c in doubles})
        assert rounded(after[name]).exceptAll(rounded(want)).count() == 0 and after[name].count() == want.count()
    # Plans over stored tables only aggregate for the report itself.
    plan = trading.market_candles(spark.table("trades"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1 and "landed_at" not in plan.split("Relation")[0]
