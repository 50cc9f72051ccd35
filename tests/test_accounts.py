"""Statements, track records, funding, stress tests and deliveries on made-up rows."""

import datetime as dt
import random
from decimal import Decimal

from perpflow.plans import accounts, deliveries, risk
from perpflow.sources.specs import MARKET_FIELDS, SETTING_FIELDS, TRADES, raw_schema

D = "decimal(38,18)"
TRADE = f"id string, account string, timestamp bigint, asset string, margin {D}, position_size {D}, pnl {D}, fees_paid {D}"
UPDATE = f"id string, asset string, timestamp bigint, funding {D}, sequence_length bigint"


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(Decimal(str(v)) if isinstance(v, (int, float)) and f.dataType.simpleString().startswith("decimal") else v for v, f in zip(r, spark.createDataFrame([], schema).schema, strict=True)) for r in rows], schema)


def _seconds(*day):
    return int(dt.datetime(*day, tzinfo=dt.timezone.utc).timestamp())


def test_statements_carry_margins_over_quiet_months(spark):
    trades = _rows(spark, TRADE, [("t", "a", _seconds(2024, 1, 31, 23, 59, 59), "ETH", 90, 1, 5, 2), ("u", "a", _seconds(2024, 3, 1), "ETH", None, 1, None, 1)])
    transfers = _rows(spark, f"id string, account string, timestamp bigint, asset string, size {D}", [("x", "a", _seconds(2024, 1, 2), "ETH", 100), ("y", "a", _seconds(2024, 3, 9), "ETH", -20), ("z", "a", _seconds(2024, 3, 9), None, None)])
    got = [(r.month.month, *map(int, r[2:])) for r in accounts.account_statements(trades, transfers).orderBy("month").collect()]
    assert got == [(1, 0, 100, 0, 1, 5, 2, 90), (3, 90, 0, 20, 1, 0, 1, 70)]


def _performance(moves):
    """Brute force over (pnl, fee) in order."""
    total = peak = fall = streak = longest = 0
    for pnl, fee in moves:
        total += (pnl or 0) - fee
        peak = max(peak, total)
        fall = max(fall, peak - total)
        streak = 0 if (pnl or 0) > 0 else streak + ((pnl or 0) < 0)
        longest = max(longest, streak)
    return total, fall, sum((p or 0) > 0 for p, _ in moves), sum((p or 0) < 0 for p, _ in moves), longest


def test_track_records_over_many_hours_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(f"{i:04d}", "busy" if i % 5 else f"a{i % 3}", rng.randrange(40) * 1800, "ETH", 1, 1, rng.choice([None, 0, 7, 3, -2, -4, -5]), rng.randrange(2)) for i in range(600)]
    rows += [("x", "loser", t, "ETH", 1, 1, -1, 0) for t in (0, 9000, 90_000)] + [("y", "idle", 5, "ETH", 1, 1, None, 0)]
    got = {r.account: r for r in accounts.trader_performance(_rows(spark, TRADE, rows)).collect()}
    for account, r in got.items():
        moves = [(x[6], x[7]) for x in sorted((x for x in rows if x[1] == account), key=lambda x: (x[2], x[0]))]
        assert (r.net_pnl, r.max_drawdown, r.wins, r.losses, r.longest_losing_streak) == _performance(moves) and r.trades == len(moves)
    assert got["loser"].longest_losing_streak == 3 and got["idle"].win_rate is None and len(got) == 6


def test_funding_of_holdings_equals_brute_force(spark):
    rng = random.Random(4)
    trades = [(f"{i:04d}", f"a{rng.randrange(3)}", rng.randrange(60) * 900, rng.choice(["ETH", "ETH", "BTC", "NEW", None]), 1, rng.choice([None, 0, 2, -3, 5]), 0, 0) for i in range(400)]
    updates = [(f"u{i}", rng.choice(["ETH", "BTC"]), 5000 + rng.randrange(30) * 900, rng.choice([None, 1, 2, 4, 7, -3]), i % 4) for i in range(80)]
    known = {a: sorted((u[2], u[4], u[0], u[3]) for u in updates if u[1] == a and u[3] is not None) for a in ("ETH", "BTC", "NEW")}

    def total(asset, moment):
        past = [u for u in known[asset] if moment is None or u[0] <= moment]
        return (past[-1] if past else known[asset][0])[3] if known[asset] else 0

    want = {}
    for account, asset in {(t[1], t[3]) for t in trades if t[3] and t[5] is not None}:
        own = sorted((t[2], t[0], t[5]) for t in trades if (t[1], t[3]) == (account, asset) and t[5] is not None)
        earned = [size * (total(asset, after) - total(asset, at)) for (at, _, size), after in zip(own, [*[t[0] for t in own[1:]], None], strict=True)]
        want[account, asset] = sum(e for e in earned if e > 0), -sum(e for e in earned if e < 0)
    got = accounts.funding_payments(_rows(spark, TRADE, trades), _rows(spark, UPDATE, updates))
    assert {(r.account, r.asset): (r.received, r.paid) for r in got.collect()} == want
    assert any(any(v) for v in want.values())


def test_stress_takes_the_summary_and_entry_in_force(spark):
    unit = 10**18
    label = lambda name: "0x" + name.encode().hex()

    def entry(key, price, skew_scale=10**6):
        settings = dict.fromkeys(SETTING_FIELDS, "0") | {"skew_scale": str(skew_scale * unit)}
        return {"key": label(key), **dict.fromkeys(MARKET_FIELDS), "price": str(price * unit), "settings": settings}

    summaries = spark.createDataFrame([(5, 0, [entry("ETH", 1), entry("ETH", 100), entry("BTC", 9, 0)]), (150_000, 0, [entry("ETH", 200)]), (400_000, 0, [])], raw_schema("market_summaries"))
    position = lambda block, key, margin, size: (block, key, *[Decimal(v) for v in (margin, 0, 100, size)])
    held = [position(7, "ETH", 30, 1), position(7, "ETH", 30, -1), position(7, "ETH", 1, 0), position(7, "BTC", 1, 1), position(7, "XRP", 1, 1), position(4, "ETH", 1, 1), position(149_999, "ETH", 30, 1), position(150_000, "ETH", 0, 1), position(400_001, "ETH", 0, 1)]
    details = spark.createDataFrame(held, f"block bigint, market_key string, margin {D}, accrued_funding {D}, last_price {D}, size {D}")
    got = {(r.block, r.market, r.move): tuple(r[3:]) for r in risk.price_stress_test(details, summaries, (-50, 0, 40)).collect()}
    assert got == {
        (7, "ETH", -50): (2, 1, 50, 20), (7, "ETH", 0): (2, 0, 0, 0), (7, "ETH", 40): (2, 1, 140, 10),
        (149_999, "ETH", -50): (1, 1, 50, 20), (149_999, "ETH", 0): (1, 0, 0, 0), (149_999, "ETH", 40): (1, 0, 0, 0),
        (150_000, "ETH", -50): (1, 0, 0, 0), (150_000, "ETH", 0): (1, 0, 0, 0), (150_000, "ETH", 40): (1, 0, 0, 0),
    }


def test_deliveries_come_back_as_they_were(spark, scratch):
    # Made-up values that file formats tend to change.
    odd = [None, "", " a ", "a,b", 'say "x"', '"', "a\nb", "a\r\nb", "\r", "\\", "\\N", "null", "\u00e9\u6f22\U0001f600", "\t", "#a", "0x1", "0x1"]
    blank = dict.fromkeys(TRADES.raw_schema().names)
    moment = dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    sent = {
        "trades": spark.createDataFrame([blank | {"id": v, "asset": v, "timestamp": i, "position_closed": i % 2 == 0, "landed_at": moment} for i, v in enumerate(odd)] + [blank] * 1100, TRADES.raw_schema()),
        "lists": spark.createDataFrame([("stakers", a, b, None) for a in odd for b in (odd[0], odd[1], a)] + [("Traders", "a", "b", None)], raw_schema("token_allocations")),
        "headers": spark.createDataFrame([(i, None, v) for i, v in enumerate(odd)], raw_schema("block_headers")),
    }
    deliveries.write_deliveries(*sent.values(), scratch + "/sent")
    got = deliveries.read_deliveries(spark, scratch + "/sent")
    rows = lambda df: sorted(map(repr, map(tuple, df.collect())))
    assert rows(got["trades"]) == rows(sent["trades"])
    assert rows(got["stakers"]) == rows(sent["lists"].where("list = 'stakers'").select("address", "tokens"))
    assert rows(got["block_headers"]) == rows(sent["headers"])
    profile = {(r.delivery, r.column_name): tuple(r[2:]) for r in deliveries.profile_columns(got).collect()}
    assert profile["traders", "tokens"] == (0, 0, 0) and profile["block_headers", "hash"] == (17, 1, 15)
    assert profile["trades", "asset"] == (1117, 1101, 15) and len(profile) == 18 + 4 + 3
