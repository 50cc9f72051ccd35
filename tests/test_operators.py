"""Operators against hand-computed cases and brute-force versions."""

import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from perpflow.operators.asof import snapshot_at_blocks
from perpflow.operators.grid import block_calendar_ticks, checkpoint_grid, pending_checkpoints, window_blocks
from perpflow.operators.reshape import column_names, pivot_markets
from perpflow.operators.series import chunked_running, cumulative_asof, first_seen_counts, set_add_ledger, trailing_rows_sum
from perpflow.operators.upsert import append_new_keys, newest_version_upsert, upsert_by_key

D = "decimal(38,18)"


def test_cumulative_asof_hand_case(spark):
    events = spark.createDataFrame([("a", 1, Decimal(10)), ("a", 5, Decimal(7))], f"k string, t bigint, v {D}")
    points = spark.createDataFrame([("a", 0, "p0"), ("a", 1, "p1"), ("a", 4, "p4"), ("a", 5, "p5")], "k string, t bigint, name string")
    got = {r["name"]: r["v"] for r in cumulative_asof(points, events, "k", "t", ["v"], chunk_seconds=2).collect()}
    assert got == {"p0": 0, "p1": 10, "p4": 10, "p5": 17}


def test_cumulative_asof_matches_brute_force_across_chunks(spark):
    rng = random.Random(7)
    ev = [(rng.choice("xy"), rng.randrange(0, 400), Decimal(rng.randrange(-50, 50))) for _ in range(300)]
    pts = [(rng.choice("xyz"), rng.randrange(0, 450), i) for i in range(60)]
    events = spark.createDataFrame(ev, f"k string, t bigint, v {D}")
    points = spark.createDataFrame(pts, "k string, t bigint, i int")
    got = {r["i"]: r["v"] for r in cumulative_asof(points, events, "k", "t", ["v"], chunk_seconds=37).collect()}
    for k, t, i in pts:
        assert got[i] == sum((v for kk, tt, v in ev if kk == k and tt <= t), Decimal(0))


def test_pending_checkpoints_hand_case(spark):
    stored = spark.createDataFrame([(110,)], "block bigint")
    got = sorted(r[0] for r in pending_checkpoints(spark, 100, 135, 10, stored).collect())
    assert got == [100, 120]
    assert checkpoint_grid(spark, 100, 95, 10).count() == 0


def test_first_seen_counts(spark):
    pairs = spark.createDataFrame([("a", 1), ("b", 1), ("a", 2), ("c", 4)], "who string, d int")
    got = {r["d"]: r["new_count"] for r in first_seen_counts(pairs, "who", "d").collect()}
    assert got == {1: 2, 4: 1}


def test_trailing_rows_sum(spark):
    days = [1, 2, 3, 5, 6, 7, 9, 10]
    df = spark.createDataFrame([(d, float(i + 1)) for i, d in enumerate(days)], "day int, v double")
    got = [r["t"] for r in trailing_rows_sum(df, "day", "v", 7, "t").orderBy("day").collect()]
    assert got == [None] * 6 + [28.0, 35.0]


def _ledger_brute(events):
    out, bal = {}, {}
    for e in sorted(events, key=lambda e: (e[1], e[2], e[3])):
        key = e[0]
        b = bal.get(key, Decimal(0))
        b = e[5] if e[4] else b + e[5]
        bal[key] = b
        out[e[3]] = b
    return out


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 300000), st.integers(0, 1), st.booleans(), st.integers(-100, 100)), min_size=1, max_size=40))
def test_set_add_ledger_matches_loop(spark, rows):
    events = [(k, t, r, f"id{i:03d}", s, Decimal(v)) for i, (k, t, r, s, v) in enumerate(rows)]
    df = spark.createDataFrame(events, f"k string, ts bigint, r int, id string, is_set boolean, value {D}")
    # The ledger takes non-NULL keys; a NULL key is its own group under a sentinel.
    df = df.withColumn("day", F.floor(F.col("ts") / 86400)).withColumn("k", F.coalesce("k", F.lit("\u0000")))
    got = {r["id"]: r["balance"] for r in set_add_ledger(df, ["k"], ["ts", "r", "id"], "is_set", "value").collect()}
    assert got == _ledger_brute(events)


def test_running_sums_and_last_values_cross_chunks(spark):
    known = lambda t: Decimal(t) if t % 3 == 0 else None
    rows = [("a", t, Decimal(t % 7 - 3), known(t)) for t in range(1, 500, 13)] + [("b", 5, Decimal(1), None)]
    df = spark.createDataFrame(rows, f"k string, t bigint, v {D}, w {D}")
    got = {(r["k"], r["t"]): (r["s"], r["last"]) for r in chunked_running(df, "k", "t", {"s": "v"}, {"last": "w"}, chunk_seconds=50).collect()}
    for k, t, *_ in rows:
        before = [r for r in rows if r[0] == k and r[1] <= t]
        assert got[(k, t)] == (sum((r[2] for r in before), Decimal(0)), next((r[3] for r in reversed(before) if r[3] is not None), None))


def test_snapshot_matches_brute_force(spark):
    rng = random.Random(3)
    versions = [(f"id{rng.randrange(6)}", rng.randrange(0, 100), rng.randrange(3), rng.randrange(100)) for _ in range(80)]
    df = spark.createDataFrame(versions, "id string, block bigint, ts int, v int")
    blocks = [10, 40, 41, 99, 150]
    got = {(r["id"], r["block"]): (r["version_block"], r["ts"], r["v"]) for r in snapshot_at_blocks(df, "id", blocks, ["block", "ts", "v"]).collect()}
    want = {}
    for b in blocks:
        for i in {v[0] for v in versions}:
            cands = [v for v in versions if v[0] == i and v[1] <= b]
            if cands:
                best = max(cands, key=lambda v: (v[1], v[2], v[3]))
                want[(i, b)] = (best[1], best[2], best[3])
    assert got == want


def test_upserts(spark):
    target = spark.createDataFrame([("a", 10, 1), ("b", 5, 1)], "id string, t bigint, v int")
    updates = spark.createDataFrame([("a", 10, 2), ("c", 9, 4)], "id string, t bigint, v int")
    once = sorted(map(tuple, upsert_by_key(target, updates, "id").collect()))
    assert once == [("a", 10, 2), ("b", 5, 1), ("c", 9, 4)]
    stale = spark.createDataFrame([("a", 3, 9)], "id string, t bigint, v int")
    newest = sorted(map(tuple, newest_version_upsert(target, stale, "id", ["t"]).collect()))
    assert newest == [("a", 10, 1), ("b", 5, 1)]
    twice = newest_version_upsert(newest_version_upsert(target, updates, "id", ["t", "v"]), updates, "id", ["t", "v"])
    assert sorted(map(tuple, twice.collect())) == [("a", 10, 2), ("b", 5, 1), ("c", 9, 4)]
    roster = spark.createDataFrame([("a", 1)], "id string, v int")
    fresh = spark.createDataFrame([("a", 5), ("z", 6)], "id string, v int")
    assert sorted(map(tuple, append_new_keys(roster, fresh, "id").collect())) == [("a", 1), ("z", 6)]


def test_block_calendar_ticks(spark):
    headers = spark.createDataFrame([(1, 0), (2, 10800), (3, 10801), (4, 40000), (5, 40000)], "block bigint, timestamp bigint")
    got = [tuple(r) for r in block_calendar_ticks(spark, headers, 0, 50000).orderBy("ts").collect()]
    assert [(g[1], g[2], g[3]) for g in got] == [(2, 10800, 10800000), (4, 40000, 21600000), (4, 40000, 32400000)]
    assert got[0][0] == "1970-01-01T03:00:00.000Z"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert block_calendar_ticks(spark, headers, 0, 50000).orderBy("ts").first()[0] == "1970-01-01T03:00:00.000Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_window_blocks_needs_two(spark):
    headers = spark.createDataFrame([(1, 100), (2, 200)], "block bigint, timestamp bigint")
    assert window_blocks(headers, 0, 300) == (1, 2)
    try:
        window_blocks(headers, 150, 300)
    except ValueError:
        pass
    else:
        raise AssertionError("a window with one block must fail")


def test_dense_rank_in_buckets_matches_window(spark):
    from pyspark.sql import Window

    from perpflow.operators.series import dense_rank_desc

    rng = random.Random(11)
    rows = [(rng.choice(["gold", "silver", "bronze"]), float(rng.randrange(-20, 20)) / 4, f"a{i}") for i in range(400)]
    rows.append(("gold", None, "none"))
    df = spark.createDataFrame(rows, "tier string, pnl_pct double, account string")
    want = {r["account"]: r["r"] for r in df.withColumn("r", F.dense_rank().over(Window.partitionBy("tier").orderBy(F.col("pnl_pct").desc()))).collect()}
    for buckets in (1, 7, 256):
        got = {r["account"]: r["rank"] for r in dense_rank_desc(df, "tier", "pnl_pct", "rank", buckets=buckets).collect()}
        assert got == want


def test_pivot_gives_clashing_labels_columns_of_their_own(spark):
    rows = spark.createDataFrame([(1, "block", 5), (1, "ETH", 6), (2, "eth", 7), (2, "timestamp", 8), (2, "a.b", 9)], "block int, asset string, debt int")
    labels = ["ETH", "a.b", "block", "eth", "timestamp"]
    got = pivot_markets(rows, ["block"], "asset", "debt", labels, taken=["timestamp"]).orderBy("block")
    assert got.columns == ["block", "ETH", "a.b", "block_2", "eth_2", "timestamp_2"]
    assert [tuple(r) for r in got.collect()] == [(1, 6, None, 5, None, None), (2, None, 9, None, 7, 8)]
    assert column_names(["block", "block_2"], ["block"]) == ["block_3", "block_2"]
