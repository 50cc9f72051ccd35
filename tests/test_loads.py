"""Warehouse loads and streams: refresh rules, idempotence and restart safety."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from perpflow.plans.common import typed_table
from perpflow.plans.warehouse import backfill_table, refresh_table, stored_schema, stored_view
from perpflow.sources import store
from perpflow.sources.specs import ENTITY_SPECS, TRADES
from perpflow.sources.tables import read_landed
from perpflow.streaming.refresh import daily_volume_stream, order_flow_of, order_flow_stream, refresh_stream, stored_table

UTC = dt.timezone.utc


def _landed_trades(spark, rows):
    """Made-up landed trade rows: (id, timestamp, size text, landed hour)."""
    full = []
    for i, ts, size, hour in rows:
        full.append((i, "0xA", None, "isolated_margin", ts, "0x73455448", "0x73455448", None, "1", "1", "p", "0", "0", size, size, False, None,
                     dt.datetime(2024, 1, 1, hour, tzinfo=UTC)))
    return spark.createDataFrame(full, TRADES.raw_schema())


def test_refresh_from_high_water_mark(spark, scratch):
    root = os.path.join(scratch, "trades")
    backfill_table(_landed_trades(spark, [("a", 10, "1", 0)]), TRADES, root)
    source = _landed_trades(spark, [("a", 10, "2", 1), ("b", 11, "3", 1), ("c", 9, "4", 1)])
    path = refresh_table(spark, root, source, TRADES, lookback=0)
    got = {r["id"]: int(r["size"] * 10**18) for r in stored_view(spark, path, TRADES).collect()}
    assert got == {"a": 2, "b": 3}
    path = refresh_table(spark, root, source, TRADES, lookback=5)
    got = {r["id"]: int(r["size"] * 10**18) for r in stored_view(spark, path, TRADES).collect()}
    assert got == {"a": 2, "b": 3, "c": 4}
    again = refresh_table(spark, root, source, TRADES, lookback=5)
    assert sorted(map(tuple, stored_view(spark, again, TRADES).collect())) == sorted(map(tuple, stored_view(spark, path, TRADES).collect()))


def test_refresh_over_a_time_split_equals_backfill(spark, mid_dir, scratch):
    raw = read_landed(spark, mid_dir, "transfers")
    spec = ENTITY_SPECS["transfers"]
    cut = raw.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    root = os.path.join(scratch, "transfers")
    backfill_table(raw.where(F.col("landed_at") <= cut), spec, root)
    path = refresh_table(spark, root, raw.where(F.col("landed_at") > cut), spec, lookback=10**9)
    got = stored_view(spark, path, spec)
    want = typed_table(spark, mid_dir, "transfers")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _land_files(raw, folder, parts):
    """Writes landed rows as ``parts`` Parquet files in landing order (file names sort in that order)."""
    from pyspark.sql import Window

    ranked = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy("landed_at", "id", "status")))
    names = []
    for i in range(parts):
        out = os.path.join(folder, f"w{i:02d}")
        ranked.where(F.col("_part") == i + 1).drop("_part").coalesce(1).write.parquet(out)
        (part,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        name = os.path.join(folder, f"orders-{i:02d}.parquet")
        os.link(os.path.join(out, part), name)
        names.append(name)
    return names


def test_stream_with_restarts_equals_backfill(spark, odd_dir, scratch):
    raw = read_landed(spark, odd_dir, "perp_orders")
    staged = os.path.join(scratch, "staged")
    feed = os.path.join(scratch, "feed")
    os.makedirs(staged)
    os.makedirs(feed)
    files = _land_files(raw, staged, 8)
    spec = ENTITY_SPECS["perp_orders"]
    target = os.path.join(scratch, "orders")
    check = os.path.join(scratch, "checkpoint")
    # The first half lands, the stream runs and stops; the rest lands and the stream restarts.
    for f in files[:4]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    refresh_stream(spark, feed, spec, target, check, file_glob="*.parquet", max_files=1).awaitTermination()
    first = store.current_version(spark, target)
    for f in files[4:]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    refresh_stream(spark, feed, spec, target, check, file_glob="*.parquet", max_files=3).awaitTermination()
    assert store.current_version(spark, target) == first
    got = stored_table(spark, target, spec)
    want = typed_table(spark, odd_dir, "perp_orders")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replaying_a_batch_changes_nothing(spark, small_dir, scratch):
    from perpflow.streaming.refresh import merge_batch

    raw = read_landed(spark, small_dir, "trades")
    target = os.path.join(scratch, "trades")
    merge_batch(spark, raw, TRADES, target)
    once = stored_table(spark, target, TRADES)
    rows = sorted(map(tuple, once.collect()))
    merge_batch(spark, raw, TRADES, target)
    assert sorted(map(tuple, stored_table(spark, target, TRADES).collect())) == rows
    assert len(rows) == raw.select("id").distinct().count()
    assert stored_schema(TRADES)["landed_at"] is not None


def test_page_stream_with_restart_equals_backfill(spark, small_dir, scratch):
    import json

    raw = read_landed(spark, small_dir, "transfers").orderBy("landed_at", "id")
    rows = [r.asDict() for r in raw.collect()]
    for r in rows:
        r["landed_at"] = r["landed_at"].isoformat()
    feed = os.path.join(scratch, "pages")
    os.makedirs(feed)
    size = max(1, len(rows) // 6)
    pages = [rows[i:i + size + 1] for i in range(0, len(rows), size)]  # neighbouring pages share a row

    def land(first, last):
        for n in range(first, last):
            with open(os.path.join(feed, f"page-{n:04d}.json"), "w") as f:
                json.dump({"transfers": pages[n]}, f, indent=2)

    spec = ENTITY_SPECS["transfers"]
    target, check = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    land(0, len(pages) // 2)
    refresh_stream(spark, feed, spec, target, check, file_glob="*.json", max_files=2, pages=True).awaitTermination()
    land(len(pages) // 2, len(pages))
    refresh_stream(spark, feed, spec, target, check, file_glob="*.json", max_files=2, pages=True).awaitTermination()
    got = stored_table(spark, target, spec)
    want = typed_table(spark, small_dir, "transfers")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0



@pytest.mark.parametrize("name,quantile", [("trades", 0.1), ("trades", 0.9), ("perp_orders", 0.3), ("funding_rates", 0.7)])
def test_refresh_over_any_split_equals_backfill(spark, odd_dir, scratch, name, quantile):
    raw = read_landed(spark, odd_dir, name)
    spec = ENTITY_SPECS[name]
    cut = raw.select(F.percentile_approx("landed_at", quantile)).first()[0]
    root = os.path.join(scratch, name)
    backfill_table(raw.where(F.col("landed_at") <= cut), spec, root)
    path = refresh_table(spark, root, raw.where(F.col("landed_at") > cut), spec, lookback=10**10)
    got = stored_view(spark, path, spec)
    want = typed_table(spark, odd_dir, name)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_volume_follows_late_and_moved_trades(spark, scratch):
    day = 86_400
    one = str(10**18)
    batches = [
        [("0x1", 10 * day, one, 1), ("0x2", 10 * day + 5, one, 1), ("0x3", 11 * day, one, 1)],
        [("0x4", 12 * day, one, 2), ("0x2", 10 * day + 5, one, 2)],  # a repeated copy
        [("0x5", 9 * day, one, 3)],  # a late trade
        [("0x3", 12 * day, one, 4)],  # a trade that moves, and leaves its day empty
    ]
    feed = os.path.join(scratch, "feed")
    roots = [os.path.join(scratch, n) for n in ("trades", "daily", "checkpoint")]
    for rows in batches:  # every batch is a restart
        _landed_trades(spark, rows).coalesce(1).write.mode("append").parquet(feed)
        daily_volume_stream(spark, feed, *roots, file_glob="*.parquet").awaitTermination()
    got = spark.read.parquet(store.current_version(spark, roots[1])).orderBy("day").collect()
    assert [((r.day - dt.date(1970, 1, 1)).days, r.trades) for r in got] == [(9, 1), (10, 2), (12, 2)]
    # The made-up trades have a size of 1 and the smallest price there is.
    assert [r.volume for r in got] == pytest.approx([1e-18, 2e-18, 2e-18], rel=1e-9, abs=0)


def test_order_flow_is_corrected_by_very_late_trades(spark, odd_dir, scratch):
    raw = read_landed(spark, odd_dir, "trades").withColumn("status", F.lit(""))
    staged, feed = os.path.join(scratch, "staged"), os.path.join(scratch, "feed")
    os.makedirs(staged)
    os.makedirs(feed)
    files = _land_files(raw, staged, 5)
    roots = [os.path.join(scratch, n) for n in ("trades", "flow", "checkpoint")]
    for part in (files[:2], files[2:4], files[4:]):  # every part is a restart
        for f in part:
            os.link(f, os.path.join(feed, os.path.basename(f)))
        order_flow_stream(spark, feed, *roots, file_glob="*.parquet", max_files=1).awaitTermination()
    want = order_flow_of(typed_table(spark, odd_dir, "trades"))
    got = spark.read.schema(want.schema).parquet(store.current_version(spark, roots[1]))
    rounded = lambda df: df.withColumns({c: F.round(c, 4) for c in ("buy_volume", "sell_volume")})
    assert got.count() == want.count() and rounded(got).exceptAll(rounded(want)).count() == 0
