"""Loads that extend a standing warehouse: touched days, interrupted loads, and the log of every load."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from perpflow.plans.common import as_timestamp
from perpflow.plans.warehouse import QUARTERS, backfill_table, merge_rule, refresh_table, run_refresh_transfers, stored_schema, stored_view, warehouse_load_history
from perpflow.sources import store
from perpflow.sources.specs import ENTITY_SPECS, PERP_ORDERS, TRADES
from perpflow.sources.tables import read_landed
from tests.test_loads import _landed_trades

DAY = 86_400


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def _in_day(files, number):
    day = dt.date(1970, 1, 1) + dt.timedelta(number)
    return {f for f in files if f"day={day}" in f}


def _ids(spark, path):
    return {r.id: r.timestamp // DAY for r in stored_view(spark, path, TRADES).collect()}


def test_only_touched_days_are_rewritten(spark, scratch):
    root = os.path.join(scratch, "trades")
    path = backfill_table(_landed_trades(spark, [("a", 3 * DAY, "1", 0), ("b", 4 * DAY, "1", 0), ("c", 5 * DAY, "1", 0), ("d", 6 * DAY, "1", 0)]), TRADES, root)
    before = _files(path)
    # "b" moves and leaves its day empty; "e" is new.
    assert refresh_table(spark, root, _landed_trades(spark, [("b", 6 * DAY + 1, "2", 1), ("e", 7 * DAY, "1", 1)]), TRADES) == path
    after = _files(path)
    assert _ids(spark, path) == {"a": 3, "b": 6, "c": 5, "d": 6, "e": 7}
    for untouched in (3, 5):
        assert _in_day(before, untouched) == _in_day(after, untouched)
    assert not _in_day(before, 6) & _in_day(after, 6)


def test_an_interrupted_load_is_finished_by_the_next(spark, scratch, monkeypatch):
    root = os.path.join(scratch, "trades")
    path = backfill_table(_landed_trades(spark, [("a", 3 * DAY, "1", 0), ("b", 4 * DAY, "1", 0)]), TRADES, root)
    load = _landed_trades(spark, [("b", 5 * DAY, "2", 1), ("c", 4 * DAY + 9, "1", 1)])
    with monkeypatch.context() as broken:
        broken.setattr(store, "_apply", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            refresh_table(spark, root, load, TRADES)
    assert _ids(spark, path) == {"a": 3, "b": 4}
    refresh_table(spark, root, _landed_trades(spark, [("d", 6 * DAY, "1", 2)]), TRADES)
    assert _ids(spark, path) == {"a": 3, "b": 5, "c": 4, "d": 6}


def test_days_new_to_the_table_are_written_once(spark, scratch, monkeypatch):
    root, staged, apply = os.path.join(scratch, "trades"), set(), store._apply
    path = backfill_table(_landed_trades(spark, [("a", 3 * DAY, "1", 0)]), TRADES, root)
    monkeypatch.setattr(store, "_apply", lambda spark, folder, path: (staged.update(map(os.path.basename, _files(folder))), apply(spark, folder, path)))
    refresh_table(spark, root, _landed_trades(spark, [("a", 3 * DAY, "2", 1), ("b", 4 * DAY, "1", 1), ("c", 5 * DAY, "1", 1)]), TRADES)
    after = _files(path)
    assert _ids(spark, path) == {"a": 3, "b": 4, "c": 5}
    for new in (4, 5):
        assert {os.path.basename(f) for f in _in_day(after, new)} <= staged


def test_a_repeated_load_touches_the_same_days(spark, scratch):
    root, schema, seen = os.path.join(scratch, "trades"), stored_schema(TRADES), []
    path = backfill_table(_landed_trades(spark, [("a", 3 * DAY, "1", 0)]), TRADES, root)
    moved = _landed_trades(spark, [("a", 5 * DAY, "1", 1)])
    from perpflow.plans.common import latest_typed

    def load(then):
        return store.replace_days(spark, path, schema, latest_typed(moved, TRADES, keep_lineage=True), merge_rule(TRADES), load="batch-7", then=then)

    def crash(days):
        seen.append(sorted(days))
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        load(crash)
    assert sorted(load(lambda days: seen.append(sorted(days)))) == seen[0] == seen[1] == [dt.date(1970, 1, 4), dt.date(1970, 1, 6)]


def test_a_second_run_uses_the_stored_mark(spark, mid_dir, scratch):
    once = run_refresh_transfers(spark, mid_dir, cutoff="2024-03-01", warehouse=scratch).count()
    path = store.current_version(spark, os.path.join(scratch, "transfers"))
    before = _files(path)
    assert run_refresh_transfers(spark, mid_dir, cutoff="2024-03-01", warehouse=scratch).count() == once
    after = _files(path)
    assert store.current_version(spark, os.path.join(scratch, "transfers")) == path
    assert len(before & after) > len(before) * 0.9  # only the day of the mark was written again


def test_of_tied_order_versions_pending_is_the_oldest(spark, scratch):
    # Made-up versions of one order, landed and stamped at the same moment.
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    row = lambda status: ("a-1", "0x00", "0xA", "t", None, 1, 10, "Limit", status, None, "1", None, "0", at)
    for statuses, newest in ((["Filled", "Pending"], "Filled"), (["Pending", "Cancelled", "Filled"], "Filled")):
        raw = spark.createDataFrame([row(s) for s in statuses], PERP_ORDERS.raw_schema())
        root = os.path.join(scratch, newest + str(len(statuses)))
        assert [r.status for r in stored_view(spark, backfill_table(raw, PERP_ORDERS, root), PERP_ORDERS).collect()] == [newest]


def _plain_log(rows, times, versions):
    """``rows``: id, timestamp, landed_at. The stored table keeps one timestamp per id."""
    stored, log, after = {}, [], None
    for number, until in enumerate([*times, None], 1):
        landed = [r for r in rows if (after is None or r[2] > after) and (until is None or r[2] <= until)]
        mark = max((v[0] for v in stored.values()), default=None)
        taken = [r for r in landed if mark is None or r[1] >= mark]
        ids = {r[0] for r in taken}
        new = len(ids - stored.keys())
        latest = {}
        for i, ts, at in sorted(taken, key=lambda r: (r[1], r[2]) if versions else (r[2], r[1])):
            latest[i] = (ts, at)
        for i, version in latest.items():
            stored[i] = max(version, stored.get(i, version)) if versions else version
        log.append((number, len(landed), mark, len(taken), new, len(ids) - new, len(stored)))
        after = until
    return log


def test_load_history_equals_a_plain_version(spark, odd_dir, scratch):
    got = warehouse_load_history(spark, odd_dir, scratch).collect()
    assert len(got) == 4 * (len(QUARTERS) + 1)
    times = [as_timestamp(t) for t in QUARTERS]
    for name in ("trades", "transfers", "perp_orders", "funding_rates"):
        rows = read_landed(spark, odd_dir, name).select("id", "timestamp", F.col("landed_at").cast("double").alias("at")).collect()
        want = _plain_log([(r.id, r.timestamp, dt.datetime.fromtimestamp(r.at, dt.timezone.utc)) for r in rows], times, name == "perp_orders")
        log = sorted((r for r in got if r.table_name == ENTITY_SPECS[name].table), key=lambda r: r.load)
        assert [(r.load, r.landed_rows, r.mark, r.taken_rows, r.new_ids, r.known_ids, r.stored_rows) for r in log] == want
        assert [b.stored_rows - a.stored_rows for a, b in zip(log, log[1:], strict=False)] == [r.new_ids for r in log[1:]]
