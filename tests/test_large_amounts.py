"""Amounts of up to 38 digits, overflows and odd market entries."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from perpflow.functions.decode import amount
from perpflow.functions.measures import dec_add
from perpflow.plans import markets, quality


@pytest.mark.parametrize(
    "terms",
    [("99999999999999999998123456789012345678", "1000000000000000001"), ("2000000000000000000000000000000000001", "7000000000000000000"), ("0", "-1", "5"), ("-99999999999999999999999999999999999999", "99999999999999999999999999999999999999")],
)
def test_exact_addition(spark, terms):
    row = spark.range(1).select(dec_add(*[amount(F.lit(t)) for t in terms]).alias("sum")).first()
    assert row["sum"] == Decimal(f"{sum(map(int, terms))}E-18")


def test_addition_of_null_and_overflow(spark):
    top = amount(F.lit("9" * 38))
    assert spark.range(1).select(dec_add(top, F.lit(None).cast("decimal(38,18)")).alias("sum")).first()["sum"] is None
    with pytest.raises(Exception, match="OVERFLOW|OUT_OF_RANGE|out_of_range"):
        spark.range(1).select(dec_add(top, top)).collect()


def _summaries(spark, entries):
    label = lambda s: "0x" + s.encode().hex().ljust(64, "0")
    blocks = [(b, 1000 + b, [{"asset": label(a), "market_debt": d} for a, d in own]) for b, own in entries]
    return spark.createDataFrame(blocks, "block long, timestamp long, markets array<struct<asset: string, market_debt: string>>")


def test_long_debts_of_any_label(spark):
    one = str(10**18)
    table = _summaries(spark, [(1, [("a.b", one), ("A`", one)]), (2, [("block", one), ("a`", "junk")]), (3, [])])
    got = {(r.block, r.asset): r.market_debt for r in markets.market_debt_long(table).collect()}
    assert len(got) == 3 * 4
    assert {k for k, v in got.items() if v is not None} == {(1, "a.b"), (1, "A`"), (2, "block")}


def test_invalid_debt_counts_as_nothing(spark):
    table = _summaries(spark, [(1, [("X", "junk")])])
    trades = spark.createDataFrame([("X", 5, Decimal(2))], "asset string, timestamp long, fees_paid decimal(38,18)")
    flows = spark.createDataFrame([("X", 5, Decimal(3))], "asset string, timestamp long, size decimal(38,18)")
    assert [r.net_pnl for r in markets.market_pnl(table, trades, flows).collect()] == [Decimal("-5.00")] * 2
    assert [r.net_pnl for r in markets.market_pnl_trend(table, trades, flows).collect()] == [Decimal(-5)]


def test_audit_of_an_empty_table(spark):
    row = quality.key_audit_of(spark.createDataFrame([], "id string, v long"), "none").first()
    assert (row.row_count, row.id_count, row.repeated_ids, row.exact_copies) == (0, 0, 0, 0)
