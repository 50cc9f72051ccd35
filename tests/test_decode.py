"""Decoders and derived measures on hand-made values, including junk."""

from decimal import Decimal

from pyspark.sql import functions as F

from perpflow.functions import amount, day_of, dec_add, label, pnl_return, tier
from perpflow.functions.decode import is_valid_amount, is_valid_label


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_amounts_exact_and_junk_is_null(spark):
    values = ["1234567890123456789", "-1", "junk", None, "1" * 39, "9" * 38, " 42", "12.5", "NaN", "", "007", "-0", "+5", "1e5"]
    got = _one(spark, amount, values)
    assert got[0] == Decimal("1.234567890123456789")
    assert got[1] == Decimal("-1E-18")
    assert got[2] is None and got[3] is None and got[4] is None
    assert got[5] == Decimal("99999999999999999999.999999999999999999")
    assert all(v is None for v in got[6:10])
    assert got[10] == Decimal("7E-18")
    assert got[11] == Decimal(0)
    assert got[12] is None and got[13] is None


def test_amount_validity_matches_decoding(spark):
    values = ["1", "-1", "1.0", "--1", "0x1", None, "9" * 38, "9" * 39]
    valid = _one(spark, is_valid_amount, values)
    decoded = _one(spark, amount, values)
    for v, d in zip(valid, decoded):
        assert (v is True) == (d is not None)


def test_labels(spark):
    values = ["0x7345544800000000", "0x", "0x410042", "0xff", "0x141", "0x00000000", "0xC3A9", None, "7345", "0xzz"]
    got = _one(spark, label, values)
    assert got == ["sETH", "", "AB", None, None, "", "é", None, None, None]
    valid = _one(spark, is_valid_label, values)
    assert [bool(v) for v in valid] == [g is not None for g in got]


def test_long_label_is_decoded_whole(spark):
    text = "market-" * 600
    hexed = "0x" + text.encode().hex() + "00" * 10
    assert _one(spark, label, [hexed]) == [text]


def test_day_of_is_utc(spark):
    got = _one(spark, day_of, [1704067199, 1704067200, 1735689599], "bigint")
    assert [str(d) for d in got] == ["2023-12-31", "2024-01-01", "2024-12-31"]


def test_tier_bounds_are_strict(spark):
    got = _one(spark, tier, [Decimal("50000"), Decimal("50000.01"), Decimal("250000"), Decimal("250000.01")], "decimal(38,18)")
    assert got == ["bronze", "silver", "silver", "gold"]


def test_return_has_capital_floor(spark):
    df = spark.createDataFrame([(Decimal(100), Decimal(200)), (Decimal(100), Decimal(1000)), (Decimal(100), Decimal(-50))], "p decimal(38,18), c decimal(38,18)")
    got = [r[0] for r in df.select(pnl_return("p", "c")).collect()]
    assert got == [0.2, 0.1, 0.2]


def test_dec_add_keeps_eighteen_places(spark):
    df = spark.createDataFrame([(Decimal("0.000000000000000001"), Decimal("1.000000000000000001"))], "a decimal(38,18), b decimal(38,18)")
    r = df.select(dec_add("a", "b", -F.col("a")).alias("s")).first()
    assert r["s"] == Decimal("1.000000000000000001")
    assert df.select(dec_add("a", "b").alias("s")).schema["s"].dataType.scale == 18
