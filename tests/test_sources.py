"""Readers and sinks: landed pages, CSV and JSON records, report round trips, label encoding."""

import json
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from perpflow.functions.decode import encode_label, label
from perpflow.operators.relational import fill_zero, filter_entities, flag_membership, grouped_total, project_report
from perpflow.plans.common import latest_typed
from perpflow.sources.sinks import publish_csv, publish_json
from perpflow.sources.specs import TRANSFERS
from perpflow.sources.tables import scan_csv, scan_entity_pages, scan_json_records


def test_pages_with_a_row_repeated_across_pages(spark, scratch):
    # Made-up transfer rows as an indexer would serve them, 2 per page, pretty-printed.
    rows = [
        {"id": f"t{i}", "account": "0xAB", "abstract_account": None, "market": "0xM", "tx_hash": f"0x{i}", "timestamp": 100 + i,
         "asset": "0x73455448", "size": str(i * 10**18), "landed_at": "2024-01-01T00:00:00Z"}
        for i in range(5)
    ]
    pages = [rows[0:2], rows[1:3], rows[3:5]]
    for n, page in enumerate(pages):
        with open(os.path.join(scratch, f"page-{n}.json"), "w") as f:
            json.dump({"transfers": page}, f, indent=2)
    landed = scan_entity_pages(spark, scratch, TRANSFERS)
    assert landed.count() == 6
    typed = latest_typed(landed, TRANSFERS)
    got = {r["id"]: (r["account"], r["asset"], r["size"]) for r in typed.collect()}
    assert got == {f"t{i}": ("0xab", "sETH", Decimal(i)) for i in range(5)}


def test_csv_with_and_without_header(spark, scratch):
    schema = T.StructType([T.StructField("address", T.StringType()), T.StructField("tokens", T.StringType())])
    with open(os.path.join(scratch, "a.csv"), "w") as f:
        f.write("0xA,5\n0xB,7\n")
    df = scan_csv(spark, os.path.join(scratch, "a.csv"), schema, header=False)
    assert sorted(map(tuple, df.collect())) == [("0xA", "5"), ("0xB", "7")]
    with open(os.path.join(scratch, "b.csv"), "w") as f:
        f.write("address,tokens\n0xC,9\n")
    assert [tuple(r) for r in scan_csv(spark, os.path.join(scratch, "b.csv"), schema).collect()] == [("0xC", "9")]


def test_json_array_of_records(spark, scratch):
    path = os.path.join(scratch, "cal.json")
    with open(path, "w") as f:
        json.dump([{"date": "2024-01-01T00:00:00.000Z", "block": 5, "ts_block": 1, "ts": 2}], f)
    schema = "date string, block bigint, ts_block bigint, ts bigint"
    assert scan_json_records(spark, path, T._parse_datatype_string(schema)).first()["block"] == 5


def test_reports_round_trip_exactly(spark, scratch):
    df = spark.createDataFrame(
        [(None, Decimal("1.000000000000000001"), 0.1 + 0.2, "x,y"), ("", Decimal("-2"), None, None)],
        "asset string, amount decimal(38,18), ratio double, note string",
    )
    for publish, name in ((publish_json, "j"), (publish_csv, "c")):
        back = publish(df, os.path.join(scratch, name))
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_label_encoding_round_trips(spark):
    df = spark.createDataFrame([("sETHPERP",), ("é",)], "name string")
    enc = df.select(encode_label("name").alias("e"))
    assert enc.first()["e"] == "0x" + "sETHPERP".encode().hex().ljust(64, "0")
    assert [r[0] for r in enc.select(label("e")).collect()] == ["sETHPERP", "é"]


def test_relational_helpers(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", 5, Decimal(2)), ("b", 9, Decimal(3))], "k string, t bigint, v decimal(38,18)")
    assert filter_entities(df, {"k": "b"}, t__gte=5, t__lt=9).count() == 1
    assert fill_zero(df, ["v"]).where(F.col("v").isNull()).count() == 0
    totals = {r["k"]: (r["n"], r["v"]) for r in grouped_total(fill_zero(df, ["v"]), "k", ["v"], count_as="n").collect()}
    assert totals == {"a": (1, 0), "b": (2, 5), None: (3, 5)}
    members = spark.createDataFrame([("b",), ("b",), (None,)], "k string")
    flags = {r["k"]: r["m"] for r in flag_membership(df.select("k").distinct(), members, "k", "m").collect()}
    assert flags == {"a": False, "b": True}
    assert project_report(df.withColumn("v_change", F.col("v")), ["k", "v_change"], strip_suffix="_change").columns == ["k", "v"]
