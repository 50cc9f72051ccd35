"""Deliveries in the file forms they come in, and a profile of each column before loading.

Trades arrive as response pages, allocation lists as CSV without a header and block
records as JSON arrays. A profile tells how many rows a delivery has and, for each
column, how many values are missing or distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perpflow.session import run_folder
from perpflow.sources.sinks import write_entity_pages, write_exact_csv, write_json_arrays
from perpflow.sources.specs import TRADES, raw_schema
from perpflow.sources.tables import read_landed, scan_csv, scan_entity_pages, scan_json_records

LISTS = ("stakers", "traders")
LIST_SCHEMA = T.StructType([T.StructField("address", T.StringType()), T.StructField("tokens", T.StringType())])


def write_deliveries(trades: DataFrame, allocations: DataFrame, headers: DataFrame, folder: str) -> None:
    """Writes landed rows in the forms in which they are delivered, one folder for each delivery."""
    write_entity_pages(trades, f"{folder}/trades", TRADES.name)
    for name in LISTS:
        write_exact_csv(allocations.where(F.col("list") == name).select("address", "tokens"), f"{folder}/{name}")
    write_json_arrays(headers, f"{folder}/block_headers")


def read_deliveries(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The delivered rows by name, with every value as it was sent."""
    lists = {name: scan_csv(spark, f"{folder}/{name}", LIST_SCHEMA, header=False, exact=True) for name in LISTS}
    headers = scan_json_records(spark, f"{folder}/block_headers", raw_schema("block_headers"), lines=True)
    return {"trades": scan_entity_pages(spark, f"{folder}/trades", TRADES, lines=True), **lists, "block_headers": headers}


def profile_columns(deliveries: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and exact number of distinct values of every column; columns of empty deliveries have zeros.

    Values are counted before they are shuffled, so one that fills a column is sent once by each task.
    """
    spark = next(iter(deliveries.values())).sparkSession
    columns = spark.createDataFrame([(name, c) for name, df in deliveries.items() for c in df.columns], "delivery string, column_name string")
    cells = [
        df.select(F.lit(name).alias("delivery"), F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])).alias("cell")).select("delivery", "cell.*", F.lit(1).alias("n"))
        for name, df in deliveries.items()
    ]
    found = reduce(DataFrame.unionByName, cells, columns.select("*", F.lit(None).cast("string").alias("value"), F.lit(0).alias("n")))
    counted = found.groupBy("delivery", "column_name", "value").agg(F.sum("n").alias("n"))
    missing = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
    return counted.groupBy("delivery", "column_name").agg(F.sum("n").alias("row_count"), missing.alias("null_count"), F.count("value").alias("distinct_values"))


def run_delivery_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the landed tables as deliveries, reads those back and profiles them."""
    folder = run_folder(spark, "deliveries")
    write_deliveries(*[read_landed(spark, source_dir, name) for name in ("trades", "token_allocations", "block_headers")], folder)
    return profile_columns(read_deliveries(spark, folder))


# Reference SQL (DuckDB): counts over the tables that the deliveries were written from.


def _profile_sql(delivery: str, rows: str, columns: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{delivery}' AS delivery, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_values FROM {rows}" for c in columns)


DELIVERY_PROFILE_SQL = " UNION ALL ".join([
    _profile_sql("trades", "trades", TRADES.raw_schema().names),
    *[_profile_sql(name, f"(SELECT * FROM token_allocations WHERE list = '{name}')", LIST_SCHEMA.names) for name in LISTS],
    _profile_sql("block_headers", "block_headers", raw_schema("block_headers").names),
])
