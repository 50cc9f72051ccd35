"""Block calendar (first block at or after each 3-hour tick) and window boundary blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perpflow.operators.grid import CALENDAR_STEP_SECONDS, block_calendar_ticks, window_bounds
from perpflow.plans.common import utc_midnight
from perpflow.session import run_folder
from perpflow.sources.sinks import write_json_records
from perpflow.sources.tables import read_landed

CALENDAR_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()), T.StructField("block", T.LongType()),
    T.StructField("ts_block", T.LongType()), T.StructField("ts", T.LongType()),
])
# Default calendar span of the registered run: the data's two years.
DEFAULT_START = "2023-01-01"
DEFAULT_END = "2025-01-01"
DEFAULT_WINDOW = ("2023-07-01", "2024-06-30")


def block_calendar(
    spark: SparkSession, headers: DataFrame, start_ts: int, end_ts: int, stored: DataFrame | None = None, step: int = CALENDAR_STEP_SECONDS
) -> DataFrame:
    """The stored calendar plus one row per new tick after its last tick (or after ``start_ts``)."""
    base = start_ts
    if stored is not None:
        last = stored.agg(F.max("ts")).first()[0]
        if last is not None:
            base = int(last) // 1000
    new = block_calendar_ticks(spark, headers, base, end_ts, step)
    return new if stored is None else stored.select(*CALENDAR_SCHEMA.fieldNames()).unionByName(new)


def window_boundary_blocks(headers: DataFrame, start: str, end: str) -> DataFrame:
    """First and last block inside [start 00:00, end 00:00] UTC; no row when fewer than two."""
    return window_bounds(headers, utc_midnight(start), utc_midnight(end)).where(F.col("blocks") >= 2)


def run_block_calendar(spark: SparkSession, source_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, stored: DataFrame | None = None) -> DataFrame:
    headers = read_landed(spark, source_dir, "block_headers")
    out = block_calendar(spark, headers, utc_midnight(start), utc_midnight(end), stored)
    path = write_json_records(out, f"{run_folder(spark, 'block_calendar')}/calendar")
    return spark.read.schema(CALENDAR_SCHEMA).json(path)


def run_window_boundary_blocks(spark: SparkSession, source_dir: str, start: str = DEFAULT_WINDOW[0], end: str = DEFAULT_WINDOW[1]) -> DataFrame:
    return window_boundary_blocks(read_landed(spark, source_dir, "block_headers"), start, end)


# Reference SQL (DuckDB, plain form: each tick looks up its first header).

_CAL_S, _CAL_E = utc_midnight(DEFAULT_START), utc_midnight(DEFAULT_END)
_WIN_S, _WIN_E = utc_midnight(DEFAULT_WINDOW[0]), utc_midnight(DEFAULT_WINDOW[1])

BLOCK_CALENDAR_SQL = f"""
WITH t AS (SELECT {_CAL_S} + k * {CALENDAR_STEP_SECONDS} AS tick FROM (SELECT unnest(range(1, {(_CAL_E - _CAL_S) // CALENDAR_STEP_SECONDS} + 1)) AS k)),
h AS (
  SELECT tick, (SELECT block FROM block_headers b WHERE b.timestamp >= t.tick ORDER BY b.timestamp, b.block LIMIT 1) AS block FROM t
)
SELECT strftime(make_timestamp(h.tick * 1000000), '%Y-%m-%dT%H:%M:%S') || '.000Z' AS date, h.block,
       (SELECT timestamp FROM block_headers b WHERE b.block = h.block) AS ts_block, CAST(h.tick * 1000 AS BIGINT) AS ts
FROM h WHERE h.block IS NOT NULL
"""

WINDOW_BOUNDARY_BLOCKS_SQL = f"""
WITH w AS (SELECT block, timestamp FROM block_headers WHERE timestamp BETWEEN {_WIN_S} AND {_WIN_E})
SELECT (SELECT block FROM w ORDER BY timestamp, block LIMIT 1) AS first_block,
       (SELECT block FROM w ORDER BY timestamp DESC, block DESC LIMIT 1) AS last_block,
       (SELECT count(*) FROM w) AS blocks
WHERE (SELECT count(*) FROM w) >= 2
"""
