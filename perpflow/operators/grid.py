"""Block grids: sampling checkpoints, the 3-hour block calendar and window bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CALENDAR_STEP_SECONDS = 3 * 3600


def utc_iso_text(epoch_seconds) -> "F.Column":
    """``yyyy-MM-ddTHH:mm:ss.000Z`` of epoch seconds in UTC, whatever the session time zone."""
    ts = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    sod = F.pmod(ts, F.lit(86400))
    day = F.date_from_unix_date(((ts - sod) / F.lit(86400)).cast("int"))

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit("T"), two(F.floor(sod / 3600)), F.lit(":"),
        two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), F.lit(":"), two(F.pmod(sod, F.lit(60))), F.lit(".000Z"),
    )


def checkpoint_grid(spark: SparkSession, lo: int, hi: int, step: int) -> DataFrame:
    """Blocks ``lo + i * step`` for ``0 <= i < floor((hi - lo) / step)``; ``hi`` is never sampled."""
    if step <= 0:
        raise ValueError("step must be positive")
    n = max(0, (hi - lo) // step)
    return spark.range(0, n).select((F.lit(lo) + F.col("id") * F.lit(step)).cast("bigint").alias("block"))


def pending_checkpoints(spark: SparkSession, lo: int, hi: int, step: int, stored_blocks: DataFrame | None) -> DataFrame:
    """Grid blocks not yet stored (anti join, so a NULL stored block cannot hide everything)."""
    grid = checkpoint_grid(spark, lo, hi, step)
    if stored_blocks is None:
        return grid
    return grid.join(stored_blocks.select(F.col("block").cast("bigint").alias("block")).distinct(), "block", "left_anti")


def window_bounds(headers: DataFrame, start_ts: int, end_ts: int) -> DataFrame:
    """First and last header block with timestamp in [start_ts, end_ts], and their count."""
    inside = headers.where(F.col("timestamp").between(start_ts, end_ts))
    return inside.agg(
        F.min_by("block", F.struct("timestamp", "block")).alias("first_block"),
        F.max_by("block", F.struct("timestamp", "block")).alias("last_block"),
        F.count(F.lit(1)).alias("blocks"),
    )


def window_blocks(headers: DataFrame, start_ts: int, end_ts: int) -> tuple[int, int]:
    """The two boundary blocks of a window; fewer than two blocks inside is an error."""
    row = window_bounds(headers, start_ts, end_ts).first()
    if row is None or row["blocks"] < 2:
        raise ValueError("fewer than two known blocks inside the window")
    return int(row["first_block"]), int(row["last_block"])


def block_calendar_ticks(
    spark: SparkSession, headers: DataFrame, first_tick_base: int, end_ts: int, step: int = CALENDAR_STEP_SECONDS
) -> DataFrame:
    """For ticks ``base + k * step`` (k >= 1, <= end), the first header at or after each tick.

    Headers are bucketed by the tick just at or before them; the first header
    of a tick is the first one of the nearest non-empty bucket at or after
    it, found by a fill over ticks in descending order (one row per tick).
    Ticks after the last header are dropped.
    """
    n = max(0, (end_ts - first_tick_base) // step)
    ticks = spark.range(1, n + 1).select(F.col("id").alias("k"))
    j = F.floor((F.col("timestamp") - F.lit(first_tick_base)) / F.lit(step))
    bucketed = headers.where(F.col("timestamp") >= F.lit(first_tick_base + step)).withColumn(
        "k", F.least(j, F.lit(n + 1)).cast("bigint")
    )
    firsts = bucketed.groupBy("k").agg(F.min_by(F.struct("timestamp", "block"), F.struct("timestamp", "block")).alias("h"))
    extended = ticks.unionByName(spark.range(n + 1, n + 2).select(F.col("id").alias("k")))
    w = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = extended.join(firsts, "k", "left").withColumn("h", F.last("h", ignorenulls=True).over(w))
    tick_ts = F.lit(first_tick_base) + F.col("k") * F.lit(step)
    return (
        filled.where((F.col("k") <= n) & F.col("h").isNotNull())
        .select(
            utc_iso_text(tick_ts).alias("date"),
            F.col("h.block").alias("block"),
            F.col("h.timestamp").alias("ts_block"),
            (tick_ts * F.lit(1000)).cast("bigint").alias("ts"),
        )
    )
