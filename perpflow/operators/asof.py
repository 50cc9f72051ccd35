"""As-of snapshots of versioned entities.

A versioned table holds ``(key, block, ...)`` rows; the state of a key at
block ``b`` is its version with the greatest block <= b. Snapshots for a
list of blocks are computed without a range join:

1. each version goes to the bucket of the smallest requested block >= its
   own block (a CASE chain over the sorted, bounded parameter list);
2. per (key, bucket) the newest version is kept - an aggregation, so hot
   keys collapse map-side;
3. each bucket winner is offered to every requested block at or after its
   bucket, and per (key, block) the newest offer wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucket(block: Column, blocks: Sequence[int]) -> Column:
    expr = None
    for b in blocks:
        lit = F.lit(b).cast("bigint")
        cond = block <= lit
        expr = F.when(cond, lit) if expr is None else expr.when(cond, lit)
    return expr


def snapshot_at_blocks(
    versions: DataFrame,
    key: str | Sequence[str],
    blocks: Sequence[int],
    order: Sequence[str | Column],
    block_col: str = "block",
    out_block: str = "block",
    version_col: str = "version_block",
) -> DataFrame:
    """The newest version of each key at or before each requested block.

    Returns the version's columns with ``block_col`` renamed ``version_col``
    and the requested block as ``out_block``. Keys with no version at or
    before a block have no row for it. ``order`` must start with the block.
    """
    keys = [key] if isinstance(key, str) else list(key)
    wanted = sorted({int(b) for b in blocks})
    if not wanted:
        raise ValueError("no snapshot blocks requested")
    rest = [c for c in versions.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    value = F.struct(*[F.col(c) for c in rest])
    rank = F.struct(*order_cols)

    bucketed = versions.withColumn("_bucket", _bucket(F.col(block_col), wanted)).where(F.col("_bucket").isNotNull())
    winners = bucketed.groupBy(*keys, "_bucket").agg(F.max_by(value, rank).alias("_v"), F.max(rank).alias("_r"))
    offers = winners.withColumn(
        "_snap",
        F.explode(F.filter(F.array(*[F.lit(b).cast("bigint") for b in wanted]), lambda x: x >= F.col("_bucket"))),
    )
    chosen = offers.groupBy(*keys, "_snap").agg(F.max_by(F.col("_v"), F.col("_r")).alias("_v"))
    cols = [F.col(f"_v.{c}").alias(version_col if c == block_col else c) for c in rest]
    return chosen.select(*keys, F.col("_snap").alias(out_block), *cols)


def latest_block_at_or_before(df: DataFrame, block: int, block_col: str = "block") -> int | None:
    """Greatest block of a table at or before ``block`` (one scalar aggregate)."""
    row = df.where(F.col(block_col) <= F.lit(block)).agg(F.max(block_col)).first()
    return None if row is None else row[0]
