"""Running totals, first-seen counts, trailing frames, as-of sums and the margin ledger.

Windows without a partition run in one task, so they are applied only to
aggregated rows (one per day, asset or tick). Running sums over raw events
use a two-level prefix: a window within each (key, time chunk) - whose size
is bounded by the chunk, not by the data - plus the carried total of all
earlier chunks, computed on one row per (key, chunk).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpflow.functions.measures import SECONDS_PER_DAY, dec_add
from perpflow.session import shared_root

DEC = "decimal(38,18)"
def zero():
    """A decimal(38,18) zero."""
    return F.lit(0).cast(DEC)


def running_sum(df: DataFrame, order: str | Sequence[str], cols: dict[str, str]) -> DataFrame:
    """Adds running sums ``{new: source}`` in ``order``; for one row per day or tick."""
    order = [order] if isinstance(order, str) else list(order)
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for new, src in cols.items():
        df = df.withColumn(new, F.sum(src).over(w))
    return df


def first_seen_counts(pairs: DataFrame, who: str, when: str) -> DataFrame:
    """Per ``when``, the number of ``who`` values seen for the first time then."""
    first = pairs.groupBy(who).agg(F.min(when).alias(when))
    return first.groupBy(when).agg(F.count(F.lit(1)).alias("new_count"))


def trailing_rows_sum(df: DataFrame, order: str, value: str, rows: int, out: str) -> DataFrame:
    """Sum of this row and the ``rows - 1`` before it; NULL until ``rows`` rows exist."""
    w = Window.orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(out, F.when(F.count(F.lit(1)).over(w) == rows, F.sum(value).over(w)))


def cumulative_asof(
    points: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    values: Sequence[str],
    chunk_seconds: int = 7 * SECONDS_PER_DAY,
) -> DataFrame:
    """For each point, the sums of event ``values`` of its key with event time <= point time.

    ``points`` has ``key``, ``time`` and any other columns; ``events`` has
    ``key``, ``time`` and decimal ``values``. Missing sums are 0. Events are
    first summed per (key, second), which bounds the rows of a (key, chunk)
    window by the chunk's seconds whatever the data volume. These sums are used
    twice, so they are kept in a checkpoint and the events are read once.
    """
    shared_root(events.sparkSession)
    values = list(values)
    ev = (
        events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
        .groupBy(key, time)
        .agg(*[F.coalesce(F.sum(v), zero()).alias(v) for v in values])
        .withColumn("_chunk", F.floor(F.col(time) / F.lit(chunk_seconds)))
        .checkpoint()
    )
    point_cols = [c for c in points.columns if c not in (key, time)]
    pts = points.withColumn("_chunk", F.floor(F.col(time) / F.lit(chunk_seconds)))

    chunk_totals = ev.groupBy(key, "_chunk").agg(*[F.sum(v).alias(v) for v in values])
    point_chunks = pts.select(key, "_chunk").distinct().select(key, "_chunk", *[zero().alias(v) for v in values])
    chunks = chunk_totals.unionByName(point_chunks).groupBy(key, "_chunk").agg(*[F.sum(v).alias(v) for v in values])
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunks.select(key, "_chunk", *[F.coalesce(F.sum(v).over(before), zero()).alias(f"_prior_{v}") for v in values])

    stacked = ev.select(
        key, time, "_chunk", *values, F.lit(0).alias("_is_point"), F.lit(None).cast(pts.select(F.struct(*point_cols)).schema[0].dataType).alias("_p")
    ).unionByName(
        pts.select(key, time, "_chunk", *[zero().alias(v) for v in values], F.lit(1).alias("_is_point"), F.struct(*point_cols).alias("_p"))
    )
    within = Window.partitionBy(key, "_chunk").orderBy(time, "_is_point").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_points = stacked.select(
        key, time, "_chunk", "_is_point", "_p", *[F.sum(v).over(within).alias(f"_in_{v}") for v in values]
    ).where(F.col("_is_point") == 1)
    joined = at_points.join(prior, [key, "_chunk"], "left")
    return joined.select(
        key,
        time,
        *[F.col(f"_p.{c}").alias(c) for c in point_cols],
        *[dec_add(F.coalesce(F.col(f"_prior_{v}"), zero()), F.col(f"_in_{v}")).alias(v) for v in values],
    )


def set_add_ledger(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    is_set: str,
    value: str,
    chunk: str = "day",
) -> DataFrame:
    """Balance per key after each event, where an event either sets or adds.

    A set event replaces the balance with ``value``; an add event adds
    ``value``; balances start at 0. "Set then add" and "add then add"
    compose, so the scan runs as a two-level prefix: within each
    (keys, chunk) one window pass gives the local balance and whether a set
    was seen; one row per (keys, chunk) then carries the state across
    chunks. Adds ``balance`` (after the event) and ``balance_before``. Both
    levels read the events, so they are kept in a checkpoint and made once.
    """
    keys = list(keys)
    shared_root(events.sparkSession)
    events = events.checkpoint()
    part = keys + [chunk]
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_lag = Window.partitionBy(*part).orderBy(*order)
    s = F.col(is_set)
    add_v = F.when(s, zero()).otherwise(F.col(value).cast(DEC))
    staged = events.withColumn("_add", add_v).withColumn("_setv", F.when(s, F.col(value).cast(DEC)))
    staged = staged.withColumn("_R", F.sum("_add").over(w))
    staged = (
        staged.withColumn("_Rset", F.when(s, F.col("_R")))
        .withColumn("_last_set", F.last("_setv", ignorenulls=True).over(w))
        .withColumn("_last_Rset", F.last("_Rset", ignorenulls=True).over(w))
    )
    local = F.when(
        F.col("_last_set").isNotNull(), dec_add(F.col("_last_set"), F.col("_R"), -F.col("_last_Rset"))
    ).otherwise(F.col("_R"))
    staged = staged.withColumn("_local", local).withColumn("_seen", F.col("_last_set").isNotNull())
    staged = staged.withColumn("_local_before", F.coalesce(F.lag("_local", 1).over(w_lag), zero())).withColumn(
        "_seen_before", F.coalesce(F.lag("_seen", 1).over(w_lag), F.lit(False))
    )

    order_struct = F.struct(*[F.col(o) for o in order])
    per_chunk = staged.groupBy(*part).agg(
        F.max_by(F.col("_local"), order_struct).alias("_end"), F.max(F.col(is_set).cast("int")).alias("_has_set")
    )
    wd = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wd_lag = Window.partitionBy(*keys).orderBy(chunk)
    has = F.col("_has_set") == 1
    per_chunk = per_chunk.withColumn("_Rd", F.sum(F.when(has, zero()).otherwise(F.col("_end"))).over(wd))
    per_chunk = (
        per_chunk.withColumn("_last_set_end", F.last(F.when(has, F.col("_end")), ignorenulls=True).over(wd))
        .withColumn("_last_Rd_set", F.last(F.when(has, F.col("_Rd")), ignorenulls=True).over(wd))
    )
    state_after = F.when(
        F.col("_last_set_end").isNotNull(), dec_add(F.col("_last_set_end"), F.col("_Rd"), -F.col("_last_Rd_set"))
    ).otherwise(F.col("_Rd"))
    carry = per_chunk.withColumn("_after", state_after).select(
        *part, F.coalesce(F.lag("_after", 1).over(wd_lag), zero()).alias("_carry")
    )
    # A plain equi-join on the window's own partitioning keys: the event side
    # is already hash-partitioned on them and is not shuffled again.
    joined = staged.join(carry, part, "left")
    bal = F.when(F.col("_seen"), F.col("_local")).otherwise(dec_add(F.col("_carry"), F.col("_local")))
    bal_before = F.when(F.col("_seen_before"), F.col("_local_before")).otherwise(dec_add(F.col("_carry"), F.col("_local_before")))
    return joined.withColumn("balance", bal).withColumn("balance_before", bal_before).drop(
        "_add", "_setv", "_R", "_Rset", "_last_set", "_last_Rset", "_local", "_seen", "_local_before", "_seen_before", "_carry"
    )


def chunked_running(
    df: DataFrame, key: str, time: str, sums: dict[str, str], lasts: dict[str, str] | None = None, chunk_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Adds running sums and last known values ``{new: source}`` per key in ``time`` order (rows are unique per key and time).

    Two-level prefix: within (key, chunk) plus what earlier chunks hand on, so a
    key with a third of all rows is spread over its chunks. A sum before its first
    value is 0, a last value NULL.
    """
    lasts = lasts or {}
    staged = df.withColumn("_chunk", F.floor(F.col(time) / F.lit(chunk_seconds)))
    ends = staged.groupBy(key, "_chunk").agg(
        *[F.sum(v).alias(f"_sum_{n}") for n, v in sums.items()],
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col(time))).alias(f"_last_{n}") for n, v in lasts.items()],
    )
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        key, "_chunk",
        *[F.coalesce(F.sum(f"_sum_{n}").over(before), zero()).alias(f"_sum_{n}") for n in sums],
        *[F.last(f"_last_{n}", ignorenulls=True).over(before).alias(f"_last_{n}") for n in lasts],
    )
    within = Window.partitionBy(key, "_chunk").orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumns({f"_in_{n}": F.sum(v).over(within) for n, v in sums.items()} | {f"_in_{n}": F.last(v, ignorenulls=True).over(within) for n, v in lasts.items()})
    joined = staged.join(carried, [key, "_chunk"], "left")
    return joined.select(
        *df.columns,
        *[dec_add(F.coalesce(F.col(f"_sum_{n}"), zero()), F.coalesce(F.col(f"_in_{n}"), zero())).alias(n) for n in sums],
        *[F.coalesce(f"_in_{n}", f"_last_{n}").alias(n) for n in lasts],
    )


def dense_rank_desc(df: DataFrame, group: str, value: str, out: str, buckets: int = 256) -> DataFrame:
    """Dense rank of ``value`` (descending, from 1) within ``group``.

    Ranks are computed on the distinct (group, value) pairs, so ties collapse
    in an aggregation first. The distinct values are split into ``buckets``
    quantile buckets per group, a window ranks within each (group, bucket) and
    the number of distinct values in higher buckets is added, so no task holds
    a whole group however large it is. The bucket bounds are one row per group.
    """
    vals = df.select(group, value).distinct()
    if buckets > 1:
        fractions = [i / buckets for i in range(1, buckets)]
        bounds = vals.groupBy(group).agg(F.percentile_approx(value, fractions, 10000).alias("_bounds"))
        vals = vals.join(F.broadcast(bounds), group, "left").withColumn(
            "_bucket", F.coalesce(F.size(F.filter("_bounds", lambda b: b < F.col(value))), F.lit(0))
        ).drop("_bounds")
    else:
        vals = vals.withColumn("_bucket", F.lit(0))
    sizes = vals.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy(group).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_bucket", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(group, "_bucket").orderBy(F.col(value).desc())
    ranked = vals.withColumn("_local", F.dense_rank().over(local)).join(offsets, [group, "_bucket"])
    ranks = ranked.select(F.col(group).alias("_g"), F.col(value).alias("_v"), (F.col("_offset") + F.col("_local")).cast("int").alias(out))
    joined = df.join(ranks, (df[group] == ranks["_g"]) & df[value].eqNullSafe(ranks["_v"]), "left")
    return joined.drop("_g", "_v")
