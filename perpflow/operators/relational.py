"""Projections, filters and joins that the jobs share."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEC = "decimal(38,18)"


def filter_entities(df: DataFrame, where: Mapping[str, object] | None = None, **bounds: object) -> DataFrame:
    """Conjunction of equalities (``where``) and bounds ``<col>__gt/gte/lt/lte``; pushed into the scan."""
    cond: Column | None = None
    for c, v in (where or {}).items():
        term = F.col(c).isNull() if v is None else F.col(c) == F.lit(v)
        cond = term if cond is None else cond & term
    ops = {"gt": "__gt__", "gte": "__ge__", "lt": "__lt__", "lte": "__le__"}
    for name, v in bounds.items():
        c, op = name.rsplit("__", 1)
        term = getattr(F.col(c), ops[op])(F.lit(v))
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def filter_time_window(df: DataFrame, col: str, start: int, end: int) -> DataFrame:
    """Rows with ``start <= col <= end`` (both bounds inclusive)."""
    return df.where(F.col(col).between(start, end))


def project_report(df: DataFrame, cols: Sequence[str], renames: Mapping[str, str] | None = None, strip_suffix: str | None = None) -> DataFrame:
    """Selects report columns, renames some, and strips a suffix such as ``_change``."""
    out = df.select(*cols)
    if renames:
        out = out.withColumnsRenamed(dict(renames))
    if strip_suffix:
        out = out.withColumnsRenamed({c: c[: -len(strip_suffix)] for c in out.columns if c.endswith(strip_suffix)})
    return out


def fill_zero(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing measures become 0 (after an outer join), keeping each column's type."""
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(types[c])) for c in cols})


def split_signed_flows(df: DataFrame, size: str = "size") -> DataFrame:
    """``deposits = max(size, 0)`` and ``withdrawals = max(-size, 0)``; NULL size counts 0."""
    s = F.coalesce(F.col(size), F.lit(0).cast(DEC))
    zero = F.lit(0).cast(DEC)
    return df.withColumns({"deposits": F.greatest(s, zero), "withdrawals": F.greatest(-s, zero)})


def join_measures(left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner", zero_fill: Sequence[str] = ()) -> DataFrame:
    """Equi-join of two aggregates on their key, with optional zero fill of the right's measures."""
    keys = [key] if isinstance(key, str) else list(key)
    out = left.join(right, keys, how)
    return fill_zero(out, zero_fill) if zero_fill else out


def resolve_owner(df: DataFrame, owners: DataFrame, mode: str = "strict", col: str = "account") -> DataFrame:
    """Replaces ``col`` (a sub-account) by its owner.

    ``strict`` drops accounts without an owner; ``fallback`` keeps their own address.
    ``owners`` has ``sub_account`` and ``owner``, one row per sub-account.
    """
    m = owners.select(F.col("sub_account").alias(col), "owner")
    if mode == "strict":
        return df.join(m, col).drop(col).withColumnRenamed("owner", col)
    if mode == "fallback":
        return df.join(m, col, "left").withColumn(col, F.coalesce("owner", col)).drop("owner")
    raise ValueError(f"unknown owner mode {mode!r}")


def flag_membership(df: DataFrame, members: DataFrame, key: str, flag: str) -> DataFrame:
    """Adds a boolean: is the key among ``members``' keys? (a left join to distinct keys)."""
    distinct = members.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_member", F.lit(True))
    return df.join(distinct, key, "left").withColumn(flag, F.coalesce("_member", F.lit(False))).drop("_member")


def grouped_total(df: DataFrame, key: str, values: Sequence[str], count_as: str | None = None) -> DataFrame:
    """Sums per group plus a grand-total row (key NULL), from one rollup."""
    aggs = [F.sum(v).alias(v) for v in values]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    rolled = df.rollup(key).agg(*aggs, F.grouping(key).alias("_total"))
    key_type = dict(df.dtypes)[key]
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit(None).cast(key_type)).otherwise(F.col(key)).alias(key),
        *([count_as] if count_as else []),
        *values,
    )


def sort_report(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Orders a report by ``(column, descending)`` keys with missing values last."""
    return df.orderBy(*[F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in keys])


def latest_rows(df: DataFrame, n: int, ts: str = "timestamp", tie: str = "id") -> DataFrame:
    """The newest ``n`` rows, ties by smaller ``tie``; planned as a top-k, not a full sort."""
    return df.orderBy(F.col(ts).desc(), F.col(tie).asc()).limit(n)


def with_composite_id(df: DataFrame, cols: Sequence[str], name: str = "id", sep: str = "-") -> DataFrame:
    """A text key joined from several columns, e.g. ``{block}-{asset}``."""
    return df.withColumn(name, F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]))
