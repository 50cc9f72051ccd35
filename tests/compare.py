"""Comparison of a Spark result with DuckDB reference SQL over the same landed tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "trades", "transfers", "perp_orders", "funding_rates", "positions", "trader_stats", "margin_accounts",
    "cross_margin_accounts", "position_details", "market_summaries", "block_headers", "token_allocations", "balances",
)


def duckdb_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    types = {d[0]: str(d[1]) for d in cur.description}
    rows = [dict(zip(cols, r)) for r in cur.fetchall()]
    return cols, rows, types


# DuckDB result types as Spark type names (DuckDB sums integers as HUGEINT).
DUCK_TYPES = {"BIGINT": "bigint", "HUGEINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double",
              "DATE": "date", "BOOLEAN": "boolean"}


def _spark_name(duck: str) -> str:
    if duck.startswith("DECIMAL"):
        return duck.lower().replace(" ", "")
    return DUCK_TYPES.get(duck, duck.lower())


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("num", v)
    if isinstance(v, bool) or v is None or isinstance(v, (str, dt.date)):
        return ("v", v)
    if isinstance(v, int):
        return ("int", v)
    return ("v", v)


def _same(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return a == b


def _key(row, keys):
    return tuple((row[k] is None, str(row[k])) for k in keys)


def compare(spark_df, source_dir: str, sql: str, keys: list[str]) -> list[str]:
    """Differences between the Spark rows and the reference rows, matched by key (empty when equal)."""
    cols = spark_df.columns
    got = [r.asDict() for r in spark_df.collect()]
    ref_cols, want, ref_types = duckdb_rows(source_dir, sql)
    problems = []
    missing = [c for c in cols if c not in ref_cols]
    if missing:
        problems.append(f"reference lacks columns {missing}")
        return problems
    for f in spark_df.schema.fields:
        expected = _spark_name(ref_types[f.name])
        if f.dataType.simpleString() != expected and ref_types[f.name] != "NULL":
            problems.append(f"type of {f.name}: result {f.dataType.simpleString()} reference {expected}")
    g = {}
    for r in got:
        k = _key(r, keys)
        if k in g:
            problems.append(f"duplicate key in result: {k}")
        g[k] = r
    w = {_key(r, keys): r for r in want}
    if len(w) != len(want):
        problems.append("duplicate key in reference")
    for k in sorted(set(g) - set(w))[:5]:
        problems.append(f"only in result: {k}")
    for k in sorted(set(w) - set(g))[:5]:
        problems.append(f"only in reference: {k}")
    if len(g) != len(w):
        problems.append(f"row counts differ: result {len(g)}, reference {len(w)}")
    shown = 0
    for k in set(g) & set(w):
        for c in cols:
            if not _same(g[k][c], w[k][c]):
                if shown < 8:
                    problems.append(f"{k} {c}: result {g[k][c]!r} reference {w[k][c]!r}")
                shown += 1
    if shown > 8:
        problems.append(f"... {shown} differing cells")
    return problems
