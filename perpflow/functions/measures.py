"""Derived measures: day buckets, notional, exact decimal sums, tiers, returns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Volume tiers of the trading competitions: strictly above each bound.
GOLD_VOLUME = 250000
SILVER_VOLUME = 50000
# Smallest capital a return is measured against.
CAPITAL_FLOOR = 500


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(ts) -> Column:
    """Epoch seconds of the UTC midnight starting the day of ``ts``."""
    ts = _col(ts)
    return ts - F.pmod(ts, F.lit(SECONDS_PER_DAY))


def day_of(ts) -> Column:
    """UTC date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date((day_start(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def abs_notional(size, price) -> Column:
    """|size * price| in double; NULL when either side is undefined."""
    return F.abs(_col(size).cast("double") * _col(price).cast("double"))


def dec_add(*terms) -> Column:
    """Exact sum of decimal(38,18) terms, keeping all 18 fractional digits.

    Adding two decimal(38,18) values in Spark drops a fractional digit, so
    each step adds operands narrowed to decimal(36,18) (magnitudes below
    10^18) and the result is widened back to decimal(38,18). Rows with larger
    amounts are added as whole numbers of 10^-18 instead. NULL terms give
    NULL; a sum that needs more than 38 digits is an error.
    """
    cols = [_col(t) for t in terms]
    acc, units = cols[0].try_cast("decimal(36,18)"), _units(cols[0])
    for t in cols[1:]:
        acc = (acc + t.try_cast("decimal(36,18)")).try_cast("decimal(36,18)")
        units = units + _units(t)
    exact = F.concat(units.cast("string"), F.lit("E-18")).cast("decimal(38,18)")
    return F.coalesce(acc.cast("decimal(38,18)"), exact)


def _units(c: Column) -> Column:
    """A decimal(38,18) times 10^18, by its text, which keeps all digits."""
    return F.concat(c.cast("decimal(38,18)").cast("string"), F.lit("E18")).cast("decimal(38,0)")


def pnl_return(pnl, capital) -> Column:
    """Return as a fraction: pnl / max(500, capital), in double."""
    return _col(pnl).cast("double") / F.greatest(F.lit(float(CAPITAL_FLOOR)), _col(capital).cast("double"))


def tier(volume) -> Column:
    """Competition tier from volume: gold above 250,000, silver above 50,000."""
    v = _col(volume)
    return F.when(v > GOLD_VOLUME, F.lit("gold")).when(v > SILVER_VOLUME, F.lit("silver")).otherwise(F.lit("bronze"))
