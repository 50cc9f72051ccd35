"""Markets over time: price bars, open interest, and how orders end.

Each job first reduces the trades or orders to one row per market and period (or per
account and day), in aggregations that Spark merges task by task. What has to look
across time - carrying a position or price forward, finding a median - then works on
those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perpflow.functions.decode import label
from perpflow.functions.measures import abs_notional, dec_add
from perpflow.operators.series import zero
from perpflow.plans.common import trades
from perpflow.plans.sql_parts import TYPED_ORDERS, TYPED_TRADES, ZERO, lbl
from perpflow.session import shared_root
from perpflow.sources.specs import PERP_ORDERS
from perpflow.sources.tables import read_landed

CANDLE_COLUMNS = ["timestamp", "asset", "price", "size"]
INTEREST_COLUMNS = ["day", "timestamp", "asset", "account", "price", "position_size"]


def market_candles(trades_df: DataFrame, seconds: int = 3600) -> DataFrame:
    """Price bars per market: open, high, low and close price, number of trades and volume.

    Trades without an asset or price are left out; a bar starts at a multiple of ``seconds``.
    """
    priced = trades_df.where("asset is not null and price is not null")
    order = F.struct("timestamp", "id")
    start = F.col("timestamp") - F.pmod("timestamp", F.lit(seconds))
    return priced.groupBy("asset", start.alias("hour")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count("*").alias("trades"),
        F.coalesce(F.sum(abs_notional("size", "price")), F.lit(0.0)).alias("volume"),
    )


def _last(value: str) -> Column:
    """The last defined value by time and id."""
    return F.max_by(value, F.when(F.col(value).isNotNull(), F.struct("timestamp", "id")))


def open_interest_daily(trades_df: DataFrame) -> DataFrame:
    """Open positions of all accounts per market at the end of every UTC day, and their value at the day's last price.

    An account's last position of a day stays until its next trade. Only the difference to
    its previous position counts on that day, and the differences are summed up over the
    calendar: quiet days and idle accounts need no rows of their own.
    """
    shared_root(trades_df.sparkSession)
    account_days = trades_df.groupBy("asset", "day", "account").agg(
        _last("position_size").alias("position"), _last("price").alias("price"), F.max(F.when(F.col("price").isNotNull(), F.struct("timestamp", "id"))).alias("priced_at")
    )
    own = Window.partitionBy("asset", "account").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    held = account_days.withColumn("before", F.coalesce(F.last("position", ignorenulls=True).over(own), zero())).withColumn("after", F.coalesce("position", "before"))
    long, short = (lambda c: F.greatest(F.col(c), zero())), (lambda c: F.greatest(-F.col(c), zero()))
    change = lambda side: F.coalesce(F.sum(dec_add(side("after"), -side("before"))), zero())
    opened = (F.col("after") != 0).cast("bigint") - (F.col("before") != 0).cast("bigint")
    # A handful of rows: one per market and day with trades. Trades without a market only tell the latest day.
    days = held.groupBy("asset", "day").agg(change(long).alias("long_size"), change(short).alias("short_size"), F.sum(opened).alias("open_positions"), F.max_by("price", "priced_at").alias("price")).checkpoint()
    latest = days.agg(F.max("day").alias("latest"))
    firsts = days.where("asset is not null").groupBy("asset").agg(F.min("day").alias("first")).join(F.broadcast(latest))
    grid = firsts.select("asset", F.explode(F.sequence("first", "latest")).alias("day"))
    upto = Window.partitionBy("asset").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.coalesce(F.sum(c).over(upto), zero()).cast("decimal(38,18)").alias(c)
    out = grid.join(days, ["asset", "day"], "left").select(
        "asset", "day", total("long_size"), total("short_size"), F.coalesce(F.sum("open_positions").over(upto), F.lit(0)).alias("open_positions"), F.last("price", ignorenulls=True).over(upto).alias("price")
    )
    size = F.col("long_size").cast("double") + F.col("short_size").cast("double")
    return out.withColumn("open_interest", size * F.col("price").cast("double"))


def order_execution(order_versions: DataFrame) -> DataFrame:
    """How orders end and the median seconds from their first pending version to their fill, per market and order type.

    Takes all landed versions; an order counts in its newest one. Orders are counted per
    second of their time to fill, and the median is read off the running count, so a market
    with most orders needs no more than one row for each such second.
    """
    order = F.struct(*[F.expr(c) for c in PERP_ORDERS.order])
    orders = order_versions.groupBy("id").agg(
        F.max_by(F.struct("market_key", "order_type", "status", "timestamp"), order).alias("newest"), F.min(F.when(F.col("status") == "Pending", F.col("timestamp"))).alias("placed")
    )
    status = F.col("newest.status")
    seconds = F.when(status == "Filled", F.col("newest.timestamp") - F.col("placed"))
    count = lambda s: F.count_if(status == s).alias(s.lower())
    statuses = ("Pending", "Filled", "Cancelled", "Expired")
    counted = orders.groupBy(label("newest.market_key").alias("market"), F.col("newest.order_type").alias("order_type"), seconds.alias("seconds")).agg(F.count("*").alias("orders"), *map(count, statuses))
    timed = F.when(F.col("seconds").isNotNull(), F.col("orders")).otherwise(0)
    group = Window.partitionBy("market", "order_type")
    placed = counted.withColumn("upto", F.sum(timed).over(group.orderBy(F.col("seconds").asc_nulls_first()))).withColumn("all", F.sum(timed).over(group))
    middle = lambda rank: F.min(F.when(F.col("seconds").isNotNull() & (F.col("upto") >= rank), F.col("seconds")))
    sums = [F.sum(c).alias(c) for c in ("orders", *map(str.lower, statuses))]
    out = placed.groupBy("market", "order_type").agg(*sums, ((middle(F.floor((F.col("all") + 1) / 2)) + middle(F.floor(F.col("all") / 2) + 1)) / 2).alias("median_even"), middle(F.floor((F.col("all") + 1) / 2)).cast("double").alias("median_odd"), F.max("all").alias("all"))
    median = F.when(F.col("all") % 2 == 0, F.col("median_even")).otherwise(F.col("median_odd"))
    return out.select("market", "order_type", "orders", "pending", "filled", "cancelled", "expired", (F.col("filled") / F.col("orders")).alias("fill_share"), median.alias("median_fill_seconds"))


def run_market_candles(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_candles(trades(spark, source_dir, CANDLE_COLUMNS))


def run_open_interest_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_interest_daily(trades(spark, source_dir, INTEREST_COLUMNS))


def run_order_execution(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_execution(read_landed(spark, source_dir, "perp_orders"))


# Reference SQL (DuckDB): each result from all trades or orders at once.


MARKET_CANDLES_SQL = f"""
SELECT asset, timestamp - (timestamp % 3600) AS hour, first(price ORDER BY timestamp, id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp, id) AS close, count(*) AS trades, coalesce(sum(abs(CAST(size AS DOUBLE) * CAST(price AS DOUBLE))), 0) AS volume
FROM ({TYPED_TRADES}) WHERE asset IS NOT NULL AND price IS NOT NULL GROUP BY ALL
"""

OPEN_INTEREST_SQL = f"""
WITH t AS ({TYPED_TRADES}),
grid AS (
  SELECT asset, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM t), INTERVAL 1 DAY)) AS DATE) AS day
  FROM t WHERE asset IS NOT NULL GROUP BY asset
),
held AS (
  SELECT g.asset, g.day, t.account, t.position_size AS position FROM grid g JOIN t ON t.asset = g.asset AND t.day <= g.day AND t.position_size IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY g.asset, g.day, t.account ORDER BY t.timestamp DESC, t.id DESC) = 1
),
prices AS (
  SELECT g.asset, g.day, t.price FROM grid g JOIN t ON t.asset = g.asset AND t.day <= g.day AND t.price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY g.asset, g.day ORDER BY t.timestamp DESC, t.id DESC) = 1
),
sums AS (
  SELECT asset, day, sum(greatest(position, {ZERO})) AS long_size, sum(greatest(-position, {ZERO})) AS short_size,
         count(*) FILTER (position <> 0) AS open_positions
  FROM held GROUP BY asset, day
)
SELECT g.asset, g.day, CAST(coalesce(long_size, 0) AS DECIMAL(38,18)) AS long_size, CAST(coalesce(short_size, 0) AS DECIMAL(38,18)) AS short_size,
       coalesce(open_positions, 0) AS open_positions, price,
       (CAST(coalesce(long_size, 0) AS DOUBLE) + CAST(coalesce(short_size, 0) AS DOUBLE)) * CAST(price AS DOUBLE) AS open_interest
FROM grid g LEFT JOIN sums USING (asset, day) LEFT JOIN prices USING (asset, day)
"""

ORDER_EXECUTION_SQL = f"""
WITH o AS (
  SELECT n.*, CASE WHEN n.status = 'Filled' THEN n.timestamp - p.placed END AS seconds
  FROM ({TYPED_ORDERS}) n LEFT JOIN (SELECT id, min(timestamp) AS placed FROM perp_orders WHERE status = 'Pending' GROUP BY id) p ON p.id = n.id
)
SELECT {lbl('market_key')} AS market, order_type, count(*) AS orders, count(*) FILTER (status = 'Pending') AS pending,
       count(*) FILTER (status = 'Filled') AS filled, count(*) FILTER (status = 'Cancelled') AS cancelled, count(*) FILTER (status = 'Expired') AS expired,
       count(*) FILTER (status = 'Filled') / count(*) AS fill_share, CAST(median(seconds) AS DOUBLE) AS median_fill_seconds
FROM o GROUP BY ALL
"""
