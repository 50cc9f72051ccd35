"""Keeps a stored table current from a stream of landed files.

``readStream`` over the landed folder with the table's explicit schema;
each micro-batch is decoded, reduced to one row per key and merged into
the stored table with ``foreachBatch``, which rewrites only the days it touches. The
merge keeps, per key, the greatest version order (latest landing for event
tables; greatest (timestamp, landed_at) for orders), so it is idempotent:
replaying a batch after a crash, or reading files in another order or
split, gives the same table. The checkpoint records which files were
applied, so a restart skips them; late rows are merged like any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from perpflow.functions.measures import abs_notional
from perpflow.operators.upsert import newest_version_upsert
from perpflow.plans.common import latest_typed
from perpflow.plans.sql_parts import TYPED_TRADES
from perpflow.plans.warehouse import stored_schema
from perpflow.session import run_folder, shared_root
from perpflow.sources import store
from perpflow.sources.specs import ENTITY_SPECS, EntitySpec

DAILY_VOLUME_COLUMNS = ("day", "trades", "volume")


def landed_stream(
    spark: SparkSession,
    landed_dir: str,
    spec: EntitySpec,
    file_glob: str | None = None,
    max_files: int | None = None,
    pages: bool = False,
) -> DataFrame:
    """A file stream of landed files with the table's raw schema.

    Landed Parquet files by default; with ``pages`` the files are indexer
    response pages, one pretty-printed JSON object ``{entity: [rows]}`` each,
    read whole and flattened to rows.
    """
    if pages:
        page = T.StructType([T.StructField(spec.name, T.ArrayType(spec.raw_schema()), True)])
        reader = spark.readStream.schema(page).option("multiLine", True)
    else:
        reader = spark.readStream.schema(spec.raw_schema())
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if pages:
        return reader.json(landed_dir).select(F.inline(F.col(spec.name)))
    return reader.parquet(landed_dir)


def merge_batch(spark: SparkSession, batch: DataFrame, spec: EntitySpec, target_root: str, load: str | None = None, on_merged=None) -> str:
    """Merges one micro-batch into the stored table and rewrites only the days it touches; returns the version's path.

    ``on_merged(path, days)`` is called once the rows are stored, also when a batch is repeated under the same name ``load``.
    """
    updates = latest_typed(batch, spec, keep_lineage=True)
    schema = stored_schema(spec)
    path = store.current_version(spark, target_root)
    told = on_merged or (lambda path, days: None)
    if path is None:
        path = store.write_version(updates.select(*schema.fieldNames()), target_root, partition_by="day" if spec.with_day else None)
        told(path, [r[0] for r in store.read_version(spark, path, schema).select("day").distinct().collect()])
        return path
    store.finish_loads(spark, path)
    merge = lambda stored, new: newest_version_upsert(stored, new, spec.key, spec.order)
    store.replace_days(spark, path, schema, updates, merge, spec.key, load, then=lambda days: told(path, days))
    return path


def refresh_stream(
    spark: SparkSession,
    landed_dir: str,
    spec: EntitySpec,
    target_root: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
    on_merged=None,
    pages: bool = False,
) -> StreamingQuery:
    """Starts the stream; with ``available_now`` it stops once every landed file is applied."""
    stream = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex
    shared_root(spark)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(batch.sparkSession, batch, spec, target_root, f"{stream}-{epoch_id}", on_merged)

    writer = landed_stream(spark, landed_dir, spec, file_glob, max_files, pages).writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_table(spark: SparkSession, target_root: str, spec: EntitySpec) -> DataFrame:
    """The current stored table with its typed columns."""
    return store.read_current_or_empty(spark, target_root, stored_schema(spec)).select(*spec.typed_columns())


def run_refresh_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Streams the landed files of one table into a fresh stored table and returns it."""
    spec = ENTITY_SPECS[name]
    folder = run_folder(spark, f"{name}_stream")
    q = refresh_stream(spark, source_dir, spec, f"{folder}/{spec.table}", f"{folder}/checkpoint", file_glob=f"{name}*.parquet", max_files=max_files)
    q.awaitTermination()
    return stored_table(spark, f"{folder}/{spec.table}", spec)


def run_trades_refresh_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_refresh_stream(spark, source_dir, "trades")


def run_transfers_refresh_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_refresh_stream(spark, source_dir, "transfers")


def run_perp_orders_refresh_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_refresh_stream(spark, source_dir, "perp_orders")


def run_funding_rates_refresh_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_refresh_stream(spark, source_dir, "funding_rates")


def daily_volume_of(trades_df: DataFrame) -> DataFrame:
    """Trades (distinct ids) and volume per day of a deduplicated trades table."""
    return trades_df.groupBy("day").agg(
        F.count(F.lit(1)).alias("trades"), F.coalesce(F.sum(abs_notional("size", "price")), F.lit(0.0)).alias("volume")
    )


def order_flow_of(trades_df: DataFrame) -> DataFrame:
    """Buys, sells and liquidations per market and hour of a deduplicated trades table."""
    sides = {"buy": F.col("size") > 0, "sell": F.col("size") < 0}
    volume = lambda side: F.coalesce(F.sum(F.when(sides[side], abs_notional("size", "price"))), F.lit(0.0)).alias(f"{side}_volume")
    return trades_df.where("asset is not null").groupBy("day", "asset", (F.col("timestamp") - F.pmod("timestamp", F.lit(3600))).alias("hour")).agg(
        *[F.count_if(is_side).alias(f"{side}s") for side, is_side in sides.items()], *map(volume, sides), F.count_if(F.col("order_type") == "Liquidation").alias("liquidations")
    )


def daily_report_stream(
    spark: SparkSession,
    landed_dir: str,
    trades_root: str,
    report_root: str,
    checkpoint: str,
    report: Callable[[DataFrame], DataFrame],
    file_glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps a report with rows by ``day`` exact as trades stream in, late ones included.

    Each batch is first merged into the stored trades table (which removes
    repeated copies); then only the days the batch touched, those that a moved
    trade left included, are recomputed from that table - partition pruning reads
    just those days - and replace their rows in the report. However late a trade
    lands, it corrects what was published. No streaming state is kept, so none can
    grow, and a batch repeated after a crash touches the same days.
    """
    spec = ENTITY_SPECS["trades"]

    def refresh_days(trades_path: str, touched: list) -> None:
        if not touched:
            return
        fresh = report(store.read_version(spark, trades_path, stored_schema(spec)).where(store.in_days(touched)))
        published = store.read_current_or_empty(spark, report_root, fresh.schema)
        store.write_version(published.where(~store.in_days(touched)).unionByName(fresh), report_root)

    return refresh_stream(
        spark, landed_dir, spec, trades_root, checkpoint, file_glob, max_files, available_now, on_merged=refresh_days
    )


def daily_volume_stream(spark: SparkSession, landed_dir: str, trades_root: str, daily_root: str, checkpoint: str, **options) -> StreamingQuery:
    """Trades and volume per day, kept exact by :func:`daily_report_stream`."""
    return daily_report_stream(spark, landed_dir, trades_root, daily_root, checkpoint, daily_volume_of, **options)


def order_flow_stream(spark: SparkSession, landed_dir: str, trades_root: str, flow_root: str, checkpoint: str, **options) -> StreamingQuery:
    """Order flow per market and hour, kept exact by :func:`daily_report_stream`."""
    return daily_report_stream(spark, landed_dir, trades_root, flow_root, checkpoint, order_flow_of, **options)


def run_order_flow_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    folder = run_folder(spark, "order_flow_stream")
    order_flow_stream(spark, source_dir, f"{folder}/trades", f"{folder}/flow", f"{folder}/checkpoint", file_glob="trades*.parquet", max_files=max_files).awaitTermination()
    schema = order_flow_of(spark.createDataFrame([], stored_schema(ENTITY_SPECS["trades"]))).schema
    return store.read_current_or_empty(spark, f"{folder}/flow", schema).select("asset", "hour", "buys", "sells", "buy_volume", "sell_volume", "liquidations")


def run_daily_volume_stream(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    folder = run_folder(spark, "daily_volume_stream")
    q = daily_volume_stream(spark, source_dir, f"{folder}/trades", f"{folder}/daily_volume", f"{folder}/checkpoint", file_glob="trades*.parquet", max_files=max_files)
    q.awaitTermination()
    path = store.current_version(spark, f"{folder}/daily_volume")
    if path is None:
        return spark.createDataFrame([], "day date, trades bigint, volume double")
    return spark.read.parquet(path).select(*DAILY_VOLUME_COLUMNS)


# Reference SQL (DuckDB): the order flow of all trades at once.


ORDER_FLOW_SQL = f"""
SELECT asset, timestamp - (timestamp % 3600) AS hour, count(*) FILTER (size > 0) AS buys, count(*) FILTER (size < 0) AS sells,
       coalesce(sum(abs(CAST(size AS DOUBLE) * CAST(price AS DOUBLE))) FILTER (size > 0), 0) AS buy_volume,
       coalesce(sum(abs(CAST(size AS DOUBLE) * CAST(price AS DOUBLE))) FILTER (size < 0), 0) AS sell_volume,
       count(*) FILTER (order_type = 'Liquidation') AS liquidations
FROM ({TYPED_TRADES}) WHERE asset IS NOT NULL GROUP BY ALL
"""
