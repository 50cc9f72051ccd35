"""A versioned table store on plain Parquet.

Parquet has no MERGE, and a job cannot overwrite the files it reads. So a
stored table is a folder of versions; every write goes to a new version
folder, and a version becomes current only once Spark has committed it
(its ``_SUCCESS`` marker exists). A failed write leaves the previous version
current, which gives "replace only after the new table is written".
Old versions are left in place for readers that still use them.

Loads that add to a large table don't copy it. They replace the day folders they
touch inside the current version (:func:`replace_days`), by way of a staged copy of
those days, so that a load that fails on the way can be finished by the next one.
Days that are new to the table move from there into place and aren't written again.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "version-"
#: True in the one row that keeps the folder of a replaced day, which may have lost all of its own rows.
KEEPS_DAY = "keeps_day"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def current_version(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """Path of the newest committed version of a stored table, or None.

    With ``before``, a version path of any table, only versions begun earlier than that one count.
    """
    limit = before.rsplit("/", 1)[-1] if before else None
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return None
    jvm = spark.sparkContext._jvm
    names = sorted(
        (st.getPath().getName() for st in fs.listStatus(jroot) if st.isDirectory()),
        reverse=True,
    )
    for name in names:
        if limit and name >= limit:
            continue
        if name.startswith(VERSION_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS")):
            return f"{root}/{name}"
    return None


def _in_ranges(df: DataFrame, keys: list[str]) -> DataFrame:
    spark = df.sparkSession
    ranges = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartitionByRange(ranges, *keys)


def write_version(
    df: DataFrame,
    root: str,
    partition_by: str | None = None,
    cluster_by: str | None = "id",
    max_records_per_file: int = 5_000_000,
) -> str:
    """Writes ``df`` as a new version of the table at ``root`` and returns its path.

    A partitioned write is first range-partitioned on (partition column,
    ``cluster_by``): each task then covers a contiguous slice and writes to
    one or two partition folders, instead of every task writing a small file
    into every folder; a very large day is still split over several tasks.
    There are as many ranges as shuffle partitions, which a session sizes for
    its data, and at least one per core: adaptive execution would merge a small
    input into a few tasks with hundreds of folders each.
    """
    path = f"{root.rstrip('/')}/{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    if partition_by:
        df = _in_ranges(df, [partition_by] + ([cluster_by] if cluster_by and cluster_by in df.columns else []))
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def read_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads one version with the table's schema, columns in schema order."""
    stored = T.StructType([*schema.fields, T.StructField(KEEPS_DAY, T.BooleanType())])
    return spark.read.schema(stored).parquet(path).where(F.col(KEEPS_DAY).isNull()).select(*schema.fieldNames())


def in_days(days: Iterable[dt.date | None]) -> Column:
    """Whether a row's ``day`` is one of ``days``; only those folders are read."""
    days = list(days)
    known = F.col("day").isin([d for d in days if d is not None])
    return known | F.col("day").isNull() if None in days else known


def _exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _apply(spark: SparkSession, staged: str, path: str) -> None:
    """Puts staged days in the place of the table's own, then marks them as applied.

    Each staged folder holds its day in full, so an interrupted call can be repeated.
    """
    fs, rows = _fs(spark, f"{staged}/rows")
    folders = [status.getPath() for status in fs.listStatus(rows) if status.isDirectory()]
    new = [folder for folder in folders if not _exists(spark, f"{path}/{folder.getName()}")]
    for folder in new:
        if not fs.rename(folder, _fs(spark, f"{path}/{folder.getName()}")[1]):
            raise OSError(f"could not move {folder} into {path}")
    if len(new) < len(folders):
        stored_before = spark.read.parquet(f"{staged}/rows")
        stored_before.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    fs, done = _fs(spark, f"{staged}/_APPLIED")
    fs.create(done, True).close()


def _staged_in_full(spark: SparkSession, staged: str) -> bool:
    """Whether all rows of a load are staged: the list of its days is written after them."""
    return _exists(spark, f"{staged}/days/_SUCCESS")


def _stage_folder(path: str) -> str:
    root, version = path.rsplit("/", 1)
    return f"{root}/staged-{version}"


def finish_loads(spark: SparkSession, path: str) -> None:
    """Applies days that an interrupted load had staged in full."""
    fs, folder = _fs(spark, _stage_folder(path))
    for status in sorted(fs.listStatus(folder), key=lambda s: s.getModificationTime()) if fs.exists(folder) else []:
        staged = f"{_stage_folder(path)}/{status.getPath().getName()}"
        if _staged_in_full(spark, staged) and not _exists(spark, f"{staged}/_APPLIED"):
            _apply(spark, staged, path)


def replace_days(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    updates: DataFrame,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    key: str = "id",
    load: str | None = None,
    then: Callable[[list[dt.date | None]], None] | None = None,
    counted: Callable[[int, int], None] | None = None,
) -> list[dt.date | None]:
    """Merges ``updates`` into a version that is partitioned by ``day``; returns the days it touched.

    Touched are the days of the updates and those where rows of the same keys are stored,
    found by reading only ``key`` and ``day``; a hash stands for the key there, as two keys
    that share one cost no more than a day written again. ``merge(stored, updates)`` sees these days
    alone, and only their folders are replaced, by Spark's dynamic partition overwrite. A
    day that loses its last row keeps its folder, with a row that readers never see.

    The new content of the days is staged first. A load that is repeated under the same
    name ``load`` after a failure uses what it had staged. ``then`` is called with the
    touched days before the staged copy is removed. ``counted`` is told how many rows the
    updates have and how many stored rows have their keys. There may be one writer at a time.
    """
    staged = f"{_stage_folder(path)}/{load or uuid.uuid4().hex}"
    begun_before = _staged_in_full(spark, staged)
    if not begun_before:
        stored = read_version(spark, path, schema)
        updates = updates.select(*schema.fieldNames()).checkpoint()
        hashed = F.xxhash64(key).alias("_key")
        keys = updates.where(F.col(key).isNotNull()).select(hashed)
        moved = [r[0] for r in stored.select(hashed, "day").join(keys, "_key", "left_semi").select("day").distinct().collect()]
        if counted:
            known = stored.where(in_days(moved)).select(key).join(updates.select(key), key, "left_semi").count() if moved else 0
            counted(updates.count(), known)
        touched = list({r[0] for r in updates.select("day").distinct().collect()}.union(moved))
        if not touched:
            return []
        merged = merge(stored.where(in_days(touched)), updates).select(*schema.fieldNames())
        keepers = spark.createDataFrame([(d, True) for d in touched], f"day date, {KEEPS_DAY} boolean")
        rows = _in_ranges(merged.unionByName(keepers, allowMissingColumns=True), ["day", key])
        rows.write.mode("overwrite").partitionBy("day").parquet(f"{staged}/rows")
        keepers.select("day").coalesce(1).write.mode("overwrite").parquet(f"{staged}/days")
    days = [r[0] for r in spark.read.parquet(f"{staged}/days").collect()]
    if not _exists(spark, f"{staged}/_APPLIED"):
        _apply(spark, staged, path)
    if then:
        then(days)
    if not begun_before:
        fs, made_here = _fs(spark, staged)
        fs.delete(made_here, True)
    return days


def read_current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    path = current_version(spark, root)
    return None if path is None else read_version(spark, path, schema)


def read_current_or_empty(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    df = read_current(spark, root, schema)
    return df if df is not None else spark.createDataFrame([], schema)
