"""Insert-or-replace by key on DataFrames (the stored table is rewritten as a new version)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from perpflow.operators.dedupe import latest_per_key


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Whole-row replace: keys present in ``updates`` take the update's row.

    ``updates`` must already hold one row per key. The anti join matches keys
    across the whole target, so a row may move to another day partition.
    Adaptive execution broadcasts the update side when it turns out small.
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def newest_version_upsert(target: DataFrame, updates: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Per key, the version with the greatest ``order`` among stored and new rows.

    Replaying the same updates changes nothing, and an older version landed
    late never replaces a newer one.
    """
    return latest_per_key(target.unionByName(updates.select(*target.columns)), key, order)


def append_new_keys(roster: DataFrame, fresh: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Appends rows of keys not yet in ``roster``; existing rows keep their values."""
    keys = [key] if isinstance(key, str) else list(key)
    new = fresh.join(roster.select(*keys), keys, "left_anti")
    return roster.unionByName(new, allowMissingColumns=True)
