"""Near-duplicate texts by SimHash fingerprints and a Gray-order hierarchical index.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in few bits are linked, and linked documents form a group.

The index has one upper node for every pattern of a fifth of the bits (for a
distance of 4; ``distance + 1`` parts in general): two fingerprints within the
distance agree in at least one whole part, so both lie below a common node.
Below a node, fingerprints are sorted by Gray rank, which puts those with shared
bits side by side, and are packed into a tree whose nodes keep the bits that all
their fingerprints share. Two subtrees whose shared bits already differ too
often are skipped without looking at their members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perpflow.llm.common import bound_batches
from perpflow.llm.components import Groups, connected_components
from perpflow.session import shared_root

FAN_OUT = 16
SEED = 42


def fingerprint_text(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: each bit is the majority over its shingles' XXH64 values.

    A-Z are lower-cased, words are separated by ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), 1 << 16):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[i : i + (1 << 16)], ends[i : i + (1 << 16)], strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """The fingerprint of a text column as a bigint with the same 64 bits; null counts as an empty text."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_text(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return simhash(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of 64-bit codes in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """From the leaves up: for each node, the bits set in all and in any of its fingerprints."""
    levels = [(codes, codes)]
    while len(levels[-1][0]) > 1:
        every, some = levels[-1]
        at = np.arange(0, len(every), FAN_OUT)
        levels.append((np.bitwise_and.reduceat(every, at), np.bitwise_or.reduceat(some, at)))
    return levels


def link_within(codes: np.ndarray, distance: int) -> np.ndarray:
    """A group label for each of some distinct fingerprints in Gray order; the label is a position.

    Linked fingerprints are in one group. Subtrees that already form one group
    are skipped too, so that a cluster of near copies is not compared pair by pair.
    """
    groups, levels = Groups(len(codes)), _levels(codes)
    step = np.arange(len(codes) - 1)
    near = np.bitwise_count(codes[1:] ^ codes[:-1]) <= distance
    groups.link(step[near], step[near] + 1)

    def visit(level: int, a: np.ndarray, b: np.ndarray) -> None:
        every, some = levels[level]
        shared = ~((every[a] ^ some[a]) | (every[b] ^ some[b]))
        keep = np.bitwise_count((every[a] ^ every[b]) & shared) <= distance
        a, b = a[keep], b[keep]
        if not level:
            groups.link(a, b)
            return
        if level == 1 and len(a):
            at = np.arange(0, len(codes), FAN_OUT)
            low, high = np.minimum.reduceat(groups.label, at), np.maximum.reduceat(groups.label, at)
            open_ = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
            a, b = a[open_], b[open_]
        child = np.arange(FAN_OUT)
        for i in range(0, len(a), 2048):
            x = (a[i : i + 2048, None, None] * FAN_OUT + child[:, None]) + 0 * child
            y = (b[i : i + 2048, None, None] * FAN_OUT + child) + 0 * child[:, None]
            ok = (y < len(levels[level - 1][0])) & (x <= y if level > 1 else x < y)
            visit(level - 1, x[ok], y[ok])

    if len(codes) > 1:
        visit(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))
    return groups.label


def _index_task(distance: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by node; the last node of a batch may go on in the next one."""
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            node = rows[["part", "pattern", "x", "y"]].to_numpy()
            cuts = np.flatnonzero((node[1:] != node[:-1]).any(axis=1)) + 1
            done = cuts[-1] if len(cuts) else 0
            yield _linked(rows["code"].to_numpy()[:done], cuts[:-1] if len(cuts) else cuts, distance)
            rest = rows.iloc[done:]
        if rest is not None:
            yield _linked(rest["code"].to_numpy(), np.array([], np.int64), distance)

    return links


def _linked(codes: np.ndarray, cuts: np.ndarray, distance: int) -> pd.DataFrame:
    a, b = [], []
    for own in np.split(codes.view(np.uint64), cuts):
        if len(own) < 2:
            continue
        if len(own) <= FAN_OUT:
            x, y = np.triu_indices(len(own), 1)
            near = np.bitwise_count(own[x] ^ own[y]) <= distance
            a.append(own[x[near]])
            b.append(own[y[near]])
        else:
            own = own[np.argsort(gray_rank(own))]
            label = link_within(own, distance)
            moved = label != np.arange(len(own))
            a.append(own[moved])
            b.append(own[label[moved]])
    join = lambda parts: np.concatenate([np.array([], np.uint64), *parts]).view(np.int64)
    return pd.DataFrame({"a": join(a), "b": join(b)}).drop_duplicates()


def linked_fingerprints(codes: DataFrame, distance: int, node_size: int = 1 << 17) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (``code``: distinct bigints) within the distance.

    Not every close pair is listed: the links connect the same fingerprints as
    all close pairs would. A node with more than ``node_size`` fingerprints is
    cut into blocks by hash, and every pair of its blocks is a task of its own.
    """
    parts = distance + 1
    bounds = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(bounds, bounds[1:], strict=False)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    nodes = codes.select(
        "code", F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.col("code").bitwiseAND(F.lit(m)).alias("pattern")) for i, m in enumerate(signed)])).alias("node")
    ).select("code", "node.part", "node.pattern")
    large = nodes.groupBy("part", "pattern").count().where(F.col("count") > node_size)
    cut = (
        nodes.join(large, ["part", "pattern"], "left")
        .withColumn("n", F.coalesce(F.ceil(F.col("count") * 2 / node_size), F.lit(1)).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64("code"), F.col("n")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select("code", "part", "pattern", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    )
    node = ["part", "pattern", "x", "y"]
    return cut.repartition(*node).sortWithinPartitions(*node).mapInPandas(_index_task(distance), "a bigint, b bigint").distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, distance: int = 4, node_size: int = 1 << 17) -> DataFrame:
    """Ids with their fingerprint (``code``), ``text_hash`` and ``component_id``, the smallest id reachable over links.

    One row per input row. Copies share a fingerprint and are looked up once.
    Rows with a null id take part; their component_id is null only if no member
    has an id. Null and empty texts have fingerprint 0 and are linked with each
    other, as with any fingerprint of few bits.
    """
    shared_root(docs.sparkSession)
    bound_batches(docs.sparkSession)
    coded = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), fingerprint(text_column, shingle_words).alias("code")).checkpoint()
    first = coded.groupBy("code").agg(F.min("id").alias("first")).checkpoint()
    roots = connected_components(linked_fingerprints(first.select("code"), distance, node_size))
    placed = first.join(roots.withColumnRenamed("node", "code"), "code", "left").withColumn("root", F.coalesce("root", "code"))
    named = placed.join(placed.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("code", "component_id")
    return coded.join(named, "code").select(F.col("id").alias(id_column), "code", "text_hash", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose id is that of their group of near duplicates; of repeated rows, one stays."""
    groups = near_duplicate_groups(docs, id_column, text_column, **options)
    kept = groups.where(F.col(id_column).eqNullSafe(F.col("component_id"))).select(F.col(id_column).alias("_id"), F.col("text_hash").alias("_kept")).distinct()
    hashed = docs.withColumn("_text_hash", F.xxhash64(text_column))
    same = F.col(id_column).eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_kept"))
    return hashed.join(kept, same, "left_semi").dropDuplicates([id_column, "_text_hash"]).drop("_text_hash")
