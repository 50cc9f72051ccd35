"""Hard negatives for training embeddings: rows of other labels that score almost like a true match.

Vectors become whole numbers and scores are their exact inner products. Most pairs are
never scored. Each vector is turned by a random rotation and kept as one bit per
component; how well that code is aligned with the vector is stored with it. What the
code leaves over is turned and coded again, a few times. Bit counts between the codes
and an anchor's components estimate the inner product, and the Cauchy-Schwarz inequality
bounds what the last remainder can add, so every score lies in a known interval. Only
pairs whose interval reaches into a result are scored.

Anchors and rows meet in blocks of bounded size; each block gives its best few rows for
every anchor, and these are merged.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpflow.session import shared_root

CODES = 4
PLANES = 8
ANCHOR_BLOCK, ROW_BLOCK = 1024, 4096
#: Anchors whose intervals are held at a time.
HELD = 64
#: Products of whole numbers up to this size add up exactly in double precision.
EXACT = 2.0**53


@functools.cache
def rotation(size: int, turn: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng((size, turn)).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _padded(vectors: np.ndarray) -> np.ndarray:
    """Vectors with zeros added up to a multiple of 64 components, one machine word of bits each."""
    return np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % 64)))


def _packed(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)


@dataclass
class Codes:
    """One-bit codes of some vectors: bits by turn, vector and word; alignment by turn and vector; length of the remainder."""

    bits: np.ndarray
    alignment: np.ndarray
    left: np.ndarray
    length: np.ndarray


def encode(vectors: np.ndarray) -> Codes:
    """A vector is the sum of its codes, as unit vectors times their alignment, and a remainder."""
    rest = _padded(vectors.astype(np.float64))
    size = rest.shape[1]
    bits, alignment = [], []
    for turn in range(CODES):
        turned = rest @ rotation(size, turn)
        positive = turned > 0
        aligned = np.abs(turned).sum(axis=1) / np.sqrt(size)
        bits.append(_packed(positive))
        alignment.append(aligned)
        rest = (turned - np.where(positive, 1, -1) * (aligned / np.sqrt(size))[:, None]) @ rotation(size, turn).T
    return Codes(np.stack(bits), np.stack(alignment), np.linalg.norm(rest, axis=1), np.linalg.norm(vectors.astype(np.float64), axis=1))


def score_intervals(codes: Codes, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the inner products of anchors (rows) and coded vectors (columns).

    An anchor's turned components are rounded to ``PLANES`` bits each; the bits of one
    value form a plane, whose common bits with a code are counted. What rounding and
    floating point can change is added to the interval.
    """
    anchors = _padded(anchors.astype(np.float64))
    size = anchors.shape[1]
    lengths = np.linalg.norm(anchors, axis=1)[:, None]
    middle = np.zeros((len(anchors), len(codes.left)))
    width = lengths * codes.left + 1e-9 * lengths * codes.length
    for turn, bits in enumerate(codes.bits):
        turned = anchors @ rotation(size, turn)
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-300)
        level = np.rint((turned - low) / step).astype(np.uint8)
        ones = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        common = np.zeros(middle.shape, np.int64)
        for plane in range(PLANES):
            own = _packed((level >> plane) & 1)
            for word in range(own.shape[1]):
                common += np.bitwise_count(own[:, word, None] & bits[:, word]).astype(np.int64) << plane
        signed = low * (2 * ones - size) + step * (2 * common - level.sum(axis=1, dtype=np.int64)[:, None])
        missed = np.abs(turned - low - step * level).sum(axis=1, keepdims=True)
        middle += signed * codes.alignment[turn] / np.sqrt(size)
        width += missed * codes.alignment[turn] / np.sqrt(size)
    return middle - width, middle + width


def exact_scores(anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors; those beyond 64 bits take the nearest long."""
    if np.abs(anchor).max(initial=0) * np.abs(rows).max(initial=0) * len(anchor) < EXACT:
        return (rows @ anchor).astype(np.int64)
    whole = [sum(int(a) * int(b) for a, b in zip(anchor, row, strict=True)) for row in rows]
    return np.array([min(max(s, -(2**63)), 2**63 - 1) for s in whole], np.int64)


def best_rows(anchor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, open_: np.ndarray, count: int, floor: float = -np.inf, ceiling: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the first ``count`` open rows that score from ``floor`` to ``ceiling``: highest first, ties by id.

    ``low`` and ``high`` bound the scores. Rows that surely qualify set a mark, and only
    intervals that reach it are scored.
    """
    at = np.flatnonzero(open_ & (high >= floor) & (low <= ceiling))
    sure = low[at][(low[at] >= floor) & (high[at] <= ceiling)]
    if len(sure) > count:
        at = at[high[at] >= np.partition(sure, -count)[-count]]
    scores = exact_scores(anchor, vectors[at])
    within = (scores >= floor) & (scores <= ceiling)
    at, scores = at[within], scores[within]
    first = np.lexsort((ids[at], -scores))[:count]
    return at[first], scores[first]


def _stacked(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype(np.float64)


def _codes_of(rows: pd.DataFrame) -> Codes:
    bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), CODES, -1)
    return Codes(np.ascontiguousarray(bits.transpose(1, 0, 2)), _stacked(rows["alignment"]).T, rows["left"].to_numpy(), rows["length"].to_numpy())


def _block_search(count: int, percent: int | None) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Best rows of one block for each anchor: of its label, or, with ``percent``, of others near each positive's score."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        anchors = rows[rows["is_anchor"]].reset_index(drop=True)
        rows = rows[~rows["is_anchor"]].sort_values("id", ignore_index=True)
        out = []
        if len(anchors) and len(rows):
            vectors, codes = _stacked(rows["vector"]), _codes_of(rows)
            row, label, ids = (rows[c].to_numpy() for c in ("row", "label", "id"))
            asked = _stacked(anchors["vector"])
            for i in range(0, len(anchors), HELD):
                low, high = score_intervals(codes, asked[i : i + HELD])
                for k, anchor in enumerate(anchors.iloc[i : i + HELD].itertuples()):
                    if percent is None:
                        at, scores = best_rows(asked[i + k], vectors, ids, low[k], high[k], (label == anchor.label) & (row != anchor.row), count)
                        out.append((anchor.row, -1, row[at], ids[at], scores))
                        continue
                    other = label != anchor.label
                    for positive, ceiling in enumerate(anchor.positives):
                        floor = -(-percent * int(ceiling) // 100)
                        at, scores = best_rows(asked[i + k], vectors, ids, low[k], high[k], other, count, floor, int(ceiling))
                        out.append((anchor.row, positive, row[at], ids[at], scores))
        sizes = [len(o[2]) for o in out]
        joined = lambda i: np.concatenate([np.zeros(0, np.int64), *[o[i] for o in out]]).astype(np.int64)
        of = lambda i: np.repeat(np.array([o[i] for o in out], np.int64), sizes)
        return pd.DataFrame({"anchor": of(0), "positive": of(1), "row": joined(2), "id": joined(3), "score": joined(4)})

    return search


def _first(found: DataFrame, count: int, *keys: str) -> DataFrame:
    """The first rows of each key by score, then id, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _meet(coded: DataFrame, anchors: DataFrame, count: int, percent: int | None) -> DataFrame:
    """Every block of anchors searches every block of rows with vectors of its size."""
    each = lambda blocks, name: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1)).alias(name)
    common = ["size", "row", "id", "label", "vector"]
    codes = ["bits", "alignment", "left", "length"]
    rows = coded.where("anchor_blocks > 0").select(*common, *codes, F.lit(None).cast("array<bigint>").alias("positives"), F.lit(False).alias("is_anchor"), "block", each("anchor_blocks", "anchor_block"))
    asking = anchors.select(*common, *[F.lit(None).cast(coded.schema[c].dataType).alias(c) for c in codes], "positives", F.lit(True).alias("is_anchor"), each("blocks", "block"), "anchor_block")
    # Blocks are few and heavy: a fixed number of partitions keeps adaptive execution from putting them all into one task.
    tasks = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = rows.unionByName(asking).repartition(tasks, "size", "block", "anchor_block")
    return met.groupBy("size", "block", "anchor_block").applyInPandas(_block_search(count, percent), "anchor bigint, positive int, row bigint, id bigint, score bigint")


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are multiplied by ``scale`` and rounded down; a score is the inner product
    with the anchor. An anchor's positives are the ``positives`` other rows of its label
    that score highest. For each of them come up to ``negatives`` rows of other labels,
    highest first, that score at most like the positive and at least ``percent`` percent
    of it. Ties go to the smaller id. Anchors are the rows where ``is_anchor`` is true.

    Rows without an id or label, or whose vector is null, empty, or holds null or
    non-finite numbers, take no part. Vectors of different lengths never meet. Repeated
    rows are rows of their own. Other columns are ignored.
    """
    shared_root(vectors.sparkSession)
    finite = F.forall(vector_column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    sound = vectors.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & finite)
    rows = sound.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("bigint").alias("id"), F.col(label_column).alias("label"), F.size(vector_column).alias("size"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    )

    @F.pandas_udf("bits binary, alignment array<double>, left double, length double")
    def code(whole: pd.Series) -> pd.DataFrame:
        parts = []
        for size, own in whole.groupby(whole.map(len)):
            codes = encode(_stacked(own))
            bits = codes.bits.transpose(1, 0, 2)
            parts.append(pd.DataFrame({"bits": [b.tobytes() for b in bits], "alignment": list(codes.alignment.T), "left": codes.left, "length": codes.length}, index=own.index))
        return pd.concat(parts).sort_index()

    coded = rows.withColumn("_code", code("vector")).select(*rows.columns, "_code.*").checkpoint()
    blocks = lambda n, most: F.ceil(n / most).cast("int")
    sizes = coded.groupBy("size").agg(blocks(F.count("*"), ROW_BLOCK).alias("blocks"), blocks(F.count_if("asks"), ANCHOR_BLOCK).alias("anchor_blocks"))
    part = lambda n: F.pmod(F.xxhash64("row"), F.greatest(F.col(n), F.lit(1))).cast("int")
    coded = coded.join(sizes, "size").withColumn("block", part("blocks"))
    anchors = coded.where("asks").withColumn("anchor_block", part("anchor_blocks"))
    near = _first(_meet(coded, anchors.withColumn("positives", F.lit(None).cast("array<bigint>")), positives, None), positives, "anchor")
    near = near.select("anchor", (F.col("rank") - 1).alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    known = near.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("positive", "positive_score"))), lambda p: p["positive_score"]).alias("positives"))
    asking = anchors.join(known.withColumnRenamed("anchor", "row"), "row")
    found = _first(_meet(coded, asking, negatives, percent), negatives, "anchor", "positive")
    named = near.join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
    return found.join(named, ["anchor", "positive"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
