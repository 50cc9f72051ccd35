"""Importance resampling of documents towards a target text collection.

Texts are seen as bags of words and word pairs, hashed into buckets. A bucket's gain is
the logarithm of how much more common it is in the target than in the documents. The
mean gain of a document plus Gumbel noise is its score; taking the highest scores is a
draw without replacement by importance weight.

Per batch, an open-addressed table of NumPy arrays interns the n-grams: their XXH64
values are the keys and their bytes are compared before two occurrences share a slot.
A slot stores its bucket and count, so each distinct n-gram is reduced to a bucket once,
and occurrences find their gains through their slot ids.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perpflow.llm.common import blocks_of, bound_batches
from perpflow.session import shared_root

BUCKETS = 10_000
#: Text bytes whose n-grams are interned at a time.
BLOCK_BYTES = 1 << 18
#: Digits, letters and all bytes of characters beyond ASCII stay; A-Z become a-z and the rest becomes a space.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))

P1, P2, P3, P4, P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


@dataclass
class Grams:
    """Words and word pairs of some texts as ranges of one buffer, which ends in 8 spare bytes."""

    data: bytes
    start: np.ndarray
    size: np.ndarray
    text: np.ndarray
    words: np.ndarray  # number of words of each text

    def cut(self, i: int) -> bytes:
        return self.data[self.start[i] : self.start[i] + self.size[i]]

    def lanes(self) -> np.ndarray:
        """The 8 bytes from each place of the buffer on, as one number."""
        return np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))


def split_grams(texts: list[bytes | None]) -> Grams:
    """All words, then all pairs of neighbouring words, each in the order of the texts."""
    words = [(t or b"").translate(WORD_BYTES).split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    data = b" ".join(b" ".join(w) for w in words if w) + bytes(8)
    text = np.repeat(np.arange(len(texts)), counts)
    ends = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) == 32), len(data) - 8)[: len(text)]
    start = np.append(0, ends + 1)[: len(text)]
    sizes = ends - start
    pair = np.flatnonzero(text[1:] == text[:-1])
    return Grams(data, np.concatenate((start, start[pair])), np.concatenate((sizes, sizes[pair] + 1 + sizes[pair + 1])), np.concatenate((text, text[pair])), counts)


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def gram_keys(grams: Grams) -> np.ndarray:
    """XXH64 (seed 0) of every n-gram; the few of 32 bytes or more are left to the library."""
    lanes, rest = grams.lanes(), grams.size.copy()
    at, key = grams.start.copy(), P5 + grams.size.astype(np.uint64)
    for _ in range(3):
        i = np.flatnonzero(rest >= 8)
        key[i] = _turn(key[i] ^ (_turn(lanes[at[i]] * P2, 31) * P1), 27) * P1 + P4
        at[i] += 8
        rest[i] -= 8
    i = np.flatnonzero(rest >= 4)
    key[i] = _turn(key[i] ^ ((lanes[at[i]] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
    at[i] += 4
    rest[i] -= 4
    for _ in range(3):
        i = np.flatnonzero(rest > 0)
        key[i] = _turn(key[i] ^ ((lanes[at[i]] & np.uint64(0xFF)) * P5), 11) * P1
        at[i] += 1
        rest[i] -= 1
    key = (key ^ (key >> np.uint64(33))) * P2
    key = (key ^ (key >> np.uint64(29))) * P3
    key ^= key >> np.uint64(32)
    for i in np.flatnonzero(grams.size >= 32).tolist():
        key[i] = xxhash.xxh64_intdigest(grams.cut(i))
    return key


def _same_bytes(grams: Grams, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the n-grams a[i] and b[i] have the same bytes."""
    same = grams.size[a] == grams.size[b]
    lanes, done, i = grams.lanes(), 0, np.flatnonzero(same & (a != b))
    while len(i):
        left = np.minimum(grams.size[a[i]] - done, 8).astype(np.uint64)
        differ = (lanes[grams.start[a[i]] + done] ^ lanes[grams.start[b[i]] + done]) << (np.uint64(64) - left * np.uint64(8))
        same[i[differ != 0]] = False
        done += 8
        i = i[(differ == 0) & (grams.size[a[i]] > done)]
    return same


@functools.cache
def _crc_tables() -> np.ndarray:
    """Row k: what a byte adds to the CRC-32 when k more bytes follow it."""
    return np.array([[zlib.crc32(bytes([b]) + bytes(k)) ^ zlib.crc32(bytes(k + 1)) for b in range(256)] for k in range(8)], np.uint64)


def gram_crcs(grams: Grams, which: np.ndarray) -> np.ndarray:
    """CRC-32 of some n-grams; those of 32 bytes or more are left to the library.

    Zeros before a message only add the CRC of as many zeros, so its bytes are taken 8 at a time, aligned at its end.
    """
    tables, lanes = _crc_tables(), grams.lanes()
    start, size = grams.start[which], grams.size[which]
    crc = np.zeros(len(which), np.uint64)
    for back in (32, 24, 16, 8):
        i = np.flatnonzero((size > back - 8) & (size < 32))
        missing = np.maximum(back - size[i], 0)
        lane = (lanes[start[i] + size[i] - back + missing] << (missing * 8).astype(np.uint64)) ^ crc[i]
        crc[i] = np.bitwise_xor.reduce([tables[7 - k][(lane >> np.uint64(8 * k)) & np.uint64(0xFF)] for k in range(8)])
    crc ^= np.array([zlib.crc32(bytes(n)) for n in range(32)], np.uint64)[np.minimum(size, 31)]
    for i in np.flatnonzero(size >= 32).tolist():
        crc[i] = zlib.crc32(grams.cut(which[i]))
    return crc


@dataclass
class GramTable:
    """The distinct n-grams of a batch: the slot of each occurrence, and the bucket and count of each slot."""

    slot: np.ndarray
    bucket: np.ndarray
    count: np.ndarray


def intern_grams(grams: Grams, keys: np.ndarray, buckets: int = BUCKETS) -> GramTable:
    """Open addressing with linear probing, one probe of all open occurrences at a time.

    An occurrence that finds a free place takes it; one that finds its own n-gram shares
    the slot; one that finds another n-gram, even of the same key, moves on by one place.
    """
    places = 1 << max(3, int(2 * len(keys)).bit_length())
    holder, slot = np.full(places, -1, np.int64), np.empty(len(keys), np.int64)
    place, open_ = (keys & np.uint64(places - 1)).astype(np.int64), np.arange(len(keys))
    while len(open_):
        now = place[open_]
        free = holder[now] < 0
        holder[now[free]] = open_[free]
        held = holder[now]
        own = keys[held] == keys[open_]
        own[own] = _same_bytes(grams, held[own], open_[own])
        slot[open_[own]] = now[own]
        open_ = open_[~own]
        place[open_] = (place[open_] + 1) & (places - 1)
    used = np.flatnonzero(holder >= 0)
    bucket = np.zeros(places, np.int64)
    bucket[used] = gram_crcs(grams, holder[used]) % np.uint64(buckets)
    return GramTable(slot, bucket, np.bincount(slot, minlength=places))


def _blocks(texts: list[bytes | None]) -> Iterator[tuple[int, int, Grams, GramTable]]:
    for lo, hi in blocks_of([t or b"" for t in texts], BLOCK_BYTES):
        grams = split_grams(texts[lo:hi])
        yield lo, hi, grams, intern_grams(grams, gram_keys(grams))


def count_buckets(texts: DataFrame, text_column: str = "text") -> np.ndarray:
    """How many n-grams of a table's texts fall into each bucket; the driver gets one row per bucket."""
    bound_batches(texts.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, _, table in _blocks(batch["text"].tolist()):
                np.add.at(total, table.bucket, table.count)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    parts = texts.select(F.col(text_column).cast("binary").alias("text")).mapInPandas(count, "bucket bigint, n bigint")
    found = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of each bucket's smoothed shares in target and source, rounded down."""
    s, t = source.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def text_gains(texts: list[bytes | None], gains: np.ndarray) -> pd.DataFrame:
    """For each text: its words, its n-grams (``features``) and their mean gain, rounded down (0 for none)."""
    words, features, weight = (np.zeros(len(texts), np.int64) for _ in range(3))
    for lo, hi, grams, table in _blocks(texts):
        words[lo:hi] = grams.words
        features[lo:hi] = np.maximum(2 * grams.words - 1, 0)
        np.add.at(weight, grams.text + lo, gains[table.bucket][table.slot])
    return pd.DataFrame({"words": words, "features": features, "weight": weight // np.maximum(features, 1)})


def gumbel_noise(id_column: str, seed: int) -> Column:
    """1000 times standard Gumbel noise, rounded down, from a hash of seed and id; a null id counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, n_features, weight, score, rank``: one row per document, with the ranks of those drawn.

    Of the documents with ``least_words`` words or more, ``percent`` percent (rounded down)
    are drawn by score; equal scores are ranked by id. The others have no rank. Null and
    empty texts have no features and weight 0, very long ones count whole, and repeated
    rows are documents of their own. Without target texts, rare n-grams weigh most. Other
    columns are ignored.

    Scores are whole numbers between about -50,000 and 70,000, so their histogram is small at
    any scale: it gives the cut and each score's first rank, and only rows of one score are sorted together.
    """
    spark = docs.sparkSession
    shared_root(spark)
    source = docs.select(F.col(id_column), F.col(text_column).cast("binary").alias("_text"))
    gains = spark.sparkContext.broadcast(bucket_gains(count_buckets(docs, text_column), count_buckets(target, text_column)))

    @F.pandas_udf("words bigint, features bigint, weight bigint")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        return text_gains(texts.tolist(), gains.value)

    weighed = source.select(F.col(id_column), weigh("_text").alias("_w"))
    scored = weighed.select(
        F.col(id_column), F.col("_w.features").alias("n_features"), F.col("_w.weight").alias("weight"),
        (F.col("_w.weight") + gumbel_noise(id_column, seed)).alias("score"), (F.col("_w.words") >= least_words).alias("_open"),
    ).checkpoint()
    sizes = scored.where("_open").groupBy("score").agg(F.count("*").alias("n"))
    wanted = (sizes.agg(F.sum("n")).first()[0] or 0) * percent // 100
    higher = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("_before")).where(F.col("_before") < wanted)
    tied = Window.partitionBy("score").orderBy(F.col(id_column).asc_nulls_last())
    drawn = scored.where("_open").join(F.broadcast(firsts), "score").withColumn("rank", F.col("_before") + F.row_number().over(tied))
    columns = [F.col(id_column), "n_features", "weight", "score"]
    ranked = drawn.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
    rest = scored.join(F.broadcast(firsts.select("score", F.lit(True).alias("_in"))), "score", "left").where("not _open or _in is null")
    return ranked.unionByName(rest.select(*columns, F.lit(None).cast("bigint").alias("rank")))
