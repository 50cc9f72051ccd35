"""Finds benchmark passages in documents by Wu-Manber multi-pattern search.

Every run of ten words of a benchmark item is a pattern. Texts and patterns are
written the same way (lower-case words between single spaces), so that a pattern
occurs in a text exactly where its words do. For each block of eight bytes a shift
table says how far the search may jump before a pattern could end; a shift of zero
leads to the patterns with that block at the end of their common length, and only
those are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpflow.llm.common import blocks_of, bound_batches
from perpflow.session import shared_root

#: A-Z become a-z; of the other ASCII characters only digits and a-z belong to words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isdigit() or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
TABLE_BITS = 18
LANE = 2048
BLOCK_CHARS = 1 << 21


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def windows(text: str | None, size: int) -> set[bytes]:
    """Patterns of a benchmark item: its runs of ``size`` words, or all its words if they are fewer."""
    words = words_of(text)
    return {b" " + b" ".join(words[i : i + size]) + b" " for i in range(max(1, len(words) - size + 1))} if words else set()


@dataclass
class Patterns:
    """Patterns that are searched together: ``least`` is the length of the shortest one."""

    least: int
    block: int
    shifts: np.ndarray
    ends: dict[bytes, list[bytes]] = field(default_factory=dict)


@dataclass
class PatternIndex:
    groups: list[Patterns]
    items: dict[bytes, list[str]]


def _slot(blocks: np.ndarray, block: int) -> np.ndarray:
    return ((blocks >> np.uint64(64 - 8 * block)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


def _eights(buffer: bytes) -> np.ndarray:
    """At position i, the eight bytes that end with byte i of ``buffer``, which begins with seven spare bytes."""
    return np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))


def build_index(items: dict[bytes, list[str]]) -> PatternIndex:
    """Shift tables over patterns; patterns of like length share one, so that a short one doesn't slow the rest."""
    by_length: dict[int, list[bytes]] = {}
    for pattern in items:
        by_length.setdefault(len(pattern).bit_length(), []).append(pattern)
    groups = []
    for patterns in by_length.values():
        least = min(map(len, patterns))
        block = min(8, least)
        group = Patterns(least, block, np.full(1 << TABLE_BITS, least - block + 1, np.int32))
        heads = {p[:least] for p in patterns}
        ends = _eights(bytes(7) + b"".join(heads)).reshape(-1, least)
        for i in range(block - 1, least):
            np.minimum.at(group.shifts, _slot(ends[:, i].copy(), block), least - 1 - i)
        for p in patterns:
            group.ends.setdefault(p[least - block : least], []).append(p)
        groups.append(group)
    return PatternIndex(groups, items)


def _occurrences(group: Patterns, buffer: bytes, eights: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Start and pattern of every occurrence; ``buffer`` begins with seven spare bytes.

    Stretches of the buffer are searched side by side, each jumping by its own shifts.
    """
    at = np.arange(group.least - 1, len(eights), LANE)
    stop = np.minimum(at + LANE, len(eights))
    while len(at):
        shift = group.shifts[_slot(eights[at], group.block)]
        for end in np.sort(at[shift == 0]).tolist():
            start = end + 8 - group.least
            for pattern in group.ends.get(buffer[end + 8 - group.block : end + 8], ()):
                if buffer.startswith(pattern, start):
                    yield start, pattern
        at = at + np.maximum(shift, 1)
        on = at < stop
        at, stop = at[on], stop[on]


def search_texts(index: PatternIndex, texts: list[str | None]) -> pd.DataFrame:
    """For each text: ``n_words``, the positions of ``hits`` among its words, and the ``items`` found."""
    counts, hits, items = [], [set() for _ in texts], [set() for _ in texts]
    for lo, hi in blocks_of([t or "" for t in texts], BLOCK_CHARS):
        parts = []
        for text in texts[lo:hi]:
            words = words_of(text)
            counts.append(len(words))
            parts.append(b" " + b" ".join(words) + b" \n")
        buffer = bytes(7) + b"".join(parts)
        found = [x for group in index.groups for x in _occurrences(group, buffer, _eights(buffer))]
        if not found:
            continue
        begins = np.cumsum([7, *map(len, parts)])
        spaces = np.flatnonzero(np.frombuffer(buffer, np.uint8) == 32)
        starts = np.array([s for s, _ in found])
        text_at = np.searchsorted(begins, starts, "right") - 1
        word_at = np.searchsorted(spaces, starts) - np.searchsorted(spaces, begins[text_at])
        for t, w, (_, pattern) in zip((text_at + lo).tolist(), word_at.tolist(), found, strict=True):
            hits[t].update(range(w, w + pattern.count(b" ") - 1))
            items[t].update(index.items[pattern])
    return pd.DataFrame({"n_words": counts, "hits": [sorted(x) for x in hits], "items": [sorted(x) for x in items]})


def _pattern_blocks(benchmark: DataFrame, size: int, id_column: str, text_column: str, block_bytes: int) -> Iterator[dict[bytes, list[str]]]:
    """Patterns with the ids of their items, in blocks of about ``block_bytes``."""
    items: dict[bytes, list[str]] = {}
    held = 0
    for row in benchmark.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text")).distinct().toLocalIterator():
        for pattern in windows(row.text, size):
            held += 0 if pattern in items else len(pattern)
            items.setdefault(pattern, []).extend([] if row.id is None else [row.id])
        if held >= block_bytes:
            yield items
            items, held = {}, 0
    yield items


def _searcher(index: Broadcast):
    @F.pandas_udf("n_words bigint, hits array<int>, items array<string>")
    def search(texts: pd.Series) -> pd.DataFrame:
        return search_texts(index.value, texts.tolist())

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", block_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``items`` added (columns of these names are replaced).

    ``hits`` has the positions of words inside any occurrence of a benchmark
    window, ``items`` the ids (as text, sorted) of the items with such windows.
    Null texts have no words; an item without words or id hits nothing or adds no
    id. The driver holds at most ``block_bytes`` of patterns and one item at a
    time: a larger benchmark is searched in several passes over checkpointed rows.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    kept = [c for c in docs.columns if c not in ("n_words", "hits", "items")]
    out = docs.select(F.struct(*kept).alias("_doc"), F.col(text_column).alias("_text"))
    for i, items in enumerate(_pattern_blocks(benchmark, window, item_column, item_text_column, block_bytes)):
        search = _searcher(spark.sparkContext.broadcast(build_index(items)))
        if i:
            shared_root(spark)
            out = out.checkpoint()
        found = search("_text")
        if i:
            found = F.struct(F.col("_found.n_words"), F.array_union("_found.hits", found["hits"]).alias("hits"), F.array_union("_found.items", found["items"]).alias("items"))
        out = out.select("_doc", "_text", found.alias("_found"))
    return out.select("_doc.*", "_found.n_words", F.col("_found.hits").alias("hits"), F.array_sort("_found.items").alias("items"))
