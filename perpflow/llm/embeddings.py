"""Near-duplicate embeddings by a robust-pruned flat graph.

Vectors with equal labels are compared by cosine. A large label's vectors lie in several
regions, which overlap: a vector also searches the regions near its own, as far as
partners at the threshold were seen to lie. The vectors at home in a region and those that
search it are cut into blocks of bounded size, and each task searches one block for another. In a task, overlapping cluster
shards give every vector its nearest neighbours, of which robust pruning keeps those that
lead in different directions; the shards' lists are united into one flat graph. A greedy
search from the shards' medoids leads queries that lie together to their surroundings, and
from there the range grows for as long as vectors within the threshold turn up. Every link is verified in
double precision, and a sample of vectors that have partners is compared with the whole
block: where less is found than asked for, the search is repeated with more width, and in
the end with all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpflow.llm.common import sampled_share
from perpflow.llm.components import Groups, connected_components
from perpflow.session import shared_root

SHARD = 512
DEGREE = 24
QUERIES = 512
TOGETHER = 64
TASK = ("region", "home_block", "asked_block")


def centres(unit: np.ndarray, count: int, rounds: int = 6, seed: int = 1) -> np.ndarray:
    """Spherical k-means: ``count`` unit centres or fewer."""
    own = unit[np.random.default_rng(seed).choice(len(unit), min(count, len(unit)), replace=False)]
    for _ in range(rounds):
        near = (unit @ own.T).argmax(axis=1)
        total = np.zeros_like(own)
        np.add.at(total, near, unit)
        size = np.linalg.norm(total, axis=1, keepdims=True)
        own = np.where(size > 0, total / np.maximum(size, 1e-12), own)
    return own


def pruned_neighbours(unit: np.ndarray, degree: int, slack: float = 1.2) -> np.ndarray:
    """Robust pruning among the vectors of one shard: up to ``degree`` neighbours of each, -1 for none.

    The nearest candidate is kept, and those that are ``slack`` times closer to it
    than to the vector itself are dropped; then the next one is taken.
    """
    gap = np.maximum(2 - 2 * unit @ unit.T, 0)
    np.fill_diagonal(gap, np.inf)
    order = np.argpartition(gap, min(4 * degree, len(unit)) - 1, axis=1)[:, : 4 * degree]
    order = np.take_along_axis(order, np.argsort(np.take_along_axis(gap, order, axis=1), axis=1), axis=1)
    rows = np.arange(len(unit))
    far = np.take_along_axis(gap, order, axis=1)
    open_, out = np.isfinite(far), np.full((len(unit), degree), -1)
    for k in range(degree):
        some = open_.any(axis=1)
        first = open_.argmax(axis=1)
        best = order[rows, first]
        out[some, k] = best[some]
        open_[rows, first] = False
        open_ &= slack**2 * gap[best[:, None], order] > far
    return out


def flat_graph(unit: np.ndarray, shard: int = SHARD, degree: int = DEGREE) -> tuple[np.ndarray, np.ndarray]:
    """The united neighbour lists of overlapping shards, and the medoids to start from."""
    own = centres(unit, -(-2 * len(unit) // shard))
    near = np.argsort(-(unit @ own.T), axis=1)[:, :2]
    lists, medoids = [], []
    for c in range(len(own)):
        members = np.flatnonzero((near == c).any(axis=1))
        # A crowded shard, such as one of near copies, is cut into parts; each overlaps the next one by half.
        for i in range(0, max(len(members) - shard, 1), shard):
            part = members[i : i + 2 * shard]
            if len(part):
                medoids.append(part[(unit[part] @ own[c]).argmax()])
                found = pruned_neighbours(unit[part], degree)
                at, k = np.nonzero(found >= 0)
                lists.append(np.stack([part[at], part[found[at, k]]], axis=1))
    links = np.concatenate(lists)
    start, end = np.divmod(np.unique(np.concatenate([links, links[:, ::-1]]) @ [len(unit), 1]), len(unit))
    place = np.arange(len(start)) - np.searchsorted(start, start)
    graph = np.full((len(unit), place.max(initial=0) + 1), -1)
    graph[start, place] = end
    return graph, np.unique(medoids)


def range_search(unit: np.ndarray, graph: np.ndarray, medoids: np.ndarray, queries: np.ndarray, threshold: float | np.ndarray, width: int) -> np.ndarray:
    """For each query (row) and vector (column): whether it was found within the threshold, one for all or one for each query.

    Queries that start from the same medoid walk the graph together, so that each step is
    one product of matrices. A search with room for every vector compares the queries with all.
    """
    threshold = np.broadcast_to(threshold, len(queries))
    if width >= len(unit):
        return queries @ unit.T >= threshold[:, None]
    hit = np.zeros((len(queries), len(unit)), bool)
    order = np.argsort((queries @ unit[medoids].T).argmax(axis=1), kind="stable")
    for i in range(0, len(order), TOGETHER):
        at = order[i : i + TOGETHER]
        hit[at] = _walk(unit, graph, medoids, queries[at], threshold[at], width)
    return hit


def _walk(unit: np.ndarray, graph: np.ndarray, medoids: np.ndarray, queries: np.ndarray, threshold: np.ndarray, width: int) -> np.ndarray:
    """Vectors found within the threshold by queries that share their steps.

    The walk goes on from vectors that are among the ``width`` nearest so far of any query, or within its threshold.
    """
    hit, seen = np.zeros((len(queries), len(unit)), bool), np.zeros(len(unit) + 1, bool)
    seen[-1] = True  # the place of missing neighbours
    best, new = np.full((len(queries), width), -np.inf), medoids
    while len(new):
        seen[new] = True
        near = queries @ unit[new].T
        hit[:, new] = near >= threshold[:, None]
        best = np.partition(np.hstack([best, near]), -width, axis=1)[:, -width:]
        leads = (near >= np.minimum(best.min(axis=1), threshold)[:, None]).any(axis=0)
        ahead = np.zeros(len(seen), bool)
        ahead[graph[new[leads]]] = True
        new = np.flatnonzero(ahead & ~seen)
    return hit


def _without_self(hit: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``hit`` of the vectors at the positions ``at``, no longer matching themselves."""
    own = np.flatnonzero(at < hit.shape[1])
    hit[own, at[own]] = False
    return hit


def audited_graph(unit: np.ndarray, home: np.ndarray, asked: np.ndarray, threshold: float, recall: float, width: int, audited: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Graph and medoids of ``home``, the first vectors of ``unit``, and the search width that finds enough.

    Up to ``audited`` of the vectors ``asked`` are compared with all. Each must find its
    partners within the threshold or, where it has none, the nearest vector, which is the
    harder task; each counts alike, however many partners it has. The width doubles until
    the mean share found is ``recall``. If eight times the width isn't enough, the search
    gets room for every vector.
    """
    graph, medoids = flat_graph(home)
    drawn = np.random.default_rng(0).permutation(asked)[:audited]
    near = unit[drawn] @ home.T
    own = np.flatnonzero(drawn < len(home))
    near[own, drawn[own]] = -np.inf
    # The search sums products in another order, so the nearest vector's cosine may come out a little lower.
    limit = np.minimum(near.max(axis=1) - 1e-9, threshold)
    truth = near >= limit[:, None]
    widest = 8 * width
    while width < len(home):
        found = range_search(home, graph, medoids, unit[drawn], limit, width) & truth
        if (found.sum(axis=1) / truth.sum(axis=1)).mean() >= recall:
            break
        width = 2 * width if width < widest else len(home)
    return graph, medoids, min(width, len(home))


def _region_task(threshold: float, recall: float, width: int, audited: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of one task: per query the vectors found (copies counted), if any, and one neighbour of each group."""
        rows = rows.sort_values(["home", "id"], ascending=[False, True], ignore_index=True)
        unit = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        home = unit[: rows["home"].sum()]
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        asked = np.flatnonzero(rows["asked"])
        if not len(home) or not len(asked):
            return pd.DataFrame({"id": [], "other": [], "found": []}, dtype=np.int64)
        graph, medoids, beam = audited_graph(unit, home, asked, threshold, recall, width, audited)
        groups, count = Groups(len(unit)), np.zeros(len(unit), np.int64)
        for i in range(0, len(asked), QUERIES):
            at = asked[i : i + QUERIES]
            hit = range_search(home, graph, medoids, unit[at], threshold, beam)
            _without_self(hit, at)
            count[at] = hit @ copies[: len(home)]
            row, node = np.nonzero(hit)
            groups.link(at[row], node)
        linked, moved = np.flatnonzero(count), np.flatnonzero(groups.label != np.arange(len(unit)))
        links = pd.DataFrame({"id": ids[moved], "other": ids[groups.label[moved]], "found": 0})
        return pd.concat([pd.DataFrame({"id": ids[linked], "other": ids[linked], "found": count[linked]}), links], ignore_index=True)

    return search


@dataclass
class Regions:
    """Centres of the regions of a large class of comparable vectors, and how far its searches reach over a border."""

    centres: np.ndarray
    reach: float

    def searched(self, unit: np.ndarray) -> list[int]:
        """The regions that a vector searches, its own first."""
        near = self.centres @ unit
        own = int(near.argmax())
        open_ = near[own] - near <= self.reach * np.linalg.norm(self.centres - self.centres[own], axis=1)
        return [own, *[int(i) for i in np.flatnonzero(open_) if i != own]]


def search_reach(unit: np.ndarray, own: np.ndarray, threshold: float, recall: float, block: int = 1024) -> float:
    """The reach at which a share ``recall`` of partners at the threshold, the farthest there are, is met.

    If x and y are at most d apart and y is nearest to centre c, then x is at most
    d * |own centre - c| farther from c than from its own centre: a reach of d loses no
    partner. Only a partner that lies straight across the border needs so much. So each
    sampled vector gets a partner at the threshold, in the direction of the nearest other
    vector of the sample, and the reach that these need is measured.
    """
    most = float(np.sqrt(2 - 2 * threshold)) + 1e-9
    if recall >= 1 or len(unit) < 2:
        return most
    needed = []
    for i in range(0, len(unit), block):
        x = unit[i : i + block]
        near = x @ unit.T
        near[near > 1 - 1e-9] = -np.inf  # itself and its copies
        aside = unit[near.argmax(axis=1)]
        aside = aside - np.einsum("ij,ij->i", aside, x)[:, None] * x
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        partner = (threshold * x + np.sqrt(1 - threshold**2) * aside) @ own.T
        near = x @ own.T
        home, there, row = near.argmax(axis=1), partner.argmax(axis=1), np.arange(len(x))
        apart = np.linalg.norm(own[home] - own[there], axis=1)
        needed.append((near[row, home] - near[row, there]) / np.maximum(apart, 1e-12))
    return min(most, float(np.quantile(np.concatenate(needed), recall, method="higher")) + 1e-9)


def _placed(vectors: DataFrame, threshold: float, region_size: int, sampled: int, recall: float = 1.0) -> DataFrame:
    """Rows by task (``region, home_block, asked_block``): each vector meets the vectors at home where links lead.

    A vector is at ``home`` in one region and is ``asked`` there and in those within its
    reach. With a ``recall`` of 1 no link is lost. One task has about ``region_size``
    vectors of a region at home and as many asked ones at most, however many visit it and
    however alike they are.
    """
    large = {(r["label"], r["size"]): r["count"] for r in vectors.groupBy("label", "size").count().where(F.col("count") > region_size).collect()}
    if not large:
        return vectors.select("*", *[F.lit(0).alias(c) for c in TASK], F.lit(True).alias("home"), F.lit(True).alias("asked"))
    drawn = vectors.where(sampled_share(sum(large.values()), sampled, F.col("id"))).select("label", "size", "embedding").toPandas()
    known: dict[tuple, Regions] = {}
    for key, own in drawn.groupby(["label", "size"])["embedding"]:
        if key in large:
            unit = np.stack(own.to_numpy()).astype(np.float64)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            own = centres(unit, -(-2 * large[key] // region_size))
            known[key] = Regions(own, search_reach(unit, own, threshold, recall))
    shared = vectors.sparkSession.sparkContext.broadcast(known)

    @F.pandas_udf("array<int>")
    def regions(label: pd.Series, size: pd.Series, embedding: pd.Series) -> pd.Series:
        out = []
        for key, vector in zip(zip(label, size, strict=True), embedding, strict=True):
            unit = np.asarray(vector, np.float64)
            out.append(shared.value[key].searched(unit / np.linalg.norm(unit)) if key in shared.value else [0])
        return pd.Series(out)

    placed = vectors.withColumn("regions", regions("label", "size", "embedding")).checkpoint()
    at = [F.posexplode("regions").alias("_at", "region")]
    blocks = lambda rows: F.ceil(rows / region_size).cast("int")
    sizes = placed.select("label", "size", *at).groupBy("label", "size", "region").agg(blocks(F.count_if(F.col("_at") == 0)).alias("homes"), blocks(F.count("*")).alias("askers"))
    # One row per region; those where no vector is at home have nothing to find.
    visits = placed.select(*vectors.columns, *at).join(F.broadcast(sizes.where("homes > 0")), ["label", "size", "region"])
    own_home, own_asked = (F.pmod(F.xxhash64("id"), F.col(c)).cast("int") for c in ("homes", "askers"))
    at_home = F.col("_at") == 0
    task = lambda home_block, asked_block, home, asked: F.struct(home_block.alias("home_block"), asked_block.alias("asked_block"), home.alias("home"), asked.alias("asked"))
    asks = F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda i: task(i, own_asked, at_home & (i == own_home), F.lit(True)))
    waits = F.transform(F.filter(F.sequence(F.lit(0), F.col("askers") - 1), lambda i: at_home & (i != own_asked)), lambda i: task(own_home, i, F.lit(True), F.lit(False)))
    return visits.select(*vectors.columns, "region", F.explode(F.concat(asks, waits)).alias("_task")).select(*vectors.columns, "region", "_task.*")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.98, width: int = 24, audited: int = 64, region_size: int = 8192, sampled: int = 20_000) -> DataFrame:
    """Links of ``vec_id, embedding, label``: ``vec_id, n_links, component_id, kept``, one row per input row.

    ``n_links`` counts the other vectors with a cosine of ``threshold`` or more and
    the same label; ``component_id`` is the smallest id reachable over links, and the
    vector with that id is kept. Vectors without a label, of different lengths, or
    that are null, zero or hold null or non-finite numbers link with nothing. Equal
    vectors are searched once. Region centres are fitted on up to about ``sampled``
    vectors. Searches within a task and across regions are each as wide as a share
    ``recall`` of partners needs, measured on samples (``audited`` vectors in each task);
    1 finds every link across regions.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    sound = F.col("embedding").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding", sound.alias("sound"))
    distinct = rows.where("sound").groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    distinct = distinct.select(F.monotonically_increasing_id().alias("id"), "first", "copies", "label", F.size("embedding").alias("size"), "embedding").checkpoint()
    placed = _placed(distinct.select("id", "copies", "label", "size", "embedding"), threshold, region_size, sampled, recall)
    found = placed.groupBy("label", "size", *TASK).applyInPandas(_region_task(threshold, recall, width, audited), "id bigint, other bigint, found bigint").checkpoint()
    counts = found.groupBy("id").agg(F.sum("found").alias("found"))
    roots = connected_components(found.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    labelled = distinct.join(counts, "id", "left").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")).withColumn("found", F.coalesce("found", F.lit(0)))
    named = labelled.join(labelled.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    facts = named.select("label", "embedding", (F.col("found") + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.where("sound").join(facts, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("sound is null or not sound").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
