"""Connected components, SimHash groups and embedding links against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from perpflow.llm import embeddings, simhash
from perpflow.llm.common import read_table
from perpflow.llm.components import Groups, connected_components


def _roots(nodes, pairs):
    root = {n: n for n in nodes}
    while any(root[a] != root[b] for a, b in pairs):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (-5, 200), (-5, 200), (200, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == _roots({x for p in pairs for x in p}, pairs)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_in_one_task():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 500, (2, 300))
    groups = Groups(500)
    groups.link(a, b)
    expected = _roots(range(500), list(zip(a.tolist(), b.tolist(), strict=True)))
    assert groups.label.tolist() == [expected[i] for i in range(500)]


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "A b\tc  D e\x0bf g b c d e"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint_text(text, 4) == expected
    assert simhash.fingerprint_text("Two words", 4) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint_text(None, 4) == simhash.fingerprint_text(" \n", 4) == 0


def _close(codes, distance):
    return [(a, b) for i, a in enumerate(codes) for b in codes[i + 1 :] if (a ^ b).bit_count() <= distance]


@pytest.mark.parametrize("node_size", [1 << 17, 8])
def test_index_links_what_all_pairs_link(spark, node_size):
    rng = np.random.default_rng(5)
    codes = {0}
    for centre in rng.integers(0, 1 << 63, 12).tolist():
        for _ in range(30):
            codes.add(centre ^ sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 6), replace=False)))
    codes = sorted(codes)
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    links = simhash.linked_fingerprints(spark.createDataFrame([(signed(c),) for c in codes], "code long"), 4, node_size).collect()
    plain = [(r.a % (1 << 64), r.b % (1 << 64)) for r in links]
    assert _roots(codes, plain) == _roots(codes, _close(codes, 4))


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", "x"), (1, "A b c d e f", "y"), (2, "other words that are here", "z"), (2, "other words that are here", "z"), (5, None, "n"), (4, "", "n"), (None, "no id but words of its own", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 4]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def _links(rows, threshold):
    counts, pairs = dict.fromkeys(range(len(rows)), 0), []
    sound = lambda v: v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    for i, (_, a, x) in enumerate(rows):
        for j, (_, b, y) in enumerate(rows):
            if i != j and a is not None and a == b and sound(x) and sound(y) and len(x) == len(y) and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                counts[i] += 1
                pairs.append((i, j))
    return counts, _roots(range(len(rows)), pairs)


@pytest.mark.parametrize("region_size", [8192, 40])
def test_vector_links_equal_all_pairs(spark, region_size):
    rng = np.random.default_rng(4)
    rows = []
    for label in (1, 2):
        for _ in range(12):
            centre = rng.normal(size=8)
            rows += [(len(rows) + k, label, (centre + rng.normal(size=8) * 0.12).astype(np.float32).tolist()) for k in range(rng.integers(1, 12))]
    n = len(rows)
    rows += [(n, 1, rows[0][2]), (n + 1, 2, rows[0][2]), (n + 2, None, rows[0][2]), (n + 3, 1, None), (n + 4, 1, [0.0] * 8), (n + 5, 1, [float("nan")] * 8), (n + 6, 1, [1.0, None]), (n + 7, 1, [float("inf")] + [0.0] * 7), (n + 8, 1, [1.0]), (n + 9, 1, [])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(table, region_size=region_size).collect()}
    counts, roots = _links(rows, 0.93)
    assert {i: r.n_links for i, r in got.items()} == counts
    assert {i: r.component_id for i, r in got.items()} == roots
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_tasks_of_large_labels_are_bounded_and_meet_all_links(spark):
    rng = np.random.default_rng(8)
    # Directions spread evenly visit nearly every region; the near copies all live in one.
    unit = np.concatenate([rng.normal(size=(600, 16)), rng.normal(size=16) + rng.normal(size=(300, 16)) * 0.01])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, 1, 1, 16, v.tolist()) for i, v in enumerate(unit)], "id long, copies long, label int, size int, embedding array<double>")
    rows = embeddings._placed(table, 0.93, 100, 20_000).drop("embedding").toPandas()
    met = np.zeros((900, 900), int)
    for _, task in rows.groupby([c for c in rows.columns if c not in ("id", "copies", "home", "asked")]):
        assert len(task) <= 2 * 150
        met[np.ix_(task["id"][task["asked"]], task["id"][task["home"]])] += 1
    assert met.max() == 1
    assert met[unit @ unit.T >= 0.93].all()


def test_large_labels_search_few_regions_and_meet_most_links(spark):
    rng = np.random.default_rng(3)
    first = rng.normal(size=(2000, 32))
    unit = np.concatenate([first, first + rng.normal(size=first.shape) * 0.35])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, 1, 1, 32, v.tolist()) for i, v in enumerate(unit)], "id long, copies long, label int, size int, embedding array<double>")
    every, most = (embeddings._placed(table, 0.93, 200, 20_000, recall).drop("embedding").toPandas() for recall in (1.0, 0.98))
    assert most["region"].nunique() == every["region"].nunique() > 30
    assert most["asked"].sum() < every["asked"].sum() / 3
    met = np.zeros((4000, 4000), bool)
    for _, task in most.groupby([c for c in most.columns if c not in ("id", "copies", "home", "asked")]):
        met[np.ix_(task["id"][task["asked"]], task["id"][task["home"]])] = True
    links = np.triu(unit @ unit.T >= 0.93, 1)
    assert links.sum() > 500
    assert met[links].mean() >= 0.95


@pytest.mark.parametrize("crowd", ["visitors without partners", "near copies"])
def test_links_of_few_are_found_among_many(crowd):
    rng = np.random.default_rng(9)
    first = rng.normal(size=(400, 24))
    home = np.concatenate([first, first + rng.normal(size=first.shape) * 0.1])
    more = rng.normal(size=(30_000, 24)) if crowd == "visitors without partners" else rng.normal(size=24) + rng.normal(size=(300, 24)) * 0.01
    unit = np.concatenate([home, more])
    at_home = np.arange(len(unit)) < (800 if crowd == "visitors without partners" else len(unit))
    rows = pd.DataFrame({"id": np.arange(len(unit)), "copies": 1, "embedding": list(unit), "home": at_home, "asked": True})
    found = embeddings._region_task(0.93, 0.98, 1, 16)(rows).groupby("id")["found"].sum()
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    truth = (unit[:800] @ unit[at_home].T >= 0.93).sum(axis=1) - 1
    assert found.reindex(range(800), fill_value=0).sum() >= 0.95 * truth.sum() > 0


def test_graph_search_finds_nine_tenths(spark):
    rng = np.random.default_rng(6)
    centres_ = rng.normal(size=(150, 32))
    unit = np.concatenate([c + rng.normal(size=(20, 32)) * 0.15 for c in centres_])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    graph, medoids = embeddings.flat_graph(unit)
    hit, truth = embeddings.range_search(unit, graph, medoids, unit[::20], 0.93, 24), unit[::20] @ unit.T >= 0.93
    assert not (hit & ~truth).any()
    assert hit.sum() >= 0.9 * truth.sum()


def test_a_larger_label_needs_no_wider_search():
    unit = np.random.default_rng(12).normal(size=(5000, 128))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert [embeddings.audited_graph(unit[:n], unit[:n], np.arange(n), 0.93, 0.98, 24, 64)[2] for n in (1000, 5000)] == [24, 24]


def test_nearest_of_spread_vectors_is_found_without_comparing_all():
    unit = np.random.default_rng(7).normal(size=(2000, 32))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert embeddings.audited_graph(unit, unit, np.arange(2000), 0.93, 0.9, 24, 64)[2] <= 96


def test_groups_of_documents_equal_brute_force(spark, small_dir):
    rows = simhash.near_duplicate_groups(read_table(spark, small_dir, "documents")).select("doc_id", F.col("code"), "component_id").collect()
    codes = sorted({r.code % (1 << 64) for r in rows})
    roots = _roots(codes, _close(codes, 4))
    least = {}
    for r in rows:
        least[roots[r.code % (1 << 64)]] = min(r.doc_id, least.get(roots[r.code % (1 << 64)], r.doc_id))
    assert all(r.component_id == least[roots[r.code % (1 << 64)]] for r in rows)
