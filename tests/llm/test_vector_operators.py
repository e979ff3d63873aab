"""Vector operators and connected components against plain Python on small made-up rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.llm import embedding_dedup, topk_search, vector_blocks
from tessera.llm.components import connected_components


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(12, 16))
    out = [(centers[i % 12] + rng.normal(size=16) * (0.05 + 0.03 * (i % 9))).tolist() for i in range(150)]
    out += [out[3]] * 25 + [[2 * x for x in out[4]]]
    return out + [None, [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] * 16]


def table(spark, vectors, kind="double"):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)],
                                 f"vec_id long, embedding array<{kind}>, n_links int").repartition(3)


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)


def test_links_and_groups_match_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 40)
    monkeypatch.setattr(vector_blocks.block_count, "__defaults__", (40,))
    n = len(vectors)
    unit = [np.array(v) / np.linalg.norm(v) if usable(v) else None for v in vectors]
    linked = [[j for j in range(n) if j != i and unit[i] is not None and unit[j] is not None
               and unit[i] @ unit[j] >= 0.9] for i in range(n)]
    group = list(range(n))
    for _ in range(n):
        group = [min([group[i], *(group[j] for j in linked[i])]) for i in range(n)]
    rows = sorted(embedding_dedup.near_duplicate_vectors(table(spark, vectors)).collect())
    assert [tuple(r) for r in rows] == [(i, len(linked[i]), group[i], group[i] == i) for i in range(n)]
    assert embedding_dedup.near_duplicate_vectors(table(spark, vectors).limit(0)).collect() == []


def test_top_k_is_exact(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_blocks.block_count, "__defaults__", (40,))
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 20)
    monkeypatch.setattr(topk_search, "QUERY_ROWS", 8)
    monkeypatch.setattr(topk_search, "SHARD_BLOCKS", 3)
    whole = [None if v is None else [None if x is None else x if not math.isfinite(x) else float(math.floor(64 * x))
                                     for x in v] for v in vectors]
    rows = table(spark, whole).withColumnRenamed("embedding", "vector")
    found = topk_search.top_k_neighbours(rows, rows.where("vec_id % 10 = 3"), 5).collect()
    good = [i for i, v in enumerate(whole) if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for q in (i for i in good if i % 10 == 3):
        best = sorted((-int(np.dot(whole[q], whole[i])), i) for i in good if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == expected
    few = topk_search.top_k_neighbours(rows.where("vec_id < 3"), rows.where("vec_id < 3"), 5).collect()
    assert len(few) == 6
    assert topk_search.top_k_neighbours(rows.limit(0), rows.limit(0)).collect() == []
    odd = spark.createDataFrame([(1, [0.0, 0.0], 0), (2, [], 0), (None, [3.0], 0), (4, [0.0], 0)],
                                "vec_id long, vector array<double>, shard int")
    assert sorted(tuple(r) for r in topk_search.top_k_neighbours(odd, odd, 1).collect()) == [
        (1, 1, 2, 0), (2, 1, 1, 0), (4, 1, 1, 0)]


def test_blocks_that_cannot_matter_are_not_scanned(monkeypatch):
    rng = np.random.default_rng(8)
    centres = np.round(rng.normal(size=(10, 24)) * 400)
    vectors = np.repeat(centres, 60, axis=0) + rng.integers(-20, 21, size=(600, 24))
    vectors[5] = vectors[7]
    blocks = [topk_search.IndexBlock.of(np.arange(at, at + 60), vectors[at:at + 60]) for at in range(0, 600, 60)]
    assert all((block.vectors() == vectors[block.ids]).all() for block in blocks)
    scanned = []
    members = topk_search.possible_members
    monkeypatch.setattr(topk_search, "possible_members",
                        lambda block, queries, *rest: scanned.append(len(queries)) or members(block, queries, *rest))
    asked = np.arange(0, 600, 7)
    found = list(zip(*topk_search.search_shard(vectors[asked], asked, blocks, 6)))
    expected = []
    for n, query in enumerate(asked):
        best = sorted((-int(vectors[query] @ vectors[i]), i) for i in range(600) if i != query)[:6]
        expected += [(n, i, -score) for score, i in best]
    assert found == expected
    assert sum(scanned) < 0.5 * len(asked) * len(blocks)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000), (7, 3), (None, 4)]
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    groups = {}
    for node, component in found:
        groups.setdefault(component, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [list(range(201)), list(range(1000, 1300))]


def test_stored_vectors_with_non_finite_components_take_no_part(spark, vectors, tmp_path):
    table(spark, vectors, "float").write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = topk_search.nearest_vectors_job(spark, str(tmp_path)).collect()
    good = {i for i, v in enumerate(vectors) if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    assert {r["query_id"] for r in rows} == {i for i in good if i % 100 == 0}
    assert {r["vec_id"] for r in rows} <= good


def test_vectors_without_an_id_stay_in_their_own_groups(spark):
    rows = [(None, [1.0, 0.0, 0.0]), (None, [1.0, 0.01, 0.0]), (None, [0.0, 1.0, 0.0]), (5, [0.0, 1.0, 0.01]),
            (7, [0.0, 0.0, 1.0]), (None, [0.0, 0.01, 1.0]), (8, [0.01, 0.0, 1.0])]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted((r[0] or 0, r[1], r[2] or 0, r[3]) for r in found.collect()) == [
        (0, 1, 0, True), (0, 1, 0, True), (0, 1, 5, False), (0, 2, 7, False), (5, 1, 5, True), (7, 2, 7, True),
        (8, 2, 7, False)]


def shuffled_bytes(plan) -> int:
    """Bytes that the exchanges of an executed plan have written."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_bytes(plan.plan())
    written = plan.metrics().get("shuffleBytesWritten")
    own = written.get().value() if plan.nodeName() == "Exchange" and written.isDefined() else 0
    return own + sum(shuffled_bytes(plan.children().apply(i)) for i in range(plan.children().size()))


def test_comparing_vectors_shuffles_them_once(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 100)
    monkeypatch.setattr(vector_blocks.block_count, "__defaults__", (100,))
    stored = []
    for module in (vector_blocks, embedding_dedup):
        monkeypatch.setattr(module, "reliable_checkpoint",
                            lambda df, store=module.reliable_checkpoint: stored.append(df) or store(df))
    data = np.random.default_rng(3).normal(size=(3000, 64))
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(data.tolist())], "vec_id long, embedding array<double>")
    assert embedding_dedup.near_duplicate_vectors(rows).where("kept and n_links = 0").count() == len(data)
    assert data.nbytes < sum(shuffled_bytes(df._jdf.queryExecution().executedPlan()) for df in stored) < 2 * data.nbytes


def test_vectors_that_differ_in_the_sign_of_zero_are_copies(spark):
    rows = spark.createDataFrame([(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (3, [1.0]), (4, [1.0, -0.0])],
                                 "vec_id long, embedding array<double>")
    assert sorted(map(tuple, embedding_dedup.near_duplicate_vectors(rows).collect())) == [
        (1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (4, 1, 3, False)]
