"""Highest inner products against all products computed at once; the vectors are made up for the test."""

import numpy as np
import pytest

from pricelens.llm import top_products
from pricelens.llm.top_products import highest_inner_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def plain_search(rows, every, k):
    usable = [(i, np.floor(np.array(v, np.float32).astype(float) * 64)) for i, v, _ in rows if i is not None and v and None not in v]
    usable = [(i, v.astype(int)) for i, v in usable if np.isfinite(v).all()]
    ids, points = np.array([i for i, _ in usable]), np.array([v for _, v in usable])
    found = set()
    for query_id, vector in usable:
        if query_id % every == 0:
            scores = points @ vector
            ranked = [(int(ids[j]), int(scores[j])) for j in np.lexsort((ids, -scores)) if ids[j] != query_id][:k]
            found |= {(query_id, n + 1, *r) for n, r in enumerate(ranked)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.2).tolist(), "clash") for i in range(1500)]
    rows += [(i, [1.0, -0.5] * 4, "copy") for i in range(1500, 2000)]
    return rows + [(2000, None, ""), (2020, [], ""), (2040, [1.0] * 7 + [None], ""), (2060, [float("nan")] * 8, ""),
                   (2080, [float("inf")] * 8, ""), (None, [1.0] * 8, ""), (2100, [0.0] * 8, "no direction"), (-20, [-0.001, 0.0] * 4, "")]


@pytest.mark.parametrize("shard_rows, query_rows, leaf_rows", [(1 << 14, 1 << 12, 256), (100, 30, 8)])
def test_same_as_all_products(spark, rows, monkeypatch, shard_rows, query_rows, leaf_rows):
    monkeypatch.setattr(top_products, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(top_products, "QUERY_ROWS", query_rows)
    monkeypatch.setattr(top_products, "LEAF_ROWS", leaf_rows)
    found = highest_inner_products(spark.createDataFrame(rows + rows[:40], SCHEMA)).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_search(rows, 20, 20)


def test_few_or_no_vectors(spark, rows):
    few = rows[:5]
    assert set(map(tuple, highest_inner_products(spark.createDataFrame(few, SCHEMA)).collect())) == plain_search(few, 20, 20)
    assert highest_inner_products(spark.createDataFrame([], SCHEMA)).collect() == []


def test_bounds_leave_out_most_of_a_tree(rows):
    rng = np.random.default_rng(4)
    points = np.floor(64 * np.repeat(rng.normal(size=(40, 8)) * 3, 300, axis=0) + rng.normal(size=(12_000, 8)))
    tree = top_products.Tree(np.arange(len(points)), points)
    bounds = tree.bounds(points[:1])[0]
    ids, scores = tree.best(points[0], 0, bounds, 20, (-np.inf, 0))
    assert (bounds >= scores[-1]).mean() < 0.3
