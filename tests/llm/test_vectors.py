"""Nearest-neighbour search against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from anchorline.llm import neighbours


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 12)) * rng.uniform(0.5, 2, 900)[:, None]
    vectors[600:] = vectors[599]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (920, []), (940, [0.0] * 12), (960, [1.0] * 11 + [None]), (980, [float("nan")] * 12), (981, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest(table, F.pmod("vec_id", F.lit(20)) == 0, 10, neighbours.Curves(block_rows=64)).toPandas()
    assert set(got["query_id"]) == set(range(0, 900, 20))
    hits = 0
    for query, found in got.groupby("query_id"):
        found = found.sort_values("rank")
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(900), -scores.round(9)))[:10]
        assert list(found["rank"]) == list(range(1, 11)) and np.allclose(found["score"], scores[found["vec_id"]])
        hits += len(set(best) & set(found["vec_id"]))
    assert hits >= 0.9 * len(got)


def test_no_usable_vectors_give_no_rows(spark):
    table = spark.createDataFrame([(0, None), (20, [0.0])], "vec_id bigint, embedding array<double>")
    assert neighbours.nearest(table, F.lit(True)).count() == 0
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_hilbert_neighbours_are_adjacent():
    cells = np.stack(np.meshgrid(*[range(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    order = cells[np.argsort(neighbours.hilbert_index(cells, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()
