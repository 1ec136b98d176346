"""Nearest vectors against brute force."""

import numpy as np
from pyspark.sql import functions as F

from thermograph.llm.vector_index import IndexSettings, nearest_neighbours, visited_cells

KIND = "vec_id long, embedding array<float>, label int"


def test_recall_order_and_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[300:800] = vectors[300]  # many copies of one vector
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(2000, None, 0), (2020, [0.0] * 16, 0), (2040, [float("nan")] * 16, 0), (2060, [None] + [1.0] * 15, 0), (None, [1.0] * 16, 0), (2080, [1.0], 0)]
    table = spark.createDataFrame(rows, KIND)
    exact = vectors.astype(float)
    for settings, least in ((IndexSettings(codes=8, slot_vectors=100, block_queries=20), 0.9), (IndexSettings(codes=8, visit=1.0), 1.0)):
        found = {}
        for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, 20, settings).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert set(found) == set(range(0, 1500, 20))
        hits = 0
        for q, got in found.items():
            scores = (exact * exact[q]).sum(axis=1)
            best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
            assert [s for _, s in got] == [scores[i] for i, _ in got] and len(got) == 20
            hits += len({i for i, _ in got} & set(best))
            if least == 1:
                assert [i for i, _ in got] == best
        assert hits >= least * 20 * len(found)


def test_cells_come_by_summed_score():
    rng = np.random.default_rng(2)
    left, right, sizes = rng.normal(size=7), rng.normal(size=5), rng.integers(0, 4, (7, 5))
    order = [c for c in np.argsort(-(left[:, None] + right).ravel(), kind="stable") if sizes.ravel()[c]]
    assert visited_cells(left, right, sizes, int(sizes.sum())) == order
    assert sum(sizes.ravel()[visited_cells(left, right, sizes, 10)]) >= 10


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], 0), (0, [1.0, 2.0], 0), (1, [3.0, 4.0], 0)], KIND)
    assert [tuple(r) for r in nearest_neighbours(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11.0)]
    assert nearest_neighbours(few.limit(0), F.col("vec_id") == 0).count() == 0


def test_small_tables_fill_all_ranks(spark):
    rng = np.random.default_rng(4)
    for n in (10, 25):
        table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rng.normal(size=(n, 8)))], KIND)
        found = nearest_neighbours(table, F.col("vec_id") < 5).groupBy("query_id").count().collect()
        assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys(range(5), min(20, n - 1))
