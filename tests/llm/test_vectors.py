"""The permutation index against an exact search."""

import numpy as np

from cardwatch.llm import vector_search as vs


def test_recall_and_exact_scores(spark, data_root, monkeypatch):
    monkeypatch.setattr(vs, "VECTOR_BLOCK", 900)
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding")
    vectors = vs.usable_vectors(table)
    found = {}
    for r in vs.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0")).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    rows = table.collect()
    ids, points = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], dtype=float)
    assert sorted(found) == [i for i in sorted(ids.tolist()) if i % 100 == 0]
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((points - points[ids == query][0]) ** 2).sum(axis=1))
        distance[ids == query] = np.inf
        hits += len(set(ids[np.lexsort((ids, distance))[:10]].tolist()) & {v for v, _ in near.values()})
        assert sorted(near) == list(range(1, 11))
        assert all(abs(distance[ids == v][0] - s) < 1e-12 for v, s in near.values())
        assert [s for _, (_, s) in sorted(near.items())] == sorted(s for _, s in near.values())
    assert hits >= 0.9 * 10 * len(found)


def test_unusable_vectors_ties_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [1.0]), (7, []), (9, [0.0, 1.0]), (8, [0.0, 1.0]), (8, [0.0, 1.0])]
    vectors = vs.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = vs.nearest_vectors(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 8), (2, 9)]
    nothing = vs.usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert vs.nearest_vectors(nothing, nothing).count() == 0
