import numpy as np

from marquee.llm.neighbours import nearest_neighbours


def test_recall_scores_ties_and_invalid_vectors(spark):
    values = np.random.default_rng(1).normal(size=(1500, 16))
    values[7] = values[3]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [1.0]), (5300, [None] * 16), (5400, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0 or vec_id = 3"), n_pivots=128, depth=48, rerank=300).collect()
    hits, queries = 0, {r.query_id for r in found}
    assert queries == {3, *range(0, 1500, 100)} and len(found) == 10 * len(queries)
    for query in queries:
        gaps = np.sqrt(((values - values[query]) ** 2).sum(axis=1))
        gaps[query] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert all(abs(score - gaps[i]) < 1e-12 for _, i, score in own)
        hits += len({i for _, i, _ in own} & set(np.argsort(gaps)[:10].tolist()))
    assert hits >= 9 * len(queries)
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0
