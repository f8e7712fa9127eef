"""Nearest vectors against the full table of inner products."""

import random

from shelfcast.llm.nearest import nearest_vectors


def test_same_as_all_products(spark):
    rng = random.Random(8)
    rows = [(i, [float(rng.randint(-4, 4)) for _ in range(12)]) for i in range(400)]
    rows += [(400 + i, rows[3][1]) for i in range(9)]  # ties
    odd = [(500, None), (501, [1.0, None] + [0.0] * 10), (502, [float("nan")] * 12), (503, [float("inf")] * 12), (None, [1.0] * 12)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, values array<double>, score string")
    got = sorted(map(tuple, nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=5).collect()))
    expected = []
    for i, v in rows:
        if i % 20 == 0:
            scores = sorted((-int(sum(a * b for a, b in zip(v, w))), j) for j, w in rows if j != i)
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:5], 1)]
    assert got == sorted(expected)
    assert nearest_vectors(vectors.where("vec_id < 3"), vectors.where("vec_id = 0"), k=5).count() == 2
    assert nearest_vectors(vectors.where("vec_id = 0"), vectors.where("vec_id = 0")).count() == 0
    assert nearest_vectors(vectors.where("false"), vectors.where("false")).count() == 0
