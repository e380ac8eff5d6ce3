"""Exact top-k search over vectors of very different magnitude."""

import numpy as np

from staylake.llm import top_k


def test_vectors_are_packed_no_wider_than_needed():
    rows = [[-128, 127, 0], [128, 0, 0], [-1, 1 << 20, 3], [-(1 << 63), (1 << 63) - 1, 1]]
    packed = [top_k._packed(np.array(row, np.int64)) for row in rows]
    assert [len(vector) // 3 for vector in packed] == [1, 2, 4, 8]
    assert top_k._matrix(packed, 3).tolist() == rows


def test_search_over_mixed_widths_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 1, (200, 5)) * 10.0 ** rng.integers(-1, 5, (200, 1))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = top_k.top_k(df, "vec_id % 20 = 0", 4, index=top_k.Index(rows_per_pivot=40, block=16, queries=3))
    whole = np.floor(64 * vectors).astype(np.int64)
    expected = []
    for query in range(0, 200, 20):
        best = sorted((-int(whole[query] @ whole[i]), i) for i in range(200) if i != query)[:4]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected
