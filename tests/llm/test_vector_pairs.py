"""Hard-negative mining and embedding de-duplication against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from staylake.llm import embedding_duplicates, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, size int, key string, anchor string"


def rows_of(spark, rows):
    return spark.createDataFrame([(i, v, label, 3, "x", None) for i, v, label in rows], SCHEMA)


def odd_rows():
    return [(900, None, 1), (910, [math.nan] * 6, 1), (920, [None] * 6, 1), (930, [0.0] * 6, 1), (940, [], 1),
            (950, [math.inf] + [0.0] * 5, 1), (960, [1.0, 2.0], 1), (970, [1e300] * 6, None)]


def test_strassen_is_exact():
    rng = np.random.default_rng(1)
    for n, k, m in ((1, 1, 1), (5, 3, 9), (33, 17, 40), (64, 64, 64)):
        a, b = rng.integers(-10 ** 6, 10 ** 6, (n, k)), rng.integers(-10 ** 6, 10 ** 6, (k, m))
        assert (hard_negatives.strassen(a, b, leaf=4) == a @ b).all()


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0.1, 0.3, (300, 6))
    vectors[100:200] = vectors[100]  # ties, and a large group of copies
    labels = rng.integers(0, 3, 300)
    labels[100:160] = 1
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    df = rows_of(spark, rows + odd_rows() + [(980, [0.1] * 6, None), (None, [0.1] * 6, 1), rows[10]])
    tile = hard_negatives.Tile(anchors=7, candidate_bytes=48 * 20, leaf=4)
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, 3, 4, (30, 90), 256, tile=tile)

    every = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in rows] + [(930, np.zeros(6, int), 1)]
    expected = []
    for anchor, vector, label in every:
        if anchor % 10:
            continue
        best = sorted((-int(vector @ v), i, other) for i, v, other in every if i != anchor)
        for less, positive, _ in [b for b in best if b[2] == label][:3]:
            fits = [b for b in best if b[2] != label and -30 * less <= -100 * b[0] <= -90 * less][:4]
            expected += [(anchor, positive, rank, i, -less, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected) and expected
    assert hard_negatives.hard_negatives(df.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def linked(vectors: dict[int, np.ndarray], cosine: float):
    """vec_id -> (n_links, component_id), by comparing all pairs."""
    ids = list(vectors)
    near = {i: {j for j in ids if j != i and vectors[i] @ vectors[j]
                / math.sqrt((vectors[i] @ vectors[i]) * (vectors[j] @ vectors[j])) >= cosine} for i in ids}
    out = {}
    for i in ids:
        seen, todo = {i}, [i]
        while todo:
            more = near[todo.pop()] - seen
            seen |= more
            todo += more
        out[i] = (len(near[i]), min(seen))
    return out


def test_embedding_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(0, 1, 6) for i in range(400)}
    for i in range(100, 250):  # a large group of near copies, some at the edge of being linked
        vectors[i] = vectors[100] + rng.normal(0, 0.12, 6)
    vectors[300] = 1e-200 * vectors[0]
    vectors[301] = 1e200 * vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in vectors.items()]
    df = rows_of(spark, rows + odd_rows()[:-1] + [rows[5], rows[5], (None, rows[5][1], 0)])
    expected = linked({i: v / np.abs(v).max() for i, v in vectors.items()}, 0.95)
    expected |= {i: (0, i) for i, _, _ in odd_rows()[:-1]}
    small = embedding_duplicates.Grid(part_bytes=48 * 40, slabs=4, leaf=8, sample=50)
    for grid in (small, embedding_duplicates.Grid()):
        got = {r.vec_id: (r.n_links, r.component_id) for r in
               embedding_duplicates.near_duplicate_vectors(df, grid=grid).collect()}
        assert got == expected
    assert embedding_duplicates.near_duplicate_vectors(df.where("false")).count() == 0


def test_vectors_of_one_id_are_linked_as_one(spark):
    df = rows_of(spark, [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.01], 0), (3, [0.01, 1.0], 0), (4, [-1.0, 0.0], 0)])
    got = embedding_duplicates.near_duplicate_vectors(df.select("vec_id", "embedding"))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 1, True), (2, 1, 1, False), (3, 1, 1, False), (4, 0, 4, True)]
