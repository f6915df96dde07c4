"""Exact top-k search against the scores of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from paylens.llm.exact_top_k import exact_top_k, threshold_top_k, whole_number_vectors


def expected(vectors, k):
    out = []
    for q, query in vectors.items():
        if q % 7 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v, strict=False)), n) for n, v in vectors.items() if n != q)
            out += [(q, rank + 1, n, -s) for rank, (s, n) in enumerate(scores[:k])]
    return sorted(out)


def search(spark, rows, **settings):
    vectors = whole_number_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    return sorted(map(tuple, exact_top_k(vectors, vectors.where(F.col("vec_id") % 7 == 0), **settings).collect()))


def test_results_equal_all_pairs(spark):
    pick = random.Random(1)
    rows = [(n, [pick.choice((-0.5, -0.25, 0.0, 0.125, 0.5)) for _ in range(6)], 0) for n in range(400)]
    rows += [(400 + n, rows[3][1], 0) for n in range(20)] + [(490, [0.0] * 6, 0)]
    whole = {n: [math.floor(256 * x) for x in v] for n, v, _ in rows}
    assert search(spark, rows, k=5, block_values=600) == expected(whole, 5)  # five blocks
    assert search(spark, rows, k=5) == expected(whole, 5)


def test_a_known_score_ends_the_search_early():
    rows = np.array([[n, n] for n in range(5000)])
    lists = np.argsort(rows, axis=0).T
    found = threshold_top_k(rows, np.arange(5000), lists, np.array([1, 1]), 4999, 5, least=9994)
    assert [list(map(int, f)) for f in found] == [[4998, 4997], [9996, 9994]]
    assert [len(f) for f in threshold_top_k(rows, np.arange(5000), lists, np.array([1, 1]), 4999, 5, least=9999)] == [0, 0]


def test_repeated_rows(spark):
    rows = [(0, [1.0], 0), (0, [1.0], 1), (1, [0.5], 0), (1, [0.5], 0), (2, [0.25, 1.0], 0)]
    assert search(spark, rows) == [(0, 1, 1, 256 * 128), (0, 2, 1, 256 * 128), (0, 3, 2, 256 * 64)]


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 2.0], 0), (1, None, 0), (2, [1.0, None], 0), (3, [float("nan"), 1.0], 0), (4, [float("inf"), 1.0], 0), (5, [-0.001, 1.0], 0), (7, None, 0)]
    assert search(spark, rows) == [(0, 1, 5, 512 * 256 - 256)]
    assert search(spark, rows[:1]) == [] and search(spark, []) == []
