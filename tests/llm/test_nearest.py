"""Nearest neighbours against a comparison of all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlight.llm.nearest import nearest


def brute(rows, query, count):
    (vector,) = [v for i, v in rows if i == query]
    return sorted((math.dist(vector, v), i) for i, v in rows if i != query)[:count]


def test_recall_over_clustered_vectors(spark):
    chance = np.random.default_rng(0)
    middles = chance.standard_normal((8, 24)) * 2
    vectors = (middles[chance.integers(0, 8, 6_000)] + chance.standard_normal((6_000, 24))).astype(np.float32)
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    rows += [(i, rows[100][1]) for i in range(6_000, 7_000)]  # a vector with very many copies
    found = nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 100 == 0).toPandas()
    assert (found.groupby("query_id").size() == 10).all() and found["query_id"].nunique() == 70
    recall = []
    for query, own in found.groupby("query_id"):
        expected = brute(rows, query, 10)
        own = own.sort_values("rank")
        assert own["score"].is_monotonic_increasing and own["rank"].tolist() == list(range(1, 11))
        recall.append(len({i for _, i in expected} & set(own["vec_id"])) / 10)
    assert np.mean(recall) >= 0.9
    assert found[found["query_id"] == 6_000].sort_values("rank")["vec_id"].tolist() == [100, *range(6_001, 6_010)]


def test_odd_vectors_take_no_part(spark):
    nan = float("nan")
    rows = [
        (0, [1.0, 0.0]), (1, [1.0, 3.0]), (2, [1.0, -3.0]), (3, [1.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]),
        (7, [None, 1.0]), (8, [float("inf"), 1.0]), (9, []), (10, [1.0, 2.0, 3.0]),
    ]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("rank", F.lit("x"))
    found = nearest(vectors, F.lit(True)).where("query_id in (0, 5)").orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 3, 0.0), (0, 2, 1, 3.0), (0, 3, 2, 3.0)]
    assert nearest(vectors.where("vec_id = 0"), F.lit(True)).count() == 0
    assert nearest(vectors.where("vec_id > 20"), F.lit(True)).count() == 0


@pytest.mark.parametrize("neighbours", [1, 25])
def test_other_numbers_of_neighbours(spark, neighbours):
    rows = [(i, [float(i), 1.0]) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = nearest(vectors, F.col("vec_id") == 0, neighbours).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == list(range(1, neighbours + 1))
