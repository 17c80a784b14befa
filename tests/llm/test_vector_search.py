"""Compare exact and approximate vector search with a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from listening_enrich.llm import vectors
from listening_enrich.llm.collision_search import (
    CollisionIndex,
    approximate_neighbours,
    collision_threshold,
)
from listening_enrich.llm.voronoi_join import (
    CellSummaries,
    plan_replication,
    quantize,
    top_inner_products,
)
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

INVALID_VECTOR_ROWS = [
    (-50, None),
    (-100, [1.0, None]),
    (-150, [float("nan"), 1.0]),
    (-200, [1.0, float("-inf")]),
    (None, [1.0, 1.0]),
]


def table(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def best(scores, query_id, k):
    """Return the ids with the `k` lowest scores, excluding the query itself."""
    return [
        vec_id
        for vec_id in np.argsort(scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


def clustered(num_points):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(12, 6))[rng.integers(12, size=num_points)]
    points += rng.normal(scale=0.02, size=points.shape)
    points[::3] = points[3]
    points[10] = 0
    return points


def test_top_inner_products_are_exact_when_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "COMPONENTS_PER_TASK", 6 * 40)
    points = clustered(1200)
    rows = [
        *enumerate(points.tolist()),
        (5, points[5].tolist()),
        *INVALID_VECTOR_ROWS,
        (-5, [1e300] * 6),
    ]
    vectors_df = table(spark, rows).withColumn("embedding", quantize("embedding", 256))
    quantized = np.floor(256 * points).astype(np.int64)
    expected = [
        (query_id, rank, neighbour_id, quantized[query_id] @ quantized[neighbour_id])
        for query_id in range(0, 1200, 5)
        for rank, neighbour_id in enumerate(
            best(-quantized @ quantized[query_id], query_id, 5), 1
        )
    ]
    assert (
        collect_sorted_rows(
            top_inner_products(vectors_df.where("vec_id % 5 = 0"), vectors_df, 5)
        )
        == expected
    )


def test_replicates_only_cells_within_group_distance_bound():
    pivots = np.array([[1.0, 0.0], [0.99, 0.14], [-1.0, 0.0]])
    cells = CellSummaries(
        np.array([10, 10, 10]), np.full(3, 0.1), np.full((3, 2), 0.05)
    )
    groups, required_cells = plan_replication(pivots, cells, cells, rows_per_task=20)
    assert groups["group"].to_pylist() == [0, 0, 1]
    assert required_cells.select(["group", "cell"]).to_pydict() == {
        "group": [0, 0, 1],
        "cell": [0, 1, 2],
    }


def test_handles_scores_beyond_double_precision_and_mismatched_dimensions(spark):
    large = 2**30
    rows = [(0, [large, 1]), (1, [large, 2]), (2, [large, 3]), (3, [1]), (4, [])]
    vectors_df = make_df(spark, "vec_id bigint, embedding array<bigint>", rows)
    assert collect_sorted_rows(
        top_inner_products(vectors_df.where("vec_id = 0"), vectors_df, 5)
    ) == [
        (0, 1, 2, large**2 + 3),
        (0, 2, 1, large**2 + 2),
        (0, 3, 3, large),
        (0, 4, 4, 0),
    ]


@pytest.mark.parametrize("kind", ["uniform", "clustered"])
def test_approximate_search_reaches_90_percent_recall_with_exact_distances(
    spark, monkeypatch, kind
):
    monkeypatch.setattr(vectors, "COMPONENTS_PER_TASK", 128 * 1500)
    unclustered_points = np.random.default_rng(6).normal(size=(4000, 64))
    points = unclustered_points if kind == "uniform" else 1e-6 * clustered(4000)
    vectors_df = table(
        spark,
        [*enumerate(points.tolist()), (50, points[50].tolist()), *INVALID_VECTOR_ROWS],
    )
    result_pdf = approximate_neighbours(
        vectors_df.where("vec_id % 50 = 0"), vectors_df, 10
    ).toPandas()
    hits = 0
    for query_id, neighbours in result_pdf.sort_values(["score", "vec_id"]).groupby(
        "query_id"
    ):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert neighbours["rank"].tolist() == list(range(1, 11))
        assert neighbours.score.tolist() == pytest.approx(
            distances[neighbours.vec_id], rel=1e-12, abs=0
        )
        hits += len(set(neighbours.vec_id) & set(best(distances, query_id, 10)))
    assert len(result_pdf) == 800 and hits >= 0.9 * 800


def test_verifies_only_candidates_meeting_collision_threshold():
    points = clustered(3000)
    index = CollisionIndex(points, np.random.default_rng(7).standard_normal((128, 6)))
    verified, _ = index.search(points[1], 10, collision_threshold(128, 0.03))
    assert 10 <= len(verified) < 100


def test_returns_all_candidates_when_fewer_than_k_and_ignores_zero_vectors(spark):
    vectors_df = table(
        spark, [(0, [3.0]), (1, [3.0, 4.0]), (2, [0.0, -0.0]), (3, []), (4, [3.0, 0.0])]
    )
    result_df = approximate_neighbours(
        vectors_df.where(F.col("vec_id").isin(0, 2)), vectors_df, 10
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 4, 0.0), (0, 2, 1, 4.0)]


@pytest.mark.parametrize("search", [top_inner_products, approximate_neighbours])
def test_empty_queries_or_data_return_no_rows(spark, search):
    vectors_df = make_df(spark, "vec_id bigint, embedding array<bigint>", [(1, [1, 2])])
    assert (
        collect_sorted_rows(search(vectors_df.limit(0), vectors_df, 3))
        == collect_sorted_rows(search(vectors_df, vectors_df.limit(0), 3))
        == []
    )
