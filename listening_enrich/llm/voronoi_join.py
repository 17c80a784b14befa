"""Exact inner-product k-nearest-neighbour join using Voronoi partitioning (Lu et al., 2012).

Query and data vectors are assigned to the cell of their nearest pivot. Per-cell distance statistics
bound the search radius of each cell's queries, which determines the data each group of cells needs.
Only that data is replicated to the group, where it is scored by matrix multiplication.

The inner product is not a distance metric, so the bounds are computed in a transformed space: data
vectors get an extra dimension that equalizes their norms, and queries are scaled to the same norm.
The nearest neighbour in that space has the highest inner product in the original space.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listening_enrich.llm import vectors
from listening_enrich.llm.frames import bounded_sample
from listening_enrich.llm.vectors import VectorTable, as_matrix
from listening_enrich.storage.scratch import materialize

# Caps the broadcast replication table, which has at most MAX_PIVOTS squared rows.
MAX_PIVOTS = 1024

# Margin added to every bound. Floating-point error in unit-vector distances is far smaller.
_TOLERANCE = 1e-5

_MATMUL_BATCH_ROWS = 64
_MAX_EXACT_DOUBLE = 2.0**53
_MAX_SCORE = 2.0**63


def quantize(vector: Column | str, scale: float) -> Column:
    """Return floor(scale * x) for each component, or null if any component is not finite."""
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(vectors.is_finite(vector), quantized)


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, *, seed: int = 0
) -> DataFrame:
    """Return the exact top `k` data vectors by inner product for each query.

    Both DataFrames need vec_id and an integer `embedding`, as produced by `quantize`. `seed`
    controls pivot sampling and does not affect the result.

    Returns:
        query_id, rank (1-based), vec_id and score. Ties are broken by ascending vec_id and
        self-matches are excluded. If there are fewer than `k` candidates, all are returned.

    Rows with a null id, vector or component are dropped, as are vectors whose norm could overflow a
    64-bit score. Rows are deduplicated by id, keeping the smallest vector. Vectors with fewer
    dimensions are zero-padded. Other columns are ignored, and empty input gives an empty result.
    """
    is_norm_in_range = vectors.squared_length("embedding") < _MAX_SCORE
    query_table = VectorTable.of(queries.filter(is_norm_in_range))
    data_table = VectorTable.of(data.filter(is_norm_in_range))
    spark = data.sparkSession
    if not query_table.count or not data_table.count:
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )

    width = max(query_table.width, data_table.width)
    num_cells = min(math.isqrt(data_table.count), MAX_PIVOTS)
    # Oversample so that even a very small table yields a pivot.
    sample = bounded_sample(
        data_table.rows, ["vec_id"], 2 * num_cells + 32, seed
    ).toArrow()[:num_cells]
    pivots = _map_to_unit_sphere(
        as_matrix(sample["embedding"], width), data_table.longest
    )
    assigned_queries = _assign_cells(query_table.rows, pivots, None)
    assigned_data = _assign_cells(data_table.rows, pivots, data_table.longest)

    # Search for k + 1 neighbours, since one of them may be the query itself.
    plan = plan_replication(
        pivots,
        CellSummaries.of(assigned_queries, len(pivots), 1),
        CellSummaries.of(assigned_data, len(pivots), k + 1),
        max(vectors.COMPONENTS_PER_TASK // width, 1),
    )
    query_groups, data_replication = (
        F.broadcast(spark.createDataFrame(table)) for table in plan
    )
    candidates = vectors.solve_in_tiles(
        assigned_queries.join(query_groups, "cell"),
        assigned_data.join(data_replication, "cell").filter("distance >= beyond"),
        partial(_top_k_in_tile, width, k + 1),
        pa.int64(),
    )
    return vectors.top_k_per_query(candidates, k, F.desc("score"))


@dataclass(frozen=True)
class CellSummaries:
    """Per-cell statistics: point count, maximum distance to the pivot and k smallest distances."""

    counts: np.ndarray
    radii: np.ndarray
    nearest: np.ndarray

    @classmethod
    def of(cls, assignments: DataFrame, num_cells: int, k: int) -> CellSummaries:
        summaries = cls(
            np.zeros(num_cells, np.int64),
            np.zeros(num_cells),
            np.full((num_cells, k), np.inf),
        )
        cell_stats = assignments.groupBy("cell").agg(F.count("*"), F.max("distance"))
        for cell, count, radius in cell_stats.collect():
            summaries.counts[cell], summaries.radii[cell] = count, radius
        rank_col = (
            F.row_number()
            .over(Window.partitionBy("cell").orderBy("distance"))
            .alias("rank")
        )
        nearest = assignments.select("cell", rank_col, "distance").filter(
            F.col("rank") <= k
        )
        for cell, rank, distance in nearest.collect():
            summaries.nearest[cell, rank - 1] = distance
        return summaries


def plan_replication(
    pivots: np.ndarray, queries: CellSummaries, data: CellSummaries, rows_per_task: int
) -> tuple[pa.Table, pa.Table]:
    """Return the `group` of each query cell and the data cells to replicate to each group.

    A group only needs the points of a data cell whose distance to its pivot is at least `beyond`.
    """
    query_cells = np.flatnonzero(queries.counts)
    pivot_distances = _pivot_distances(pivots[query_cells], pivots)
    radii = queries.radii[query_cells]
    k = data.nearest.shape[1]
    kth_bounds = [
        np.partition(row[:, None] + data.nearest, k - 1, axis=None)[k - 1]
        for row in pivot_distances
    ]
    search_radii = radii + kth_bounds + _TOLERANCE
    cell_lower_bounds = pivot_distances - (radii + search_radii)[:, None]

    group_ids = _group_cells(
        pivot_distances[:, query_cells], queries.counts[query_cells], rows_per_task
    )
    group_lower_bounds = np.full((group_ids.max() + 1, len(pivots)), np.inf)
    np.minimum.at(group_lower_bounds, group_ids, cell_lower_bounds)
    is_required = (group_lower_bounds <= data.radii) & (data.counts > 0)
    num_query_blocks = np.ceil(
        np.bincount(group_ids, queries.counts[query_cells]) / rows_per_task
    ).astype(np.int64)
    num_data_blocks = np.ceil(is_required @ data.counts / rows_per_task).astype(
        np.int64
    )

    def build_plan_table(
        cells: np.ndarray, groups: np.ndarray, **extra_columns: np.ndarray
    ) -> pa.Table:
        block_counts = {
            "blocks": num_query_blocks[groups],
            "shares": num_data_blocks[groups],
        }
        return pa.table(
            {"cell": cells, "group": groups, **block_counts, **extra_columns}
        )

    target_groups, data_cells = np.nonzero(is_required)
    return build_plan_table(query_cells, group_ids), build_plan_table(
        data_cells, target_groups, beyond=group_lower_bounds[is_required]
    )


def _group_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, capacity: int
) -> np.ndarray:
    """Greedily group the nearest unassigned cells for as long as their queries fit in one block."""
    group_ids = np.full(len(counts), -1)
    while len(unassigned := np.flatnonzero(group_ids < 0)):
        by_distance = unassigned[pivot_distances[unassigned[0], unassigned].argsort()]
        group_size = counts[by_distance].cumsum().searchsorted(capacity, side="right")
        group_ids[by_distance[: max(group_size, 1)]] = group_ids.max() + 1
    return group_ids


def _map_to_unit_sphere(points: np.ndarray, max_norm: float | None) -> np.ndarray:
    """Map vectors onto the unit sphere. Pass `max_norm` for data vectors and None for queries."""
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    if max_norm is None:
        return np.hstack([points / np.maximum(norms, 1), np.zeros_like(norms)])
    scale = max(max_norm, 1)
    return np.hstack([points / scale, np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))])


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _assign_cells(
    df: DataFrame, pivots: np.ndarray, max_norm: float | None
) -> DataFrame:
    @F.arrow_udf("cell long, distance double")
    def find_nearest_pivot(embeddings: pa.Array) -> pa.Array:
        points = _map_to_unit_sphere(
            as_matrix(embeddings, pivots.shape[1] - 1), max_norm
        )
        batches = np.array_split(points, len(points) // MAX_PIVOTS + 1)
        cells = np.concatenate(
            [_pivot_distances(batch, pivots).argmin(axis=1) for batch in batches]
        )
        distances = np.linalg.norm(points - pivots[cells], axis=1)
        return pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])

    return materialize(
        df.select("*", F.inline(F.array(find_nearest_pivot("embedding"))))
    )


def _top_k_in_tile(width: int, k: int, queries: pa.Table, data: pa.Table) -> pa.Table:
    query_matrix, data_matrix = (
        as_matrix(table["embedding"], width, np.int64) for table in (queries, data)
    )
    score_bound = (
        np.linalg.norm(query_matrix, axis=1).max()
        * np.linalg.norm(data_matrix, axis=1).max()
    )
    if score_bound < _MAX_EXACT_DOUBLE / 2:
        query_matrix = query_matrix.astype(np.float64)
        data_matrix = data_matrix.astype(np.float64)
    k, results = min(k, len(data_matrix)), []
    for start in range(0, len(query_matrix), _MATMUL_BATCH_ROWS):
        for scores in query_matrix[start : start + _MATMUL_BATCH_ROWS] @ data_matrix.T:
            candidate_indices = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            top_indices = candidate_indices[
                np.argsort(-scores[candidate_indices], kind="stable")[:k]
            ]
            results.append([top_indices, scores[top_indices].astype(np.int64)])
    row_indices, scores = np.hstack(results)
    query_ids = np.repeat(queries["vec_id"].to_numpy(), k)
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": data["vec_id"].take(row_indices),
            "score": scores,
        }
    )
