"""Approximate nearest neighbours by collision-counting LSH (Gan et al., 2012; Huang et al., 2015).

Each hash table stores the vectors sorted by their projection onto one random direction. A vector
collides with a query in a table if it falls in a window centred on the query's projection.
Widening all windows replaces rehashing at a larger radius (virtual rehashing). A vector that reaches
the collision threshold becomes a candidate and has its exact distance computed. The search stops
once `k` candidates are within the radius.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.llm import vectors
from listening_enrich.llm.vectors import VectorTable, as_matrix

# Collision probability, under a Gaussian projection, of a vector exactly one radius from the query,
# given a window of one radius on either side. Closer vectors collide with higher probability.
_COLLISION_RATE = math.erf(1 / math.sqrt(2))

# Minimum and maximum growth factor of the search radius per iteration.
_RADIUS_GROWTH_BOUNDS = 1.1, 16.0

# Initial radius as a fraction of the projections' interquartile range. Also absorbs rounding error.
_INITIAL_RADIUS = 1e-4


def approximate_neighbours(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    tables: int = 128,
    miss_rate: float = 0.03,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query by Euclidean distance.

    All rows of `data` are indexed in shards that each fit in one task, and every shard is searched.

    Args:
        queries: DataFrame with vec_id and embedding columns.
        data: DataFrame with vec_id and embedding columns.
        k: Number of neighbours per query. If there are fewer candidates, all are returned.
        tables: Number of hash tables (random projections). More tables mean fewer false positives
            to verify.
        miss_rate: Upper bound on the probability of missing any given true neighbour.
        seed: Random seed for the projection directions.

    Returns:
        A DataFrame with query_id, rank (1-based), vec_id and score, the exact distance in double
        precision. Ties are broken by ascending vec_id, and self-matches are excluded.

    Rows are dropped if the id is null, or if the vector is null, all zeros or has a null or
    non-finite component. Duplicate ids are deduplicated, keeping the smallest vector. Shorter
    vectors are zero-padded. Other columns are ignored, and empty input produces empty output.
    """
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    query_vectors = VectorTable.of(queries.filter(is_nonzero))
    data_vectors = VectorTable.of(data.filter(is_nonzero))
    dim = max(query_vectors.width, data_vectors.width)
    tiling_columns = {
        "group": F.lit(0),
        "blocks": F.lit(query_vectors.count * dim // vectors.COMPONENTS_PER_TASK + 1),
        "shares": F.lit(
            data_vectors.count * max(dim, tables) // vectors.COMPONENTS_PER_TASK + 1
        ),
    }
    directions = np.random.default_rng(seed).standard_normal((tables, dim))
    candidates_df = vectors.solve_in_tiles(
        query_vectors.rows.withColumns(tiling_columns),
        data_vectors.rows.withColumns(tiling_columns),
        partial(
            _search_tile, directions, collision_threshold(tables, miss_rate), k + 1
        ),
        pa.float64(),
    )
    return vectors.top_k_per_query(candidates_df, k, F.asc("score"))


def collision_threshold(tables: int, miss_rate: float) -> int:
    """Return the largest threshold (at least 1) whose false negative rate is within `miss_rate`."""
    p_hit = _COLLISION_RATE
    p_miss = 1 - _COLLISION_RATE
    binomial_pmf = (
        math.comb(tables, n) * p_hit**n * p_miss ** (tables - n) for n in range(tables)
    )
    return max(sum(cdf <= miss_rate for cdf in accumulate(binomial_pmf)), 1)


class CollisionIndex:
    """In-memory LSH index of vectors, sorted by their projection onto each of `directions`."""

    def __init__(self, points: np.ndarray, directions: np.ndarray) -> None:
        self._points = points
        self._directions = directions
        projections = directions @ points.T
        order = projections.argsort(axis=1)
        self._members = order.astype(np.int32).ravel()
        # Complex keys sort by table and then by projection, so one binary search covers all tables.
        self._tables = np.arange(len(directions))
        sorted_projections = np.take_along_axis(projections, order, axis=1)
        self._keys = (self._tables[:, None] + 1j * sorted_projections).ravel()
        quartiles = np.quantile(projections[0], [0.25, 0.75])
        self._first_radius = _INITIAL_RADIUS * (
            np.ptp(quartiles) or np.abs(quartiles).max() or 1.0
        )

    def search(
        self, query: np.ndarray, k: int, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate indices and exact distances, nearest first; at least `k` if available."""
        num_points = len(self._points)
        k = min(k, len(self._points))
        centres = self._directions @ query
        radius = self._first_radius
        low = high = self._keys.searchsorted(self._tables + 1j * centres)
        collisions = np.zeros(num_points, np.int64)
        distances = np.full(num_points, np.inf)
        verified = np.zeros(num_points, bool)
        while True:
            new_low = self._keys.searchsorted(self._tables + 1j * (centres - radius))
            new_high = self._keys.searchsorted(
                self._tables + 1j * (centres + radius), side="right"
            )
            new_ranges = zip(
                [*new_low.tolist(), *high.tolist()], [*low.tolist(), *new_high.tolist()]
            )
            new_members = np.concatenate(
                [self._members[start:end] for start, end in new_ranges]
            )
            collisions += np.bincount(new_members, minlength=num_points)
            low, high = new_low, new_high

            candidates = np.flatnonzero((collisions >= threshold) & ~verified)
            distances[candidates] = np.sqrt(
                ((self._points[candidates] - query) ** 2).sum(axis=1)
            )
            verified[candidates] = True
            kth_distance = np.partition(distances, k - 1)[k - 1]
            if kth_distance <= radius or verified.all():
                break
            # Collision counts grow at most linearly with the radius, so this step cannot overshoot.
            growth_factor = threshold / max(np.partition(collisions, -k)[-k], 1)
            radius = min(
                radius * np.clip(growth_factor, *_RADIUS_GROWTH_BOUNDS), kth_distance
            )

        indices = np.flatnonzero(verified)
        indices = indices[distances[indices].argsort(kind="stable")]
        return indices, distances[indices]


def _search_tile(
    directions: np.ndarray, threshold: int, k: int, queries: pa.Table, data: pa.Table
) -> pa.Table:
    dim, k = directions.shape[1], min(k, len(data))
    index = CollisionIndex(as_matrix(data["embedding"], dim), directions)
    row_indices = np.empty((len(queries), k), np.int64)
    distances = np.empty((len(queries), k))
    for i, query in enumerate(as_matrix(queries["embedding"], dim)):
        row_indices[i], distances[i] = (
            values[:k] for values in index.search(query, k, threshold)
        )
    return pa.table(
        {
            "query_id": np.repeat(queries["vec_id"].to_numpy(), k),
            "vec_id": data["vec_id"].take(row_indices.ravel()),
            "score": distances.ravel(),
        }
    )
