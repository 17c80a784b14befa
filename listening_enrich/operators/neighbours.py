"""Approximate nearest neighbour search in low dimensions using space-filling curves.

Points that are close in space tend to be close along a Z-order curve. Spark sorts the points along
several randomly rotated and shifted curves, and each point is compared with a fixed-size window of
points on each (Zhang, Li and Jestes, 2012). A point's window does not depend on how the sort is
partitioned, and the cost is linear in the number of points regardless of how they cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.operators.windows import top_per_group
from listening_enrich.session import register_pickle_by_value
from listening_enrich.storage.scratch import materialize

register_pickle_by_value(__name__)

# A point is compared with this many points on either side of it.
MARGIN = 256

# A curve is scanned in segments of this many points, each padded with a margin on both sides.
STRETCH = 4096

_GRID_SAMPLE_SIZE = 10_000
_MAX_ROWS_PER_TASK = 500_000
_MIN_ROWS_PER_TASK = 20_000
_BITS = 24

Batches = Iterator[pa.RecordBatch]


def find_nearest_neighbours(
    points: DataFrame,
    id_column: str,
    dimensions: Sequence[str],
    count: int,
    curves: int = 7,
    ranges: int | None = None,
) -> DataFrame:
    """Return `count` approximate nearest neighbours for each point.

    The result has `id`, `other_id`, the rank `place` and the exact `distance`. Coordinates must be
    finite. More `curves` improve recall. `ranges` is the number of range partitions for the sort,
    derived from the input size by default; it never changes the result.
    """
    points = points.selectExpr(
        f"{id_column} AS id", f"array({', '.join(dimensions)}) AS point"
    )
    sample = points.orderBy(F.xxhash64("id")).limit(_GRID_SAMPLE_SIZE)
    low, high = sample.selectExpr(
        "coalesce(percentile(array_min(point), 0.001), 0)",
        "coalesce(percentile(array_max(point), 0.999), 0)",
    ).first()
    if ranges is None:
        num_rows = points.count() * curves
        num_cores = points.sparkSession.sparkContext.defaultParallelism
        ranges = max(
            min(num_cores, num_rows // _MIN_ROWS_PER_TASK),
            num_rows // _MAX_ROWS_PER_TASK + 1,
        )
    curve_positions = points.mapInArrow(
        partial(_compute_curve_positions, curves, low, high),
        "id string, point array<double>, curve int, position binary",
    )
    margin = max(MARGIN, count)
    segments_sql = (
        f"sequence((rank - {margin}) div {STRETCH}, (rank + {margin}) div {STRETCH})"
    )
    candidates = (
        _with_global_rank(curve_positions, ranges)
        .selectExpr("*", f"explode({segments_sql}) AS stretch")
        .groupBy("curve", "stretch")
        .applyInArrow(
            lambda segment: _find_neighbours_in_segment(segment, count, margin),
            "id string, other_id string, distance double",
        )
    )
    nearest = top_per_group(
        candidates.repartition("id").distinct(), ["id"], "distance, other_id", count
    )
    return nearest.select("id", "other_id", "place", "distance")


def _with_global_rank(curve_positions: DataFrame, ranges: int) -> DataFrame:
    """Replace `position` with a global `rank`, computed from per-partition row offsets."""
    partitioned = curve_positions.repartitionByRange(ranges, "position", "id")
    numbered = materialize(
        partitioned.sortWithinPartitions("position", "id").selectExpr(
            "* EXCEPT (position)",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() n",
        )
    )
    offsets = (
        numbered.groupBy("part")
        .agg(F.expr("count(*) AS rows"), F.expr("min(n) AS first"))
        .selectExpr("part", "sum(rows) OVER (ORDER BY part) - rows - first AS shift")
    )
    joined = numbered.join(F.broadcast(offsets), "part")
    return joined.selectExpr("id", "point", "curve", "n + shift AS rank")


def _extract_coordinates(batch: pa.RecordBatch) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _compute_curve_positions(
    curves: int, low: float, high: float, batches: Batches
) -> Batches:
    """Yield each point once per `curve`, with a binary key that sorts by curve, then Z-order."""
    for batch in batches:
        points = _extract_coordinates(batch)
        num_rows, num_dims = points.shape
        # Scale all but outliers to within 1/4 of the origin, so they stay on the grid when shifted.
        points = (points - (low + high) / 2) / (
            2 * math.sqrt(num_dims) * (high - low or 1)
        )
        for curve in range(curves):
            rng = np.random.default_rng(curve)
            rotation = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))[0]
            # Avoid matrix multiplication, whose rounding depends on a row's position in the batch.
            rotated = (points[:, :, None] * rotation).sum(axis=1)
            shifted = np.nan_to_num(rotated) + rng.uniform(0.25, 0.75, num_dims)
            cells = np.clip(shifted * 2**_BITS, 0, 2**_BITS - 1).astype(">u4")
            bits = np.unpackbits(
                cells.view(np.uint8).reshape(num_rows, num_dims, 4), axis=2
            )[..., -_BITS:]
            interleaved = np.packbits(
                bits.transpose(0, 2, 1).reshape(num_rows, -1), axis=1
            )
            sort_keys = np.insert(interleaved, 0, curve, axis=1)
            buffers = [None, pa.py_buffer(sort_keys.tobytes())]
            position = pa.Array.from_buffers(
                pa.binary(sort_keys.shape[1]), num_rows, buffers
            )
            curve_batch = batch.append_column(
                "curve", pa.array(np.full(num_rows, curve, np.int32))
            )
            yield curve_batch.append_column("position", position.cast(pa.binary()))


def _find_neighbours_in_segment(segment: pa.Table, count: int, margin: int) -> pa.Table:
    """Return the `count` nearest neighbours within `margin` ranks of each non-padding point."""
    (batch,) = segment.sort_by("rank").combine_chunks().to_batches()
    points = _extract_coordinates(batch)
    by_axis = np.ascontiguousarray(points.T).clip(-1e100, 1e100)
    sq_distances = np.full((2 * margin + 1, len(points)), np.inf)
    for lag in range(1, min(margin + 1, len(points))):
        lag_sq_distances = ((by_axis[:, lag:] - by_axis[:, :-lag]) ** 2).sum(axis=0)
        sq_distances[margin + lag, :-lag] = sq_distances[margin - lag, lag:] = (
            lag_sq_distances
        )

    query_idx = np.flatnonzero(
        batch["rank"].to_numpy() // STRETCH == batch["stretch"].to_numpy()
    )
    sq_distances = sq_distances.T[query_idx]
    nearest = sq_distances.argpartition(count, axis=1)[:, :count]
    is_valid = np.take_along_axis(sq_distances, nearest, axis=1) < np.inf
    neighbour_idx = (query_idx[:, None] + nearest - margin)[is_valid]
    query_idx = query_idx.repeat(is_valid.sum(axis=1))
    ids = {
        "id": batch["id"].take(query_idx),
        "other_id": batch["id"].take(neighbour_idx),
    }
    return pa.table(
        {
            **ids,
            "distance": np.linalg.norm(
                points[query_idx] - points[neighbour_idx], axis=1
            ),
        }
    )
