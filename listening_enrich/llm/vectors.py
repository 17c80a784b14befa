"""Shared vector search utilities: input validation and tiled scoring of queries against data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listening_enrich.llm.arrays import from_list_array
from listening_enrich.llm.frames import all_partition_ids, hash_partition_id
from listening_enrich.storage.scratch import materialize_with_metrics

# Approximate number of vector components per task, for each of the query and data sides.
COMPONENTS_PER_TASK = 1 << 20


@dataclass(frozen=True)
class VectorTable:
    """A materialized table of one `embedding` per `vec_id`, with row count, max dimension and max norm."""

    rows: DataFrame
    count: int
    width: int
    longest: float

    @classmethod
    def of(cls, df: DataFrame) -> VectorTable:
        """Drop null ids and non-finite vectors, then deduplicate by id, keeping the smallest vector."""
        valid_rows = df.select(F.col("vec_id").cast("long"), "embedding").filter(
            F.col("vec_id").isNotNull() & is_finite("embedding")
        )
        materialized, metrics = materialize_with_metrics(
            valid_rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")),
            F.count("*").alias("count"),
            F.expr("greatest(max(size(embedding)), 1) AS width"),
            F.coalesce(F.sqrt(F.max(squared_length("embedding"))), F.lit(0.0)).alias(
                "longest"
            ),
        )
        return cls(materialized, **metrics)


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite component."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def squared_length(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype=np.float64
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `width`."""
    values, offsets = from_list_array(vectors)
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values.to_numpy()
    return matrix


def solve_in_tiles(
    queries: DataFrame,
    data: DataFrame,
    score_fn: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: pa.DataType,
) -> DataFrame:
    """Apply `score_fn` to every pair of query partition and data partition within each `group`.

    Both DataFrames must have their group's query and data partition counts in `blocks` and `shares`.
    Rows are hash-partitioned by id, so duplicate vectors do not cause skew. `score_fn` receives both
    sides sorted by vec_id and returns query_id, vec_id and score.
    """
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def group_by_tile(df: DataFrame, partition_col: str, replica_col: str):
        return df.select(
            "group",
            hash_partition_id(f"{partition_col}s", "vec_id").alias(partition_col),
            F.explode(all_partition_ids(F.col(f"{replica_col}s"))).alias(replica_col),
            "vec_id",
            "embedding",
        ).groupBy("group", "block", "share")

    def score_tile(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(data_table):
            return schema.empty_table()
        return score_fn(
            query_table.sort_by("vec_id"), data_table.sort_by("vec_id")
        ).cast(schema)

    score_sql_type = "long" if pa.types.is_integer(score_type) else "double"
    cogrouped = group_by_tile(queries, "block", "share").cogroup(
        group_by_tile(data, "share", "block")
    )
    return cogrouped.applyInArrow(
        score_tile, f"query_id long, vec_id long, score {score_sql_type}"
    )


def top_k_per_query(found: DataFrame, k: int, order: Column) -> DataFrame:
    """Return the top `k` rows per query by `order` and then vec_id, excluding self-matches."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    ranked = found.filter("query_id != vec_id").withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
