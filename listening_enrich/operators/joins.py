"""Null-safe joins that mitigate data skew by spreading hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from listening_enrich.storage.scratch import materialize_with_metrics

# Maximum estimated in-memory size of a join side that can be broadcast.
BROADCAST_BYTES = 128 * 1024 * 1024

# Salting granularity in `lookup_join`: how many splits of a hot key make up an average task.
SHARES_PER_TASK = 4

# Maximum number of row pairs that `bucket_join` assigns to one task for a single bucket.
COMBINATIONS_PER_TASK = 1_000_000

# How many of the largest buckets `bucket_join` salts. At two numbers per bucket, this caps its
# broadcast at a few megabytes. Any other bucket is under 1/100,000 of the work and is not salted.
MAX_SPLIT_BUCKETS = 100_000


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` with null-safe equality, preserving the column order of `left`.

    A null-safe condition also forces a separate shuffle on each side, even when `right` was just
    grouped by the same keys. That plan shape lets adaptive query execution (AQE) split a hot key of
    `left` across tasks, or broadcast `right` if runtime statistics show that it is small.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined if how in ("semi", "anti") else joined.drop(*aliases.values())


def broadcast_if_small(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize `df` for a join on `keys`, and broadcast it if it fits in `BROADCAST_BYTES`."""
    materialized, metrics = _materialize_with_size(df, keys)
    return (
        F.broadcast(materialized)
        if metrics["bytes"] <= BROADCAST_BYTES
        else materialized
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_column: str,
    how: str = "left",
) -> DataFrame:
    """Run a skew-aware `join_on` against a lookup table with unique keys, scanning `df` once.

    The lookup's `count_column` holds the number of `df` rows per key and is dropped from the result.
    The lookup is materialized, and broadcast if it fits in `BROADCAST_BYTES`. Otherwise both sides
    are shuffled, and keys larger than a fraction of a task are salted into splits of that size.
    There are at most `SHARES_PER_TASK` such hot keys per task, so their list is broadcast.
    """
    materialized, metrics = _materialize_with_size(
        lookup, keys, F.expr(f"sum({count_column}) AS weight")
    )
    if metrics["bytes"] <= BROADCAST_BYTES:
        return join_on(df, F.broadcast(materialized.drop(count_column)), keys, how)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.ceil(
        F.col(count_column)
        / max(metrics["weight"] or 0, 1)
        * num_partitions
        * SHARES_PER_TASK
    )
    key_hash = F.xxhash64(*keys)
    hot_keys = F.broadcast(
        materialized.filter(num_salts > 1)
        .groupBy(key_hash.alias("_hot"))
        .agg(F.max(num_salts).alias("_shares"))
    )

    def with_salt(side: DataFrame, salt_sql: str) -> DataFrame:
        joined = side.join(hot_keys, key_hash == F.col("_hot"), "left")
        return joined.withColumn("_share", F.expr(salt_sql)).drop("_hot", "_shares")

    # Salt by partition id, which spreads duplicate rows and is stable across task retries.
    salted = with_salt(df, "pmod(spark_partition_id(), coalesce(_shares, 1))")
    replicated = with_salt(
        materialized.drop(count_column),
        "explode(sequence(0L, coalesce(_shares, 1) - 1))",
    )
    return join_on(salted, replicated.hint("merge"), [*keys, "_share"], how).drop(
        "_share"
    )


def bucket_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Run a many-to-many inner join on the numeric column `bucket`, salting large buckets.

    AQE only sees a join's input size, while the cost here is the product of the two sides. Buckets
    are therefore counted first. In a large bucket, the left rows are salted and the right rows are
    replicated for each salt value, so every matching pair is produced exactly once.
    """
    combined = left.selectExpr("bucket", "true AS on_left").union(
        right.selectExpr("bucket", "false AS on_left")
    )
    num_pairs_sql = "double(count_if(on_left)) * count_if(NOT on_left)"
    num_salts_sql = f"least(ceil({num_pairs_sql} / {COMBINATIONS_PER_TASK}), count_if(on_left)) AS _shares"
    hot_buckets = F.broadcast(
        combined.groupBy("bucket")
        .agg(F.expr(num_salts_sql))
        .filter("_shares > 1")
        .orderBy(F.desc("_shares"), "bucket")
        .limit(MAX_SPLIT_BUCKETS)
    )

    def salt_and_repartition(side: DataFrame, salt_sql: str) -> DataFrame:
        salted_side = side.join(hot_buckets, "bucket", "left").selectExpr(
            *side.columns, f"{salt_sql} AS _share"
        )
        return salted_side.repartition("bucket", "_share")

    salted = salt_and_repartition(
        left, f"pmod(xxhash64({', '.join(left.columns)}), coalesce(_shares, 1))"
    )
    replicated = salt_and_repartition(
        right, "explode(sequence(0L, coalesce(_shares, 1) - 1))"
    )
    return salted.join(replicated.hint("merge"), ["bucket", "_share"]).drop("_share")


def _materialize_with_size(
    df: DataFrame, keys: Sequence[str], *metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    size_expr = F.expr(f"coalesce(sum({_row_size_sql(df.schema, keys)}), 0) AS bytes")
    return materialize_with_metrics(df, size_expr, *metric_exprs)


def _row_size_sql(schema: StructType, keys: Sequence[str]) -> str:
    """Return SQL that estimates a row's size in a hash table, which stores its keys twice."""
    sizes = [str(32 + 16 * (len(schema) + len(keys)))]
    for field in [*schema, *(schema[key] for key in keys)]:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            sizes.append(f"2 * coalesce(octet_length(string(`{field.name}`)), 0)")
    return " + ".join(sizes)
