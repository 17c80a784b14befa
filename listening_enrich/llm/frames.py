"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SELECTION_BINS = 4096


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash `seed` and `columns` to a deterministic uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )


def hash_partition_id(num_partitions: Column | str, *columns: Column | str) -> Column:
    """Assign each row to one of `num_partitions` partitions by hashing `columns`."""
    return F.pmod(F.xxhash64(*columns), num_partitions)


def all_partition_ids(num_partitions: Column) -> Column:
    """Return an array of the partition ids from 0 to `num_partitions` - 1."""
    return F.sequence(F.lit(0).cast("long"), num_partitions - 1)


def bounded_sample(
    df: DataFrame, keys: Sequence[str], max_rows: int, seed: int = 0
) -> DataFrame:
    """Return a seeded sample of roughly `max_rows` rows (never more), or all rows if fewer exist."""
    sample_key = uniform(seed, *keys)
    return (
        df.filter(sample_key * df.count() <= max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact `k`-th largest non-null value of a column, or its minimum if it has fewer.

    Avoids a global sort: each pass builds an equal-width histogram and narrows the range to the bin
    containing the result. Returns infinity if there are no values or `k` is less than 1.
    """
    value = F.col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    if low is None or k < 1:
        return float("inf")
    while low < high:
        histogram_df = (
            df.filter(value.between(low, high))
            .groupBy(F.floor((value - low) / (high - low) * _SELECTION_BINS))
            .agg(F.count("*"), F.min(value), F.max(value))
        )
        for _, count, low, high in sorted(histogram_df.collect(), reverse=True):
            if k <= count:
                break
            k -= count
        else:
            return low
    return low
