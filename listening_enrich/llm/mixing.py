"""Mix sources to target weights, solving a subset-sum problem to meet each source's token budget.

Each source is repeated for as many full epochs as its target allows. To fill the remaining budget,
its documents are grouped by exact length, a bounded knapsack chooses how many to select from each
group, and a seeded random order determines which ones. Planning uses only aggregated counts and
produces one cutoff per length group, which is then applied to the documents with a lookup join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listening_enrich.llm.frames import uniform
from listening_enrich.operators.joins import broadcast_if_small, join_on, lookup_join
from listening_enrich.storage.scratch import materialize, materialize_with_metrics

# Tokens of each budget reserved for the knapsack. The rest is first allocated proportionally across
# lengths, which keeps the DP table small and preserves the source's length distribution.
KNAPSACK_BUDGET = 1 << 16

# Each length group is split into this many slices by random draw. Rows are counted per slice, so
# only the slice containing the cutoff needs to be ranked.
_NUM_SLICES = 1024

_LENGTH_GROUP_KEYS = ["source", "size"]


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources in `docs`, sorted by code point, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: int = 1,
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in a weighted mix of sources.

    Args:
        docs: documents with `source`, `size` in tokens, and the `identity` columns.
        weights: one (`source`, `weight`) row for each source to include.
        budget: the size of the mix as a multiple of the total size of `docs`.
        max_epochs: the maximum number of copies of a document. Any shortfall from a capped source
            is redistributed to the other sources by weight.
        identity: the key columns of a document. Together with `seed` they determine the selection.
        seed: the random seed. Different seeds give different, equally valid mixes.

    Returns:
        Every row of `docs` with `source_size`, its source's `target`, and `copies`. These overwrite
        existing columns of the same names; all other columns pass through.

    For each source, sum(size * copies) equals the rounded target if the knapsack can reach it, and
    otherwise the nearest reachable sum. A null source is treated as a regular source. A null size
    counts as 0, and zero-size documents get no copies. Documents are never split or truncated.
    Duplicate rows count as separate documents, and null ids are valid. Empty input produces empty
    output.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("doc"),
        "source",
        F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
        uniform(seed, *identity).alias("draw"),
    )
    draws = materialize(keyed_docs.drop("doc")).withColumn(
        "slice", F.floor(F.col("draw") * _NUM_SLICES)
    )
    slice_counts = materialize(draws.groupBy(*_LENGTH_GROUP_KEYS, "slice").count())
    length_counts = slice_counts.groupBy(*_LENGTH_GROUP_KEYS).agg(
        F.sum("count").alias("count")
    )
    plan = materialize(
        join_on(
            length_counts,
            _compute_source_targets(length_counts, weights, budget, max_epochs),
            ["source"],
        )
        .groupBy("source")
        .applyInArrow(
            lambda source_group: _plan_source(source_group, seed),
            "source string, size long, count long, source_size long, target double,"
            " epochs long, extra long",
        )
    )
    cutoffs, metrics = materialize_with_metrics(
        _compute_cutoffs(plan, slice_counts, draws),
        F.count("extra").alias("split_ties"),
    )
    with_plan = lookup_join(
        keyed_docs,
        join_on(plan.drop("extra"), cutoffs, _LENGTH_GROUP_KEYS),
        _LENGTH_GROUP_KEYS,
        "count",
    )
    result = with_plan.withColumn(
        "once_more", F.expr("coalesce(draw <= cutoff, false)")
    )
    if metrics["split_ties"]:
        is_tied = F.expr("extra IS NOT NULL AND draw = cutoff")
        result = result.filter(~is_tied).unionByName(
            _break_ties(result.filter(is_tied))
        )
    result = result.withColumn("copies", F.expr("epochs + bigint(once_more)"))
    added_cols = ["source_size", "target", "copies"]
    passthrough_struct = F.col("doc").dropFields(*added_cols).alias("doc")
    return result.select(passthrough_struct, *added_cols).select("doc.*", *added_cols)


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each size to select so that their total size meets `budget`.

    `sizes` must be ascending, and `counts` gives the number of documents available at each size.
    """
    total_size = int(sizes @ counts)
    selected, deficit = np.zeros_like(counts), 0.0
    fraction = max(budget - KNAPSACK_BUDGET, 0) / max(total_size, 1)
    for index in np.flatnonzero(sizes)[::-1]:
        deficit += fraction * sizes[index] * counts[index]
        selected[index] = min(counts[index], deficit // sizes[index])
        deficit -= selected[index] * sizes[index]
    return selected + _solve_knapsack(
        sizes, counts - selected, budget - int(sizes @ selected), seed
    )


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, target: int, seed: int
) -> np.ndarray:
    """Select up to `counts` of each size for a total closest to `target`, preferring lower on ties."""
    target = max(target, 0)
    is_reachable = np.zeros(2 * target + 1, bool)
    is_reachable[0] = True
    backpointers = np.zeros(len(is_reachable), np.int32)
    bundles = list(_split_into_binary_bundles(sizes, counts, 2 * target, seed))
    for bundle_id, (index, count) in enumerate(bundles):
        if is_reachable[target]:
            break
        size = count * sizes[index]
        sums = size + np.flatnonzero(is_reachable[:-size] & ~is_reachable[size:])
        is_reachable[sums], backpointers[sums] = True, bundle_id

    sums = np.flatnonzero(is_reachable)
    remaining = sums[np.abs(sums - target).argmin()]
    selected = np.zeros_like(counts)
    while remaining:
        index, count = bundles[backpointers[remaining]]
        selected[index] += count
        remaining -= count * sizes[index]
    return selected


def _split_into_binary_bundles(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, seed: int
) -> Iterator[tuple[int, int]]:
    """Split each length group into bundles of 1, 2, 4, ... documents that can sum to any count."""
    for index in np.random.default_rng(seed).permutation(np.flatnonzero(sizes)):
        remaining = min(counts[index], capacity // sizes[index])
        count = 1
        while remaining > 0:
            yield index, min(count, remaining)
            remaining, count = remaining - count, 2 * count


def _compute_source_targets(
    length_counts: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size and its water-filling target, min(weight * level, capacity).

    Sources saturate in order of capacity / weight. Each source gives a candidate level by assuming
    that only the preceding sources are saturated. No candidate exceeds the true level and at least
    one equals it, so the maximum is used.
    """
    source_sizes = length_counts.groupBy("source").agg(
        F.expr("sum(size * count) AS source_size")
    )
    sources = join_on(
        source_sizes,
        weights.select("source", "weight").filter("weight > 0"),
        ["source"],
    )
    weight = F.coalesce("weight", F.lit(0.0))
    capacity = F.when(weight > 0, F.col("source_size") * max_epochs).otherwise(0)
    window = Window.orderBy(F.try_divide(capacity, weight), "source")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    remaining_budget = budget * F.sum("source_size").over(
        window.rowsBetween(start, end)
    ) - (F.sum(capacity).over(window.rowsBetween(start, 0)) - capacity)
    level = F.try_divide(
        remaining_budget, F.sum(weight).over(window.rowsBetween(0, end))
    )
    max_level = F.max("level").over(window.rowsBetween(start, end))
    target = F.least(capacity.cast("double"), max_level * weight).alias("target")
    return sources.withColumn("level", level).select("source", "source_size", target)


def _plan_source(length_counts: pa.Table, seed: int) -> pa.Table:
    """Compute the full `epochs` and `extra` document count for each length group of one source."""
    length_counts = length_counts.sort_by("size")
    sizes = length_counts["size"].to_numpy()
    counts = length_counts["count"].to_numpy()
    source_size = length_counts["source_size"][0].as_py()
    target = length_counts["target"][0].as_py()
    epochs, remaining_budget = divmod(round(target), max(source_size, 1))
    return (
        length_counts.select([*_LENGTH_GROUP_KEYS, "count", "source_size", "target"])
        .append_column("epochs", pa.array(np.where(sizes > 0, epochs, 0)))
        .append_column(
            "extra", pa.array(fit_budget(sizes, counts, remaining_budget, seed))
        )
    )


def _compute_cutoffs(
    plan: DataFrame, slice_counts: DataFrame, draws: DataFrame
) -> DataFrame:
    """Compute each length group's `cutoff`: the highest draw that gets an extra copy.

    If several rows tie at the cutoff and only some are needed, `extra` holds how many to select.
    """
    slice_keys = [*_LENGTH_GROUP_KEYS, "slice"]
    contains_cutoff = "extra BETWEEN 1 AND count"
    slices_with_extra = join_on(
        slice_counts, plan.select(*_LENGTH_GROUP_KEYS, "extra"), _LENGTH_GROUP_KEYS
    )
    cutoff_slices = (
        _with_remaining_extra(slices_with_extra, "slice")
        .filter(contains_cutoff)
        .drop("count")
    )
    candidates = join_on(
        draws, broadcast_if_small(cutoff_slices, slice_keys), slice_keys, "inner"
    )
    cutoffs = _with_remaining_extra(
        candidates.groupBy(*_LENGTH_GROUP_KEYS, "extra", "draw").count(), "draw"
    ).filter(contains_cutoff)
    return cutoffs.selectExpr(
        *_LENGTH_GROUP_KEYS, "draw AS cutoff", "IF(extra < count, extra, NULL) AS extra"
    )


def _break_ties(tied_rows: DataFrame) -> DataFrame:
    """Set `once_more` on only `extra` rows per length group, ranking each partition separately."""
    with_partition_id = materialize(
        tied_rows.withColumn("part", F.spark_partition_id())
    )
    partition_keys = [*_LENGTH_GROUP_KEYS, "part"]
    quotas = _with_remaining_extra(
        with_partition_id.groupBy(*partition_keys, "extra").count(), "part"
    ).drop("count")
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("draw")
    )
    with_quota = join_on(with_partition_id.drop("extra"), quotas, partition_keys)
    return with_quota.withColumn("once_more", row_number <= F.col("extra")).drop("part")


def _with_remaining_extra(counts: DataFrame, order_col: str) -> DataFrame:
    """Subtract from `extra` the total `count` of the length group's preceding rows by `order_col`."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(*_LENGTH_GROUP_KEYS).orderBy(order_col)
    ) - F.col("count")
    return counts.withColumn("extra", F.col("extra") - preceding_count)
