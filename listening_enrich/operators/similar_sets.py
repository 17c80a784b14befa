"""Jaccard similarity joins with two candidate generation strategies and exact verification.

With MinHash LSH, two sets become candidates only if all their min-hashes in a band match, so a
frequent token alone generates no pairs. Prefix filtering has no false negatives, but its cost is
quadratic in the number of sets that contain each of the rarer tokens.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.operators.joins import bucket_join, join_on
from listening_enrich.operators.windows import SlicedWindow
from listening_enrich.storage.scratch import materialize

# More bands allow more rows per band at the same miss rate, which reduces false positives.
MAX_BANDS = 300

# Prevents floating-point error from rounding a product such as 0.7 * 10 up to the next integer.
_EPSILON = 1e-9

_CANDIDATE_COLUMNS = [
    "small.id",
    "large.id AS other_id",
    "small.size + large.size AS sizes",
]


def with_suffix_length(members: DataFrame) -> DataFrame:
    """Add `behind` to distinct (`id`, `token`) rows: the number of later tokens in the set."""
    # The fractional part spreads tokens of equal frequency over several slices of the window.
    frequency_sql = "count(*) + pmod(xxhash64(token), 1024) / 1024 AS commonness"
    joined = join_on(
        members, members.groupBy("token").agg(F.expr(frequency_sql)), ["token"]
    )
    window = SlicedWindow(
        ["id"], ["commonness", "token"], "int(log2(commonness) * 4)", True
    )
    return window.sum_before(joined, "1", "behind").drop("commonness")


def min_overlap_sql(fraction: float, size_sql: str = "size") -> str:
    """Return SQL for the minimum number of tokens that make up `fraction` of `size_sql`."""
    return f"ceil({fraction}D * ({size_sql}) - {_EPSILON})"


def find_similar_sets(
    members: DataFrame, threshold: float, miss_rate: float = 0.0
) -> DataFrame:
    """Return only the pairs of sets with a Jaccard similarity of at least `threshold`.

    `members` has distinct (set id, token) rows. The result has `id`, the greater `other_id`, the
    exact number of `shared` tokens and `jaccard`. A `miss_rate` above 0 enables MinHash LSH and
    bounds the false negative rate at the threshold. More similar pairs are missed far less often.
    """
    members = materialize(members.toDF("id", "token").hint("rebalance", "id"))
    if miss_rate:
        candidates = _find_lsh_candidates(members, threshold, miss_rate)
    else:
        candidates = _find_prefix_candidates(members, threshold)
    return (
        join_on(candidates, members, ["id"], "inner")
        .join(members.toDF("other_id", "token"), ["other_id", "token"], "semi")
        .groupBy("id", "other_id", "sizes")
        .agg(F.expr("count(*) AS shared"))
        .selectExpr(
            "least(id, other_id) AS id",
            "greatest(id, other_id) AS other_id",
            "shared",
            "shared / (sizes - shared) AS jaccard",
        )
        .filter(F.col("jaccard") >= threshold)
    )


def _find_lsh_candidates(
    members: DataFrame, threshold: float, miss_rate: float
) -> DataFrame:
    collision_prob = min(threshold, 0.9)
    rows_per_band = max(
        int(math.log(1 - miss_rate ** (1 / MAX_BANDS), collision_prob)), 1
    )
    num_bands = math.ceil(math.log(miss_rate, 1 - collision_prob**rows_per_band))
    minhashes_sql = ", ".join(
        f"min(xxhash64(token, band * {rows_per_band} + {row}))"
        for row in range(rows_per_band)
    )
    buckets = materialize(
        members.selectExpr(
            "id", "xxhash64(token) AS token", f"explode(sequence(1, {num_bands})) band"
        )
        .groupBy("id", "band")
        .agg(F.expr(f"xxhash64({minhashes_sql}) AS bucket"), F.expr("count(*) AS size"))
        .drop("band")
    )
    small, large = (
        buckets.selectExpr("bucket", f"(size, id) AS {alias}")
        for alias in ("small", "large")
    )
    return (
        bucket_join(small, large)
        .filter(
            f"small < large AND small.size >= {min_overlap_sql(threshold, 'large.size')}"
        )
        .selectExpr(*_CANDIDATE_COLUMNS)
        .distinct()
    )


def _find_prefix_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Apply a prefix filter: with tokens sorted rarest first, similar sets share a prefix token."""
    sizes = members.groupBy("id").agg(F.expr("count(*) AS size"))
    ranked = materialize(join_on(with_suffix_length(members), sizes, ["id"]))

    def select_prefix(alias: str, fraction: float) -> DataFrame:
        # Skipping only 75% of the tokens that could be skipped prunes most false positives.
        skipped_sql = f"ceil(0.75 * ({min_overlap_sql(fraction)} - 1))"
        return ranked.filter(f"behind >= {skipped_sql}").selectExpr(
            "xxhash64(token) AS bucket",
            f"struct(size, id, {skipped_sql} AS skipped) AS {alias}",
        )

    required_overlap_sql = min_overlap_sql(
        threshold / (1 + threshold), "small.size + large.size"
    )
    return (
        bucket_join(
            select_prefix("small", 2 * threshold / (1 + threshold)),
            select_prefix("large", threshold),
        )
        .filter(
            f"(small.size, small.id) < (large.size, large.id) AND small.size >= {required_overlap_sql}"
        )
        .groupBy("small", "large")
        .count()
        .filter(
            f"count + greatest(small.skipped, large.skipped) >= {required_overlap_sql}"
        )
        .selectExpr(*_CANDIDATE_COLUMNS)
    )
