"""Similarity join of two text tables on trigram sets, using MinHash LSH."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.functions.sql_text import evaluate_once
from listening_enrich.operators.joins import bucket_join, join_on, lookup_join
from listening_enrich.operators.similar_sets import min_overlap_sql, with_suffix_length
from listening_enrich.session import register_pickle_by_value
from listening_enrich.storage.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

HASHES_PER_BAND = 5

# False negative rate for pairs right at the threshold. The rate is lower for more similar pairs.
MISS_RATE = 0.005

# Hot bucket threshold. Buckets with more texts than this on both sides use a prefix filter instead
# of an all-pairs join. That shuffles every trigram several times, while a pair costs one comparison.
CROWD = 2048

# Maximum size of the bucket filter in bits. False positives increase as the filter fills up.
MAX_FILTER_BITS = 2**27

_BUCKET_SCHEMA = "id bigint, size int, parities bigint, bucket bigint"


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return pairs of `text` from `left` and `other_text` from `right` with similar trigram sets.

    Both inputs must have one column and are read more than once. Each result row has an exact
    Jaccard `similarity` of at least `threshold`; a few qualifying pairs may be missed.
    """
    left = _deduplicate_texts(left)
    right = _deduplicate_texts(right)
    candidates = materialize(_find_candidate_pairs(left, right, threshold))

    def with_trigrams(texts: DataFrame, id_column: str) -> DataFrame:
        candidate_texts = texts.join(
            candidates.selectExpr(f"{id_column} AS id").distinct(), "id", "semi"
        )
        return candidate_texts.selectExpr(
            "*", f"{_trigram_hashes_sql('text')} AS trigrams"
        )

    right_texts = with_trigrams(right, "other_id").toDF(
        "other_id", "other_text", "other_trigrams"
    )
    pairs = join_on(
        join_on(candidates, with_trigrams(left, "id"), ["id"]),
        right_texts,
        ["other_id"],
    )
    jaccard = "shared / (size(trigrams) + size(other_trigrams) - shared)"
    return (
        pairs.selectExpr(
            "*", "size(array_intersect(trigrams, other_trigrams)) AS shared"
        )
        .selectExpr("text", "other_text", f"{evaluate_once(jaccard)} AS similarity")
        .filter(F.col("similarity") >= threshold)
    )


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    eligible_texts = texts.toDF("text").filter("length(text) >= 3")
    return eligible_texts.distinct().selectExpr("xxhash64(text) AS id", "text")


def _trigram_hashes_sql(text: str) -> str:
    positions = f"sequence(1, length({text}) - 2)"
    return (
        f"array_distinct(transform({positions}, i -> xxhash64(substr({text}, i, 3))))"
    )


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return the `id` and `other_id` of candidate pairs that share an LSH bucket."""
    bands = max(
        1,
        math.ceil(math.log(MISS_RATE, max(1 - threshold**HASHES_PER_BAND, MISS_RATE))),
    )

    def assign_buckets(texts: DataFrame, wanted: Broadcast | None = None) -> DataFrame:
        return texts.mapInArrow(
            partial(_compute_lsh_buckets, bands, wanted), _BUCKET_SCHEMA
        )

    left_buckets, left_metrics = materialize_with_metrics(
        assign_buckets(left), F.expr("count(*) AS buckets")
    )
    left_counts = (
        left_buckets.groupBy("bucket").count().selectExpr("*", "count AS askers")
    )
    prefiltered = assign_buckets(
        right, _build_bucket_filter(left_buckets, left_metrics["buckets"])
    )
    right_buckets = materialize(
        lookup_join(prefiltered, left_counts, ["bucket"], "count", "inner")
    )
    hot_buckets, hot_metrics = materialize_with_metrics(
        right_buckets.filter(f"askers > {CROWD}")
        .groupBy("bucket")
        .count()
        .filter(f"count > {CROWD}"),
        F.expr("count(*) AS buckets"),
    )
    right_buckets = right_buckets.drop("askers")
    pairs = _join_with_parity_filter(
        left_buckets, right_buckets.join(hot_buckets, "bucket", "anti"), threshold
    )
    if hot_metrics["buckets"]:
        hot_sides = [
            side.join(hot_buckets, "bucket", "semi").join(texts, "id")
            for side, texts in ((left_buckets, left), (right_buckets, right))
        ]
        pairs = pairs.union(_find_hot_bucket_candidates(*hot_sides, threshold))
    return pairs.distinct()


def _build_bucket_filter(left_buckets: DataFrame, buckets: int) -> Broadcast:
    """Broadcast a bitmap of 64-bit words with the bit for each `bucket` value set."""
    num_bits = min(64 << (buckets // 4).bit_length(), MAX_FILTER_BITS)
    nonzero_words = (
        left_buckets.groupBy(F.expr(f"(bucket & {num_bits - 1}) DIV 64 AS place"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bucket & 63))) AS word"))
        .toArrow()
    )
    words = np.zeros(num_bits // 64, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
    return left_buckets.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def _join_with_parity_filter(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Join texts on `bucket`, pruning pairs that cannot reach the threshold during the join.

    Each bit that differs between two texts' `parities` implies a trigram that only one of them has.
    """
    renamed_right = right.selectExpr(
        "bucket", "id AS other_id", "size AS other_size", "parities AS other_parities"
    )
    min_overlap = min_overlap_sql(threshold / (1 + threshold), "size + other_size")
    return (
        bucket_join(renamed_right, left)
        .filter(
            f"bit_count(parities ^ other_parities) <= size + other_size - 2 * {min_overlap}"
        )
        .select("id", "other_id")
    )


def _find_hot_bucket_candidates(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Find candidate pairs in hot buckets using a prefix filter with no false negatives.

    The trigrams that cause the skew, such as those of a prolific artist's name, are frequent
    within the bucket and therefore sort last.
    """
    texts = left.selectExpr("*", "true AS asks").union(
        right.selectExpr("*", "false AS asks")
    )
    tokens = materialize(
        texts.selectExpr(
            "*", f"{evaluate_once(_trigram_hashes_sql('text'))} AS trigrams"
        )
        .selectExpr("* EXCEPT (trigrams)", "explode(trigrams) AS trigram")
        .selectExpr(
            "(id, bucket, asks) AS id",
            "size",
            "parities",
            "xxhash64(bucket, trigram) AS token",
        )
    )
    prefixes = materialize(
        with_suffix_length(tokens)
        .filter(f"behind >= {min_overlap_sql(threshold)} - 1")
        .selectExpr("id.id", "id.asks", "size", "parities", "token AS bucket")
    )
    return _join_with_parity_filter(
        prefixes.filter("asks").drop("asks"), prefixes.filter("NOT asks"), threshold
    )


def _compute_lsh_buckets(
    bands: int, wanted: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one bucket per text and band. Texts share it if all the band's MinHash values match.

    If `wanted` is given (see `_build_bucket_filter`), buckets definitely not in it are dropped.
    """
    multipliers = (
        _splitmix64_mix(np.arange(1, bands * HASHES_PER_BAND + 1, dtype=np.uint64)) | 1
    )
    for batch in batches:
        texts = batch["text"].to_pylist()
        code_points = np.frombuffer(
            "".join(texts).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        ends = np.cumsum([len(text) for text in texts])
        packed_trigrams = (
            code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
        )
        cross_boundary_indices = np.concatenate([ends[:-1] - 2, ends[:-1] - 1])
        trigrams = _splitmix64_mix(np.delete(packed_trigrams, cross_boundary_indices))
        starts = np.concatenate([[0], ends[:-1]]) - 2 * np.arange(len(texts))
        base_columns = {
            "id": batch["id"],
            **_compute_size_and_parities(trigrams, starts),
        }
        for band in multipliers.reshape(bands, -1):
            bucket = np.zeros(len(texts), np.uint64)
            for multiplier in band:
                bucket = _splitmix64_mix(
                    bucket + np.minimum.reduceat(trigrams * multiplier, starts)
                )
            output_batch = pa.record_batch(
                {**base_columns, "bucket": bucket.view(np.int64)}
            )
            if wanted is not None:
                words = wanted.value[(bucket >> 6) % len(wanted.value)]
                output_batch = output_batch.filter(
                    pa.array((words >> (bucket & 63) & 1) == 1)
                )
            yield output_batch


def _compute_size_and_parities(
    trigrams: np.ndarray, starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each text's distinct trigram count and 64-bit parity signature.

    Each distinct trigram flips one bit of the signature.
    """
    text_indices = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(trigrams))
    )
    sorted_trigrams = trigrams[np.lexsort((trigrams, text_indices))]
    is_first = (sorted_trigrams != np.roll(sorted_trigrams, 1)).astype(np.uint64)
    is_first[starts] = 1
    return {
        "size": np.add.reduceat(is_first, starts).astype(np.int32),
        "parities": np.bitwise_xor.reduceat(
            is_first << (sorted_trigrams & 63), starts
        ).view(np.int64),
    }


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
