"""Quality classification by importance resampling (DSIR; Xie et al., 2023).

Target text and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. Adding Gumbel noise to the log
weights and taking the top `k` samples `k` documents without replacement, in proportion to weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listening_enrich.llm.arrays import GOLDEN_GAMMA, offsets_to_parent_indices, mix64
from listening_enrich.llm.frames import bounded_sample, kth_largest, uniform
from listening_enrich.llm.words import (
    WHITESPACE_PUNCT_BYTE_CLASSES,
    TokenizedTexts,
    text_slices,
)
from listening_enrich.storage.scratch import materialize

# Weights are only comparable between examples of equal length, here 128 tokens plus their bigrams.
# Longer texts are normalized to this length, otherwise length would dominate quality.
NGRAMS_PER_EXAMPLE = 256

# One in this many positive labels is held out of the target set to calibrate on unseen good text.
_CALIBRATION_FOLDS = 4

# Shared bucket for all bigrams that repeat the same token. If hashed separately, each would be too
# rare to detect keyword stuffing.
_REPEATED_WORD_BUCKET = 0


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-raw log probability ratios, one per n-gram hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target_df: DataFrame,
        raw_df: DataFrame,
        buckets: int = 1 << 16,
        smoothing: float = 4.0,
    ) -> ImportanceModel:
        """Fit the model on n-gram counts from the `text` column of all rows in both DataFrames.

        `smoothing` is added to each target count, and proportionally to each raw count, so rare
        n-grams get a ratio near 1. If there is no target text, all ratios are 1.
        """
        target_counts = _collect_bucket_counts(target_df, buckets)
        raw_counts = _collect_bucket_counts(raw_df, buckets)
        expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
        return cls(np.log((target_counts + smoothing) / (expected_counts + smoothing)))

    def log_weight(self, text: Column | str) -> Column:
        """Return the log importance weight of the full text; null if it is null or has no tokens."""
        log_ratios = self.log_ratios

        @F.arrow_udf("double")
        def log_weights(texts: pa.Array) -> pa.Array:
            sums = np.zeros(len(texts))
            counts = np.zeros(len(texts))
            for chunk in text_slices(texts):
                for bucket_ids, text_indices in _ngram_buckets(
                    texts[chunk], len(log_ratios)
                ):
                    sums[chunk] += np.bincount(
                        text_indices, log_ratios[bucket_ids], len(sums[chunk])
                    )
                    counts[chunk] += np.bincount(
                        text_indices, minlength=len(sums[chunk])
                    )
            return pa.array(
                sums / np.maximum(counts / NGRAMS_PER_EXAMPLE, 1), mask=counts == 0
            )

        return log_weights(text)


def compute_gumbel_keys(
    docs_df: DataFrame, model: ImportanceModel, seed: int = 0
) -> DataFrame:
    """Return each row's doc_id, text_hash, log_weight and gumbel_key (log weight plus noise)."""
    log_weight = model.log_weight("text").alias("log_weight")
    weights_df = docs_df.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), log_weight
    )
    gumbel_noise = -F.log(-F.log(uniform(seed, "doc_id", "text_hash")))
    return materialize(weights_df).withColumn(
        "gumbel_key", F.col("log_weight") + gumbel_noise
    )


def gumbel_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    """Add `selected` to the output of `compute_gumbel_keys`: true for the top `k` keys and ties."""
    cutoff = kth_largest(scored_df, "gumbel_key", k)
    return scored_df.withColumn(
        "selected", F.coalesce(F.col("gumbel_key") >= cutoff, F.lit(False))
    )


def resample_by_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    k: int | None = None,
    max_labels: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Select the `k` documents most representative of those labelled as good.

    Args:
        docs_df: DataFrame with doc_id and text columns. All rows are used to fit the raw model,
            and all are scored.
        labels_df: DataFrame with doc_id and quality (1 good, 0 bad) for a subset of the documents.
            The good documents provide the target set.
        k: Number of documents to select. Defaults to the number at or above the weight threshold
            that best separates good labels from bad, so nothing is dropped from a clean corpus.
        max_labels: Maximum number of labels to use, drawn as a seeded sample. Bounds the broadcast
            size.
        seed: Random seed for the label sample and the Gumbel noise.

    Returns:
        A DataFrame with doc_id, text_hash, log_weight, gumbel_key and selected for every row of
        `docs_df`.

    Texts are scored without truncation. Null texts and texts with no tokens get a null weight and
    are never selected. Duplicate rows are counted separately and tie, because the noise is derived
    from doc_id (even if null) and text. All rows tied at the cutoff are selected. Labels containing
    nulls are ignored, and conflicting labels count as bad. If there are no labels, every scored text
    is selected. Other columns are ignored, and empty input produces empty output.
    """
    docs_df = docs_df.select("doc_id", "text")
    labels_by_doc = labels_df.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels_df = labels_by_doc.agg(F.expr("min(quality) > 0 AS good"))
    doc_labels_df = F.broadcast(
        materialize(bounded_sample(doc_labels_df, ["doc_id"], max_labels, seed + 1))
    )
    in_target = F.col("good") & (uniform(seed + 2, "doc_id") * _CALIBRATION_FOLDS > 1)
    model = ImportanceModel.fit(
        docs_df.join(doc_labels_df.filter(in_target), "doc_id", "semi"), docs_df
    )
    scored_df = compute_gumbel_keys(docs_df, model, seed)
    if k is None:
        k = _calibrate_selection_size(
            scored_df, doc_labels_df.withColumn("in_target", in_target)
        )
    return gumbel_top_k(scored_df, k)


def _calibrate_selection_size(scored_df: DataFrame, doc_labels_df: DataFrame) -> int:
    """Count the documents above the lowest weight threshold that minimizes misclassification."""
    gain_expr = f"IF(good, IF(in_target, 1, {_CALIBRATION_FOLDS}), IF(NOT good, -1, 0))"
    # The asinh scale maps all possible weights to fewer than 1,000 bins.
    histogram_df = (
        scored_df.filter("log_weight IS NOT NULL")
        .join(doc_labels_df, "doc_id", "left")
        .groupBy(F.expr("floor(32 * asinh(log_weight))"))
        .agg(F.count("*"), F.expr(f"sum({gain_expr})"))
    )
    best, total_gain, num_selected = (0, 0), 0, 0
    for _, count, bin_gain in sorted(histogram_df.collect(), reverse=True):
        total_gain = total_gain + bin_gain
        num_selected = num_selected + count
        best = max(best, (total_gain, num_selected))
    return best[1]


def _collect_bucket_counts(docs_df: DataFrame, buckets: int) -> np.ndarray:
    partial_counts_df = docs_df.select("text").mapInArrow(
        partial(_count_partition_buckets, buckets), "bucket long, count long"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(totals["bucket"].to_numpy(), totals["count"].to_numpy(), buckets)


def _count_partition_buckets(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            for bucket_ids, _ in _ngram_buckets(batch["text"][chunk], buckets):
                counts += np.bincount(bucket_ids, minlength=buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
    )


def _ngram_buckets(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bucket ids, text indices) arrays, first for the unigrams and then for the bigrams."""

    def hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * np.uint64(buckets) >> 32).view(np.int64)

    tokenized = TokenizedTexts.of(texts, WHITESPACE_PUNCT_BYTE_CLASSES, lower=True)
    token_hashes = tokenized.hashes()
    text_indices = offsets_to_parent_indices(tokenized.offsets)
    yield hash_to_bucket(token_hashes), text_indices

    bigram_buckets = hash_to_bucket(
        mix64(token_hashes[:-1] * GOLDEN_GAMMA + token_hashes[1:])
    )
    bigram_buckets[token_hashes[:-1] == token_hashes[1:]] = _REPEATED_WORD_BUCKET
    in_same_text = text_indices[:-1] == text_indices[1:]
    yield bigram_buckets[in_same_text], text_indices[1:][in_same_text]
