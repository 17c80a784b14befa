"""Shingle sets and MinHash sketches using one-permutation hashing with optimal densification.

Shingles are hashed once, the hash range is split into bins, and each bin keeps its minimum (Li et
al., 2012). An empty bin copies the first non-empty bin in its own random probe order (Shrivastava,
2017). The probability that two sets match in a bin then equals their Jaccard similarity.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from listening_enrich.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
    mix64,
    to_list_array,
)
from listening_enrich.llm.words import TokenizedTexts, ngram_hashes, text_slices

_SKETCH_SCHEMA = (
    "n_shingles long, fingerprint struct<high: long, low: long>, buckets array<long>"
)
_MAX_BINS_PER_BAND = 16
_SETS_PER_PASS = 128


def bins_per_band(threshold: float, bands: int, miss_rate: float) -> int:
    """Return the largest band width whose false negative rate at `threshold` is <= `miss_rate`."""
    if threshold >= 1:
        return _MAX_BINS_PER_BAND
    band_width = math.log(1 - miss_rate ** (1 / bands)) / math.log(threshold)
    return min(max(math.floor(band_width), 1), _MAX_BINS_PER_BAND)


def shingle_set(text: Column | str, n: int) -> Column:
    """Return 64-bit hashes of the full text's distinct word `n`-grams, after ASCII lowercasing."""

    @F.arrow_udf("array<long>")
    def shingle_set_udf(texts: pa.Array) -> pa.Array:
        batches = (
            _compute_shingles(texts[batch_slice], n)
            for batch_slice in text_slices(texts)
        )
        return pa.concat_arrays(
            [
                to_list_array(shingles.view(np.int64), offsets)
                for shingles, offsets in batches
            ]
        )

    return shingle_set_udf(text)


def minhash_sketch(text: Column | str, n: int, bands: int, band_width: int) -> Column:
    """Return a struct of the `shingle_set`'s size, 128-bit `fingerprint` and LSH bucket per band."""
    bin_ids = np.arange(bands * band_width, dtype=np.uint64)
    probe_order = (
        mix64((bin_ids[:, None] << 32 | bin_ids) + GOLDEN_GAMMA)
        .argsort(axis=1)
        .astype(np.int16)
    )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = _compute_shingles(texts, n)
        buckets = np.empty((len(texts), bands), np.uint64)
        for start in range(0, len(texts), _SETS_PER_PASS):
            bounds = offsets[start : start + _SETS_PER_PASS + 1]
            signatures = compute_signatures(
                shingles[bounds[0] : bounds[-1]], bounds - bounds[0], probe_order
            )
            hashes_by_band = mix64(signatures + bin_ids * GOLDEN_GAMMA).reshape(
                -1, bands, band_width
            )
            buckets[start : start + _SETS_PER_PASS] = hashes_by_band.sum(axis=2)
        fingerprint_parts = [
            _segment_sums(shingles, offsets),
            _segment_sums(mix64(shingles), offsets),
        ]
        return pa.StructArray.from_arrays(
            [
                np.diff(offsets),
                pa.StructArray.from_arrays(fingerprint_parts, ["high", "low"]),
                to_list_array(
                    buckets.view(np.int64).ravel(), bands * np.arange(len(texts) + 1)
                ),
            ],
            ["n_shingles", "fingerprint", "buckets"],
        )

    @F.arrow_udf(_SKETCH_SCHEMA)
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_batch(texts[batch_slice]) for batch_slice in text_slices(texts)]
        )

    return sketch_udf(text)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, probe_order: np.ndarray
) -> np.ndarray:
    """Compute one MinHash signature row per sorted shingle set. Empty sets get all zeros.

    Row `i` of `probe_order` lists the bins to probe, in order, when bin `i` is empty.
    """
    num_sets = len(offsets) - 1
    num_bins = len(probe_order)
    slots = offsets_to_parent_indices(offsets) * num_bins + (
        (shingles >> 32) * np.uint64(num_bins) >> 32
    ).view(np.int64)
    min_indices = find_run_starts(slots)
    signatures = np.zeros(num_sets * num_bins, np.uint64)
    is_filled = np.zeros(num_sets * num_bins, bool)
    signatures[slots[min_indices]], is_filled[slots[min_indices]] = (
        shingles[min_indices],
        True,
    )

    empty_slots = np.flatnonzero(~is_filled & np.repeat(np.diff(offsets) > 0, num_bins))
    num_probed = 0
    while len(empty_slots):
        bin_ids = empty_slots % num_bins
        probe_slots = (empty_slots - bin_ids)[:, None] + probe_order[
            bin_ids, num_probed : 2 * num_probed + 1
        ]
        source_slots = probe_slots[
            np.arange(len(empty_slots)), is_filled[probe_slots].argmax(axis=1)
        ]
        signatures[empty_slots] = signatures[source_slots]
        empty_slots = empty_slots[~is_filled[source_slots]]
        num_probed = 2 * num_probed + 1
    return signatures.reshape(num_sets, num_bins)


def _compute_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted shingle sets and offsets. Texts of 1 to `n - 1` words are padded to one shingle."""
    words = TokenizedTexts.of(texts, lower=True)
    word_counts = np.diff(words.offsets)
    padding = np.where(word_counts > 0, np.maximum(n - word_counts, 0), 0)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    shingles, offsets = ngram_hashes(
        padded_hashes, lengths_to_offsets(word_counts + padding), n
    )
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_indices = find_run_starts(shingles, offsets_to_parent_indices(offsets))
    return shingles[distinct_indices], distinct_indices.searchsorted(offsets)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values.view(np.int64))[offsets])
