"""Find candidate pairs of segments to match between later and earlier documents.

Scanning every document against every reference shard would be quadratic in the corpus size.
Instead, each word window (n-gram) is fingerprinted and bucketed by its fingerprint. This identifies
which segments share content; the suffix automata then find the exact matches and their positions.

Windows are shuffled in compressed blocks, at a few bytes each, rather than as rows. To keep blocks
full, a large corpus is bucketed over several shuffles, each using a longer fingerprint prefix.
Windows are deduplicated at every step, so a very frequent passage does not cause bucket skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.llm.arrays import (
    compress,
    decompress,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from listening_enrich.llm.frames import hash_partition_id
from listening_enrich.llm.words import TokenizedTexts, ngram_hashes, text_slices

# Number of consecutive windows per segment.
SEGMENT_WINDOWS = 128

# Target bytes of input text per bucket, and per slice whose windows are packed together.
BUCKET_TEXT_BYTES = 4 * 1024 * 1024
_PACKED_TEXT_BYTES = 4 * 1024 * 1024

# Maximum number of bits that each shuffle adds to the bucket prefix.
BITS_PER_STEP = 10

# Fingerprint bits kept after the bucket prefix. About one window in 10**9 has a hash collision.
_FINGERPRINT_BITS = 48

_BLOCK_SCHEMA = "bucket long, windows binary, routes binary"
_ROUTE_COLUMNS = ["doc_id", "segment", "reference_id", "reference_segment"]

Batches = Iterator[pa.RecordBatch]


def build_segment_routes(docs: DataFrame, window: int) -> DataFrame:
    """Return routes from (doc_id, segment) to candidate (reference_id, reference_segment) pairs.

    Whenever a window also occurs in a document with a smaller doc_id, its segment is routed to a
    segment of such a document that contains it. `docs` must have a non-null doc_id and a text column.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    bits = max(math.ceil(math.log2(total_bytes / BUCKET_TEXT_BYTES)), 1)
    num_steps = math.ceil(bits / BITS_PER_STEP)
    depths = [math.ceil(bits * step / num_steps) for step in range(1, num_steps + 1)]

    # The reference chosen for a segment depends on row order. Sort so that a task retried after
    # executor loss produces the same blocks.
    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    blocks = sorted_docs.mapInArrow(
        partial(_bucket_windows, window, bits, depths[0]), _BLOCK_SCHEMA
    )
    for depth, next_depth in pairwise(depths):
        partitioned = _repartition_by_bucket(blocks, 1 << bits - depth)
        blocks = partitioned.mapInArrow(
            partial(_split_buckets, next_depth), _BLOCK_SCHEMA
        )
    routes = _repartition_by_bucket(blocks, 1).mapInArrow(
        _emit_routes, ", ".join(f"{name} long" for name in _ROUTE_COLUMNS)
    )
    return routes.distinct()


def _repartition_by_bucket(blocks: DataFrame, num_salts: int) -> DataFrame:
    """Repartition blocks by bucket and a salt (`lane`), using as many salts as final sub-buckets."""
    salted = blocks.withColumn(
        "lane", hash_partition_id(F.lit(num_salts), "windows", "routes")
    )
    return salted.repartition("bucket", "lane").sortWithinPartitions(
        "lane", *blocks.columns
    )


def _bucket_windows(window: int, bits: int, depth: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in text_slices(batch["text"], _PACKED_TEXT_BYTES):
            windows = _hash_windows(batch[chunk], window)
            windows[0] &= -1 << max(64 - bits - _FINGERPRINT_BITS, 0)
            yield from _pack_blocks(*_deduplicate_windows(windows), depth)


def _split_buckets(depth: int, batches: Batches) -> Batches:
    for windows, routes in _merge_lane_blocks(batches):
        yield from _pack_blocks(windows, routes, depth)


def _emit_routes(batches: Batches) -> Batches:
    for _, routes in _merge_lane_blocks(batches):
        yield pa.record_batch(list(routes), _ROUTE_COLUMNS)


def _pack_blocks(windows: np.ndarray, routes: np.ndarray, depth: int) -> Batches:
    """Pack windows into blocks by `depth`-bit hash prefix, splitting `routes` across the blocks."""
    if not windows.size:
        return
    bucket = windows[0] >> 64 - depth
    order = (bucket - bucket.min()).astype(np.uint16).argsort(kind="stable")
    starts = find_run_starts(bucket[order])
    blocks = np.split(windows.take(order, axis=1), starts[1:], axis=1)
    route_chunks = np.array_split(routes, len(starts), axis=1)
    yield pa.record_batch(
        [
            bucket[order[starts]],
            list(map(_pack, blocks)),
            list(map(_pack, route_chunks)),
        ],
        ["bucket", "windows", "routes"],
    )


def _merge_lane_blocks(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the deduplicated windows and accumulated routes for each (bucket, lane) group."""
    blocks = (block for batch in batches for block in batch.to_pylist())
    for _, lane_blocks in groupby(blocks, itemgetter("bucket", "lane")):
        packed_windows, packed_routes = zip(
            *map(itemgetter("windows", "routes"), lane_blocks)
        )
        deduplicated, routes = _deduplicate_windows(
            np.hstack([_unpack(blob, 3) for blob in packed_windows])
        )
        yield deduplicated, np.hstack(
            [routes, *(_unpack(blob, len(_ROUTE_COLUMNS)) for blob in packed_routes)]
        )


def _hash_windows(docs: pa.RecordBatch, window: int) -> np.ndarray:
    """Return a (3, n) array with the hash, doc_id and segment of every window."""
    window_chunks = []
    for chunk in text_slices(docs["text"]):
        words = TokenizedTexts.of(docs["text"][chunk])
        hashes, offsets = ngram_hashes(words.hashes(), words.offsets, window)
        counts = np.diff(offsets)
        doc_ids = np.repeat(docs["doc_id"][chunk].to_numpy(), counts)
        window_chunks.append(
            [
                hashes.view(np.int64),
                doc_ids,
                concat_ranges(0, counts) // SEGMENT_WINDOWS,
            ]
        )
    return np.hstack(window_chunks)


def _deduplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep each window once per segment of its earliest document, and route later ones to it."""
    order = windows[0].argsort()
    group_sizes = np.diff(find_run_starts(windows[0][order]), append=len(order))
    duplicate_idx = order[np.repeat(group_sizes > 1, group_sizes)]
    group_sizes = group_sizes[group_sizes > 1]
    duplicate_idx = duplicate_idx[np.lexsort(windows.take(duplicate_idx, axis=1)[::-1])]
    earliest_idx = np.arange(len(order))
    earliest_idx[duplicate_idx] = np.repeat(
        duplicate_idx[lengths_to_offsets(group_sizes)[:-1]], group_sizes
    )
    is_distinct = np.ones(len(order), bool)
    is_distinct[
        np.delete(duplicate_idx, find_run_starts(*windows.take(duplicate_idx, axis=1)))
    ] = False

    is_later = windows[1] != windows[1][earliest_idx]
    later_idx = np.flatnonzero(is_distinct & is_later)
    routes = np.vstack(
        [
            windows[1:].take(later_idx, axis=1),
            windows[1:].take(earliest_idx[later_idx], axis=1),
        ]
    )
    return windows.compress(is_distinct & ~is_later, axis=1), routes.take(
        find_run_starts(*routes), axis=1
    )


def _pack(rows: np.ndarray) -> bytes:
    """Compress a 2D integer array, delta-encoding its second row."""
    return compress(np.vstack([rows[0], np.diff(rows[1], prepend=0), rows[2:]]))


def _unpack(packed: bytes, num_rows: int) -> np.ndarray:
    rows = decompress(packed).reshape(num_rows, -1)
    rows[1] = rows[1].cumsum()
    return rows
