"""Vectorized tokenization and word hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from listening_enrich.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
    to_list_array,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte class lookup tables. A token is a run of bytes of the same class; class 0 marks delimiters.
WHITESPACE_BYTE_CLASSES = bytes(
    chr(byte) not in string.whitespace for byte in range(256)
)
WHITESPACE_PUNCT_BYTE_CLASSES = bytes(
    2 if chr(byte) in string.punctuation else WHITESPACE_BYTE_CLASSES[byte]
    for byte in range(256)
)

# Texts are processed in slices of about this size so that the arrays fit in the CPU cache.
SLICE_BYTES = 512 * 1024

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_list(text: Column | str) -> Column:
    """Split a text into words. Null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Return the size of `word_list` without materializing the words."""

    @F.arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        counts = [
            np.diff(TokenizedTexts.of(texts[text_slice]).offsets)
            for text_slice in text_slices(texts)
        ]
        return pa.array(np.concatenate(counts))

    return count_words(text)


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts, each covering at most `target_bytes` plus one text.

    Unused memory is released to the OS after the last slice. Python workers are reused across
    tasks and would otherwise hold their peak allocation for the lifetime of the executor.
    """
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = [0, *find_run_starts(starts // target_bytes)[1:].tolist(), len(texts)]
    yield from (slice(start, end) for start, end in pairwise(boundaries))
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    concatenated = pc.binary_join(
        to_list_array(binary, [0, len(binary)]), pa.scalar(b"", binary.type)
    )
    return concatenated[0].as_py(), lengths_to_offsets(
        pc.binary_length(binary).to_numpy()
    )


def sliding_byte_windows(raw: bytes, width: int) -> np.ndarray:
    """Return the `width` bytes starting at each offset of `raw` as a little-endian integer."""
    return np.ndarray(len(raw), f"<u{width}", raw + bytes(width), strides=(1,))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts with their token boundaries.

    Attributes:
        raw: The concatenated bytes of the texts.
        bounds: The start offset of each text in `raw`, followed by the end offset of the last.
        starts: The start offset of each token in `raw`.
        ends: The end offset of each token in `raw`.
        offsets: The number of tokens before each text, followed by the total token count.
    """

    raw: bytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        byte_classes: bytes = WHITESPACE_BYTE_CLASSES,
        *,
        lower: bool = False,
    ) -> TokenizedTexts:
        """Tokenize `texts` into runs of the same byte class. `lower` lowercases A-Z only."""
        raw, bounds = text_bytes(texts)
        class_ids = np.frombuffer(raw.translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(raw) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[bounds] = True
        run_boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(class_ids[run_boundaries[:-1]] != 0)
        starts = run_boundaries[token_runs]
        ends = run_boundaries[token_runs + 1]
        return cls(
            raw.lower() if lower else raw,
            bounds,
            starts,
            ends,
            starts.searchsorted(bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full token, computed in 8-byte chunks."""
        byte_windows = sliding_byte_windows(self.raw, 8)
        lengths = self.ends - self.starts
        hashes = mix64(
            byte_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_tokens = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_tokens] - 1) // 8
        token_indices = np.repeat(long_tokens, extra_chunk_counts)
        chunk_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = (
            byte_windows[self.starts[token_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[token_indices] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes,
            token_indices,
            mix64(mix64(chunks) + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Combine token hashes into n-gram hashes and return them with their per-text offsets."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    num_windows = max(len(hashes) - n + 1, 0)
    rolling_hashes = hashes[:num_windows].copy()
    for step in range(1, n):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += hashes[step : step + num_windows]
    return mix64(
        rolling_hashes[concat_ranges(offsets[:-1], counts)]
    ), lengths_to_offsets(counts)
