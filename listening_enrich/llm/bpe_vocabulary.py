"""Pre-tokenization and merging for a byte-level BPE vocabulary with an end-of-word suffix."""

from __future__ import annotations

import heapq
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from listening_enrich.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
    merge_by_mask,
    to_list_array,
)
from listening_enrich.llm.words import text_bytes

# The supported preprocessing pipeline: NFC normalization, whitespace collapsing and lowercasing,
# followed by a regex split and byte-level encoding.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_PRE_TOKENIZERS = ["Split", "ByteLevel"]

# Fast path for Latin letters and common punctuation, which are already in NFC and have the same
# categories and case mappings in every Unicode version. Other text uses the tokenizer's own tables.
_PLAIN_TEXT_PATTERN = r"^[\x21-\x7e\xa1-\x{24f}\x{2010}-\x{2027}]*$"

# Byte-level vocabularies map printable bytes to themselves and other bytes to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(0x100)) - set(_PRINTABLE))
_BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + i) for i, byte in enumerate(_UNPRINTABLE)
}
_CHAR_TO_BYTE = {ord(char): byte for byte, char in _BYTE_TO_CHAR.items()}

# Words up to this size use the vectorized merge. Longer words are merged one at a time with a heap.
_SHORT_WORD_BYTES = 128

_MERGED_SENTINEL = -1
_NO_RANK = (1 << 31) - 1
_WORD_LIST_TYPE = pa.list_(pa.binary())
_ID_LIST_TYPE = pa.list_(pa.int32())


class Vocabulary:
    """Tokens and merge rules loaded from a ``tokenizers`` JSON file.

    Attributes:
        tokens: the token strings, indexed by id.
        special_ids: the id of each special token. Special tokens are matched anywhere in a text.
    """

    def __init__(self, path: str | Path) -> None:
        definition = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_definition(definition, path)
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        ids = model["vocab"] | {token["content"]: token["id"] for token in added_tokens}
        self.tokens = sorted(ids, key=ids.get)
        self.special_ids = {
            token["content"].encode(): token["id"] for token in added_tokens
        }

        alphabet = [_BYTE_TO_CHAR[byte] for byte in range(0x100)]
        self._inner_ids = np.array([ids[char] for char in alphabet])
        self._final_ids = np.array(
            [ids[char + model["end_of_word_suffix"]] for char in alphabet]
        )
        self._merged_ids = np.array(
            [ids[left + right] for left, right in model["merges"]]
        )
        pairs = [ids[left] << 32 | ids[right] for left, right in model["merges"]]
        self._rank_of_pair = {pair: rank for rank, pair in enumerate(pairs)}
        self._pairs, self._ranks = np.array(sorted(self._rank_of_pair.items())).T.copy()

        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        pattern = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._word_or_space = regex.compile(f" |{pattern}")
        tokenizer = Tokenizer.from_file(str(path))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize texts into special tokens and normalized words. Merges never cross them."""
        is_plain = pc.match_substring_regex(texts, _PLAIN_TEXT_PATTERN).to_numpy(False)
        for special_token in self.special_ids:
            is_plain &= ~pc.match_substring(texts, special_token).to_numpy(False)
        joined_text = " ".join([*texts.filter(is_plain).to_numpy(False), ""])
        matches = pa.array(
            self._word_or_space.findall(joined_text.lower()), pa.binary()
        )
        is_space = pc.equal(matches, b" ").to_numpy(False)
        end_offsets = np.flatnonzero(is_space) - np.arange(is_plain.sum())
        plain_words = to_list_array(
            matches.filter(~is_space), np.append(0, end_offsets)
        )
        fallback_words = [
            self._words_of_any(text) for text in texts.filter(~is_plain).to_pylist()
        ]
        return merge_by_mask(
            is_plain, plain_words, pa.array(fallback_words, _WORD_LIST_TYPE)
        )

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids by applying BPE merges, lowest rank and leftmost first."""
        is_special = pc.is_in(
            words, pa.array(list(self.special_ids), words.type)
        ).to_numpy(False)
        is_short = (
            pc.binary_length(words).to_numpy() <= _SHORT_WORD_BYTES
        ) & ~is_special
        fallback_ids = [
            self._merge_one(word) for word in words.filter(~is_short).to_pylist()
        ]
        short_word_ids = self._merge_together(words.filter(is_short))
        return merge_by_mask(
            is_short, short_word_ids, pa.array(fallback_ids, _ID_LIST_TYPE)
        )

    def _words_of_any(self, text: str) -> list[bytes]:
        words = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                words.append(part.encode())
                continue
            pre_tokens = self._pre_tokenizer.pre_tokenize_str(
                self._normalizer.normalize_str(part)
            )
            words += (
                word.translate(_CHAR_TO_BYTE).encode("latin-1")
                for word, _ in pre_tokens
            )
        return words

    def _merge_together(self, words: pa.Array) -> pa.ListArray:
        """Run vectorized BPE, merging each unfinished word's lowest-rank pair per iteration."""
        buffer, offsets = text_bytes(words)
        byte_values = np.frombuffer(buffer, np.uint8)
        last_indices = offsets[1:] - 1
        word_indices = offsets_to_parent_indices(offsets)
        ids = self._inner_ids[byte_values]
        ids[last_indices] = self._final_ids[byte_values[last_indices]]
        ranks = np.full(len(ids), _NO_RANK)
        changed = np.arange(len(ids))
        while len(changed):
            ranks[changed] = _NO_RANK
            changed = changed[(changed >= 0) & (changed < len(ids) - 1)]
            pairs = ids[changed] << 32 | ids[changed + 1]
            pair_indices = self._pairs.searchsorted(pairs).clip(
                max=len(self._pairs) - 1
            )
            can_merge = (self._pairs[pair_indices] == pairs) & (
                word_indices[changed] == word_indices[changed + 1]
            )
            ranks[changed[can_merge]] = self._ranks[pair_indices[can_merge]]

            candidates = np.flatnonzero(ranks != _NO_RANK)
            priorities = ranks[candidates] << 32 | candidates
            left = (
                np.minimum.reduceat(
                    priorities, find_run_starts(word_indices[candidates])
                )
                & 0xFFFFFFFF
            )
            ids[left] = self._merged_ids[ranks[left]]
            keep_indices = np.delete(np.arange(len(ids)), left + 1)
            ids = ids[keep_indices]
            ranks = ranks[keep_indices]
            word_indices = word_indices[keep_indices]
            left -= np.arange(len(left))
            changed = np.concatenate([left - 1, left])
        return to_list_array(
            ids.astype(np.int32), lengths_to_offsets(np.bincount(word_indices))
        )

    def _merge_one(self, word: bytes) -> list[int]:
        if word in self.special_ids:
            return [self.special_ids[word]]
        ids = self._inner_ids[np.frombuffer(word, np.uint8)].tolist()
        ids[-1:] = int(self._final_ids[word[-1]]), _MERGED_SENTINEL
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))

        def get_pair_rank(pos: int) -> int:
            return self._rank_of_pair.get(ids[pos] << 32 | ids[next_pos[pos]], _NO_RANK)

        heap = sorted((get_pair_rank(pos), pos) for pos in range(len(word)))
        while heap[0][0] != _NO_RANK:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                right = next_pos[pos]
                ids[pos], ids[right] = int(self._merged_ids[rank]), _MERGED_SENTINEL
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                for left in {max(prev_pos[pos], 0), pos}:
                    heapq.heappush(heap, (get_pair_rank(left), left))
        return [token_id for token_id in ids if token_id != _MERGED_SENTINEL]


def _validate_tokenizer_definition(definition: dict, path: str | Path) -> None:
    def get_step_types(stage: str, key: str) -> list[str]:
        return [step["type"] for step in (definition[stage] or {}).get(key, [])]

    if (
        not definition["model"].get("end_of_word_suffix")
        or get_step_types("normalizer", "normalizers") != _NORMALIZERS
        or get_step_types("pre_tokenizer", "pretokenizers") != _PRE_TOKENIZERS
        or definition["decoder"] is not None
    ):
        raise ValueError(
            f"{path} is not a lower-casing, byte-level BPE tokenizer with word ends"
        )
