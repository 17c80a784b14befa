"""A word-level suffix automaton that tracks the earliest document containing each sequence."""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listening_enrich.llm.arrays import compress, decompress, from_list_array

_ROOT = 0
_NO_STATE = -1


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts every contiguous word sequence in a set of passages (Blumer et al., 1985).

    The automaton has at most two states and three transitions per word.

    Attributes:
        vocabulary: the distinct words. A word's symbol is its index in this array.
        moves: the sorted transition keys, each packed as ``state << 32 | symbol``.
        targets: the target state of each transition.
        links: each state's suffix link, i.e. the state of its longest suffix with more end positions.
        lengths: for each state, the length in words of its longest sequence.
        first_docs: for each state, the smallest doc_id in which its sequences occur.
    """

    vocabulary: pa.Array
    moves: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    first_docs: np.ndarray

    @classmethod
    def build(cls, passages: pa.Array, doc_ids: np.ndarray) -> SuffixAutomaton:
        """Build an automaton from tokenized passages and their document ids."""
        order = np.argsort(doc_ids, kind="stable")
        words, offsets = from_list_array(passages.take(order))
        encoded = words.dictionary_encode()
        separator = len(encoded.dictionary)
        symbols = np.insert(encoded.indices.to_numpy(), offsets[1:], separator)
        edges, links, lengths, first_ends = _build_states(symbols.tolist())

        degrees = np.fromiter(map(len, edges), np.int64)
        transition_keys = np.repeat(np.arange(len(edges)) << 32, degrees)
        transition_keys |= np.fromiter(chain.from_iterable(edges), np.int64)
        targets = np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int64)
        key_order = transition_keys.argsort()
        return cls(
            encoded.dictionary,
            transition_keys[key_order],
            targets[key_order],
            np.array(links),
            np.array(lengths),
            np.repeat(doc_ids[order], np.diff(offsets) + 1)[first_ends],
        )

    def to_bytes(self) -> bytes:
        vocabulary, *arrays = vars(self).values()
        return pickle.dumps(
            [vocabulary, *(compress(np.diff(array, prepend=0)) for array in arrays)]
        )

    @classmethod
    def from_bytes(cls, serialized: bytes) -> SuffixAutomaton:
        vocabulary, *arrays = pickle.loads(serialized)
        return cls(vocabulary, *(decompress(blob).cumsum() for blob in arrays))

    def matching_statistics(
        self, passages: pa.Array, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match ending at each word.

        Only matches in documents with a smaller id count. The scan is vectorized across passages:
        at each step, a passage either consumes its next word or follows a suffix link.
        """
        words, offsets = from_list_array(passages)
        unknown_symbol = len(self.vocabulary) + 1
        symbols = (
            pc.index_in(words, self.vocabulary).fill_null(unknown_symbol).to_numpy()
        )
        statistics = np.zeros(len(symbols), np.int64)
        position, end = offsets[:-1], offsets[1:]
        state, match_length = np.zeros((2, len(end)), np.int64)
        while (is_active := position < end).any():
            position, end, state, match_length, doc_ids = (
                values[is_active]
                for values in (position, end, state, match_length, doc_ids)
            )
            transition_key = state << 32 | symbols[position]
            transition_idx = self.moves.searchsorted(transition_key).clip(
                max=len(self.moves) - 1
            )
            target = self.targets[transition_idx]
            can_extend = (self.moves[transition_idx] == transition_key) & (
                self.first_docs[target] < doc_ids
            )
            suffix_state = self.links[state].clip(min=_ROOT)
            match_length = np.where(
                can_extend, match_length + 1, self.lengths[suffix_state]
            )
            statistics[position] = match_length
            position = position + (can_extend | (state == _ROOT))
            state = np.where(can_extend, target, suffix_state)
        return statistics


def _build_states(
    symbols: list[int],
) -> tuple[list[dict[int, int]], list[int], list[int], list[int]]:
    """Compute each state's transitions, suffix link, length and first end position."""
    edges = [{}]
    links = [_NO_STATE]
    lengths = [0]
    first_ends = [0]
    last = _ROOT
    for position, symbol in enumerate(symbols):
        state, last = last, len(edges)
        edges.append({})
        links.append(_ROOT)
        lengths.append(position + 1)
        first_ends.append(position)
        while state != _NO_STATE and symbol not in edges[state]:
            edges[state][symbol] = last
            state = links[state]
        if state == _NO_STATE:
            continue
        target = links[last] = edges[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = len(edges)
            edges.append(edges[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_ends.append(first_ends[target])
            links[target] = links[last] = clone
            while state != _NO_STATE and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = links[state]
    return edges, links, lengths, first_ends
