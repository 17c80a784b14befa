"""A memory-mappable minimal acyclic finite-state transducer (FST) from words to lists of ids.

Each arc consumes one byte and emits the common output prefix of all words reachable through it.
Pushing outputs toward the start lets words with a common suffix share states (Mihov and Maurel, 2000).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from listening_enrich.llm.arrays import lengths_to_offsets, concat_ranges, to_list_array
from listening_enrich.llm.words import text_bytes

# The end-of-word label, and the total number of labels.
_END_LABEL = 256
_NUM_LABELS = 257

_ACCEPTING_STATE = 0

Entry = tuple[tuple[int, ...], tuple[int, ...]]


@dataclass(frozen=True)
class Transducer:
    """An FST with its arcs stored in flat arrays. The start state has the highest index.

    Attributes:
        arcs: the sorted arc keys, each encoded as ``state * _NUM_LABELS + label``.
        targets: the target state of each arc.
        output_offsets: each arc's start offset in `outputs`, followed by the final end offset.
        outputs: the concatenated ids emitted by the arcs.
    """

    arcs: np.ndarray
    targets: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, tuple[int, ...]]) -> Transducer:
        """Build the minimal transducer that maps each word of a non-empty `lexicon` to its ids."""
        states: dict[tuple, int] = {(): _ACCEPTING_STATE}

        def build_state(entries: list[Entry], depth: int, num_emitted: int) -> int:
            arcs = []
            for label, group in groupby(entries, lambda entry: entry[0][depth]):
                subtree = list(group)
                ids = (
                    subtree[0][1]
                    if len(subtree) == 1
                    else commonprefix([ids for _, ids in subtree])
                )
                target = (
                    _ACCEPTING_STATE
                    if label == _END_LABEL
                    else build_state(subtree, depth + 1, len(ids))
                )
                arcs.append((label, target, ids[num_emitted:]))
            return states.setdefault(tuple(arcs), len(states))

        build_state(
            sorted(((*word, _END_LABEL), ids) for word, ids in lexicon.items()), 0, 0
        )
        labels, targets, outputs = zip(*chain.from_iterable(states))
        sources = np.repeat(np.arange(len(states)), [len(arcs) for arcs in states])
        return cls(
            sources * _NUM_LABELS + labels,
            np.array(targets, np.int64),
            lengths_to_offsets([len(ids) for ids in outputs]),
            np.fromiter(chain.from_iterable(outputs), np.int64),
        )

    def to_bytes(self) -> bytes:
        """Serialize the arc count followed by the four arrays as little-endian 64-bit integers."""
        return (
            np.concatenate([[len(self.arcs)], *vars(self).values()])
            .astype("<i8")
            .tobytes()
        )

    @classmethod
    def memory_map(cls, path: str) -> Transducer:
        """Memory-map a file in `to_bytes` format, so all processes on a machine share one copy."""
        data = np.asarray(np.memmap(path, "<i8", mode="r"))
        num_arcs = data[0]
        return cls(*np.split(data[1:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]))

    @property
    def start(self) -> int:
        return int(self.arcs[-1] // _NUM_LABELS)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the `words` found in the lexicon, and the ids of each word found."""
        raw, bounds = text_bytes(words)
        labels = np.insert(
            np.frombuffer(raw, np.uint8).astype(np.int16), bounds[1:], _END_LABEL
        )
        starts = bounds + np.arange(len(bounds))
        arc_by_position = np.full(len(labels), -1)
        position = starts[:-1]
        state = np.full(len(words), self.start)
        while len(position):
            arc_key = state * _NUM_LABELS + labels[position]
            arc_idx = self.arcs.searchsorted(arc_key).clip(max=len(self.arcs) - 1)
            has_arc = self.arcs[arc_idx] == arc_key
            arc_by_position[position[has_arc]] = arc_idx[has_arc]
            is_active = has_arc & (labels[position] != _END_LABEL)
            position = position[is_active] + 1
            state = self.targets[arc_idx[is_active]]

        found = arc_by_position[starts[1:] - 1] >= 0
        path_lengths = np.diff(starts)[found]
        path_arcs = arc_by_position[concat_ranges(starts[:-1][found], path_lengths)]
        output_starts = self.output_offsets[path_arcs]
        output_counts = self.output_offsets[path_arcs + 1] - output_starts
        ids = self.outputs[concat_ranges(output_starts, output_counts)].astype(np.int32)
        return found, to_list_array(
            ids, lengths_to_offsets(output_counts)[lengths_to_offsets(path_lengths)]
        )
