"""Compare near-duplicate groups with a brute-force all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from listening_enrich.llm import near_dedup
from listening_enrich.llm.arrays import lengths_to_offsets
from listening_enrich.llm.minhash import bins_per_band, compute_signatures
from listening_enrich.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, generate_words


@pytest.mark.parametrize("shared, own", [(1, 1), (6, 1), (400, 100)])
def test_sparse_and_dense_signatures_estimate_jaccard_similarity(shared, own):
    rng = np.random.default_rng(9)
    probes = rng.random((64, 64)).argsort(axis=1)
    match_rates = []
    for _ in range(300):
        hashes = rng.integers(2**64, size=shared + 2 * own, dtype=np.uint64)
        hash_sets = [np.sort(hashes[own:]), hashes[:0], np.sort(hashes[:-own])]
        sig_a, sig_empty, sig_b = compute_signatures(
            np.concatenate(hash_sets),
            lengths_to_offsets(list(map(len, hash_sets))),
            probes,
        )
        assert np.isin(sig_a, hash_sets[0]).all() and not sig_empty.any()
        match_rates.append((sig_a == sig_b).mean())
    assert np.mean(match_rates) == pytest.approx(shared / (shared + 2 * own), abs=0.02)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85])
def test_uses_widest_band_within_false_negative_rate(threshold):
    width = bins_per_band(threshold, 32, 1e-4)
    assert (1 - threshold**width) ** 32 <= 1e-4 < (1 - threshold ** (width + 1)) ** 32


def brute_force_near_dedup(rows, threshold):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        overlap = len(shingles_a & shingles_b)
        if overlap >= threshold * (len(shingles_a) + len(shingles_b) - overlap):
            min_root, max_root = sorted([group_ids[id_a], group_ids[id_b]])
            group_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in group_ids.items()
            }
    return [
        (doc_id, len(shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_edge_case_rows():
    rng = random.Random(10)

    def replace_random_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return [
            str(rng.random()) if i in positions else word
            for i, word in enumerate(words)
        ]

    variants = [
        replace_random_words(generate_words("cloud", 220), rng.randint(1, 4))
        for _ in range(90)
    ]
    sliding_windows = [
        generate_words("chain", 400)[start : start + 104] for start in range(0, 240, 8)
    ]
    templated = [
        generate_words("template", 100) + generate_words(seed, 25) for seed in range(40)
    ]
    near_threshold = [
        generate_words("edge", 104),
        generate_words("edge", 89),
        generate_words("out", 104),
        generate_words("out", 88),
    ]
    long_docs = [generate_words("long", 50_000), generate_words("long", 49_000)]
    short_docs = [["One", "two"], ["one", "TWO"], ["one"], ["É"], ["é"], [], []]
    texts = [
        *variants,
        *sliding_windows,
        *templated,
        templated[5][:-3],
        *near_threshold,
        *long_docs,
        *short_docs,
    ]
    texts += [generate_words("copy", 30)] * 100
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    duplicate_id_rows = [(700, rows[-1][1]), (700, " ".join(templated[9][:-2]))]
    return [
        *rows,
        rows[0],
        *duplicate_id_rows,
        (None, rows[0][1]),
        (600, None),
        (601, None),
    ]


@pytest.mark.parametrize("tile", [500_000, 1500])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(near_dedup, "SHINGLES_PER_TILE", tile)
    rows = make_edge_case_rows()
    actual = collect_sorted_rows(find_near_duplicates(documents(spark, rows), 0.85))
    assert sorted(actual, key=repr) == sorted(
        brute_force_near_dedup(rows, Fraction(85, 100)), key=repr
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(1, 60))
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (4, None),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "doc") == [
        (None, "mine"),
        (2, "mine"),
        (4, "mine"),
    ]


def test_handles_empty_input_and_rejects_out_of_range_threshold(spark):
    assert collect_sorted_rows(find_near_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError, match="85"):
        find_near_duplicates(documents(spark, []), 85)
