"""Tests comparing typo correction, fuzzy matching and full-text search with brute-force results."""

import math
import random
import re
from collections import Counter

import pytest

from listening_enrich.matching.near_misses import correct_typos, find_similar_names
from listening_enrich.matching.text_search import UNKNOWN_WORD_WEIGHT, search_full_text
from listening_enrich.operators import joins, similar_texts
from tests.helpers import (
    PAIR_SCHEMA,
    make_catalog,
    make_df,
    collect_sorted_rows,
    shuffle_count,
    track,
)


def misspell(name, num_edits, alphabet, rng):
    """Apply random character edits to a synthetic name."""
    for _ in range(num_edits):
        pos = rng.randint(0, len(name))
        name = (
            name[:pos] + rng.choice(["", *alphabet]) + name[pos + rng.randint(0, 1) :]
        )
    return name


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def jaccard(a, b):
    trigrams_a, trigrams_b = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in (a, b)
    )
    return len(trigrams_a & trigrams_b) / (len(trigrams_a | trigrams_b) or 1)


def inputs(spark, names, pairs):
    tracks = [track(f"t{i:03}", t, a, rank=i % 3) for i, (a, t) in enumerate(names)]
    return make_df(spark, PAIR_SCHEMA, [*pairs, (None, "x")]), make_catalog(
        spark, tracks
    )


def test_typo_correction_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "COMBINATIONS_PER_TASK", 4)
    rng, alphabet = random.Random(1), "abé🌙"
    names = [
        (rng.choice(["ada", "adb", "🌙", ""]), "".join(rng.choices(alphabet, k=length)))
        for length in [*range(14)] * 5
    ]
    pairs = {(a, misspell(t, rng.randint(1, 4), alphabet, rng)) for a, t in names * 4}
    pairs |= {(misspell(a, 2, alphabet, rng), t) for a, t in names}

    expected = []
    for artist, title in pairs - set(names):
        candidates = [
            (distance, i % 3, f"t{i:03}")
            for i, (a, t) in enumerate(names)
            if a == artist or t == title
            if (distance := edit_distance(a, artist) + edit_distance(t, title)) <= 2
        ]
        distance, _, track_id = min(candidates, default=(None, None, None))
        expected.append((artist, title, track_id, distance))
    assert {row[3] for row in expected} == {None, 1, 2}
    corrected = correct_typos(*inputs(spark, names, pairs)).drop("returned_track")
    assert collect_sorted_rows(corrected) == sorted(expected, key=lambda row: row[:2])


def test_similar_names_have_exact_scores_and_skewed_buckets_lose_no_matches(
    spark, monkeypatch
):
    rng = random.Random(2)
    alphabet = "abcdefghijklmnoé🌙"
    artists = ["the one prolific artist", "the one prolific artist", "bo"]
    names = [
        (rng.choice(artists), "".join(rng.choices(alphabet, k=12))) for _ in range(120)
    ]
    names += [("", ""), ("a", "b"), ("long", "".join(rng.choices(alphabet, k=1500)))]
    pairs = {
        (misspell(a, 1, alphabet, rng), misspell(t, 1, alphabet, rng)) for a, t in names
    }
    expected = {
        (artist, title, f"t{i:03}", similarity)
        for artist, title in pairs - set(names)
        for i, (a, t) in enumerate(names)
        if (similarity := jaccard(f"{artist} {title}", f"{a} {t}")) >= 0.7
    }

    matches = collect_sorted_rows(find_similar_names(*inputs(spark, names, pairs)))
    assert set(matches) <= expected
    assert len(matches) >= 0.97 * len(expected) > 40
    monkeypatch.setattr(similar_texts, "CROWD", 0)
    assert (
        collect_sorted_rows(find_similar_names(*inputs(spark, names, pairs))) == matches
    )


def test_full_text_search_tolerates_word_order_extra_words_and_accents(spark):
    names = [
        ("The Larks", "Salt Lantern"),
        ("The Owls", "Iron's Café"),
        ("The Owls", "Salt"),
    ]
    cases = {
        ("Larks, The", "Lantern Salt"): "t000",
        ("Larks", "Salt Lantern (feat. Zed)"): "t000",
        ("The Owls", "Iron’s Café"): "t001",
        ("the owls", "salt"): "t002",
        ("The Wrens", "Salt Lantern"): "MISSING",
        ("The Larks", "🌙"): "MISSING",
    }
    rows = search_full_text(*inputs(spark, names, cases)).collect()
    assert {row[:2]: row.trackID for row in rows} == {**cases, (None, "x"): "ERROR"}
    assert all(
        (row.score is None) == (row.trackID in ("MISSING", "ERROR")) for row in rows
    )


def test_full_text_search_matches_brute_force_best_score(spark):
    rng = random.Random(3)

    def generate_name(vocabulary):
        return " ".join(rng.sample(vocabulary.split(), rng.randint(1, 3)))

    names = [
        (generate_name("the a b c d"), generate_name("of e f g h i j k"))
        for _ in range(60)
    ]
    pairs = {
        (generate_name("the a b c x"), generate_name("of e f g h i y z"))
        for _ in range(80)
    } - set(names)
    doc_freqs = [
        Counter(w for n in {pair[f] for pair in names} for w in n.split())
        for f in (0, 1)
    ]

    def compute_similarity(field, a, b):
        def sum_idf(words):
            freqs = [doc_freqs[field][word] for word in words]
            return sum(
                math.log1p(len(set(names)) / n) if n else UNKNOWN_WORD_WEIGHT
                for n in freqs
            )

        words_a = set(re.findall(r"\w+", a))
        words_b = set(re.findall(r"\w+", b))
        return sum_idf(words_a & words_b) / math.sqrt(
            sum_idf(words_a) * sum_idf(words_b)
        )

    scores = {
        row[:2]: row.score
        for row in search_full_text(*inputs(spark, names, pairs)).collect()
    }
    for artist, title in pairs:
        similarities = [
            (compute_similarity(0, artist, a), compute_similarity(1, title, t))
            for a, t in names
        ]
        best_score = max(
            (x * y for x, y in similarities if min(x, y) >= 0.55), default=None
        )
        assert scores[artist, title] == pytest.approx(best_score)


def test_similarity_join_does_not_shuffle_pairs_sharing_only_an_artist(
    spark, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = random.Random(3)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    texts = [
        "prolific artist " + "".join(rng.choices(alphabet, k=14)) for _ in range(1100)
    ]
    query_texts = [*texts[1000:], texts[0] + "x"]
    catalog_texts = texts[:1000]
    left, right = (
        make_df(spark, "text string", zip(side))
        for side in (query_texts, catalog_texts)
    )
    with shuffle_count(spark, tmp_path / "log") as metrics:
        matches = collect_sorted_rows(
            similar_texts.find_similar_texts(left, right, 0.7)
        )
    assert matches == [
        (query_texts[-1], catalog_texts[0], jaccard(query_texts[-1], catalog_texts[0]))
    ]
    assert 0 < metrics["rows"] < 30 * len(texts)
