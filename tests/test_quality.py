"""Test that data quality checks detect injected defects."""

from dataclasses import replace

import pytest

from listening_enrich.quality import coverage, doubts, inputs
from tests.helpers import make_catalog, history, play, collect_sorted_rows, track


def test_detects_catalog_problems(spark):
    catalog = make_catalog(
        spark,
        [
            track("fine", "x", "Ada"),
            track("bare", None, None),
            track("odd", "y", "Ada", "Bo"),
        ],
        [
            {"track_id": "fine", "duration_ms": 1, "valence": 1.0},
            {"track_id": "odd", "duration_ms": 1, "liveness": float("nan")},
            {"track_id": "lost"},
        ],
        [("id-Ada", None, None)],
    )
    assert collect_sorted_rows(inputs.find_catalog_problems(catalog)) == [
        ("bad_duration", "lost"),
        ("no_credit", "bare"),
        ("no_features", "bare"),
        ("no_title", "bare"),
        ("orphan_features", "lost"),
        ("out_of_range", "odd"),
        ("unknown_artist", "id-Bo"),
    ]


@pytest.mark.parametrize("name", ["tracks", "features", "artists"])
def test_catalog_check_rejects_duplicate_ids(catalog, name):
    table = getattr(catalog, name)
    with pytest.raises(ValueError, match=f"The {name} table holds"):
        inputs.find_catalog_problems(replace(catalog, **{name: table.union(table)}))


def test_reconcile_detects_missing_duplicate_and_unexpected_plays(spark):
    unchanged = play(None, None, person=None)
    duplicated = play("Ada", "Harbor", person="doubled")
    before = history(spark, unchanged, duplicated, play("Bo", "Kiln", person="lost"))
    after = history(
        spark, unchanged, duplicated, duplicated, play("Bo", "Kiln", person="invented")
    )
    assert collect_sorted_rows(coverage.reconcile(before, after)) == [
        (None, 1, 1, 1, 1, True),
        ("doubled", 1, 2, 1, 1, False),
        ("invented", 0, 1, 0, 1, False),
        ("lost", 1, 0, 1, 0, False),
    ]


def test_track_completion_median_is_exact_for_odd_and_even_counts(spark, catalog):
    even = [play("Ada", "Harbor", ms=ms) for ms in (0, 500, 1000, -1, None)]
    odd = [play("Bo", "Kiln", ms=ms) for ms in (500, 500, 2000)]
    plays = history(
        spark, *even, play("ADA", "Harbor", ms=9000), *odd, play("Bo", "Dont Go")
    )
    assert collect_sorted_rows(doubts.compute_track_completion(plays, catalog)) == [
        ("t1", 4, 2, 0.75, 0.25),
        ("t2", 3, 1, 0.25, 0.0),
    ]


def test_coverage_time_share_is_null_without_positive_play_time(spark, catalog):
    plays = history(
        spark,
        play("Ada", "Harbor", ms=300),
        play("Nobody", "Nothing", ms=100),
        play("Bo", "Kiln", ms=-5, person=None),
    )
    assert collect_sorted_rows(
        coverage.compute_enrichment_coverage(plays, catalog)
    ) == [
        (None, 1, 1, 1, 0, None),
        ("P1", 2, 1, 1, 1, 0.75),
    ]
