"""Tests for reports and analyses on a small synthetic study with hand-computed expected rows."""

import json
from datetime import date, datetime

import pytest

from listening_enrich.analysis import overview, taste
from listening_enrich.matching.resolve import get_distinct_pairs
from listening_enrich.matching.text_search import search_full_text
from listening_enrich.quality import coverage, doubts
from listening_enrich.service import planning, search
from listening_enrich.sources.histories import union_histories
from listening_enrich.study import TABLE_SCHEMAS
from listening_enrich.upkeep.refresh import find_changed_matches
from tests.helpers import (
    make_catalog,
    make_df,
    history,
    play,
    collect_sorted_rows,
    track,
)


@pytest.fixture(scope="module")
def plays(spark):
    """Plays that resolve, in order, to t1, t1, t2, t3, MISSING, ERROR, MISSING, t4, t1, MISSING."""
    return history(
        spark,
        play("Ada", "Harbor", ms=1500),
        play("Ada", "Harbor", ms=500),
        play("Ada", "Kiln", ms=2000),
        play("Bo", "Don't Go", at="2024-02-01 10:00"),
        play("Zed", "x"),
        play(None, "x"),
        play("Zed", "x", person="P2"),
        play("Cy", "Moss - Live", person="P2"),
        play(" ada", "HARBOR", person=None),
        play("Zed", "y", person=None),
    )


@pytest.fixture(scope="module")
def search_log(spark):
    def make_call(call_id, query_suffix, status, *track_ids):
        body = json.dumps(
            {"tracks": {"items": [{"id": track_id} for track_id in track_ids]}}
        )
        return (
            f"artist:{query_suffix}",
            call_id,
            datetime(2024, 1, call_id),
            status,
            body,
        )

    calls = [
        make_call(1, "Ada track:Harbor", 429),
        make_call(2, "Ada track:Harbor", 200, "t1"),
        make_call(3, "Ada track:Kiln", 200, "t7", "t2"),
        make_call(4, "Bo track:Don't Go", 200),
        make_call(5, "Bo track:Dont Go", 200),
        make_call(6, "Zed track:x", 200, "t8"),
        make_call(7, "Cy track:Moss - Live", 500),
    ]
    return make_df(spark, TABLE_SCHEMAS["search_responses"], calls)


def test_coverage_reports(plays, catalog):
    assert collect_sorted_rows(coverage.summarize_matches(plays, catalog)) == [
        (None, 2, 1, 1, 0),
        ("P1", 5, 3, 1, 1),
        ("P2", 2, 1, 1, 0),
    ]
    assert collect_sorted_rows(coverage.compute_fallback_yield(plays, catalog)) == [
        ("as_given", 3, 4, 3 / 8, 0.4),
        ("error", 1, 1, 1 / 8, 0.1),
        ("missing", 2, 3, 2 / 8, 0.3),
        ("no_apostrophe", 1, 1, 1 / 8, 0.1),
        ("no_dash", 1, 1, 1 / 8, 0.1),
    ]
    missing_pairs = coverage.get_top_missing_pairs(plays, catalog)
    assert collect_sorted_rows(missing_pairs) == [
        (1, "Zed", "x", 2, 2),
        (2, "Zed", "y", 1, 0),
    ]


def test_match_quality_checks(plays, catalog, search_log):
    overlong_plays = doubts.find_overlong_plays(plays, catalog)
    assert collect_sorted_rows(overlong_plays, "trackID", "msPlayed", "excess_ms") == [
        ("t1", 1500, 500)
    ]
    assert collect_sorted_rows(doubts.find_inconsistent_artists(plays, catalog)) == [
        ("Ada", "Ada", "id-Ada", 70, 1, 2),
        ("Ada", "Bo", "id-Bo", None, 1, 2),
    ]
    assert collect_sorted_rows(doubts.group_artist_aliases(plays, catalog)) == [
        ("id-Ada", "id-Ada", 2, 2),
        ("id-Bo", "id-Ada", 2, 2),
        ("id-Cy", "id-Cy", 1, 1),
    ]
    assert collect_sorted_rows(
        doubts.find_search_mismatches(plays.dropna(), catalog, search_log)
    ) == [
        ("Ada", "Kiln", "t2", "t7", "other_track", 1),
        ("Bo", "Don't Go", "t3", "MISSING", "catalog_only", 1),
        ("Cy", "Moss - Live", "t4", "ERROR", "search_error", 1),
        ("Zed", "x", "MISSING", "t8", "search_only", 2),
    ]


def test_api_call_planning(plays, catalog, search_log):
    assert collect_sorted_rows(planning.get_lookup_ids(plays, catalog)) == [
        ("artist", "id-Ada", 2, True),
        ("artist", "id-Bo", 2, True),
        ("artist", "id-Cy", 1, False),
        ("track", "t1", 2, True),
        ("track", "t2", 1, True),
        ("track", "t3", 1, False),
        ("track", "t4", 1, False),
    ]
    assert collect_sorted_rows(planning.compute_call_budget(plays, catalog)) == [
        ("all", None, 8, 14, 1, 1),
        ("person", None, 2, 4, 1, 1),
        ("person", "P1", 5, 7, 1, 1),
        ("person", "P2", 2, 6, 1, 1),
    ]
    pairs = get_distinct_pairs(
        plays.filter("artistName IS NULL OR artistName IN ('Bo', 'Cy')")
    )
    requests = search.plan_search_requests(pairs, search_log)
    assert collect_sorted_rows(requests, "query_text", "attempt", "stored") == [
        ("artist:Bo track:Don't Go", 1, True),
        ("artist:Bo track:Dont Go", 2, True),
        ("artist:Cy track:Moss - Live", 1, False),
        ("artist:Cy track:Moss Live", 3, False),
    ]


def test_taste_reports(plays, catalog):
    assert collect_sorted_rows(taste.compute_genre_shares(plays, catalog)) == [
        ("P1", None, 5000, 5 / 7),
        ("P1", "dub", 1000, 1 / 7),
        ("P1", "slow folk", 1000, 1 / 7),
        ("P2", None, 2000, 1),
    ]
    assert collect_sorted_rows(taste.compute_monthly_taste(plays, catalog)) == [
        ("P1", date(2024, 1, 1), 3, 2, 2, pytest.approx(3 / 2 ** (2 / 3)), 70),
        ("P1", date(2024, 2, 1), 1, 1, 0, 1, None),
        ("P2", date(2024, 1, 1), 1, 1, 1, 1, None),
    ]
    assert collect_sorted_rows(taste.get_top_artists(plays, catalog)) == [
        ("P1", 1, "id-Bo", 3000, 2, 2, None),
        ("P1", 2, "id-Ada", 2000, 2, 1, 70),
        ("P2", 1, "id-Cy", 1000, 1, 1, None),
    ]


def test_genre_quantiles_are_weighted_by_play_count(spark):
    catalog = make_catalog(
        spark,
        [track(title, title, "Ada") for title in "abc"],
        [{"track_id": title, "valence": n / 10} for n, title in enumerate("abc", 1)],
        [("id-Ada", ["dub", None, "dub"], 1)],
    )
    plays = history(spark, *(play("Ada", title) for title in "aaaaabbbbc"))
    quantiles = overview.compute_genre_quantiles(plays, catalog)
    assert collect_sorted_rows(quantiles) == [("dub", "valence", 10, 0.1, 0.1, 0.2)]


def test_detects_new_and_outranked_matches_after_catalog_refresh(spark, plays, catalog):
    new_tracks = make_catalog(
        spark, [track("t0", "Harbor", "Ada"), track("t8", "X", "Zed")]
    ).tracks
    assert collect_sorted_rows(
        find_changed_matches(plays, catalog.tracks, catalog.tracks.union(new_tracks))
    ) == [
        (" ada", "HARBOR", "t1", "t0", 1, 0),
        ("Ada", "Harbor", "t1", "t0", 2, 1),
        ("Zed", "x", "MISSING", "t8", 2, 2),
    ]


def test_unions_histories_by_column_name(spark):
    first = make_df(spark, "trackName string, msPlayed bigint", [("a", 1)] * 2)
    second = make_df(spark, "platform string, trackName string", [("tv", "a")])
    assert collect_sorted_rows(union_histories(first, second)) == [
        ("a", None, "tv"),
        *[("a", 1, None)] * 2,
    ]


def test_full_text_search_breaks_ties_by_exact_name_then_rank_then_id(spark):
    ranks = {
        "Salt Iron Moss": 9,
        "Moss Salt Iron": 2,
        "Iron Moss Salt": 2,
        "Iron Salt Moss": None,
    }
    tracks = [
        track(f"t{4 - n}", title, "Ada", rank=ranks[title])
        for n, title in enumerate(ranks)
    ]
    plays = history(spark, play("Ada", "Salt Iron Moss"), play("Ada", "Moss Iron Salt"))
    matches = search_full_text(plays, make_catalog(spark, tracks))
    assert collect_sorted_rows(matches, "trackName", "trackID", "score") == [
        ("Moss Iron Salt", "t2", 1),
        ("Salt Iron Moss", "t4", 1),
    ]
