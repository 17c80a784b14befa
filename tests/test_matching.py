"""Tests for resolving names, enriching tracks and joining the results back to plays."""

import pytest

from listening_enrich import Catalog, enrich_tracks, hydrate, track_details
from listening_enrich.matching.by_duration import select_match_by_duration
from listening_enrich.matching.enrich import join_tracks_to_history
from listening_enrich.matching.resolve import candidates, resolve
from listening_enrich.schemas import FEATURE_COLUMNS, MATCH_COLUMNS, PAIR_COLUMNS
from tests.helpers import (
    PAIR_SCHEMA,
    make_catalog,
    make_df,
    history,
    play,
    collect_sorted_rows,
    track,
)

TRACKS = [
    track("b", "Tie", "Ada", rank=3),
    track("B", "Tie", "Ada", rank=3),
    track("A", "Tie", "Ada", rank=None),
    track("given", "It's", "Ada", rank=99),
    track("stripped", "Its", "Ada", rank=1),
    track("apostrophe", "Dont", "OHara"),
    track("dash", "Moss Live", "Ada"),
    track("both", "Mosss Edit", "Ada"),
    track("guest", "Duet", "Bo", "Ada", " ADA"),
    track("blank", "", ""),
    track("untitled", None, "Ada"),
    track("second", "Solo", None, "Cy"),
    ("uncredited", "Nobody", None, 1),
]

MATCH_CASES = {
    "ties go to the smallest id, null ranks last": ("Ada", "Tie", "B", 1),
    "case and outer spaces are ignored": ("  aDA ", "TIE ", "B", 1),
    "other white space is not": ("Ada", "Tie\t", "MISSING", None),
    "an earlier attempt beats a better rank": ("Ada", "It's", "given", 1),
    "apostrophes go from both names": ("O'Hara", "Don't", "apostrophe", 2),
    "curly apostrophes stay": ("OHara", "Don’t", "MISSING", None),
    "a hyphen goes with its space": ("Ada", "Moss - Live", "dash", 3),
    "a bare hyphen stays": ("Ada", "Moss -Live", "MISSING", None),
    "removals do not add up": ("Ada", "Moss's - Edit", "MISSING", None),
    "any credit matches": ("Ada", "Duet", "guest", 1),
    "a credit after a null one matches": ("Cy", "Solo", "second", 1),
    "empty names are names": ("", "", "blank", 1),
    "a null artist is an error": (None, "Nobody", "ERROR", None),
    "a null title is an error": ("Ada", None, "ERROR", None),
    "so is a null name beside a fallback": ("O'Hara", None, "ERROR", None),
}


@pytest.fixture(scope="module")
def resolved(spark):
    pairs = make_df(spark, PAIR_SCHEMA, [case[:2] for case in MATCH_CASES.values()])
    rows = resolve(pairs, make_catalog(spark, TRACKS).tracks).collect()
    assert len(rows) == len(MATCH_CASES)
    return {(row.artistName, row.trackName): row for row in rows}


@pytest.mark.parametrize("case", MATCH_CASES)
def test_matching_rule(resolved, case):
    artist, title, track_id, attempt = MATCH_CASES[case]
    assert (resolved[artist, title].trackID, resolved[artist, title].attempt) == (
        track_id,
        attempt,
    )


def test_resolve_returns_first_credited_artist_and_null_details_when_unmatched(
    resolved,
):
    assert resolved["Ada", "Duet"][3:6] == ("Bo", "id-Bo", "Duet")
    assert resolved["Cy", "Solo"][3:6] == (None, None, "Solo")
    assert (
        resolved["Ada", None][3:6]
        == resolved["Ada", "Tie\t"][3:6]
        == (None, None, None)
    )


def test_candidates_are_deduplicated_and_ranked_without_fallback(spark):
    pairs = make_df(
        spark, PAIR_SCHEMA, [("ada", "tie"), ("Ada", "Duet"), ("O'Hara", "Dont")]
    )
    matches = candidates(pairs, make_catalog(spark, TRACKS).tracks)
    assert collect_sorted_rows(matches, "trackID", "hit_no") == [
        ("A", 3),
        ("B", 1),
        ("b", 2),
        ("guest", 1),
    ]


@pytest.mark.parametrize(
    "columns", ["a int, b int", "artistName string, TRACKNAME string"]
)
def test_missing_name_columns_are_listed_in_error(spark, catalog, columns):
    for transform in (enrich_tracks, hydrate):
        with pytest.raises(KeyError, match="artistName.*trackName"):
            transform(make_df(spark, columns), catalog)


@pytest.mark.parametrize(
    "flags, added",
    [
        ({}, []),
        ({"artist_info": True}, ["genres", "popularity"]),
        ({"audio_features": True}, FEATURE_COLUMNS),
        ({"return_all": True}, [*FEATURE_COLUMNS, "genres", "popularity"]),
    ],
)
def test_flags_select_output_columns(spark, catalog, flags, added):
    assert (
        enrich_tracks(history(spark), catalog, **flags).columns
        == PAIR_COLUMNS + MATCH_COLUMNS + added
    )


def test_hydrate_preserves_all_plays_and_extra_columns(spark, catalog, caplog):
    plays = history(
        spark,
        play("Ada", "Harbor"),
        play("Ada", "Harbor"),
        play("ADA", "harbor"),
        play(None, None),
    ).selectExpr("*", "7 AS `device id`")
    with caplog.at_level("INFO", "listening_enrich"):
        enriched = hydrate(plays, catalog, return_all=True)
    assert enriched.columns[-1] == "personID"
    assert collect_sorted_rows(
        enriched, "trackID", "key", "popularity", "device id"
    ) == [
        ("ERROR", None, None, 7),
        *[("t1", 5, 70, 7)] * 3,
    ]
    assert "found: 2, missing: 0, in error: 1" in caplog.text


def test_hydrate_returns_full_schema_for_empty_history(spark, catalog):
    enriched = hydrate(history(spark), catalog, return_all=True)
    assert (len(enriched.columns), enriched.count()) == (25, 0)


def test_join_tracks_to_history_accepts_custom_track_table(spark):
    tracks = make_df(
        spark,
        f"{PAIR_SCHEMA}, mood string",
        [("Ada", None, "calm"), ("Bo", "Kiln", "loud")],
    )
    plays = history(spark, play("Ada", None), play("Cy", "Moss"))
    joined = join_tracks_to_history(plays, tracks)
    assert collect_sorted_rows(joined, "artistName", "mood") == [
        ("Ada", "calm"),
        ("Cy", None),
    ]


def test_hydrate_raises_on_column_collision_or_missing_table(spark, catalog):
    with pytest.raises(ValueError, match="mode"):
        hydrate(
            history(spark).selectExpr("*", "'shuffle' AS Mode"),
            catalog,
            audio_features=True,
        )
    with pytest.raises(ValueError, match="features table"):
        hydrate(history(spark), Catalog(catalog.tracks), audio_features=True)


def test_track_details_nests_audio_features_in_struct(spark, catalog):
    plays = history(spark, play("Ada", "Harbor"), play("Bo", "Don't Go"))
    details = {
        row.trackID: row
        for row in track_details(plays, catalog, return_all=True).collect()
    }
    assert list(details["t1"].audio_features.asDict()) == FEATURE_COLUMNS
    assert (details["t1"].artist_pop, details["t1"].audio_features.valence) == (
        70,
        0.25,
    )
    assert (details["t3"].artist_genres, details["t3"].audio_features) == ([], None)


def test_selects_candidate_with_fewest_plays_exceeding_its_duration(spark):
    track_durations = {"unknown": 0, "edit": 90, "album": 50_000, "extended": 10**6}
    tracks = [
        track(track_id, "Tide", "Ada", rank=rank)
        for rank, track_id in enumerate(track_durations)
    ]
    features = [
        {"track_id": track_id, "duration_ms": duration}
        for track_id, duration in track_durations.items()
    ]
    catalog = make_catalog(spark, [*tracks, track("alone", "One", "Bo")], features)
    play_durations = [None, -1, 91, 50_000, 50_000]
    plays = history(
        spark,
        play("Bo", "One"),
        *(play("Ada", "Tide'", ms=ms) for ms in play_durations),
    )
    assert collect_sorted_rows(select_match_by_duration(plays, catalog)) == [
        ("Ada", "Tide'", 4, "unknown", None, "album", 0)
    ]


@pytest.mark.parametrize("icu", ["false", "true"])
def test_matching_is_case_insensitive_with_and_without_icu(spark, settings, icu):
    settings({"spark.sql.icu.caseMappings.enabled": icu})
    names = [
        "ÉCOLE",
        "ΟΔΟΣ Σ",
        "İSTANBUL",
        "STRAẞE",
        "ЖУК",
        "ǅ",
        "\N{KELVIN SIGN}",
        "Ⅷ",
    ]
    tracks = [track(f"t{n}", name.lower(), "Ada") for n, name in enumerate(names)]
    plays = history(spark, *(play("Ada", name) for name in names))
    matches = make_catalog(spark, tracks).match(plays.select("artistName", "trackName"))
    assert collect_sorted_rows(matches, "trackID", "trackName") == [
        (f"t{n}", x) for n, x in enumerate(names)
    ]
