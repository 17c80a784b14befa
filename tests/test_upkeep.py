"""Tests for stored table merges and catalog relationships. All responses are synthetic."""

import json
from datetime import datetime

import pytest

from listening_enrich.sources.stored_table import StoredTable
from listening_enrich.upkeep import refresh, relations
from listening_enrich.upkeep.exports import MergedHistory
from listening_enrich.upkeep.resolved_tracks import ResolvedTracks
from tests.helpers import (
    make_call_log,
    make_catalog,
    history,
    play,
    collect_sorted_rows,
    shuffle_count,
    track,
)


def test_export_merge_is_idempotent_after_failure(spark, tmp_path, monkeypatch, caplog):
    def make_export(export_name, *plays):
        return history(spark, *plays).selectExpr("*", f"'{export_name}' AS export")

    def raise_interrupted(*_):
        raise InterruptedError

    duplicate_play = play("Ada", "Harbor")
    null_play = play(None, None, at=None, ms=None)
    may_export = make_export(
        "may",
        duplicate_play,
        duplicate_play,
        null_play,
        play("Bo", "Kiln", person=None),
    )
    june_export = make_export("june", duplicate_play, null_play, null_play, null_play)
    MergedHistory(spark, str(tmp_path)).merge(may_export)
    assert "1 play(s) without a person" in caplog.text
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "merge", raise_interrupted)
        MergedHistory(spark, str(tmp_path)).merge(june_export)

    merged = MergedHistory(spark, str(tmp_path))
    columns = ["artistName", "copies", "exports"]
    assert collect_sorted_rows(merged.read(), *columns) == [(None, 1, 1), ("Ada", 2, 1)]
    merged.merge(may_export.union(june_export))
    merged.merge(june_export)
    assert collect_sorted_rows(merged.read(), *columns) == [(None, 3, 2), ("Ada", 2, 2)]


def test_stored_pairs_are_recounted_and_not_resolved_again(spark, tmp_path, catalog):
    initial_plays = [play("Ada", "Harbor"), play(None, "Kiln")]
    ResolvedTracks(spark, str(tmp_path)).apply(
        1, history(spark, *initial_plays), catalog
    )
    for _ in range(2):
        table = ResolvedTracks(spark, str(tmp_path))
        table.apply(
            2,
            history(spark, *initial_plays, play("Bo", "Kiln")),
            make_catalog(spark, []),
        )
    assert collect_sorted_rows(table.read(), "trackID", "added_in", "plays") == [
        ("ERROR", 1, 2),
        ("MISSING", 2, 1),
        ("t1", 1, 2),
    ]


def test_upsert_features_keeps_latest_and_ignores_stale_responses(
    spark, tmp_path, catalog
):
    unchanged_features = {"id": "t2", "valence": 0.75, "duration_ms": 2000}
    stale_call = (9, datetime(2024, 1, 1), json.dumps([{"id": "t1", "valence": 0.1}]))
    latest_response = '[null, {"id": "t1", "valence": 0.3}, {"id": "t1"}, {"id": "t7"}]'
    call_log = make_call_log(
        spark,
        stale_call,
        (
            1,
            datetime(2024, 2, 1),
            json.dumps([{"id": "t1", "valence": 0.2}, unchanged_features]),
        ),
        (2, datetime(2024, 2, 1), latest_response),
    )
    features = refresh.with_call_columns(catalog.features)
    table = refresh.get_or_create_table(features, str(tmp_path), "track_id")
    assert collect_sorted_rows(
        refresh.upsert_features(table, call_log), "trackID", "valence", "key", "change"
    ) == [
        ("t1", 0.3, None, "updated"),
        ("t2", 0.75, None, "unchanged"),
        ("t7", None, None, "inserted"),
    ]
    snapshot = collect_sorted_rows(table.read())
    for replayed_log in (call_log, make_call_log(spark, stale_call)):
        refresh.upsert_features(table, replayed_log)
        assert collect_sorted_rows(table.read()) == snapshot


def test_upserts_search_results_into_catalog(spark, tmp_path):
    tracks = [
        track("a", "Old", "Ada", rank=4),
        ("b", "Bare", None, 5),
        track("c", "Kept", "Cy"),
    ]
    items = [
        {"id": "a", "name": "Old", "artists": [{"id": "id-Ada", "name": "ADA"}]},
        {"id": "b", "name": "Bare", "artists": []},
        {"id": "d"},
    ]
    call_log = make_call_log(
        spark, (1, datetime(2024, 1, 1), json.dumps({"tracks": {"items": items}}))
    )
    table = refresh.get_or_create_table(
        make_catalog(spark, tracks).tracks, str(tmp_path), "track_id"
    )
    expected = [
        ("a", "Old", [{"artist_id": "id-Ada", "artist_name": "ADA"}], 4, "updated"),
        ("b", "Bare", [], 5, "unchanged"),
        (*tracks[2], "unchanged"),
        ("d", None, None, None, "inserted"),
    ]
    assert collect_sorted_rows(refresh.upsert_tracks(table, call_log)) == expected
    assert collect_sorted_rows(refresh.upsert_tracks(table, call_log)) == [
        (*r[:4], "unchanged") for r in expected
    ]


def test_groups_recordings_transitively_by_similar_duration_and_shared_artist(spark):
    releases = [
        ("e", "It's - On", ["Ada"], 100_000, "a"),
        ("d", " its on", ["Ada"], 102_000, "a"),
        ("c", "ITS ON", ["Bo", "Ada"], 104_000, "a"),
        ("a", "Its On", ["Bo"], 105_999, "a"),
        ("b", "Its On", ["Ada"], 106_001, "b"),
        ("f", "Its On", ["Cy", None], 100_000, "f"),
        ("g", "Its On", [None], 100_000, "g"),
        ("h", None, ["Ada"], 100_000, "h"),
        ("i", None, ["Ada"], 100_000, "i"),
        ("j", "Short", ["Ada"], 0, "j"),
        ("k", "Short", ["Ada"], 1, "k"),
    ]
    catalog = make_catalog(
        spark,
        [
            track(track_id, title, *artists)
            for track_id, title, artists, _, _ in releases
        ],
        [{"track_id": row[0], "duration_ms": row[3]} for row in releases],
    )
    expected = [(row[0], row[4], 4 if row[4] == "a" else 1) for row in releases]
    assert collect_sorted_rows(relations.group_recordings(catalog)) == sorted(expected)


def test_genres_propagate_through_shared_credits(spark):
    tracks = [track("1", "x", "Ada", "Bo"), track("2", "y", "Bo", None, "Cy")]
    artists = [("id-Ada", [None, "dub"], 1), ("id-Ed", [None], 1)]
    catalog = make_catalog(spark, [*tracks, track("3", "z", "Di")], artists=artists)
    assert collect_sorted_rows(relations.infer_genres(catalog)) == [
        ("id-Ada", "dub", "id-Ada", 0),
        ("id-Bo", "dub", "id-Ada", 1),
        ("id-Cy", "dub", "id-Ada", 2),
        ("id-Di", None, None, None),
        ("id-Ed", None, None, None),
    ]


def test_merge_shuffles_each_play_once_and_small_merge_writes_only_changes(
    spark, settings, tmp_path
):
    def make_export(export_name, plays):
        return history(spark, *plays).selectExpr("*", f"'{export_name}' AS export")

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plays = [play("Ada", "Harbor", ms=n, person=f"P{n % 20}") for n in range(1000)]
    merged = MergedHistory(spark, str(tmp_path / "history"))
    with shuffle_count(spark, tmp_path / "log") as shuffle_metrics:
        merged.merge(make_export("may", plays))
        merged.merge(make_export("june", plays[:200]))
        assert (
            collect_sorted_rows(merged.read(), "copies", "exports")
            == [(1, 1)] * 800 + [(1, 2)] * 200
        )
    assert 0 < shuffle_metrics["rows"] < 2500

    merged.merge(
        make_export(
            "july", [plays[0], plays[0], play(None, None, at=None, person="P0")]
        )
    )
    expected = [(1, 1)] * 801 + [(1, 2)] * 199 + [(2, 3)]
    assert collect_sorted_rows(merged.read(), "copies", "exports") == expected
    assert StoredTable(spark, str(tmp_path / "history" / "plays")).stored_rows() == 1002
