"""Tests for time boundary handling in the analyses and the accuracy of approximate counts."""

import json
from datetime import date, datetime

import pytest

from listening_enrich.analysis import overview, popularity, queries, sessions, taste
from listening_enrich.analysis.likeness import find_similar_tracks
from listening_enrich.analysis.plays import with_end_timestamp
from listening_enrich.definitions import load_sql_definition
from listening_enrich.schemas import UNIT_INTERVAL_FEATURES
from listening_enrich.service.planning import estimate_lookup_volume
from tests.helpers import (
    make_call_log,
    make_catalog,
    connect_duckdb,
    history,
    play,
    collect_sorted_rows,
    get_study_dir,
)


def test_end_timestamp_requires_valid_time_in_exact_format(spark):
    valid = ["2023-03-12 02:30", "2024-02-29 23:59"]
    invalid = [
        "2023-02-29 10:00",
        "2023-01-01 24:00",
        "2023-1-01 10:00",
        "2023-01-01T10:00",
        "",
    ]
    invalid += ["2023-01-01 10:00:00", " 2023-01-01 10:00", "2023-01-01 10:00\n", None]
    plays = history(
        spark, *(play("Ada", "Harbor", at=text) for text in valid + invalid)
    )
    assert collect_sorted_rows(with_end_timestamp(plays), "ended_at") == [
        (datetime.fromisoformat(text),) for text in valid
    ]


def test_session_ends_after_gap_over_thirty_minutes(spark, catalog):
    plays = history(
        spark,
        play("Ada", "Harbor", at="2023-03-11 23:40"),
        play("ada", "harbor", at="2023-03-12 00:10", ms=-1),
        play("Nobody", "Nothing", at="2023-03-12 00:40"),
        play(None, None, at="2023-03-12 01:11", ms=None),
        play("Bo", "Kiln", at="2023-03-12 01:00", person=None),
    )
    last_play_at = datetime(2023, 3, 12, 1, 11)
    assert collect_sorted_rows(sessions.build_sessions(plays, catalog)) == [
        (
            "P1",
            datetime(2023, 3, 11, 23, 40),
            datetime(2023, 3, 12, 0, 40),
            3,
            2000,
            1,
            0.25,
        ),
        ("P1", last_play_at, last_play_at, 1, 0, 0, None),
    ]


def test_pagerank_counts_transitions_across_midnight_but_not_across_sessions(
    spark, catalog
):
    ada = ("Ada", "Harbor")
    bo = ("Bo", "Kiln")
    cy = ("Cy", "Moss Live")
    plays = history(
        spark,
        play(*bo, at="2024-01-01 23:40"),
        play(*ada, at="2024-01-01 23:40"),
        play(*bo, at="2024-01-01 23:40"),
        play(*ada, at="2024-01-02 00:10"),
        play(*cy, at="2024-01-02 00:41"),
        play(*bo, at="2024-01-02 00:42", person="P2"),
    )
    assert collect_sorted_rows(sessions.compute_artist_pagerank(plays, catalog)) == [
        ("id-Ada", 1, pytest.approx(1 / 2.15)),
        ("id-Bo", 1, pytest.approx(1 / 2.15)),
        ("id-Cy", 0, pytest.approx(0.15 / 2.15)),
    ]


def test_rolling_valence_is_weighted_over_seven_calendar_days(spark, catalog):
    plays = history(
        spark,
        play("Ada", "Harbor", at="2024-01-01 10:00", ms=300),
        play("Bo", "Kiln", at="2024-01-07 10:00", ms=100),
        play("Bo", "Dont Go", at="2024-01-08 10:00"),
    )
    assert collect_sorted_rows(
        taste.compute_daily_mood(plays, catalog), "day", "valence", "valence_7d"
    ) == [
        (date(2024, 1, 1), 0.25, 0.25),
        (date(2024, 1, 7), 0.75, 0.375),
        (date(2024, 1, 8), None, 0.75),
    ]


def test_weekday_hour_aggregation_returns_grand_total_for_empty_input(spark, catalog):
    assert collect_sorted_rows(
        overview.aggregate_by_weekday_and_hour(history(spark), catalog)
    ) == [(None, None, 0, 0, None, None)]


@pytest.fixture(scope="module")
def artist_log(spark):
    observations = [
        (1, [10]),
        (3, [10]),
        (5, [99]),
        (5, [20, 98]),
        (6, [None]),
        (9, [10]),
    ]
    calls = [
        (
            request_id,
            datetime(2024, month, 1),
            [{"id": "id-Ada", "popularity": v} for v in values],
        )
        for request_id, (month, values) in enumerate(observations)
    ]
    return make_call_log(
        spark, *((*call[:2], json.dumps({"artists": call[2]})) for call in calls * 2)
    )


def test_popularity_periods_have_no_gaps(artist_log):
    january, may, september = (datetime(2024, month, 1) for month in (1, 5, 9))
    assert collect_sorted_rows(popularity.build_popularity_periods(artist_log)) == [
        ("id-Ada", january, may, 10, 2),
        ("id-Ada", may, september, 20, 1),
        ("id-Ada", september, None, 10, 1),
    ]


def test_as_of_join_uses_latest_observation_at_or_before_play(
    spark, catalog, artist_log
):
    expected = {
        "2023-12-31 23:59": None,
        "2024-04-30 23:59": 10,
        "2024-05-01 00:00": 20,
    }
    expected["2024-08-15 12:00"] = 20
    plays = history(
        spark, *(play("Ada", "Harbor", at=end_time) for end_time in expected)
    )
    joined = popularity.join_popularity_as_of_play(plays, catalog, artist_log)
    assert collect_sorted_rows(joined, "endTime", "popularity") == list(
        expected.items()
    )


def test_approx_reach_is_close_to_exact_listener_count(spark):
    data_dir = get_study_dir("sf0.01")
    exact_counts = connect_duckdb(data_dir).sql(f"""
        SELECT artistID, period, count(*), count(DISTINCT personID)
        FROM ({load_sql_definition("described_plays")}),
             unnest(['all', year(ended_at) || '-Q' || quarter(ended_at)]) AS periods(period)
        WHERE artistID IS NOT NULL AND personID IS NOT NULL AND ended_at IS NOT NULL
        GROUP BY ALL ORDER BY ALL
        """)
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=1))
        for row in exact_counts.fetchall()
    ]
    assert collect_sorted_rows(queries.approx_artist_reach(spark, data_dir)) == expected


def test_lookup_volume_deduplicates_across_months_without_key_collisions(spark):
    names = spark.range(60_000).selectExpr(
        "id",
        "stack(3, 'a', 'b' || id, 'ab', string(id), NULL, 'c') AS (artistName, trackName)",
    )
    filters_by_month = {1: "artistName IS NULL", 2: "id < 40000", 4: "id >= 20000"}
    batches = [
        names.filter(condition).selectExpr(
            "*", f"TIMESTAMP_NTZ '2024-0{month}-01' AS received_at"
        )
        for month, condition in filters_by_month.items()
    ]
    estimates = collect_sorted_rows(
        estimate_lookup_volume(batches[0].union(batches[1]).union(batches[2]))
    )
    assert [row[1:] for row in estimates] == [
        (60_000, 0, 0),
        pytest.approx((120_000, 80_000, 80_000), rel=0.03),
        pytest.approx((120_000, 80_000, 120_000), rel=0.03),
    ]


def test_similar_tracks_exclude_null_and_non_finite_features(spark):
    valences = {"a": 0.0, "b": 0.5, "c": None, "d": float("nan"), "e": float("-inf")}
    defaults = dict.fromkeys(UNIT_INTERVAL_FEATURES, 0.1)
    features = [
        {**defaults, "track_id": track_id, "valence": value}
        for track_id, value in valences.items()
    ]
    similar_tracks = find_similar_tracks(
        make_catalog(spark, [], features).audio_features()
    )
    assert collect_sorted_rows(similar_tracks) == [
        ("a", "b", 1, 0.5),
        ("b", "a", 1, 0.5),
    ]
