"""Test scans, shuffles and broadcasts in physical plans."""

import re

import pytest

from listening_enrich import Study, enrich_tracks, hydrate
from listening_enrich.cli import discover_queries
from listening_enrich.operators import joins
from listening_enrich.sources.histories import parse_files, plays_in
from listening_enrich.streaming.plays import LiveSessions
from tests.helpers import (
    history,
    get_physical_plan,
    play,
    collect_sorted_rows,
    shuffle_count,
    get_study_dir,
)


@pytest.fixture(scope="module")
def study(spark):
    return Study(spark, get_study_dir("sf0.001"))


def test_enrich_tracks_prunes_columns_and_avoids_python_udfs(study):
    plan = get_physical_plan(enrich_tracks(study.plays, study.catalog()))
    assert "ReadSchema: struct<artist_name:string,track_name:string>" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_plays_are_not_shuffled_when_tracks_fit_broadcast_threshold(study):
    plays = hydrate(
        study.plays, study.catalog(features=True, artists=True), return_all=True
    )
    assert re.findall(r"\w*Exchange", get_physical_plan(plays)) == ["BroadcastExchange"]


def test_history_files_are_parsed_once(study):
    plays = plays_in(parse_files(study.table("history_files"))).filter("msPlayed > 0")
    assert (
        get_physical_plan(plays).count(
            "from_json(StructField(documents,MapType(StringType,Array"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name, scans", [("hydrate_plays", 1), ("popularity_at_play_time", 0)]
)
def test_join_above_broadcast_threshold_does_not_rescan_plays(
    spark, monkeypatch, name, scans
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    plan = get_physical_plan(discover_queries()[name](spark, get_study_dir("sf0.001")))
    assert len(re.findall(r"FileScan parquet \[[^\]]*artist_name", plan)) == scans


def test_live_sessions_find_new_plays_in_one_shuffle(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plays = [play("Ada", "Harbor", ms=n) for n in range(1000)]
    job = LiveSessions(spark, str(tmp_path / "job"))
    job.apply(history(spark, *plays[:100]), "first")
    with shuffle_count(spark, tmp_path / "log") as metrics:
        job.apply(history(spark, *plays), "second")
    assert collect_sorted_rows(job.read(), "plays", "ms_played") == [
        (1000, sum(range(1000)))
    ]
    compared_count, written_count = 1000 + 100, 900
    assert 0 < metrics["rows"] < 1.1 * (compared_count + written_count)


def test_live_sessions_scan_batch_twice_and_new_plays_once(spark, tmp_path):
    plays = [play("Ada", "Harbor", ms=n) for n in range(1000)]
    history(spark, *plays).write.parquet(str(tmp_path / "batch"))
    job = LiveSessions(spark, str(tmp_path / "job"))
    job.apply(history(spark, *plays[:100]), "first")
    with shuffle_count(spark, tmp_path / "log") as metrics:
        job.apply(spark.read.parquet(str(tmp_path / "batch")), "second")
    assert collect_sorted_rows(job.read(), "plays") == [(1000,)]
    batch_count = 1000
    existing_count = 100
    new_count = 900
    assert 0 < metrics["read"] < 1.1 * (2 * (batch_count + existing_count) + new_count)
