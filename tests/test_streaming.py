"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts.

After each delivery the query stops, and a simulated crash makes Spark replay the last micro-batch.
All files and responses are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from listening_enrich import hydrate, read_histories
from listening_enrich.sources.stored_table import StoredTable
from listening_enrich.streaming.files import FileHydration
from listening_enrich.streaming.plays import DailyMatchRates, LiveSessions, LookupQueue
from tests.helpers import (
    PLAY_SCHEMA,
    make_arrow_table,
    export,
    history,
    play,
    collect_sorted_rows,
    write_folder,
)

START_TIME = datetime(2024, 3, 10)


def remove_last_checkpoint_commit(job_dir):
    """Delete the last checkpoint commit to simulate a crash just after the table commits."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_micro_batches(spark, tmp_path, job_factory, schema, *batches):
    """Stream each batch through a restarted job and return a snapshot of its rows after each."""
    (tmp_path / "inbox").mkdir()
    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "inbox"))
    snapshots = []
    for batch_id, rows in enumerate(batches):
        pq.write_table(
            make_arrow_table(schema, rows), tmp_path / "inbox" / f"{batch_id}.parquet"
        )
        job = job_factory(spark, str(tmp_path / "job"))
        job.catch_up(stream)
        snapshots.append(collect_sorted_rows(job.read()))
        remove_last_checkpoint_commit(tmp_path / "job")
    return snapshots


def test_enriches_each_file_once_and_quarantines_invalid_files(
    spark, tmp_path, catalog
):
    input_dir = tmp_path / "in box"
    valid_json = export(("Ada", "Harbor"), ("NA", ""))
    write_folder(input_dir / "sub", {"P9_History_music_0.json": valid_json})
    write_folder(input_dir, {"P2_History_music_0.json": ""})
    assert (
        FileHydration(spark, str(tmp_path / "job"), str(input_dir), catalog)
        .read()
        .count()
        == 0
    )
    for new_files in (
        {"a b+6_History_music_0.json": valid_json, "a b+6_History_music_1.json": "["},
        {
            "a b+6_History_music_2.json": export(("Bo", "Kiln")),
            "History_music_0.json": valid_json,
        },
    ):
        write_folder(input_dir, new_files)
        job = FileHydration(
            spark, str(tmp_path / "job"), str(input_dir), catalog, artist_info=True
        )
        job.catch_up(job.arrivals())
        remove_last_checkpoint_commit(tmp_path / "job")
    assert collect_sorted_rows(
        job.read(), "artistName", "trackName", "trackID", "popularity", "personID"
    ) == [
        ("Ada", "Harbor", "t1", 70, "a b+6"),
        ("Bo", "Kiln", "t2", None, "a b+6"),
        ("NA", "", "MISSING", None, "a b+6"),
    ]
    assert collect_sorted_rows(job.quarantined(), "problem") == [
        ("broken or cut-off JSON",),
        ("no content",),
    ]


def test_stream_reads_same_files_and_fields_as_batch(spark, tmp_path, catalog):
    export_json = export(("Ada", "Harbor")).replace(
        '"msPlayed"', '"platform": "tv", "msPlayed"'
    )
    input_dir = str(tmp_path / "in")
    options = {"extra_fields": "platform string"}
    person_ids = ["P1", "", ".p", "lab:1"]
    write_folder(
        tmp_path / "in",
        {f"{person_id}_H_m_0.json": export_json for person_id in person_ids},
    )
    job = FileHydration(spark, str(tmp_path / "job"), input_dir, catalog, **options)
    job.catch_up(job.arrivals(files_per_batch=3))
    expected = collect_sorted_rows(
        hydrate(read_histories(spark, input_dir, **options).plays, catalog)
    )
    assert len(expected) == 4 and collect_sorted_rows(job.read()) == expected


def test_batch_reads_only_buckets_for_its_person_ids(spark, tmp_path):
    job = LiveSessions(spark, str(tmp_path))
    job.apply(
        history(spark, *(play("a", "b", person=f"P{n}") for n in range(50))), "first"
    )
    data_files = list(tmp_path.rglob("*.parquet"))
    unrelated_files = [
        path
        for path in data_files
        if "P1" not in pq.read_table(path)["personID"].to_pylist()
    ]
    assert len(unrelated_files) == len(data_files) - 2 > 0
    backups = {path: path.read_bytes() for path in unrelated_files}
    for path in unrelated_files:
        path.write_bytes(b"broken on purpose")
    job.apply(history(spark, play("a", "b", at="2024-01-01 10:10")), "second")
    for path, original_bytes in backups.items():
        path.write_bytes(original_bytes)
    assert collect_sorted_rows(job.read().filter("plays > 1"), "personID", "plays") == [
        ("P1", 2)
    ]


def test_missing_pair_is_queued_only_in_its_first_batch(spark, tmp_path, catalog):
    first_batch = [
        play("Ada", "Harbor"),
        play("Zed", "x"),
        play("Zed", "x"),
        play(None, "x"),
    ]
    second_batch = [play("Zed", "x"), play("ZED", "x")]
    snapshots = run_micro_batches(
        spark,
        tmp_path,
        partial(LookupQueue, catalog=catalog),
        PLAY_SCHEMA,
        first_batch,
        second_batch,
    )
    queued_row = ("Zed", "x", "artist:Zed track:x")
    assert snapshots == [[queued_row], [("ZED", "x", "artist:ZED track:x"), queued_row]]


def test_late_plays_update_daily_match_rates(spark, tmp_path, catalog):
    old_time = "2023-01-01 10:00"
    new_time = "2024-01-01 10:00"
    batches = (
        [
            play("Ada", "Harbor", at=old_time),
            play("Ada", "Harbor", at=new_time),
            play("Zed", "x", at=""),
        ],
        [play("Zed", "x", at=old_time), play(None, "x", at=None)],
    )
    snapshots = run_micro_batches(
        spark,
        tmp_path,
        partial(DailyMatchRates, catalog=catalog),
        PLAY_SCHEMA,
        *batches,
    )
    assert snapshots[-1] == [
        (None, 2, 0, 1, 1, 0.0),
        (date(2023, 1, 1), 2, 1, 1, 0, 0.5),
        (date(2024, 1, 1), 1, 1, 0, 0, 1.0),
    ]


def test_incremental_sessions_match_full_recompute_over_distinct_plays(spark, tmp_path):
    rng = random.Random(9)

    def make_random_play():
        end_time = START_TIME + timedelta(
            minutes=rng.randrange(60) * 15 + rng.choice([0, 0, 1])
        )
        person_id = rng.choice(["P1", "P1", "P2", None])
        ms = rng.choice([None, -1, 5])
        return play(None, "x", at=f"{end_time:%Y-%m-%d %H:%M}", ms=ms, person=person_id)

    def sessionize(plays):
        sessions = []
        events = [
            (p[4], datetime.fromisoformat(p[0]), max(p[3] or 0, 0))
            for p in plays
            if p[4]
        ]
        for person_id, end_time, ms in sorted(events):
            if (
                sessions
                and sessions[-1][0] == person_id
                and end_time - sessions[-1][2] <= timedelta(minutes=30)
            ):
                sessions[-1] = (
                    person_id,
                    sessions[-1][1],
                    end_time,
                    sessions[-1][3] + 1,
                    sessions[-1][4] + ms,
                )
            else:
                sessions.append((person_id, end_time, end_time, 1, ms))
        return sessions

    batches = [[make_random_play() for _ in range(40)] for _ in range(3)]
    batches[2] += batches[0]
    snapshots = run_micro_batches(spark, tmp_path, LiveSessions, PLAY_SCHEMA, *batches)
    assert snapshots == [sessionize(set().union(*batches[: n + 1])) for n in range(3)]


def test_empty_invalid_and_duplicate_batches_leave_sessions_unchanged(spark, tmp_path):
    invalid_plays = [
        play("a", "b", person=None),
        play("a", "b", at=None),
        play("a", "b", at="soon"),
    ]
    valid_plays = [play(None, None, ms=None), play("a", "b", at="2024-01-01 10:30")]
    job = LiveSessions(spark, str(tmp_path))
    snapshots = []
    for batch_id, batch in enumerate(
        [[], invalid_plays, valid_plays * 2, valid_plays + invalid_plays, []]
    ):
        job.apply(history(spark, *batch), f"batch-{batch_id}")
        snapshots.append(
            collect_sorted_rows(job.read(), "personID", "plays", "ms_played")
        )
    assert snapshots == [[], [], *[[("P1", 2, 1000)]] * 3]


@pytest.mark.parametrize("step", ["append", "merge"])
def test_failure_between_play_and_session_writes_loses_no_data(
    spark, tmp_path, monkeypatch, step
):
    first_play, last_play, middle_play = (
        play("a", "b", at=f"2024-01-01 10:{m}") for m in ("00", "50", "25")
    )
    job = LiveSessions(spark, str(tmp_path))
    job.apply(history(spark, first_play, last_play), "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, step, lambda *_, **__: 1 / 0)
        job.apply(history(spark, last_play, middle_play), "second")
    job = LiveSessions(spark, str(tmp_path))
    job.apply(history(spark, last_play, middle_play), "second")
    assert collect_sorted_rows(job.read(), "plays", "ms_played") == [(3, 3000)]


def test_large_file_backlog_runs_in_one_batch_unless_limited(spark, tmp_path, catalog):
    write_folder(tmp_path / "in", {f"P{n}_H_m_0.json": "[]" for n in range(10_001)})

    def collect_batch_sizes(job_name, **options):
        job = FileHydration(
            spark, str(tmp_path / job_name), str(tmp_path / "in"), catalog
        )
        sizes = []
        job.apply = lambda batch_df, _: sizes.append(batch_df.count())
        job.catch_up(job.arrivals(**options))
        return sizes

    assert collect_batch_sizes("whole") == [10_001]
    limited_sizes = collect_batch_sizes("limited", files_per_batch=6000)
    assert (len(limited_sizes), sum(limited_sizes)) == (2, 10_001)
