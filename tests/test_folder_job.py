"""End-to-end tests for the folder job, using synthetic uploads."""

import json
import os
from dataclasses import replace

import pandas as pd
import pytest

from listening_enrich import FolderJob, MalformedHistoryError
from listening_enrich.cli import main
from listening_enrich.plans.progress import count_written_plays
from listening_enrich.sources.stored_table import StoredTable
from tests.helpers import (
    contents,
    export,
    collect_sorted_rows,
    shuffle_count,
    get_study_dir,
    write_folder,
)

UPLOADS = {
    "P1_History_music_0.json": export(("Ada", "Harbor"), ("Nobody", "Nothing")),
    "P1_History_music_1.json": export(("Ada", "Harbor"), (None, "Kiln")),
    "P10_History_music_0.json": export(("Bo", "Don't Go")),
    "003_History_music_0.json": "[]",
    "P4_History_music_0.json": export(("Bo", "Kiln")),
    "P4_History_music_1.json": '[{"cut": ',
    "History_music_0.json": export(("Cy", "Moss - Live")),
    "P1_notes.txt": "hello",
}


@pytest.fixture
def job(spark, tmp_path, catalog):
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    return FolderJob(spark, *folders, catalog, skip_malformed=True)


def read_output(tmp_path, file_name):
    return pd.read_csv(tmp_path / "out" / file_name, sep="\t", dtype={"personID": str})


def test_run_writes_pending_persons_and_rerun_writes_only_repaired_ones(
    job, tmp_path, caplog
):
    write_folder(tmp_path / "in", UPLOADS)
    write_folder(
        tmp_path / "out", {"P10_hydrated.tsv": "", "P1_hydrated.tsv.tmp": "half"}
    )
    job = replace(job, return_all=True)
    report = job.run()

    first_outputs = contents(tmp_path / "out")
    assert set(first_outputs) - {"P10_hydrated.tsv", "P1_hydrated.tsv.tmp"} == {
        "P1_hydrated.tsv",
        "003_hydrated.tsv",
    }
    plays = read_output(tmp_path, "P1_hydrated.tsv")
    assert sorted(plays.trackID) == ["ERROR", "MISSING", "t1", "t1"]
    assert plays.artistID.isna().tolist() == (plays.trackID != "t1").tolist()
    assert json.loads(plays.genres.dropna().iloc[0]) == [
        "slow folk",
        None,
        "slow folk",
        "dub",
    ]
    assert read_output(tmp_path, "003_hydrated.tsv").shape == (0, 25)
    assert collect_sorted_rows(report.persons("skipped")) == [("P10",)]
    assert collect_sorted_rows(report.persons("held_back")) == [("P4",)]
    assert collect_sorted_rows(report.summary()) == [
        ("003", "written", 0, 0, 0, 0, 0, 0),
        ("P1", "written", 4, 3, 1, 1, 1, 0),
        ("P10", "skipped", *[None] * 6),
        ("P4", "held_back", *[None] * 6),
    ]
    assert collect_sorted_rows(report.errors, "trackName", "reason") == [
        ("Kiln", "null_name")
    ]
    assert caplog.messages[-3:] == [
        "Held back 1 person(s) because of a malformed file: P4",
        "Ignored 2 file(s) that are no person's history: History_music_0.json, P1_notes.txt",
        "Skipped 1 person(s) whose output already exists: P10",
    ]

    late_uploads = {
        "P4_History_music_1.json": "[]",
        "P1_History_music_2.json": export(("Bo", "Kiln")),
    }
    write_folder(tmp_path / "in", late_uploads)
    job.run()
    second_outputs = contents(tmp_path / "out")
    assert second_outputs == {
        **first_outputs,
        "P4_hydrated.tsv": second_outputs["P4_hydrated.tsv"],
    }
    counts = count_written_plays(job.spark, job.output_folder, report.plays.schema)
    assert collect_sorted_rows(counts) == [
        ("003", 0, 0),
        ("P1", 4, 2),
        ("P10", 0, 0),
        ("P4", 1, 1),
    ]
    assert job.run().plays.count() == 0
    assert contents(tmp_path / "out") == second_outputs


def test_malformed_file_check_scans_plays_once(job, tmp_path):
    large_upload = export(*[("Ada", "Harbor")] * 2000)
    write_folder(tmp_path / "in", {**UPLOADS, "P1_History_music_2.json": large_upload})
    with shuffle_count(job.spark, tmp_path / "log") as metrics:
        job.run()
    assert len(read_output(tmp_path, "P1_hydrated.tsv")) == 2004
    expected_scans = ["malformed files", "names", "sample for the ranges", "output"]
    assert 0 < metrics["read"] < 1.1 * len(expected_scans) * 2000


def test_report_includes_null_names_duplicates_and_invalid_files(job, tmp_path):
    upload = export((None, None), (None, None), ("Ada", "Harbor"), ("Ada", "Harbor"))
    uploads = {"_H_m_0.json": upload, "_H_m_1.json": "[{}]", "P2_H_m_0.json": upload}
    # The empty and truncated files are synthetic test data.
    uploads |= {
        "P2_H_m_1.json": "",
        "P2_H_m_2.json": "[",
        "P3_H_m_0.json": "[",
        "x.json": "[",
    }
    write_folder(tmp_path / "in", uploads)
    write_folder(tmp_path / "out", {"P3_hydrated.tsv": ""})
    report = job.run()
    assert set(contents(tmp_path / "out")) == {"%5Fhydrated.tsv", "P3_hydrated.tsv"}
    assert (
        collect_sorted_rows(report.plays, "personID", "trackID")
        == [("", "ERROR")] * 3 + [("", "t1")] * 2
    )
    assert collect_sorted_rows(report.files, "personID", "outcome", "problem") == [
        (None, "ignored", None),
        *[("", "written", None)] * 2,
        ("P2", "held_back", None),
        ("P2", "held_back", "broken or cut-off JSON"),
        ("P2", "held_back", "no content"),
        ("P3", "skipped", None),
    ]


def test_malformed_file_fails_run_before_writing(job, tmp_path):
    write_folder(tmp_path / "in", UPLOADS)
    with pytest.raises(MalformedHistoryError, match="P4_History_music_1.json"):
        replace(job, skip_malformed=False).run()
    assert contents(tmp_path / "out") == {}


def test_duplicate_catalog_id_fails_run_before_writing(job, tmp_path, catalog):
    write_folder(tmp_path / "in", UPLOADS)
    catalog_with_duplicates = replace(
        catalog, features=catalog.features.union(catalog.features)
    )
    with pytest.raises(ValueError, match="more than once"):
        replace(job, source=catalog_with_duplicates, audio_features=True).run()
    assert contents(tmp_path / "out") == {}


def test_combines_all_files_when_none_has_a_person_id(job, tmp_path):
    upload = export(("Cy", "Moss - Live"))
    write_folder(
        tmp_path / "in",
        {"History_music_0.json": upload, "History_music_1.json": upload},
    )
    job.run(single_file=True)
    plays = read_output(tmp_path, "hydrated.tsv")
    assert (plays.shape, plays.trackID.tolist()) == ((2, 8), ["t4", "t4"])


def test_run_person_reprocesses_one_person_from_valid_files(job, tmp_path):
    write_folder(tmp_path / "in", UPLOADS)
    write_folder(tmp_path / "out", {"P4_hydrated.tsv": "old", "P1_hydrated.tsv": "old"})
    report = replace(job, audio_features=True).run_person("P4")
    assert collect_sorted_rows(report.plays, "trackID", "valence", "personID") == [
        ("t2", 0.75, "P4")
    ]
    assert collect_sorted_rows(report.files, "outcome") == [("left_out",), ("written",)]
    assert read_output(tmp_path, "P4_hydrated.tsv").shape == (1, 23)
    assert contents(tmp_path / "out")["P1_hydrated.tsv"] == "old"
    with pytest.raises(FileNotFoundError, match="'P'"):
        job.run_person("P")


def test_redo_stale_reprocesses_only_empty_and_outdated_outputs(job, tmp_path):
    write_folder(tmp_path / "in", UPLOADS)
    outputs = {"P1": "outdated", "P4": "outdated", "P10": "", "003": "current"}
    write_folder(
        tmp_path / "out",
        {f"{person_id}_hydrated.tsv": text for person_id, text in outputs.items()},
    )
    for person_id in ("P1", "P4"):
        os.utime(tmp_path / "out" / f"{person_id}_hydrated.tsv", (0, 0))
    assert collect_sorted_rows(job.redo_stale().persons("written")) == [
        ("P1",),
        ("P10",),
    ]
    final_outputs = contents(tmp_path / "out")
    assert (final_outputs["P4_hydrated.tsv"], final_outputs["003_hydrated.tsv"]) == (
        "outdated",
        "current",
    )
    assert [
        final_outputs[f"{person_id}_hydrated.tsv"].count("\n")
        for person_id in ("P1", "P10")
    ] == [5, 2]


def test_cli_subcommands(spark, tmp_path, capsys):
    write_folder(tmp_path / "in", UPLOADS)
    write_folder(tmp_path / "out", {"P1_hydrated.tsv": "old"})
    run_args = [
        "run",
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        "--catalog",
        get_study_dir("sf0.001"),
    ]
    assert main(run_args) == 1
    assert main([*run_args, "--artist-info", "--skip-malformed", "--overwrite"]) == 0
    assert read_output(tmp_path, "P1_hydrated.tsv").shape == (4, 11)

    assert main(["watch", run_args[1], str(tmp_path / "live"), *run_args[3:]]) == 0
    assert StoredTable(spark, str(tmp_path / "live" / "plays")).read().count() == 6

    assert (
        main(["list"])
        == main(["query", "discover_persons", get_study_dir("sf0.001")])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "hydrate_plays" in stdout and "newest_file_at" in stdout


def test_saved_query_output_persists_after_command_exits(spark, tmp_path):
    output_path = str(tmp_path / "quarantine")
    assert (
        main(
            [
                "query",
                "validate_history_files",
                get_study_dir("sf0.01"),
                "--save-to",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() > 0
