"""Test output loading, reconciliation and repair on synthetic files, many malformed on purpose."""

import json

import pytest

from listening_enrich import (
    CallFailed,
    Lookup,
    Service,
    load_output_folder,
    read_outputs,
    reconcile_folders,
    repair_failed_searches,
)
from listening_enrich.cli import main
from tests.helpers import contents, export, collect_sorted_rows, write_folder

HEADER = "endTime\tartistName\ttrackName\tmsPlayed\ttrackID"


def make_tsv_line(artist, title, track_id="t1", *extra_fields):
    return (
        "\t".join(["2024-01-01 10:00", artist, title, "1000", track_id, *extra_fields])
        + "\n"
    )


def test_malformed_files_are_skipped_entirely_and_reported(spark, tmp_path):
    valid_tsv = f"{HEADER}\n{make_tsv_line('Ada', 'Harbor')}"
    expected_errors = {
        "": "no header",
        valid_tsv[:-1]: "the last record is not ended",
        valid_tsv + make_tsv_line("Ada", '"open'): "broken quoting",
        valid_tsv + make_tsv_line("Ada", 'bare"quote'): "broken quoting",
        valid_tsv + make_tsv_line("Ada", '"closed" early'): "broken quoting",
        valid_tsv
        + make_tsv_line(
            "Ada", "Harbor", "t1", "more"
        ): "a record has more or fewer fields",
        valid_tsv + "\n": "a record has more or fewer fields",
        valid_tsv.replace("\t", ","): "the header lacks endTime",
        f"{HEADER}\ttrackID\n": "the header repeats a name",
    }
    malformed_files = {
        f"{n}_hydrated.tsv": text for n, text in enumerate(expected_errors)
    }
    other_files = {
        "hydrated.tsv": valid_tsv,
        "P1_hydrated.tsv": f"{HEADER}\r\n",
        "P2_hydrated.TSV": valid_tsv,
    }
    write_folder(
        tmp_path / "out",
        {**malformed_files, **other_files, "lab%3A1_hydrated.tsv": valid_tsv},
    )
    plays = load_output_folder(spark, str(tmp_path / "out"), str(tmp_path / "table"))
    assert collect_sorted_rows(plays, "personID", "file_name") == [
        (None, "hydrated.tsv"),
        ("lab:1", "lab:1_hydrated.tsv"),
    ]
    reported = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "table" / "unreadable"))
    )
    assert len(reported) == len(expected_errors)
    assert all(
        row[2].startswith(error)
        for row, error in zip(reported, expected_errors.values())
    )


def test_values_are_parsed_by_column_name_and_type(spark, tmp_path):
    long_field = '""x' * 50_000
    cases = {
        '"a\t""b""\r\nc"\t4.0\t5e-04\t"[""r&b"",null]"': (
            'a\t"b"\r\nc',
            4,
            0.0005,
            ["r&b", None],
        ),
        ' a\\ \t-1\t-3\t"[\'None\', None, ""it\'s"", \'\\xa0\\\\x\']"': (
            " a\\ ",
            -1,
            -3.0,
            ["None", None, "it's", "\xa0\\x"],
        ),
        '"NA"\t4.5\t1d\t[1]': (None, None, None, None),
        '""\t99999999999\tNA\t[]': (None, None, None, []),
        f'"{long_field}"\t\t"0.5"\t[\'cut': ('"x' * 50_000, None, 0.5, None),
    }
    lines = [
        "trackName\tkey\ttempo\tgenres\tpersonID\tendTime\tartistName\tmsPlayed\ttrackID"
    ]
    lines += [f"{row}\tother\tNA\tNA\t7.0\tt1" for row in cases]
    write_folder(tmp_path, {"003_hydrated.tsv": "\r\n".join(lines) + "\n"})
    plays = read_outputs(spark, str(tmp_path)).plays("record_no")
    actual = collect_sorted_rows(
        plays, "record_no", "trackName", "key", "tempo", "genres"
    )
    assert [row[1:] for row in actual] == list(cases.values())
    assert set(collect_sorted_rows(plays, "personID", "msPlayed", "valence")) == {
        ("003", 7, None)
    }


def test_reconcile_folders_matches_plays_one_to_one(spark, tmp_path):
    input_json = export(("Ada", "Harbor"))
    output_tsv = f"{HEADER}\n{make_tsv_line('Ada', 'Harbor')}"
    tsv_with_duplicates = output_tsv + make_tsv_line("Ada", "Harbor") * 2
    files_by_person = {
        "complete": (
            export(("", "NA")),
            f"{HEADER}\n{make_tsv_line('NA', '', 'MISSING')}",
        ),
        "differs": (export(("Ada", "Harbor"), ("Bo", "Kiln")), tsv_with_duplicates),
        "orphan": (None, output_tsv),
        "pending": (input_json, None),
        "unproven": (input_json, output_tsv),
        "unreadable": (input_json, output_tsv[:-1]),
    }
    inputs = {
        f"{person_id}_History_music_0.json": text
        for person_id, (text, _) in files_by_person.items()
        if text
    }
    outputs = {
        f"{person_id}_hydrated.tsv": text
        for person_id, (_, text) in files_by_person.items()
        if text
    }
    write_folder(
        tmp_path / "in",
        {**inputs, "unproven_History_music_1.json": "[", "a.json": "[]"},
    )
    write_folder(tmp_path / "out", {**outputs, "hydrated.tsv": output_tsv})
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    assert collect_sorted_rows(reconcile_folders(spark, *folders)) == [
        ("complete", "complete", 1, 1, 0, 0, 0),
        ("differs", "differs", 2, 3, 1, 2, 0),
        ("orphan", "orphan", 0, 1, 0, 1, 0),
        ("pending", "pending", 1, 0, 1, 0, 0),
        ("unproven", "unproven", 1, 1, 0, 0, 1),
        ("unreadable", "unreadable", 1, 0, 1, 0, 0),
    ]
    assert main(["load", folders[1], str(tmp_path / "table")]) == 0
    assert spark.read.parquet(str(tmp_path / "table" / "plays")).count() == 7


def test_repair_updates_only_failed_rows_and_reuses_cached_responses(spark, tmp_path):
    log_path = tmp_path / "searches"

    def search(query):
        with open(log_path, "a") as file:
            file.write(query + "\n")
        if "Down" in query:
            raise CallFailed(503)
        hit = {"id": "t9", "name": 'A "B"', "artists": [{"id": "a9"}]}
        return {"tracks": {"items": [hit] if "Harbor" in query else []}}

    wide_header = f"{HEADER}\treturned_track\tid\tkey\tgenres\r\n"
    unchanged_lines = make_tsv_line(
        "Bo", "Kiln", "t2", "Kiln", "t2", "4.0", "['a']"
    ) + make_tsv_line("NA", "Harbor", "ERROR", *["NA"] * 4)
    narrow_lines = [
        make_tsv_line("Ada", title, "ERROR")
        for title in ("Harbor", "Gone", "Down", "Harbor")
    ]
    original_files = {
        "P1_hydrated.tsv": wide_header
        + make_tsv_line("Ada", "Harbor", "ERROR", *["NA"] * 4)
        + unchanged_lines,
        "P2_hydrated.tsv": "".join([f"{HEADER}\n", *narrow_lines]),
        "P3_hydrated.tsv": f"{HEADER}\n{make_tsv_line('Ada', 'Other', 'ERROR')}cut",
    }
    folder = tmp_path / "out"
    write_folder(folder, original_files)

    def repair(fetch_features):
        artists = Lookup(
            lambda: lambda ids: {"artists": [{"id": "a9", "genres": ["dub"]}]}
        )
        service = Service(
            Lookup(lambda: search), Lookup(lambda: fetch_features), artists
        )
        resumable = service.keeping_answers(str(tmp_path / "kept"))
        return repair_failed_searches(spark, str(folder), resumable)

    with pytest.raises(RuntimeError, match="failed 2 times"):
        repair(lambda ids: "cut off")
    assert contents(folder) == original_files

    report = repair(lambda ids: json.dumps([{"id": "t9", "key": 7}]))
    repaired_line = make_tsv_line(
        "Ada", "Harbor", "t9", '"A ""B"""', "NA", "7", '"[""dub""]"'
    )
    assert contents(folder) == {
        "P1_hydrated.tsv": wide_header + repaired_line + unchanged_lines,
        "P2_hydrated.tsv": original_files["P2_hydrated.tsv"]
        .replace(narrow_lines[0], make_tsv_line("Ada", "Harbor", "t9"))
        .replace(narrow_lines[1], make_tsv_line("Ada", "Gone", "MISSING")),
        "P3_hydrated.tsv": original_files["P3_hydrated.tsv"],
    }
    assert collect_sorted_rows(report.files()) == [
        ("P1_hydrated.tsv", 1, 0),
        ("P2_hydrated.tsv", 3, 1),
    ]
    titles = sorted(
        line.rpartition(":")[2] for line in log_path.read_text().splitlines()
    )
    assert titles == [*["Down"] * 4, "Gone", "Harbor"]
