"""Tests for reading history files. All contents are synthetic, many deliberately malformed."""

import os
from datetime import datetime

import pytest

from listening_enrich import MalformedHistoryError, read_histories
from listening_enrich.quality.inputs import validate_files
from listening_enrich.sources.files import list_files
from listening_enrich.sources.histories import discover_persons, parse_files, plays_in
from tests.helpers import export, make_df, collect_sorted_rows, write_folder

FILE_SCHEMA = "file_name string, file_text string"
WRONG_TYPE_MESSAGE = "an element is not an object, or a field has the wrong type"

EXPECTED_PROBLEMS = {
    "[]": None,
    ' \r\n[{}, {"msPlayed": null, "other": [1]}]\r\n': None,
    "": "no content",
    " \n": "no content",
    "null": "not a JSON array",
    '{"msPlayed": 1}': "not a JSON array",
    "{}\n{}": "not a JSON array",
    '[{"msPlayed": "1"}]': WRONG_TYPE_MESSAGE,
    '[{"msPlayed": 1.5}]': WRONG_TYPE_MESSAGE,
    "[{}, null]": WRONG_TYPE_MESSAGE,
    "[1]": WRONG_TYPE_MESSAGE,
    '[{}, {"trackName": "Ki': "broken or cut-off JSON",
    "[{}": "broken or cut-off JSON",
    "[{}]\n[{}]": "broken or cut-off JSON",
    "[{}],[{}]": "broken or cut-off JSON",
    "[{}] and more": "broken or cut-off JSON",
    '[{}]],"x":[1': "broken or cut-off JSON",
    '[{}],"x":[{}]': "broken or cut-off JSON",
    "[{}]}} junk": "broken or cut-off JSON",
    '[{}]],"complete":true} junk': "broken or cut-off JSON",
    '[{}]},"documents":{"x":[{}]': "broken or cut-off JSON",
    "\N{BYTE ORDER MARK}[]": "starts with a byte order mark",
    "[{'trackName': 'Kiln'}]": "broken or cut-off JSON",
}


def test_parse_files_accepts_only_a_single_json_array_of_plays(spark):
    files = make_df(
        spark,
        FILE_SCHEMA,
        [(f"{i:02}.json", text) for i, text in enumerate(EXPECTED_PROBLEMS)],
    )
    rows = collect_sorted_rows(parse_files(files), "file_name", "problem", "plays")
    assert (
        dict(zip(EXPECTED_PROBLEMS, (problem for _, problem, _ in rows)))
        == EXPECTED_PROBLEMS
    )
    assert all((plays is None) == (problem is not None) for _, problem, plays in rows)


def test_values_are_decoded_and_otherwise_unchanged(spark):
    text = r'[{"trackName": 1999, "artistName": " Zoë\t", "platform": "tv", "x": 1}]'
    parsed = parse_files(
        make_df(spark, FILE_SCHEMA, [("003_a_b_0.json", text)]), "platform string"
    )
    assert collect_sorted_rows(plays_in(parsed)) == [
        ("003_a_b_0.json", None, " Zoë\t", "1999", None, "tv", "003")
    ]


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    text = r'[{"endTime": "\"trackName\": 2.0", "artistName" : 1e3, "trackName":1.50,"msPlayed":7}]'
    plays = plays_in(parse_files(make_df(spark, FILE_SCHEMA, [("a.json", text)])))
    assert collect_sorted_rows(plays) == [
        ("a.json", '"trackName": 2.0', "1e3", "1.50", 7, None)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("uploads") / "wave [1] 50%"
    write_folder(
        folder,
        {
            "P1_History_music_0.json": export(("Ada", "Harbor"), ("Ada", "Harbor")),
            "P1_wave2_History_music_0.json": export(("Bo", "Kiln")),
            "P10_History_music_0.json": "",
            "lab b+6%20:_History_music_0.json": "[]",
            "_History_music_0.json": export(("Cy", "Moss")),
            "P2_History_0.json": export(("Cy", "Moss")),
            "P3_History_music_0.JSON": "[]",
            "P1_some_more_notes.txt": "not JSON",
        },
    )
    (folder / "P4_History_music_0.json").write_bytes(b'[{"trackName": "Caf\xe9"}]')
    write_folder(
        folder / "P5_sub_folder_0.json", {"P6_History_music_0.json": export(("A", "B"))}
    )
    os.utime(folder / "P10_History_music_0.json", (1699162200, 1699162200))
    return str(folder)


def test_discover_persons_derives_ids_from_file_names_only(spark, folder):
    files = list_files(spark, folder)
    persons = collect_sorted_rows(discover_persons(files))
    assert [row[:2] for row in persons] == [
        ("", 1),
        ("P1", 2),
        ("P10", 1),
        ("P4", 1),
        ("lab b+6%20:", 1),
    ]
    assert persons[2][2] == datetime(2023, 11, 5, 5, 30)
    assert ("P2",) in collect_sorted_rows(
        discover_persons(files, r"^(P\d+)_"), "personID"
    )


def test_file_listing_is_distributed_across_tasks_or_read_from_manifest(spark, folder):
    listing = list_files(spark, folder)
    assert listing.select("_metadata.file_name").distinct().count() > 1
    assert collect_sorted_rows(
        list_files(spark, folder, manifest=listing)
    ) == collect_sorted_rows(listing)

    p1_files = collect_sorted_rows(listing.filter("startswith(file_name, 'P1_')"))
    manifest = make_df(
        spark, FILE_SCHEMA, [*(row[:1] for row in p1_files * 2), ("P1_absent.json",)]
    )
    assert collect_sorted_rows(list_files(spark, folder, prefix="P1_")) == p1_files
    assert collect_sorted_rows(list_files(spark, folder, manifest=manifest)) == p1_files


def test_reads_only_files_of_requested_person(spark, folder):
    plays = read_histories(spark, folder, "P1").plays
    assert collect_sorted_rows(plays, "trackName") == [
        ("Harbor",),
        ("Harbor",),
        ("Kiln",),
    ]


def test_malformed_files_fail_the_read_unless_skipped(spark, folder):
    with pytest.raises(
        MalformedHistoryError, match="2 malformed.*P10_History_music_0.json"
    ):
        read_histories(spark, folder)
    histories = read_histories(spark, folder, skip_malformed=True)
    assert collect_sorted_rows(histories.plays, "personID") == [
        (None,),
        ("",),
        ("P1",),
        ("P1",),
        ("P1",),
    ]
    assert collect_sorted_rows(histories.malformed, "personID", "problem") == [
        ("P10", "no content"),
        ("P4", "not UTF-8 text"),
    ]


def test_missing_folder_raises_and_empty_folder_returns_no_plays(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_histories(spark, str(tmp_path / "absent"))
    assert read_histories(spark, str(tmp_path)).plays.count() == 0


def test_validation_assigns_statuses_and_quarantines_malformed_files(spark, tmp_path):
    files = [
        ("a_b_c_0.txt", "["),
        ("a_b_c_1.json", "["),
        ("a_b_c_2.json", "[]"),
        ("a_b_c_3.json", export(("Ada", None))),
        ("a_b_c_4.json", export(("", ""), (None, "Kiln"))),
        ("c.json", export(("Ada", "Harbor"))),
    ]
    report = validate_files(
        make_df(spark, FILE_SCHEMA, files), str(tmp_path / "quarantine")
    )
    assert [row[2:] for row in collect_sorted_rows(report)] == [
        ("ignored", None, None),
        ("malformed", None, None),
        ("empty", 0, 0),
        ("no_names", 1, 1),
        ("ok", 2, 1),
        ("no_person", 1, 0),
    ]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_sorted_rows(quarantine) == [
        ("a_b_c_1.json", "a", "broken or cut-off JSON")
    ]
