"""Tests for writing and reading TSV files."""

import csv
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from listening_enrich.sources import files, tsv
from tests.helpers import (
    contents,
    make_df,
    history,
    play,
    collect_sorted_rows,
    write_folder,
)

# Synthetic titles built from characters and values that can break delimited file parsing.
EDGE_CASE_STRINGS = ["".join(chars) for chars in product('\t"\n\r\\ #é', repeat=3)] + [
    "x" * 5000,
    "na",
]


def test_output_matches_expected_format_exactly(spark, tmp_path):
    plays = make_df(
        spark,
        "endTime string, trackName string, key int, genres array<string>, personID string",
        [
            ("2", ' say "hi"\\ ', None, [], "003"),
            ("1", " a\\b ", 7, ["r&b", None], "003"),
            (None, "a\tb", 0, None, None),
        ],
    )
    tsv.write_person_tsv(
        plays, str(tmp_path / "new"), make_df(spark, "personID string", [("P2",)])
    )
    header = "endTime\ttrackName\tkey\tgenres"
    assert contents(tmp_path / "new") == {
        "003_hydrated.tsv": (
            f"{header}\tpersonID\n"
            '1\t a\\b \t7\t"[""r&b"",null]"\t003\n'
            '2\t" say ""hi""\\ "\tNA\t[]\t003\n'
        ),
        "P2_hydrated.tsv": f"{header}\tpersonID\n",
        "hydrated.tsv": f'{header}\nNA\t"a\tb"\t0\tNA\n',
    }


def test_special_characters_in_titles_and_ids_round_trip(spark, tmp_path):
    person_ids = [
        "003",
        "lab b+6",
        "../up",
        "_hidden",
        ".dot",
        "a:b",
        "50%",
        "%2F",
        "[x]*",
        "",
    ]
    rows = [
        play("Ada", title, person=person_ids[i % 10])
        for i, title in enumerate(EDGE_CASE_STRINGS)
    ]
    plays = history(spark, *rows)
    output_dir = str(tmp_path / "out [1]")
    written_files = tsv.write_person_tsv(plays, output_dir)

    expected_names = sorted((f"{person_id}_hydrated.tsv",) for person_id in person_ids)
    assert (
        collect_sorted_rows(written_files)
        == collect_sorted_rows(tsv.list_outputs(spark, output_dir), "file_name")
        == expected_names
    )
    assert [path.name for path in tmp_path.iterdir()] == ["out [1]"]
    expected = plays.selectExpr(
        "* EXCEPT (personID)", "nullif(personID, '')", "personID || '_hydrated.tsv'"
    )
    assert collect_sorted_rows(
        tsv.read_person_tsv(spark, output_dir, plays.schema)
    ) == collect_sorted_rows(expected)


def test_person_spanning_partitions_is_merged_into_one_sorted_file(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    plays = spark.range(30_000).selectExpr(
        "id DIV 3 AS minute", "IF(id < 9, 'A', 'B') AS personID"
    )
    tsv.write_person_tsv(plays, str(tmp_path))
    with open(tmp_path / "B_hydrated.tsv", newline="") as file:
        minutes = [int(row["minute"]) for row in csv.DictReader(file, delimiter="\t")]
    assert minutes == [n // 3 for n in range(9, 30_000)]


def test_overwrites_only_target_files_and_none_on_failure(spark, tmp_path):
    existing_files = {"P1_hydrated.tsv": "old", "P10_hydrated.tsv": "other"}
    write_folder(tmp_path, existing_files)
    plays = spark.range(100).selectExpr("id", "'P1' AS personID")
    failing_plays = plays.withColumn(
        "x", F.expr("array(IF(id = 99, raise_error('stop'), 1))")
    )
    with pytest.raises(Exception, match="stop"):
        tsv.write_person_tsv(failing_plays, str(tmp_path))
    assert contents(tmp_path) == existing_files

    tsv.write_person_tsv(plays.limit(1), str(tmp_path))
    assert contents(tmp_path) == {
        **existing_files,
        "P1_hydrated.tsv": "id\tpersonID\n0\tP1\n",
    }


def test_publish_is_idempotent_on_task_retry(tmp_path):
    write_folder(tmp_path / "parts", {"a": "h\n1\n", "b": "h\n2\n", "c": "h\n3\n"})
    a, b, c = (str(tmp_path / "parts" / name) for name in "abc")
    manifest = pa.record_batch({"file_name": ["one", "two"], "parts": [[a], [b, c]]})
    for _ in range(2):
        dir_uris = f"file:{tmp_path}/parts", f"file:{tmp_path}"
        list(files._publish_files(*dir_uris, lambda name: "h\n", [manifest]))
        assert [(tmp_path / name).read_text() for name in ("one", "two")] == [
            "h\n1\n",
            "h\n2\n3\n",
        ]


def test_combined_output_overwrites_existing_file_or_directory(spark, tmp_path):
    for i, single_file in enumerate([False, False, True, True, False]):
        plays = history(
            spark, *(play(title, "Kiln", ms=i) for title in EDGE_CASE_STRINGS)
        )
        plays = plays.selectExpr("* EXCEPT (endTime)", "array(artistName) AS genres")
        tsv.write_combined_tsv(plays, str(tmp_path), single_file=single_file)
        assert (tmp_path / "hydrated.tsv").is_file() == single_file
        expected = plays.drop("personID")
        actual = tsv.read_combined_tsv(spark, str(tmp_path), expected.schema)
        assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_read_raises_on_schema_mismatch(spark, tmp_path):
    write_folder(tmp_path, {"P1_hydrated.tsv": "genres\tpersonID\n[]\tP1\n"})
    schema = make_df(spark, "trackID string, personID string").schema
    with pytest.raises(Exception, match="P1_hydrated.tsv"):
        tsv.read_person_tsv(spark, str(tmp_path), schema).collect()


def test_plays_with_null_person_id_replace_combined_directory(spark, tmp_path):
    plays = spark.range(2).selectExpr("id", "IF(id = 0, NULL, 'P1') AS personID")
    tsv.write_combined_tsv(plays, str(tmp_path))
    written_files = tsv.write_person_tsv(plays, str(tmp_path))
    assert collect_sorted_rows(written_files) == [
        ("P1_hydrated.tsv",),
        ("hydrated.tsv",),
    ]
    assert (tmp_path / "hydrated.tsv").read_text() == "id\n0\n"
    (superseded_dir,) = tsv.list_superseded_outputs(spark, str(tmp_path))
    assert spark.read.csv(f"{superseded_dir}/*.tsv", header=True).count() == 2


def test_recovers_from_failure_between_renames(spark, tmp_path):
    write_folder(tmp_path / "_writing-0" / "hydrated.tsv", {"part.tsv": "id\n0\n"})
    write_folder(tmp_path / "_replaced-1", {"part.tsv": "id\n1\n"})
    write_folder(tmp_path / "_writing-1" / "hydrated.tsv", {"part.tsv": "id\n2\n"})
    assert collect_sorted_rows(
        tsv.read_combined_tsv(spark, str(tmp_path), spark.range(0).schema)
    ) == [(2,)]
