"""Row-level reconciliation to verify that an output folder contains exactly the input plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listening_enrich.functions.file_names import PERSON_PATTERN
from listening_enrich.schemas import PAIR_COLUMNS, PLAY_COLUMNS
from listening_enrich.sources.files import list_files, read_texts
from listening_enrich.sources.histories import (
    load_histories,
    with_person_id,
    union_histories,
)
from listening_enrich.sources.outputs import read_outputs
from listening_enrich.sources.tsv import NULL_TEXT

_COUNTS = ["plays_in", "plays_out", "lost", "extra", "bad_inputs"]
_STATUS_SQL = """
    CASE WHEN readable + unreadable = 0 THEN 'pending'
         WHEN inputs = 0 THEN 'orphan'
         WHEN unreadable > 0 THEN 'unreadable'
         WHEN lost + extra > 0 THEN 'differs'
         WHEN bad_inputs > 0 THEN 'unproven'
         ELSE 'complete' END AS status
"""


def reconcile_folders(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    person_pattern: str = PERSON_PATTERN,
) -> DataFrame:
    """Compare each person's uploads with their output, row by row. Neither folder is modified.

    Identical plays are matched one to one: `lost` counts unmatched input plays and `extra` counts
    unmatched output rows. `status` is pending (no output), orphan (no input), unreadable, differs,
    unproven (plays match, but some uploads are malformed; see `bad_inputs`) or complete.
    """
    files = with_person_id(list_files(spark, input_folder), person_pattern).dropna(
        subset="personID"
    )
    uploads = load_histories(
        read_texts(files, input_folder),
        skip_malformed=True,
        person_pattern=person_pattern,
    )
    outputs = read_outputs(spark, output_folder)

    # The output format cannot distinguish an empty string or NA from null.
    input_plays = uploads.plays.replace(
        {"": None, NULL_TEXT: None}, subset=["endTime", *PAIR_COLUMNS]
    )
    play_keys = ["personID", *PLAY_COLUMNS]
    play_counts = (
        input_plays.selectExpr(*play_keys, "true AS is_input")
        .union(outputs.plays().selectExpr(*play_keys, "false"))
        .groupBy(*play_keys)
        .agg(
            F.expr("count_if(is_input) AS plays_in"),
            F.expr("count_if(NOT is_input) plays_out"),
        )
        .withColumn("lost", F.expr("greatest(plays_in - plays_out, 0)"))
        .withColumn("extra", F.expr("greatest(plays_out - plays_in, 0)"))
    )
    files_by_kind = {
        "inputs": files,
        "bad_inputs": uploads.malformed,
        "readable": outputs.records.filter("record_no = 0"),
        "unreadable": outputs.unreadable,
    }
    file_indicators = [
        df.selectExpr("personID", f"1 AS {kind}") for kind, df in files_by_kind.items()
    ]
    sum_exprs = [
        F.expr(f"coalesce(sum({c}), 0) AS {c}")
        for c in sorted({*_COUNTS, *files_by_kind})
    ]
    by_person = (
        union_histories(play_counts, *file_indicators)
        .filter("personID IS NOT NULL")
        .groupBy("personID")
    )
    return by_person.agg(*sum_exprs).selectExpr("personID", _STATUS_SQL, *_COUNTS)
