"""Per-person processing status, derived from the input and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listening_enrich.functions.file_names import (
    PERSON_PATTERN,
    extract_output_person_id,
)
from listening_enrich.functions.names import is_matched
from listening_enrich.operators.joins import join_on
from listening_enrich.sources.histories import discover_persons
from listening_enrich.sources.tsv import list_outputs, read_person_tsv


def get_completed_persons(outputs: DataFrame) -> DataFrame:
    """Return personID, size_bytes and `written_at` for each person's file in an output listing."""
    return outputs.select(
        extract_output_person_id().alias("personID"),
        "size_bytes",
        F.expr("modified_at AS written_at"),
    ).filter("personID IS NOT NULL")


def skip_completed_persons(df: DataFrame, outputs: DataFrame) -> DataFrame:
    """Drop rows for persons who already have an output, regardless of its size or age."""
    return join_on(
        df, get_completed_persons(outputs).select("personID"), ["personID"], "anti"
    )


def audit_progress(
    inputs: DataFrame, outputs: DataFrame, person_pattern: str = PERSON_PATTERN
) -> DataFrame:
    """Return the processing status of each person in either listing.

    `status` is ``pending`` with input only, ``done`` with both and ``orphan`` with output only.
    An output is `stale` if it is empty or older than any of that person's input files.
    """
    persons = discover_persons(inputs, person_pattern)
    return persons.join(get_completed_persons(outputs), "personID", "full").selectExpr(
        "personID",
        """CASE WHEN written_at IS NULL THEN 'pending'
                WHEN files IS NULL THEN 'orphan'
                ELSE 'done' END AS status""",
        "coalesce(files, 0) AS input_files",
        "status = 'done' AND (size_bytes = 0 OR written_at < newest_file_at) AS stale",
    )


def count_written_plays(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Count total `plays` and `matched` plays for each person with an output in `folder`."""
    counts = (
        read_person_tsv(spark, folder, schema)
        .groupBy(extract_output_person_id().alias("personID"))
        .agg(F.expr("count(*) AS plays"), F.count_if(is_matched()).alias("matched"))
    )
    completed_persons = get_completed_persons(list_outputs(spark, folder)).select(
        "personID"
    )
    return completed_persons.join(counts, "personID", "left").fillna(0)
