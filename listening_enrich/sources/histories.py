"""Parse exported listening history JSON files into typed play records."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from listening_enrich.functions.file_names import (
    PERSON_PATTERN,
    is_history_file,
    extract_input_person_id,
    person_file_prefix,
)
from listening_enrich.functions.json_text import (
    PARSED_DOCUMENT_SQL,
    is_single_json_value,
    quote_numeric_fields,
    parse_document,
)
from listening_enrich.schemas import PLAY_FIELDS
from listening_enrich.sources.files import list_files, read_texts
from listening_enrich.storage.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)


class MalformedHistoryError(ValueError):
    """Raised when a history file is not a single JSON array of plays."""


@dataclass(frozen=True)
class Histories:
    """Parsed and materialized history files.

    Attributes:
        plays: One row per play, with file_name, the play fields and personID.
        malformed: One row per skipped file, with file_name, personID and `problem`.
    """

    plays: DataFrame
    malformed: DataFrame


def with_person_id(df: DataFrame, pattern: str = PERSON_PATTERN) -> DataFrame:
    """Add a personID column extracted from file_name, or null if the name contains no ID."""
    return df.withColumn("personID", extract_input_person_id(pattern=pattern))


def discover_persons(files_df: DataFrame, pattern: str = PERSON_PATTERN) -> DataFrame:
    """Return the persons in a file listing (see `list_files`), identified by file name only."""
    return (
        with_person_id(files_df, pattern)
        .filter("personID IS NOT NULL")
        .groupBy("personID")
        .agg(F.expr("count(*) AS files"), F.expr("max(modified_at) AS newest_file_at"))
    )


def parse_files(
    files_df: DataFrame, extra_fields: str = "", person_pattern: str = PERSON_PATTERN
) -> DataFrame:
    """Parse rows of file_name and file_text into file_name, personID, `plays` and `problem`.

    `plays` is set for valid history files and `problem` for malformed ones. Both are null for
    other files. `extra_fields` is DDL for additional fields to keep, e.g. ``"platform string"``.
    """
    fields_ddl = ", ".join(filter(None, [PLAY_FIELDS, extra_fields]))
    texts_df = files_df.select(
        "file_name", F.when(is_history_file(), F.col("file_text")).alias("file_text")
    )
    string_fields = [
        field.name
        for field in StructType.fromDDL(fields_ddl)
        if field.dataType == StringType()
    ]
    document_col = parse_document(
        quote_numeric_fields("file_text", string_fields), f"array<struct<{fields_ddl}>>"
    )
    parsed_df = (
        texts_df.select("*", document_col)
        .withColumn("problem", _get_malformed_reason())
        .selectExpr(
            "file_name",
            "problem",
            f"IF(problem IS NULL, {PARSED_DOCUMENT_SQL}, NULL) AS plays",
        )
    )
    return with_person_id(parsed_df, person_pattern)


def plays_in(parsed_df: DataFrame) -> DataFrame:
    """Explode the well-formed files from `parse_files` into one row per play."""
    return parsed_df.selectExpr("file_name", "inline(plays)", "personID")


def load_histories(
    files_df: DataFrame,
    *,
    extra_fields: str = "",
    skip_malformed: bool = False,
    person_pattern: str = PERSON_PATTERN,
) -> Histories:
    """Parse rows of file_name and file_text, and materialize the plays for reuse.

    A malformed file raises `MalformedHistoryError` unless `skip_malformed` is set, in which case
    the file is reported and skipped entirely.
    """
    exploded_df = parse_files(files_df, extra_fields, person_pattern).selectExpr(
        "file_name", "personID", "problem", "explode_outer(plays) AS play"
    )
    materialized_df, error_metrics = materialize_with_metrics(
        exploded_df,
        F.expr("count(problem) AS files"),
        F.expr("min(concat(file_name, ' (', problem, ')')) AS example"),
    )
    if error_metrics["files"]:
        message = f"{error_metrics['files']} malformed history file(s), the first being {error_metrics['example']}"
        if not skip_malformed:
            raise MalformedHistoryError(message)
        logger.warning("Leaving out %s", message)
    return Histories(
        plays=materialized_df.filter("play IS NOT NULL").select(
            "file_name", "play.*", "personID"
        ),
        malformed=materialized_df.filter("problem IS NOT NULL").drop("play"),
    )


def read_histories(
    spark: SparkSession,
    folder: str,
    person: str | None = None,
    *,
    extra_fields: str = "",
    skip_malformed: bool = False,
    person_pattern: str = PERSON_PATTERN,
    manifest: DataFrame | None = None,
) -> Histories:
    """Load the history files directly in `folder`. If `person` is set, only their files are opened.

    Pass `manifest` to avoid listing the folder (see `list_files`).
    """
    prefix = "" if person is None else person_file_prefix(person, person_pattern)
    files_df = list_files(spark, folder, prefix=prefix, manifest=manifest).filter(
        is_history_file()
    )
    if person is not None:
        files_df = files_df.filter(
            extract_input_person_id(pattern=person_pattern) == person
        )
    return load_histories(
        read_texts(files_df, folder),
        extra_fields=extra_fields,
        skip_malformed=skip_malformed,
        person_pattern=person_pattern,
    )


def union_histories(*history_dfs: DataFrame) -> DataFrame:
    """Union histories by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), history_dfs
    )


def _get_malformed_reason() -> Column:
    """Return the reason a parsed file_text is malformed, or null if there is none."""
    text = F.col("file_text")
    return (
        F.when(text.isNull(), None)
        .when(~F.is_valid_utf8(text), "not UTF-8 text")
        .when(F.expr(f"forall({PARSED_DOCUMENT_SQL}, play -> play IS NOT NULL)"), None)
        .when(text.rlike(r"\A\s*\z"), "no content")
        .when(text.startswith("\N{BYTE ORDER MARK}"), "starts with a byte order mark")
        .when(~text.rlike(r"\A\s*\["), "not a JSON array")
        .when(
            is_single_json_value(text),
            "an element is not an object, or a field has the wrong type",
        )
        .otherwise("broken or cut-off JSON")
    )
