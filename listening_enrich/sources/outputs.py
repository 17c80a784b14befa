"""Read TSV outputs from previous runs, regardless of the flags or writer that produced them.

Spark's CSV reader applies one schema to all files and tolerates malformed quoting. This reader
takes each file's columns from its own header and accepts a file only if all of it is well-formed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listening_enrich.functions.file_names import (
    COMBINED_OUTPUT,
    extract_output_person_id,
    unescape_name,
)
from listening_enrich.schemas import FEATURE_TYPES, MATCH_COLUMNS, PLAY_COLUMNS
from listening_enrich.sources.files import list_files, read_texts
from listening_enrich.sources.tsv import NULL_TEXT
from listening_enrich.storage.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

# All supported output columns, followed by the required subset.
COLUMN_TYPES = {
    **dict.fromkeys(PLAY_COLUMNS, "string"),
    "msPlayed": "bigint",
    **dict.fromkeys(MATCH_COLUMNS, "string"),
    **FEATURE_TYPES,
    "genres": "array<string>",
    "popularity": "int",
    "platform": "string",
}
REQUIRED_COLUMNS = [*PLAY_COLUMNS, "trackID"]

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^\t"\r\n]*+)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*+"
_INTEGER_PATTERN = r"\A([-+]?[0-9]+)(?:\.0)?\z"
_DECIMAL_PATTERN = (
    r"\A[-+]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?|NaN|Infinity|inf)\z"
)
_LIST_ITEM_PATTERN = r"""(?:None|null|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST_PATTERN = (
    rf"\A\s*\[\s*(?:{_LIST_ITEM_PATTERN}(?:\s*,\s*{_LIST_ITEM_PATTERN})*+)?\s*\]\s*\z"
)


@dataclass(frozen=True)
class Outputs:
    """Output files, split into records and materialized.

    Attributes:
        records: Raw records of the readable files: file_name, personID, `stored_name` (the name on
            storage), `header` (column names), `record_no` (0 for the header), `fields` (with
            quotes preserved) and `ending` (the line terminator).
        unreadable: One row per rejected file, with file_name, personID and `problem`.
    """

    records: DataFrame
    unreadable: DataFrame

    def plays(self, *extra_columns: str) -> DataFrame:
        """Return typed rows with all `COLUMN_TYPES`, personID, file_name and `extra_columns`.

        `extra_columns` are passed through from `records`. A value is null if its column is missing
        from the file, or if it is empty, ``NA`` or of the wrong type.
        """
        typed_columns = [parse_column_value(name).alias(name) for name in COLUMN_TYPES]
        return self.records.filter("record_no > 0").select(
            *typed_columns, "personID", "file_name", *extra_columns
        )


def read_outputs(
    spark: SparkSession, folder: str, manifest: DataFrame | None = None
) -> Outputs:
    """Read the per-person and combined output files in `folder`, validating each independently.

    Pass `manifest` to avoid listing the folder (see `list_files`).
    """
    name_columns = {
        "stored_name": F.col("file_name"),
        "file_name": unescape_name("file_name"),
    }
    listing_df = list_files(spark, folder, manifest=manifest).withColumns(name_columns)
    output_files_df = listing_df.filter(
        extract_output_person_id().isNotNull() | (F.col("file_name") == COMBINED_OUTPUT)
    )
    texts_df = read_texts(
        output_files_df.selectExpr("stored_name AS file_name", "size_bytes"), folder
    )

    # Generators (explode) stop the optimizer from re-parsing or re-validating a file on every use.
    lines = F.regexp_extract_all("file_text", F.lit(rf"\G{_RECORD_PATTERN}\r?\n"), 0)
    header = F.transform(_split_fields(F.get("lines", 0)), _unquote_field)
    validated_df = texts_df.withColumns(name_columns).withColumn(
        "personID", extract_output_person_id()
    )
    for name, expr in {
        "lines": lines,
        "header": header,
        "problem": _get_unreadable_reason(),
    }.items():
        validated_df = validated_df.withColumn(name, F.explode(F.array(expr)))

    file_columns = ["file_name", "personID", "stored_name", "problem", "header"]
    numbered_lines = F.posexplode_outer(
        F.when(F.col("problem").isNull(), F.col("lines"))
    )
    materialized_df, error_metrics = materialize_with_metrics(
        validated_df.select(
            *file_columns, numbered_lines.alias("record_no", "line")
        ).select(
            *file_columns,
            "record_no",
            _split_fields(F.col("line")).alias("fields"),
            F.when(F.col("line").endswith("\r\n"), "\r\n")
            .otherwise("\n")
            .alias("ending"),
        ),
        F.expr("count(problem) AS files"),
        F.expr("min(concat(file_name, ' (', problem, ')')) AS example"),
    )
    if error_metrics["files"]:
        logger.warning(
            "%(files)d unreadable output file(s), the first being %(example)s",
            error_metrics,
        )
    return Outputs(
        records=materialized_df.filter("problem IS NULL").drop("problem"),
        unreadable=materialized_df.filter("problem IS NOT NULL").select(
            "file_name", "personID", "problem"
        ),
    )


def load_output_folder(
    spark: SparkSession, folder: str, table_folder: str
) -> DataFrame:
    """Save all outputs in `folder` as one typed table, and return it.

    Creates the Parquet tables ``plays`` and ``unreadable`` under a new `table_folder`.
    """
    outputs = read_outputs(spark, folder)
    outputs.unreadable.write.parquet(f"{table_folder}/unreadable")
    outputs.plays().write.parquet(f"{table_folder}/plays")
    return spark.read.parquet(f"{table_folder}/plays")


def parse_column_value(column_name: str) -> Column:
    """Extract a column from an `Outputs.records` row and cast it to its type in `COLUMN_TYPES`."""
    text = _unquote_field(
        F.get("fields", F.array_position("header", column_name).cast("int") - 1)
    )
    data_type = COLUMN_TYPES[column_name]
    if data_type == "string":
        return F.when(~text.isin("", NULL_TEXT), text)
    if data_type == "double":
        return F.regexp_substr(text, F.lit(_DECIMAL_PATTERN)).try_cast(data_type)
    if data_type == "array<string>":
        return _parse_string_array(text)
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(data_type)


def _split_fields(line: Column) -> Column:
    record = F.rtrim(line, F.lit("\r\n"))
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit("\t")), F.lit(rf"({_FIELD_PATTERN})\t"), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(record, "\t")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _parse_string_array(text: Column) -> Column:
    """Parse a JSON array or Python list literal of strings. Return null for any other input."""
    items = F.regexp_extract_all(text, F.lit(_LIST_ITEM_PATTERN), 0)
    normalized_items = F.transform(
        items, lambda item: F.when(item == "None", "null").otherwise(item)
    )
    json_items = F.regexp_replace(
        F.array_join(normalized_items, ","), r"(?<!\\)((?:\\\\)*+\\)x", "$1u00"
    )
    json_array = F.when(
        text.rlike(_LIST_PATTERN), F.concat(F.lit("["), json_items, F.lit("]"))
    )
    return F.from_json(json_array, "array<string>", {"allowSingleQuotes": "true"})


def _get_unreadable_reason() -> Column:
    """Return the reason a file is unreadable, or null. `lines` stops at the first syntax error."""
    text, header = F.col("file_text"), F.col("header")
    parsed_bytes = F.aggregate(
        "lines", F.lit(0), lambda acc, line: acc + F.octet_length(line)
    )
    unparsed_text = F.substr(text.cast("binary"), parsed_bytes + 1).cast("string")
    has_field_count_mismatch = F.exists(
        "lines", lambda line: F.size(_split_fields(line)) != F.size(header)
    )
    missing_columns = F.array_except(F.lit(REQUIRED_COLUMNS), header)
    return (
        F.when(~F.is_valid_utf8(text), "not UTF-8 text")
        .when(text == "", "no header")
        .when(
            unparsed_text.rlike(rf"\A(?!\z){_RECORD_PATTERN}\r?\z"),
            "the last record is not ended",
        )
        .when(unparsed_text != "", "broken quoting")
        .when(
            F.size(F.array_distinct(header)) < F.size(header),
            "the header repeats a name",
        )
        .when(
            F.size(missing_columns) > 0,
            F.concat(F.lit("the header lacks "), F.get(missing_columns, 0)),
        )
        .when(
            has_field_count_mismatch,
            "a record has more or fewer fields than the header",
        )
    )
