"""Read and write TSV outputs compatible with R, pandas and spreadsheets.

Files are UTF-8 with one header line and nulls written as ``NA``. Fields containing a tab, double
quote or line break are quoted, with embedded quotes doubled, and arrays are serialized as JSON.
The format is lossy in one case: empty strings and the string ``NA`` both read back as null.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from listening_enrich.functions.file_names import (
    COMBINED_OUTPUT,
    OUTPUT_GLOB,
    escape_name,
    output_file_name,
    source_file_name,
    unescape_name,
)
from listening_enrich.sources.files import list_files, write_files
from listening_enrich.storage.paths import StoragePath, literal_path

logger = logging.getLogger(__name__)

NULL_TEXT = "NA"

# A history's first four columns are the play fields, so sorting by them is chronological.
_NUM_SORT_COLUMNS = 4

_NESTED_TYPES = (ArrayType, MapType, StructType)
_STAGED, _SET_ASIDE = "_writing", "_replaced"

_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": "true",
    "nullValue": NULL_TEXT,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_person_tsv(
    plays_df: DataFrame, folder: str, persons: DataFrame | None = None
) -> DataFrame:
    """Write one ``<personID>_hydrated.tsv`` per person and return the names written.

    Rows are sorted by their first columns. Those without a person go to ``hydrated.tsv``, which has
    no personID column. Everyone in `persons` gets a file, if need be with the header only. Earlier
    files of the same names are replaced, each in one step, and all others stay as they are.

    What a name on storage cannot hold is %-coded there (see `escape_name`), so person ``lab:1`` has
    the file ``lab%3A1_hydrated.tsv``. The names that this module returns are decoded.
    """
    combined_path = StoragePath(plays_df.sparkSession, folder) / COMBINED_OUTPUT
    if (
        combined_path.is_folder()
        and not (null_person_df := plays_df.where("personID IS NULL")).isEmpty()
    ):
        write_combined_tsv(null_person_df, folder, single_file=True)
        written_df = write_person_tsv(
            plays_df.where("personID IS NOT NULL"), folder, persons
        )
        return written_df.union(
            plays_df.sparkSession.range(1).select(F.lit(COMBINED_OUTPUT))
        )

    output_df = plays_df.selectExpr("*", "true AS _is_play")
    if persons is not None:
        output_df = output_df.unionByName(
            persons.select("personID"), allowMissingColumns=True
        )
    scalar_columns = [
        _quote_identifier(field.name)
        for field in plays_df.schema
        if field not in _get_nested_fields(plays_df.schema)
    ]
    lines_df = (
        # Range partitioning splits skewed persons; the source partition ID separates duplicates.
        output_df.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange("personID", scalar_columns[0], "_origin")
        .sortWithinPartitions("personID", *scalar_columns[:_NUM_SORT_COLUMNS])
        .withColumn("_name", output_file_name())
        .select(
            escape_name("_name"),
            F.expr(f"IF(_is_play, {_format_line_sql(plays_df.schema)}, '')"),
        )
        .toDF("file_name", "line")
    )
    header = "\t".join(plays_df.columns) + "\n"
    combined_header = (
        "\t".join(name for name in plays_df.columns if name != "personID") + "\n"
    )
    written_df = write_files(
        lines_df,
        folder,
        lambda name: combined_header if name == COMBINED_OUTPUT else header,
    )
    return written_df.select(unescape_name("file_name").alias("file_name"))


def write_combined_tsv(
    plays_df: DataFrame, folder: str, *, single_file: bool = False
) -> None:
    """Write all rows, without personID, as ``hydrated.tsv`` in place of any earlier one.

    That is a folder of parts, each with a header, unless `single_file` is set. A file can be
    replaced in one step but a folder cannot, so whenever one is involved the earlier output is kept
    under a hidden name, which is logged and listed by `superseded_outputs`. If a run stops between
    the two renames, the next write or read of the folder finishes them.
    """
    parent = StoragePath(plays_df.sparkSession, folder)
    target = _recover_combined_output(parent)
    plays_df = plays_df.drop("personID")
    if single_file and not target.is_folder():
        write_person_tsv(plays_df.selectExpr("*", "string(NULL) AS personID"), folder)
        return

    with parent.new_subfolder(_STAGED) as staging:
        if single_file:
            write_combined_tsv(plays_df, str(staging), single_file=True)
        else:
            json_columns = {
                field.name: F.to_json(field.name)
                for field in _get_nested_fields(plays_df.schema)
            }
            writer = plays_df.withColumns(json_columns).write.options(
                **_TSV_OPTIONS, extension="tsv"
            )
            writer.csv(str(staging / COMBINED_OUTPUT), emptyValue="")
        backup_path = parent / staging.name.replace(_STAGED, _SET_ASIDE)
        try:
            if target.exists():
                target.rename(backup_path)
                logger.warning(
                    "The earlier %s was kept as %s", COMBINED_OUTPUT, backup_path
                )
        finally:
            if not target.exists():
                (staging / COMBINED_OUTPUT).rename(target)


def list_superseded_outputs(spark: SparkSession, folder: str) -> list[str]:
    """Return the backup paths of replaced combined outputs, which are no longer read."""
    parent = StoragePath(spark, folder)
    return [str(parent / name) for name in parent.names(f"{_SET_ASIDE}-*")]


def list_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the files in an output folder, creating the folder if needed."""
    StoragePath(spark, folder).make_folder()
    return list_files(spark, folder).withColumn("file_name", unescape_name("file_name"))


def read_person_tsv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all per-person outputs in `folder` and add `file_name`. Headers must match `schema`."""
    df = _read_tsv(spark, folder, schema, pathGlobFilter=OUTPUT_GLOB)
    with_file_name_df = df.withColumn("file_name", source_file_name())
    return with_file_name_df.withColumn("file_name", unescape_name("file_name"))


def read_combined_tsv(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the combined output in `folder`, either a single file or a folder of part files."""
    return _read_tsv(
        spark, str(_recover_combined_output(StoragePath(spark, folder))), schema
    )


def format_field_sql(field: StructField) -> str:
    """Return SQL that serializes a column as a TSV field, quoted if needed. Nulls stay null."""
    is_nested = isinstance(field.dataType, _NESTED_TYPES)
    value_sql = (
        f"{'to_json' if is_nested else 'string'}({_quote_identifier(field.name)})"
    )
    if is_nested or isinstance(field.dataType, StringType):
        needs_quoting_sql = " OR ".join(
            f"contains({value_sql}, '{c}')" for c in ('"', r"\t", r"\n", r"\r")
        )
        return f"""IF({needs_quoting_sql}, concat('"', replace({value_sql}, '"', '""'), '"'), {value_sql})"""
    return value_sql


def _recover_combined_output(parent: StoragePath) -> StoragePath:
    """Complete any interrupted swap and return the combined output path.

    A staged output is known to be complete once the previous output has been backed up.
    """
    target = parent / COMBINED_OUTPUT
    for name in [] if target.exists() else parent.names(f"{_STAGED}-*"):
        staged_path = parent / name / COMBINED_OUTPUT
        if (
            staged_path.exists()
            and (parent / name.replace(_STAGED, _SET_ASIDE)).exists()
        ):
            staged_path.rename(target)
            break
    return target


def _read_tsv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    nested_fields = _get_nested_fields(schema)
    file_schema = StructType(
        [
            StructField(field.name, StringType()) if field in nested_fields else field
            for field in schema
        ]
    )
    reader = spark.read.schema(file_schema).options(
        **_TSV_OPTIONS,
        **options,
        multiLine="true",
        enforceSchema="false",
        mode="FAILFAST",
    )
    df = reader.csv(literal_path(path))
    return df.withColumns(
        {field.name: F.from_json(field.name, field.dataType) for field in nested_fields}
    )


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [field for field in schema if isinstance(field.dataType, _NESTED_TYPES)]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _format_line_sql(schema: StructType) -> str:
    """Return SQL for a row's TSV line, omitting a null personID to match the combined header."""
    field_exprs = []
    for field in schema:
        value_sql = format_field_sql(field)
        field_exprs.append(
            value_sql
            if field.name == "personID"
            else f"coalesce({value_sql}, '{NULL_TEXT}')"
        )
    return rf"concat(concat_ws('\t', {', '.join(field_exprs)}), '\n')"
