"""Queries that read and export listening histories from a study's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listening_enrich.functions.file_names import COMBINED_OUTPUT
from listening_enrich.schemas import PLAY_COLUMNS
from listening_enrich.sources import histories, tsv
from listening_enrich.storage.paths import StoragePath
from listening_enrich.storage.scratch import folder_or_scratch
from listening_enrich.study import Study


def discover_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and latest modification time for each person with uploads."""
    return histories.discover_persons(Study(spark, data_dir).table("history_files"))


def uploaded_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays from all well-formed uploads, with file_name and personID."""
    return histories.plays_in(
        histories.parse_files(Study(spark, data_dir).table("history_files"))
    )


def union_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union existing and uploaded plays, keeping duplicates and the extra `platform` column."""
    study = Study(spark, data_dir)
    uploads_df = histories.parse_files(
        study.table("history_files"), extra_fields="platform string"
    )
    return histories.union_histories(
        study.plays, histories.plays_in(uploads_df).drop("file_name")
    )


def write_person_tsv(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Export the plays as one file per person, and read all the files back."""
    plays_df = Study(spark, data_dir).plays.select(*PLAY_COLUMNS, "personID")
    folder = StoragePath(spark, folder_or_scratch(spark, save_to, "export"))
    tsv.write_person_tsv(plays_df, str(folder))
    exported_df = tsv.read_person_tsv(spark, str(folder), plays_df.schema)
    if not (folder / COMBINED_OUTPUT).exists():
        return exported_df
    null_person_df = tsv.read_combined_tsv(
        spark, str(folder), plays_df.drop("personID").schema
    )
    return histories.union_histories(
        exported_df, null_person_df.withColumn("file_name", F.lit(COMBINED_OUTPUT))
    )


def write_combined_tsv(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Export all plays as one combined output without personID, and read it back."""
    plays_df = Study(spark, data_dir).plays.select(*PLAY_COLUMNS)
    folder = folder_or_scratch(spark, save_to, "export")
    tsv.write_combined_tsv(plays_df, folder)
    return tsv.read_combined_tsv(spark, folder, plays_df.schema)
