"""Status queries over a study's input and output folder listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listening_enrich.plans.progress import audit_progress, skip_completed_persons
from listening_enrich.sources.histories import with_person_id
from listening_enrich.study import Study


def audit_output_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's status (pending, done or orphan) and whether their output is stale."""
    study = Study(spark, data_dir)
    return audit_progress(study.table("history_files"), study.table("output_files"))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files the next run will read: those of persons without an output."""
    study = Study(spark, data_dir)
    files = with_person_id(study.table("history_files").select("file_name"))
    return skip_completed_persons(
        files.filter("personID IS NOT NULL"), study.table("output_files")
    )
