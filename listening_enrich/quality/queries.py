"""Data quality checks on a study's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listening_enrich.matching.enrich import hydrate
from listening_enrich.quality import coverage, doubts, inputs
from listening_enrich.storage.scratch import folder_or_scratch, materialize
from listening_enrich.study import Study


def validate_history_files(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Report uploaded files that would be skipped, fail the run, or produce only errors."""
    files = Study(spark, data_dir).table("history_files")
    return inputs.validate_files(files, folder_or_scratch(spark, save_to, "quarantine"))


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and invalid values in the three catalog tables."""
    return inputs.find_catalog_problems(
        Study(spark, data_dir).catalog(features=True, artists=True)
    )


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct matched, missing and failed pairs per person."""
    study = Study(spark, data_dir)
    return coverage.summarize_matches(study.plays, study.catalog())


def fallback_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and plays matched by each attempt, and those left unmatched."""
    study = Study(spark, data_dir)
    return coverage.compute_fallback_yield(study.plays, study.catalog())


def top_missing_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most played pairs with no catalog match."""
    study = Study(spark, data_dir)
    return coverage.get_top_missing_pairs(study.plays, study.catalog())


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match, audio feature and genre coverage of each person's listening history."""
    study = Study(spark, data_dir)
    return coverage.compute_enrichment_coverage(
        study.plays, study.catalog(features=True, artists=True)
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the plays, materialize the result, and reconcile it against the input."""
    study = Study(spark, data_dir)
    enriched = hydrate(
        study.plays, study.catalog(features=True, artists=True), return_all=True
    )
    return coverage.reconcile(study.plays, materialize(enriched))


def overlong_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays that exceed the duration of their matched track."""
    study = Study(spark, data_dir)
    return doubts.find_overlong_plays(study.plays, study.catalog(features=True))


def track_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's typical completion ratio and how often plays exceed its duration."""
    study = Study(spark, data_dir)
    return doubts.compute_track_completion(study.plays, study.catalog(features=True))


def inconsistent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist names whose tracks were matched to more than one catalog artist."""
    study = Study(spark, data_dir)
    return doubts.find_inconsistent_artists(study.plays, study.catalog(artists=True))


def artist_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog artists that are linked by shared input names."""
    study = Study(spark, data_dir)
    return doubts.group_artist_aliases(study.plays, study.catalog())


def catalog_search_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs whose catalog match differs from the service's search result."""
    study = Study(spark, data_dir)
    search_log = study.table("search_responses")
    return doubts.find_search_mismatches(study.plays, study.catalog(), search_log)
