"""Maintenance queries over study tables. Each merge updates and returns a fresh stored copy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listening_enrich.schemas import FEATURE_COLUMNS
from listening_enrich.sources.histories import load_histories
from listening_enrich.storage.scratch import folder_or_scratch
from listening_enrich.study import Study
from listening_enrich.upkeep import refresh, relations
from listening_enrich.upkeep.exports import MergedHistory
from listening_enrich.upkeep.resolved_tracks import ResolvedTracks


def merge_overlapping_exports(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Merge each person's loaded exports and new uploads into one deduplicated history."""
    study = Study(spark, data_dir)
    history = MergedHistory(spark, folder_or_scratch(spark, save_to, "history"))
    history.merge(study.plays.withColumnRenamed("received_at", "export"))
    uploads = load_histories(study.table("history_files"), skip_malformed=True)
    history.merge(uploads.plays.withColumn("export", F.lit("uploads")))
    return history.read()


def update_resolved_tracks(
    spark: SparkSession,
    data_dir: str,
    second_delivery: date = date(2024, 1, 1),
    save_to: str | None = None,
) -> DataFrame:
    """Return the resolved tracks after applying two deliveries of plays and replaying the second."""
    study = Study(spark, data_dir)
    table = ResolvedTracks(spark, folder_or_scratch(spark, save_to, "resolved"))
    is_first_delivery = F.col("received_at").cast("date") < second_delivery
    deliveries = {
        1: study.plays.filter(is_first_delivery),
        2: study.plays.filter(~is_first_delivery),
    }
    for delivery_id in (1, 2, 2):
        table.apply(delivery_id, deliveries[delivery_id], study.catalog())
    return table.read()


def upsert_catalog_tracks(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Upsert logged search hits into the track catalog and return the result."""
    study = Study(spark, data_dir)
    folder = folder_or_scratch(spark, save_to, "tracks")
    table = refresh.get_or_create_table(
        study.table("catalog_tracks"), folder, "track_id"
    )
    return refresh.upsert_tracks(table, study.table("search_responses")).selectExpr(
        "track_id AS trackID",
        "title",
        "search_rank",
        "coalesce(array_size(artists), 0) AS credits",
        "get(artists, 0).artist_id AS artistID",
        "change",
    )


def upsert_audio_features(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Upsert each track's latest logged features into the feature table and return the result."""
    study = Study(spark, data_dir)
    features_df = refresh.with_call_columns(study.table("audio_features"))
    folder = folder_or_scratch(spark, save_to, "features")
    table = refresh.get_or_create_table(features_df, folder, "track_id")
    merged_df = refresh.upsert_features(table, study.table("feature_responses"))
    return merged_df.select("trackID", *FEATURE_COLUMNS, "change", "fetched_at")


def rematch_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches that would change if the catalog were refreshed from the search log."""
    study = Study(spark, data_dir)
    tracks_df = study.table("catalog_tracks")
    refreshed_df = refresh.preview_track_upsert(
        tracks_df, study.table("search_responses")
    )
    return refresh.find_changed_matches(study.plays, tracks_df, refreshed_df)


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each catalog track to a recording ID shared by all releases of that recording."""
    return relations.group_recordings(Study(spark, data_dir).catalog(features=True))


def propagate_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's own genre or, if reachable, one propagated through shared credits."""
    return relations.infer_genres(Study(spark, data_dir).catalog(artists=True))
