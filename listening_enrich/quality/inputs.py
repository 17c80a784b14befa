"""Input validation for uploaded files and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.matching.catalog import Catalog
from listening_enrich.schemas import UNIT_INTERVAL_FEATURES
from listening_enrich.sources.histories import parse_files
from listening_enrich.storage.scratch import materialize


def validate_files(files: DataFrame, quarantine_folder: str) -> DataFrame:
    """Validate each file, given as file_name and file_text, and report how a run would treat it.

    `status` is the first that applies of ignored, malformed, empty, no_names, no_person and ok.
    A list of malformed files and their `reason` is also written as Parquet to `quarantine_folder`,
    which must not exist yet.
    """
    is_missing_name = "play -> play.artistName IS NULL OR play.trackName IS NULL"
    file_stats = materialize(
        parse_files(files).selectExpr(
            "file_name",
            "personID",
            "problem AS reason",
            f"bigint(array_size(filter(plays, {is_missing_name}))) AS nameless_plays",
            "bigint(array_size(plays)) AS plays",
        )
    )
    malformed = file_stats.filter("reason IS NOT NULL").select(
        "file_name", "personID", "reason"
    )
    malformed.write.parquet(quarantine_folder)
    status_sql = """
        CASE WHEN reason IS NOT NULL THEN 'malformed'
             WHEN plays IS NULL THEN 'ignored'
             WHEN plays = 0 THEN 'empty'
             WHEN plays = nameless_plays THEN 'no_names'
             WHEN personID IS NULL THEN 'no_person'
             ELSE 'ok' END AS status
    """
    return file_stats.selectExpr(
        "file_name", "personID", status_sql, "plays", "nameless_plays"
    )


def find_catalog_problems(catalog: Catalog) -> DataFrame:
    """Report missing or invalid catalog data as `problem` and `subject_id`. Fails on duplicate ids."""
    catalog.require_unique_ids()
    tracks = catalog.tracks.selectExpr(
        "track_id AS trackID",
        "title IS NULL AS no_title",
        "array_max(artists.artist_name) IS NULL AS no_credit",
    )
    in_range = " AND ".join(
        f"{feature} BETWEEN 0 AND 1" for feature in UNIT_INTERVAL_FEATURES
    )
    features = catalog.audio_features().selectExpr(
        "trackID",
        "coalesce(duration_ms <= 0, true) AS bad_duration",
        f"NOT ({in_range}) AS out_of_range",
    )
    track_problems = (
        tracks.join(features, "trackID", "full")
        .withColumn("no_features", F.isnull("bad_duration"))
        .withColumn("orphan_features", F.isnull("no_title"))
        .unpivot("trackID", None, "problem", "applies")
        .filter("applies")
        .selectExpr("problem", "trackID AS subject_id")
    )
    credited_artists = catalog.credits().select("artistID").distinct()
    unknown_artists = credited_artists.join(catalog.artist_info(), "artistID", "anti")
    return track_problems.union(
        unknown_artists.select(F.lit("unknown_artist"), "artistID")
    )
