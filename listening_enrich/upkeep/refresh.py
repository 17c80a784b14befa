"""Refresh the catalog tables from the latest logged API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.matching.catalog import rename_feature_columns
from listening_enrich.matching.resolve import count_pairs, resolve
from listening_enrich.schemas import (
    FEATURE_COLUMNS,
    LINK_COLUMNS,
    PAIR_COLUMNS,
    STORED_FEATURE_NAMES,
)
from listening_enrich.service.responses import (
    AUDIO_FEATURES,
    SEARCH,
    Endpoint,
    get_latest_entries,
)
from listening_enrich.sources.stored_table import StoredTable
from listening_enrich.storage.scratch import materialize


def get_or_create_table(
    initial_df: DataFrame, folder: str, id_column: str
) -> StoredTable:
    """Return the table in `folder`, creating it from `initial_df` if it does not exist."""
    table = StoredTable(
        initial_df.sparkSession,
        folder,
        initial_df.schema,
        [id_column],
        bucket_by=[id_column],
    )
    if not table.exists():
        table.replace(initial_df)
    return table


def with_call_columns(df: DataFrame) -> DataFrame:
    """Add null fetched_at and request_id columns for tracking which API call wrote each row."""
    return df.selectExpr(
        "*", "NULL::timestamp_ntz AS fetched_at", "NULL::bigint AS request_id"
    )


def get_newer_entries(
    stored_df: DataFrame, log_df: DataFrame, endpoint: Endpoint
) -> DataFrame:
    """Return each ID's latest log entry, unless `stored_df` has it from the same or a later call.

    The existing row, if any, is included as the struct column `before`.
    """
    before_df = stored_df.selectExpr(endpoint.id_column, "struct(*) AS before")
    entries_df = get_latest_entries(log_df, endpoint).join(
        before_df, endpoint.id_column, "left"
    )
    # Nulls sort first in struct comparisons, so an entry is always newer if no call is stored.
    return entries_df.filter(
        "(fetched_at, request_id) > (before.fetched_at, before.request_id)"
    )


def upsert_features(table: StoredTable, log_df: DataFrame) -> DataFrame:
    """Upsert logged feature responses into a stored feature table with fetched_at and request_id.

    Returns the full table with its output column names and each row's change type in `change`.
    """
    unchanged_condition = " AND ".join(
        f"{feature} <=> before.{feature}" for feature in FEATURE_COLUMNS
    )
    changes_df = materialize(
        get_newer_entries(rename_feature_columns(table.read()), log_df, AUDIO_FEATURES)
        .withColumns(
            {
                column: F.expr(f"coalesce({column}, before.{column})")
                for column in LINK_COLUMNS
            }
        )
        .selectExpr("* EXCEPT (before)", _change_type_sql(unchanged_condition))
    )
    table.merge(changes_df.withColumnsRenamed(STORED_FEATURE_NAMES))
    return _with_change_type(
        rename_feature_columns(table.read()), changes_df, "trackID"
    )


def compute_track_changes(tracks_df: DataFrame, search_log_df: DataFrame) -> DataFrame:
    """Return a catalog row and its `change` type for each track's latest logged search hit."""
    before_df = tracks_df.selectExpr("track_id AS trackID", "struct(*) AS before")
    unchanged_condition = "title <=> before.title AND nvl(artists, array()) = nvl(before.artists, array())"
    return (
        get_latest_entries(search_log_df, SEARCH)
        .selectExpr(
            "trackID",
            "name AS title",
            "CAST(artists AS array<struct<artist_id: string, artist_name: string>>) AS artists",
        )
        .join(before_df, "trackID", "left")
        .selectExpr(
            "trackID AS track_id",
            "title",
            "artists",
            "before.search_rank",
            _change_type_sql(unchanged_condition),
        )
    )


def upsert_tracks(table: StoredTable, search_log_df: DataFrame) -> DataFrame:
    """Upsert logged search hits and return the full catalog with each row's `change` type."""
    changes_df = materialize(compute_track_changes(table.read(), search_log_df))
    table.merge(changes_df)
    return _with_change_type(table.read(), changes_df, "track_id")


def preview_track_upsert(tracks_df: DataFrame, search_log_df: DataFrame) -> DataFrame:
    """Return the catalog that `upsert_tracks` would produce, without modifying any table."""
    changes_df = materialize(
        compute_track_changes(tracks_df, search_log_df).drop("change")
    )
    return tracks_df.join(changes_df, "track_id", "anti").unionByName(changes_df)


def find_changed_matches(
    history_df: DataFrame, old_tracks_df: DataFrame, new_tracks_df: DataFrame
) -> DataFrame:
    """Return the pairs that two catalogs resolve differently, with their play and person counts."""
    old_matches_df = resolve(
        count_pairs(history_df, persons=True), old_tracks_df
    ).selectExpr(*PAIR_COLUMNS, "trackID AS old_trackID", "plays", "persons")
    return (
        resolve(old_matches_df, new_tracks_df)
        .filter("trackID != old_trackID")
        .selectExpr(
            *PAIR_COLUMNS, "old_trackID", "trackID AS new_trackID", "plays", "persons"
        )
    )


def _change_type_sql(unchanged_condition: str) -> str:
    return f"""
        CASE WHEN before IS NULL THEN 'inserted'
             WHEN {unchanged_condition} THEN 'unchanged'
             ELSE 'updated' END AS change
    """


def _with_change_type(
    df: DataFrame, changes_df: DataFrame, id_column: str
) -> DataFrame:
    joined_df = df.join(changes_df.select(id_column, "change"), id_column, "left")
    return joined_df.fillna({"change": "unchanged"})
