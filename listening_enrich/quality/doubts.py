"""Checks for suspected false matches, where the top search result is not the track played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.functions.names import fold
from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.enrich import (
    enrich_pairs,
    enrich_tracks,
    join_tracks_to_history,
    with_track_columns,
)
from listening_enrich.matching.resolve import count_pairs, filter_matched
from listening_enrich.operators.graphs import with_connected_component
from listening_enrich.operators.joins import join_on
from listening_enrich.operators.windows import with_histogram_ranks
from listening_enrich.schemas import ERROR, MISSING, PAIR_COLUMNS, PLAY_COLUMNS
from listening_enrich.service.search import resolve_from_log
from listening_enrich.storage.scratch import materialize


def find_overlong_plays(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Return plays that exceed their matched track's duration, with the difference in `excess_ms`."""
    return (
        with_track_columns(history, catalog, "trackID", "duration_ms")
        .filter("msPlayed > duration_ms")
        .select(*PLAY_COLUMNS, "personID", "trackID", "duration_ms")
        .withColumn("excess_ms", F.expr("msPlayed - duration_ms"))
    )


def compute_track_completion(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each track's exact median completion ratio and its share of overlong plays.

    The median comes from a histogram of play durations, so no task holds all of a hot track's plays.
    """
    valid_plays = history.filter("msPlayed >= 0")
    matched_pairs = materialize(
        enrich_pairs(count_pairs(valid_plays), catalog, audio_features=True)
        .filter("duration_ms > 0")
        .select(*PAIR_COLUMNS, "plays", "trackID", "duration_ms")
    )
    histogram = materialize(
        join_tracks_to_history(valid_plays, matched_pairs, "inner")
        .groupBy("trackID", F.expr("msPlayed AS value"))
        .agg(F.expr("count(*) AS weight"))
    )
    tracks = matched_pairs.groupBy("trackID", "duration_ms").agg(
        F.expr("count(*) AS spellings")
    )
    lower_median = "max(IF(below <= (total - 1) DIV 2, value / duration_ms, NULL))"
    upper_median = "max(IF(below <= total DIV 2, value / duration_ms, NULL))"
    return (
        join_on(with_histogram_ranks(histogram, ["trackID"]), tracks, ["trackID"])
        .groupBy("trackID", F.expr("total AS plays"), "spellings")
        .agg(
            F.expr(f"({lower_median} + {upper_median}) / 2 AS median_completion"),
            F.expr(
                "sum(IF(value > duration_ms, weight, 0)) / sum(weight) AS overlong_share"
            ),
        )
    )


def find_inconsistent_artists(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Return artist names that matched multiple catalog artists, with one row per name and artist."""
    artist_matches = materialize(
        filter_matched(enrich_tracks(history, catalog, artist_info=True))
        .groupBy("artistName", "returned_artist", "artistID", "popularity")
        .agg(F.expr("count(*) AS pairs"))
    )
    match_counts = artist_matches.groupBy("artistName").agg(
        F.expr("count(*) AS outcomes")
    )
    return join_on(
        artist_matches, match_counts.filter("outcomes > 1"), ["artistName"], "inner"
    )


def group_artist_aliases(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Group catalog artists into connected components linked by shared input names.

    Returns each artistID with its `groupID` and the group's counts of `artists` and `names`.
    """
    aliases = materialize(
        enrich_tracks(history, catalog)
        .filter("artistID IS NOT NULL")
        .select(fold("artistName").alias("name"), "artistID")
        .distinct()
    )
    representatives = aliases.groupBy("name").agg(F.expr("min(artistID) AS hub"))
    edges = join_on(aliases, representatives, ["name"], "inner").select(
        "artistID", "hub"
    )
    components = with_connected_component(aliases, "artistID", edges, "groupID")
    sizes = components.groupBy("groupID").agg(
        F.expr("count(DISTINCT artistID) AS artists"),
        F.expr("count(DISTINCT name) AS names"),
    )
    return join_on(
        components.select("artistID", "groupID").distinct(), sizes, ["groupID"], "inner"
    )


def find_search_mismatches(
    history: DataFrame, catalog: Catalog, search_log: DataFrame
) -> DataFrame:
    """Return pairs that the catalog and search log resolve differently, with the mismatch `kind`."""
    catalog_matches = catalog.match(count_pairs(history)).selectExpr(
        *PAIR_COLUMNS, "plays", "trackID AS catalog_trackID"
    )
    kind_sql = f"""
        CASE WHEN trackID = '{ERROR}' THEN 'search_error'
             WHEN catalog_trackID = '{MISSING}' THEN 'search_only'
             WHEN trackID = '{MISSING}' THEN 'catalog_only'
             ELSE 'other_track' END AS kind
    """
    return (
        resolve_from_log(catalog_matches, search_log)
        .filter("trackID != catalog_trackID")
        .selectExpr(
            *PAIR_COLUMNS,
            "catalog_trackID",
            "trackID AS search_trackID",
            kind_sql,
            "plays",
        )
    )
