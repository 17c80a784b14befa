"""Enrichment coverage metrics and row count reconciliation for listening histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.functions.names import is_matched, main_genre, outcome_counts
from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.enrich import (
    add_artist_info,
    add_audio_features,
    join_tracks_to_history,
    with_track_columns,
)
from listening_enrich.matching.resolve import count_pairs, resolve
from listening_enrich.schemas import MATCH_COLUMNS, MISSING, PAIR_COLUMNS
from listening_enrich.storage.scratch import materialize

# Outcome labels for pairs matched on attempts 1, 2 and 3, respectively.
ATTEMPT_OUTCOMES = ("as_given", "no_apostrophe", "no_dash")


def summarize_matches(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Count each person's distinct pairs and how many were found, missing or in error."""
    person_pairs = materialize(history.select("personID", *PAIR_COLUMNS).distinct())
    matches = with_track_columns(person_pairs, catalog, "trackID", keep_unmatched=True)
    return matches.groupBy("personID").agg(
        F.expr("count(*) AS pairs"), *outcome_counts()
    )


def compute_fallback_yield(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Return pair and play counts and shares for each match attempt and unmatched outcome."""
    attempt_label = f"elt(attempt, {', '.join(map(repr, ATTEMPT_OUTCOMES))})"
    outcome_sql = f"coalesce({attempt_label}, lower(trackID)) AS outcome"
    return (
        resolve(count_pairs(history), catalog.tracks)
        .groupBy(F.expr(outcome_sql))
        .agg(F.expr("count(*) AS pairs"), F.expr("sum(plays) AS plays"))
        # The unpartitioned window is safe: there is one row per outcome, five at most.
        .selectExpr(
            "*",
            "pairs / sum(pairs) OVER () AS pair_share",
            "plays / sum(plays) OVER () AS play_share",
        )
    )


def get_top_missing_pairs(
    history: DataFrame, catalog: Catalog, limit: int = 100
) -> DataFrame:
    """Return the `limit` most played pairs missing from the catalog, ranked for follow-up."""
    order_by = "plays DESC, artistName, trackName"
    return (
        catalog.match(count_pairs(history, persons=True))
        .filter(f"trackID = '{MISSING}'")
        .orderBy(F.desc("plays"), *PAIR_COLUMNS)
        .limit(limit)
        .selectExpr(
            f"row_number() OVER (ORDER BY {order_by}) AS place",
            *PAIR_COLUMNS,
            "plays",
            "persons",
        )
    )


def compute_enrichment_coverage(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Count each person's plays that have a match, audio features and genres, respectively.

    Also returns the share of listening time that has audio features.
    """
    tracks_with_features = catalog.audio_features().selectExpr(
        "trackID", "true AS has_features"
    )
    genres = catalog.artist_info().select(
        "artistID", main_genre().isNotNull().alias("has_genre")
    )
    matches = catalog.match(count_pairs(history)).withColumn("has_match", is_matched())
    tracks = add_artist_info(add_audio_features(matches, tracks_with_features), genres)
    plays = join_tracks_to_history(history, tracks.drop(*MATCH_COLUMNS))
    played_ms = "greatest(msPlayed, 0)"
    metrics = [
        "count(*) AS plays",
        "count_if(has_match) AS matched",
        "count_if(has_features) AS with_features",
        "count_if(has_genre) AS with_genres",
        f"try_divide(sum(IF(has_features, {played_ms}, 0)), sum({played_ms})) AS feature_time_share",
    ]
    return plays.groupBy("personID").agg(*map(F.expr, metrics))


def reconcile(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the play and distinct pair counts of any two histories, per person."""
    input_rows = before.selectExpr("personID", *PAIR_COLUMNS, "true AS is_input")
    output_rows = after.selectExpr("personID", *PAIR_COLUMNS, "false AS is_input")
    pair_aggs = [
        "count_if(is_input) AS plays_in",
        "count_if(NOT is_input) AS plays_out",
    ]
    person_aggs = [
        "sum(plays_in) AS plays_in",
        "sum(plays_out) AS plays_out",
        "count_if(plays_in > 0) AS pairs_in",
        "count_if(plays_out > 0) AS pairs_out",
    ]
    return (
        input_rows.union(output_rows)
        .groupBy("personID", *PAIR_COLUMNS)
        .agg(*map(F.expr, pair_aggs))
        .groupBy("personID")
        .agg(*map(F.expr, person_aggs))
        .selectExpr("*", "plays_in = plays_out AND pairs_in = pairs_out AS balanced")
    )
