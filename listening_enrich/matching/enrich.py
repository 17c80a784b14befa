"""Enrich distinct (artist, title) pairs and join the results back to the plays."""

from __future__ import annotations

import logging
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from listening_enrich.functions.names import is_matched, outcome_counts
from listening_enrich.matching.resolve import (
    count_pairs,
    get_distinct_pairs,
    filter_matched,
)
from listening_enrich.operators.joins import join_on, lookup_join
from listening_enrich.schemas import (
    ARTIST_COLUMNS,
    ERROR,
    FAILURE_FIELDS,
    FEATURE_COLUMNS,
    LINK_COLUMNS,
    MATCH_COLUMNS,
    PAIR_COLUMNS,
)
from listening_enrich.storage.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

_OUTCOME_LOG_FORMAT = (
    "Tracks found: %(found)d, missing: %(missing)d, in error: %(errors)d"
)


class TrackSource(Protocol):
    """A provider of matches, audio features and artist attributes: a `Catalog` or a `Service`."""

    def prepared(self) -> TrackSource:
        """Return the source, validated and prepared for a job that writes outputs or reuses it."""

    def match(self, pairs: DataFrame) -> DataFrame:
        """Add the match columns to distinct pairs, plus a `failure` column if searches can fail."""

    def audio_features(self, matches: DataFrame) -> DataFrame:
        """Return one row per trackID, covering the tracks in `matches` that have features."""

    def artist_info(self, matches: DataFrame) -> DataFrame:
        """Return one row per artistID, covering the known artists in `matches`."""


def enrich_pairs(pairs: DataFrame, source: TrackSource, **flags: bool) -> DataFrame:
    """Match and enrich distinct pairs. Accepts the flags of `enrich_matches`."""
    return enrich_matches(source.match(pairs), source, **flags)


def enrich_matches(
    matches: DataFrame,
    source: TrackSource,
    *,
    audio_features: bool = False,
    artist_info: bool = False,
    return_all: bool = False,
) -> DataFrame:
    """Add the requested attributes to pairs that already have the match columns.

    Args:
        matches: One row per `artistName` and `trackName`. Other columns pass through.
        source: The catalog or service used to look up the ids.
        audio_features: Add the matched track's audio features.
        artist_info: Add the genres and popularity of its main artist.
        return_all: Add both.
    """
    tracks = matches
    if audio_features or return_all:
        tracks = add_audio_features(tracks, source.audio_features(matches))
    if artist_info or return_all:
        tracks = add_artist_info(tracks, source.artist_info(matches))
    return drop_lookup_columns(tracks)


def enrich_tracks(
    history: DataFrame, source: TrackSource, *, report: bool = False, **flags: bool
) -> DataFrame:
    """Return one enriched row per distinct pair in `history`.

    Accepts the flags of `enrich_matches`. If `report` is set, the result is materialized eagerly
    and the match counts are logged.
    """
    tracks = enrich_pairs(get_distinct_pairs(history), source, **flags)
    if report:
        tracks, metrics = materialize_with_metrics(tracks, *outcome_counts())
        logger.info(_OUTCOME_LOG_FORMAT, metrics)
    return tracks


def hydrate(history: DataFrame, source: TrackSource, **flags: bool) -> DataFrame:
    """Enrich each play in `history`, preserving the row count and all existing columns.

    Accepts the flags of `enrich_matches`. The lookup runs eagerly and logs the match counts; only
    the join back to the plays is lazy.
    """
    return hydrate_from_matches(
        history, source.match(count_pairs(history)), source, **flags
    )


def hydrate_from_matches(
    history: DataFrame, matches: DataFrame, source: TrackSource, **flags: bool
) -> DataFrame:
    """Enrich plays like `hydrate`, using precomputed `matches` for `count_pairs(history)`."""
    observation = Observation()
    tracks = enrich_matches(matches, source, **flags)
    plays = join_tracks_to_history(
        history, tracks.observe(observation, *outcome_counts())
    )
    logger.info(_OUTCOME_LOG_FORMAT, observation.get)
    return plays


def get_error_reasons(matches: DataFrame) -> DataFrame:
    """Return the pairs marked ERROR, with a `reason` in place of the match columns.

    The reason is either ``null_name`` or the failure reason of the request. It is followed by the
    failed request's `attempt`, `query_text`, `http_status` and `error`.
    """
    if "failure" not in matches.columns:
        matches = matches.withColumn(
            "failure", F.lit(None).cast(f"struct<{FAILURE_FIELDS}>")
        )
    return matches.filter(f"trackID = '{ERROR}'").selectExpr(
        *PAIR_COLUMNS,
        "IF(artistName IS NULL OR trackName IS NULL, 'null_name', failure.reason) AS reason",
        *(
            f"failure.{name}"
            for name in ("attempt", "query_text", "http_status", "error")
        ),
        *matches.drop(*PAIR_COLUMNS, *MATCH_COLUMNS, "failure").columns,
    )


def with_track_columns(
    history: DataFrame, source: TrackSource, *columns: str, keep_unmatched: bool = False
) -> DataFrame:
    """Add only the given `hydrate` output `columns` to `history`, keeping the join narrow.

    Unmatched plays are dropped unless `keep_unmatched` is set.
    """
    tracks = enrich_pairs(
        count_pairs(history),
        source,
        audio_features=any(name in FEATURE_COLUMNS for name in columns),
        artist_info=any(name in ARTIST_COLUMNS for name in columns),
    )
    selected_tracks = tracks if keep_unmatched else filter_matched(tracks)
    return join_tracks_to_history(
        history, selected_tracks.select(*PAIR_COLUMNS, "plays", *columns), "inner"
    )


def add_audio_features(matches: DataFrame, features: DataFrame) -> DataFrame:
    """Left join all columns of `features` on trackID. Rows without features get nulls."""
    return _join_by_id(matches, features, "trackID", is_matched())


def add_artist_info(matches: DataFrame, artists: DataFrame) -> DataFrame:
    """Left join genres and popularity on artistID. Rows without a known artist get nulls."""
    return _join_by_id(matches, artists, "artistID", F.col("artistID").isNotNull())


def drop_lookup_columns(tracks: DataFrame) -> DataFrame:
    """Drop the lookup-only columns: links, the redundant id and request metadata."""
    return tracks.drop(*LINK_COLUMNS, "id", "request_id", "fetched_at", "failure")


def join_tracks_to_history(
    history: DataFrame, tracks: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `tracks` to `history` on the exact artist and title, with personID as the last column.

    To avoid skew, the plays of a hot key are never shuffled to a single task. Hot keys are detected
    from the `plays` column of `count_pairs`, which is recomputed if `tracks` lacks it.
    """
    if "plays" not in tracks.columns:
        tracks = join_on(count_pairs(history), tracks, PAIR_COLUMNS, "inner")
    history_columns = {name.lower() for name in history.columns}
    conflicting_columns = [
        name
        for name in tracks.drop(*PAIR_COLUMNS, "plays").columns
        if name.lower() in history_columns
    ]
    if conflicting_columns:
        raise ValueError(
            f"The history already has the columns {conflicting_columns}; rename or drop them"
        )
    plays = lookup_join(history, tracks, PAIR_COLUMNS, "plays", how)
    if "personID" in history.columns:
        return plays.selectExpr("* EXCEPT (personID)", "personID")
    return plays


def track_details(
    history: DataFrame,
    source: TrackSource,
    *,
    audio_features: bool = False,
    artist_info: bool = False,
    return_all: bool = False,
) -> DataFrame:
    """Return a nested form of `enrich_tracks`, for consumers that need one document per track.

    Artist attributes are named `artist_genres` and `artist_pop`. Features are nested in an
    `audio_features` struct, which is null for tracks without features.
    """
    details = matches = source.match(get_distinct_pairs(history))
    if artist_info or return_all:
        details = add_artist_info(
            details, source.artist_info(matches)
        ).withColumnsRenamed({"genres": "artist_genres", "popularity": "artist_pop"})
    if audio_features or return_all:
        nested_features = drop_lookup_columns(
            source.audio_features(matches)
        ).selectExpr("trackID", "struct(* EXCEPT (trackID)) AS audio_features")
        details = add_audio_features(details, nested_features)
    return details.drop("failure")


def _join_by_id(
    matches: DataFrame, lookup: DataFrame, id_column: str, has_id: Column
) -> DataFrame:
    """Left join on `id_column`, salting rows without an id with non-matching keys to avoid skew."""
    salt_columns = [
        name
        for name in (id_column, *PAIR_COLUMNS, "personID")
        if name in matches.columns
    ]
    salted_key = F.concat(F.lit("no id "), F.xxhash64(*salt_columns).cast("string"))
    join_key = F.when(has_id, F.col(id_column)).otherwise(salted_key)
    renamed_lookup = lookup.withColumnRenamed(id_column, "_id")
    return matches.join(renamed_lookup, join_key == F.col("_id"), "left").drop("_id")
