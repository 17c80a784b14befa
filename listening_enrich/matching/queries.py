"""Matching and enrichment queries over a study's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listening_enrich.matching import enrich, near_misses, resolve
from listening_enrich.matching.by_duration import select_match_by_duration
from listening_enrich.matching.text_search import search_full_text
from listening_enrich.schemas import MATCH_COLUMNS, PLAY_COLUMNS
from listening_enrich.sources.histories import load_histories
from listening_enrich.study import Study


def hydrate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with its catalog track, audio features, and artist genres and popularity."""
    study = Study(spark, data_dir)
    return enrich.hydrate(
        study.plays, study.catalog(features=True, artists=True), return_all=True
    )


def hydrate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully enriched plays of well-formed uploads as a DataFrame instead of files."""
    study = Study(spark, data_dir)
    plays = load_histories(study.table("history_files"), skip_malformed=True).plays
    return enrich.hydrate(
        plays, study.catalog(features=True, artists=True), return_all=True
    )


def enrich_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pair with its match, audio features and artist attributes."""
    study = Study(spark, data_dir)
    catalog = study.catalog(features=True, artists=True)
    return enrich.enrich_tracks(study.plays, catalog, return_all=True, report=True)


def resolve_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pair with its catalog track, or a sentinel trackID if unmatched."""
    study = Study(spark, data_dir)
    return enrich.enrich_tracks(study.plays, study.catalog())


def tracks_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pair with its match and audio features."""
    study = Study(spark, data_dir)
    return enrich.enrich_tracks(
        study.plays, study.catalog(features=True), audio_features=True
    )


def tracks_with_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pair with its match and its artist's genres and popularity."""
    study = Study(spark, data_dir)
    return enrich.enrich_tracks(
        study.plays, study.catalog(artists=True), artist_info=True
    )


def track_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pair as a nested record of its match, artist and features."""
    study = Study(spark, data_dir)
    catalog = study.catalog(features=True, artists=True)
    return enrich.track_details(study.plays, catalog, return_all=True)


def plays_with_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play with only the four match columns added."""
    study = Study(spark, data_dir)
    return enrich.hydrate(study.plays, study.catalog())


def found_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched plays with their track and artist ids, for downstream lookups by id."""
    matched = resolve.filter_matched(plays_with_matches(spark, data_dir))
    return matched.select(*PLAY_COLUMNS, "trackID", "artistID", "personID")


def track_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pair with its track or sentinel, and the attempt that matched."""
    study = Study(spark, data_dir)
    return resolve.resolve(
        resolve.get_distinct_pairs(study.plays), study.catalog().tracks
    )


def distinct_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs to look up, with their play and person counts."""
    return resolve.count_pairs(Study(spark, data_dir).plays, persons=True)


def played_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist and title of each play, without the person or timestamp."""
    return resolve.select_track_keys(Study(spark, data_dir).plays)


def tried_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search terms of each attempt for each distinct pair."""
    return resolve.build_search_attempts(
        resolve.get_distinct_pairs(Study(spark, data_dir).plays)
    )


def search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all catalog hits for each distinct pair, numbered in search result order."""
    study = Study(spark, data_dir)
    return resolve.candidates(
        resolve.get_distinct_pairs(study.plays), study.catalog().tracks
    )


def first_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked track for each searchable artist and title in the catalog."""
    track_index = resolve.build_track_index(Study(spark, data_dir).catalog().tracks)
    return track_index.select(*resolve.NAME_KEYS, *MATCH_COLUMNS)


def output_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table with output column names and without the link columns."""
    return enrich.drop_lookup_columns(
        Study(spark, data_dir).catalog(features=True).audio_features()
    )


def resolve_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked hit and the best hit by duration for each pair with multiple hits."""
    study = Study(spark, data_dir)
    return select_match_by_duration(study.plays, study.catalog(features=True))


def fuzzy_match_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest track within a small edit distance for each missing pair."""
    study = Study(spark, data_dir)
    return near_misses.correct_typos(study.plays, study.catalog())


def near_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks with a similar artist and title for each missing pair."""
    study = Study(spark, data_dir)
    return near_misses.find_similar_names(study.plays, study.catalog())


def ranked_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct pair with its top full-text search result and relevance score."""
    study = Study(spark, data_dir)
    return search_full_text(study.plays, study.catalog())
