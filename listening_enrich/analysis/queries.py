"""Named analysis queries over a study's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listening_enrich.analysis import likeness, overview, popularity, sessions, taste
from listening_enrich.matching.catalog import rename_feature_columns
from listening_enrich.storage.scratch import folder_or_scratch
from listening_enrich.study import Study


def person_audio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's time-weighted audio feature means."""
    study = Study(spark, data_dir)
    return taste.build_audio_profiles(study.plays, study.catalog(features=True))


def daily_mood_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's daily valence and energy, with a rolling 7-day valence."""
    study = Study(spark, data_dir)
    return taste.compute_daily_mood(study.plays, study.catalog(features=True))


def person_genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's share of listening time by genre."""
    study = Study(spark, data_dir)
    return taste.compute_genre_shares(study.plays, study.catalog(artists=True))


def person_monthly_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute artist diversity, novelty and popularity per person and month."""
    study = Study(spark, data_dir)
    return taste.compute_monthly_taste(study.plays, study.catalog(artists=True))


def person_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's top ten artists by listening time."""
    study = Study(spark, data_dir)
    return taste.get_top_artists(study.plays, study.catalog(artists=True))


def listening_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays, listeners, valence and energy by weekday and hour, with subtotals."""
    study = Study(spark, data_dir)
    return overview.aggregate_by_weekday_and_hour(
        study.plays, study.catalog(features=True)
    )


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's distinct listeners, per quarter and overall."""
    study = Study(spark, data_dir)
    return overview.estimate_artist_reach(study.plays, study.catalog())


def genre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play-weighted percentiles of valence, energy and tempo for each genre."""
    study = Study(spark, data_dir)
    return overview.compute_genre_quantiles(
        study.plays, study.catalog(features=True, artists=True)
    )


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each person's plays and compute metrics per session."""
    study = Study(spark, data_dir)
    return sessions.build_sessions(study.plays, study.catalog(features=True))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over artist-to-artist transitions."""
    study = Study(spark, data_dir)
    return sessions.compute_artist_pagerank(study.plays, study.catalog())


def artist_popularity_history(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Write and return an SCD Type 2 table of artist popularity."""
    artist_log = Study(spark, data_dir).table("artist_responses")
    output_dir = folder_or_scratch(spark, save_to, "periods")
    popularity.build_popularity_periods(artist_log).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def popularity_at_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each play to its artist's popularity as of the play time."""
    study = Study(spark, data_dir)
    artist_log = study.table("artist_responses")
    return popularity.join_popularity_as_of_play(
        study.plays, study.catalog(), artist_log
    )


def artist_co_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's top ten related artists by listener overlap."""
    study = Study(spark, data_dir)
    return likeness.find_related_artists(
        likeness.get_artist_listeners(study.plays, study.catalog())
    )


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listeners with similar artist sets."""
    study = Study(spark, data_dir)
    return likeness.find_similar_listeners(
        likeness.get_artist_listeners(study.plays, study.catalog())
    )


def similar_tracks_by_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's five nearest neighbours by audio features."""
    return likeness.find_similar_tracks(
        rename_feature_columns(Study(spark, data_dir).table("audio_features"))
    )
