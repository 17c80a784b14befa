"""Entry points that run the models on a study's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listening_enrich.analysis.taste import build_audio_profiles
from listening_enrich.learning.genres import predict_genre_families
from listening_enrich.learning.imputation import impute_features
from listening_enrich.learning.listener_types import cluster_profiles
from listening_enrich.learning.match_scorer import train_scorer
from listening_enrich.learning.recommendation import evaluate_leave_last_out
from listening_enrich.storage.scratch import folder_or_scratch
from listening_enrich.study import Study


def learn_match_scorer(
    spark: SparkSession, data_dir: str, save_to: str | None = None
) -> DataFrame:
    """Train the match scorer and return each review with its predicted match probability."""
    study = Study(spark, data_dir)
    model_folder = folder_or_scratch(spark, save_to, "match-scorer")
    result = train_scorer(
        study.table("match_reviews"), study.table("catalog_tracks"), model_folder
    )
    return result.rows.select("review_id", "is_match", "score", "predicted")


def impute_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valence, energy and danceability for every track, imputing missing values."""
    return impute_features(
        Study(spark, data_dir).catalog(features=True, artists=True)
    ).rows


def predict_artist_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each artist's genre family from the audio features of their tracks."""
    return predict_genre_families(
        Study(spark, data_dir).catalog(features=True, artists=True)
    ).rows


def cluster_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listener to one of five clusters based on their audio profile."""
    study = Study(spark, data_dir)
    return cluster_profiles(
        build_audio_profiles(study.plays, study.catalog(features=True))
    )


def recommend_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new artists per listener, alongside their held-out latest discovery."""
    study = Study(spark, data_dir)
    return evaluate_leave_last_out(study.plays, study.catalog()).rows
