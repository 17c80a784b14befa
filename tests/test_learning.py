"""Tests for model quality on held-out data and behavior with minimal training data."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from listening_enrich import Study
from listening_enrich.analysis.taste import build_audio_profiles
from listening_enrich.definitions import load_sql_definition
from listening_enrich.learning import recommendation
from listening_enrich.learning.genres import predict_genre_families
from listening_enrich.learning.imputation import impute_features
from listening_enrich.learning.listener_types import cluster_profiles
from listening_enrich.learning.match_scorer import train_scorer, score_proposals
from listening_enrich.learning.recommendation import recommend, evaluate_leave_last_out
from listening_enrich.schemas import UNIT_INTERVAL_FEATURES
from listening_enrich.study import TABLE_SCHEMAS
from tests.helpers import (
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    shuffle_count,
    get_study_dir,
)


@pytest.fixture(scope="module")
def study(spark):
    return Study(spark, get_study_dir("sf0.01"))


def test_match_scorer_ranks_held_out_reviews_and_can_be_reloaded(
    spark, study, catalog, tmp_path
):
    model_dir = str(tmp_path / "model")
    result = train_scorer(
        study.table("match_reviews"), study.table("catalog_tracks"), model_dir
    )
    rows = result.rows.toPandas()
    assert (
        len(rows) == study.table("match_reviews").count()
        and rows.score.between(0, 1).all()
    )
    positive_scores, negative_scores = (
        rows.score[rows.is_match == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc > 0.9 and result.quality["area_under_roc"] == pytest.approx(
        auc, abs=0.01
    )
    assert result.quality["accuracy"] > 0.85

    proposals = [
        (1, "ADA", "Harbour", "t1"),
        (2, "Ada", "Harbor", "t4"),
        (3, None, None, "absent"),
    ]
    unlabeled = make_df(spark, TABLE_SCHEMAS["match_reviews"], proposals).drop(
        "is_match"
    )
    scores = dict(
        collect_sorted_rows(
            score_proposals(unlabeled, catalog.tracks, model_dir), "review_id", "score"
        )
    )
    assert scores[1] > 0.5 > scores[2] and 0 < scores[3] < 1


def test_proposal_labels_do_not_leak_into_its_score(spark, catalog, tmp_path):
    negative_reviews = [(n, "Ada", "Harbor", "t1", False) for n in range(50)]
    reviews = make_df(spark, TABLE_SCHEMAS["match_reviews"], negative_reviews)
    result = train_scorer(reviews, catalog.tracks, str(tmp_path / "model"))
    assert collect_sorted_rows(result.rows, "predicted") == [(True,)] * 50


def test_imputation_beats_mean_baseline_without_target_leakage(study):
    catalog = study.catalog(features=True, artists=True)
    imputed = impute_features(catalog)
    rows = imputed.rows.toPandas()
    assert (
        len(rows) == 3 * catalog.tracks.count() and rows.predicted.between(0, 1).all()
    )
    assert rows.filled.equals(rows.observed.fillna(rows.predicted))
    for feature, labeled in rows.dropna().groupby("feature"):
        rmse = np.sqrt(((labeled.observed - labeled.predicted) ** 2).mean())
        assert imputed.quality[f"{feature}_error"] == pytest.approx(rmse)
        assert rmse < 0.7 * labeled.observed.std()

    held_out_id = rows.dropna().trackID.min()
    masked_catalog = replace(
        catalog, features=catalog.features.where(F.col("track_id") != held_out_id)
    )
    before, after = (
        collect_sorted_rows(
            result.rows.where(F.col("trackID") == held_out_id), "feature", "predicted"
        )
        for result in (imputed, impute_features(masked_catalog))
    )
    assert before == after


def test_genre_prediction_beats_majority_class_baseline(study):
    result = predict_genre_families(study.catalog(features=True, artists=True))
    rows = result.rows.toPandas()
    labeled = rows.dropna(subset="family")
    assert rows.predicted_family.isin(labeled.family).all() and len(labeled) < len(rows)
    accuracy = (labeled.family == labeled.predicted_family).mean()
    assert result.quality["accuracy"] == pytest.approx(accuracy)
    assert accuracy > labeled.family.value_counts(normalize=True).max() + 0.4


def test_single_labeled_genre_family_is_predicted_for_all_artists(catalog):
    assert collect_sorted_rows(predict_genre_families(catalog).rows) == [
        ("id-Ada", 1, "folk", "folk"),
        ("id-Bo", 1, None, "folk"),
    ]


def test_listener_clusters_are_compact(study):
    profiles = build_audio_profiles(study.plays, study.catalog(features=True))
    rows = cluster_profiles(profiles).join(profiles, "personID").toPandas()
    points = rows[UNIT_INTERVAL_FEATURES].to_numpy()
    centroids = rows.groupby("cluster")[UNIT_INTERVAL_FEATURES].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert rows.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (rows.distance**2).sum() < 0.6 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    "values", [[], [0.1] * 3, [0.1] * 300 + [0.1 + 1e-9, 0.1 + 2e-9, 0.5, 1]]
)
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, values):
    rows = make_df(spark, "personID int, x double", enumerate([*values, None]))
    profiles = rows.selectExpr(
        "personID", *(f"x AS {feature}" for feature in UNIT_INTERVAL_FEATURES)
    )
    assignments = collect_sorted_rows(cluster_profiles(profiles), "cluster")
    assert (len(assignments), len(set(assignments))) == (len(values), len(set(values)))


def test_recommendations_beat_popularity_baseline_on_held_out_artists(study):
    plays = (
        connect_duckdb(get_study_dir("sf0.01"))
        .sql(load_sql_definition("described_plays"))
        .df()
    )
    first_plays = (
        plays.dropna(subset="ended_at").groupby(["personID", "artistID"]).ended_at.min()
    )
    sorted_first_plays = first_plays.reset_index().sort_values(["ended_at", "artistID"])
    artists_by_person = sorted_first_plays.groupby("personID").artistID.agg(list)
    listener_counts = (
        artists_by_person.str[:-1]
        .explode()
        .value_counts()
        .sort_index()
        .sort_values(ascending=False)
    )

    result = evaluate_leave_last_out(study.plays, study.catalog())
    recommendations = dict(list(result.rows.toPandas().groupby("personID")))
    hits = baseline_hits = 0
    for person_id, (*training, held_out) in artists_by_person.items():
        assert sorted(recommendations[person_id].place) == list(range(1, 11))
        assert set(recommendations[person_id].held_out_artistID) == {held_out}
        assert (
            len(
                set(recommendations[person_id].artistID)
                & set(listener_counts.index) - set(training)
            )
            == 10
        )
        hits += held_out in set(recommendations[person_id].artistID)
        baseline_hits += held_out in listener_counts.drop(training).index[:10]
    assert result.quality["hit_rate"] == hits / len(artists_by_person)
    assert hits > 2 * baseline_hits


def test_recommends_all_unplayed_artists_when_fewer_than_limit(spark):
    pairs = [
        ("P1", "a"),
        ("P2", "b"),
        ("P2", "c"),
        ("P3", "a"),
        ("P3", "b"),
        ("P3", "c"),
    ]
    listeners = make_df(
        spark, "personID string, artistID string", [*pairs, ("P4", "c")]
    )
    assert collect_sorted_rows(recommend(listeners)) == [
        ("P1", 1, "c"),
        ("P1", 2, "b"),
        ("P2", 1, "a"),
        ("P4", 1, "b"),
        ("P4", 2, "a"),
    ]


def test_recommendation_scores_are_exact_with_bounded_shuffle(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(4)
    artists = [f"a{n}" for n in range(400)]
    artists_by_person = {f"P{n}": rng.sample(artists, 40) for n in range(100)}
    listener_counts = Counter(
        artist for played in artists_by_person.values() for artist in played
    )
    cooccurrences = {artist: Counter() for artist in artists}
    for played in artists_by_person.values():
        for i, artist in enumerate(played):
            cooccurrences[artist].update(
                played[max(i - 12, 0) : i] + played[i + 1 : i + 13]
            )
    neighbors = {
        a: sorted(
            (-n / (listener_counts[a] + listener_counts[b] - n), b)
            for b, n in counts.items()
            if n > 1
        )[:30]
        for a, counts in cooccurrences.items()
    }
    rows = [
        (person_id, a, i)
        for person_id, played in artists_by_person.items()
        for i, a in enumerate(played)
    ]
    listeners = make_df(spark, "personID string, artistID string, first_play int", rows)

    def assert_matches_reference(recommendations):
        for person_id, played in artists_by_person.items():
            scores = Counter()
            for artist in played:
                scores.update(
                    {
                        b: -neg_similarity
                        for neg_similarity, b in neighbors[artist]
                        if b not in played
                    }
                )
            actual = [
                scores[artist]
                for listener_id, _, artist in recommendations
                if listener_id == person_id
            ]
            assert actual == pytest.approx(
                [score for _, score in scores.most_common(10)]
            )

    with shuffle_count(spark, tmp_path / "log") as metrics:
        assert_matches_reference(collect_sorted_rows(recommend(listeners)))
    assert 0 < metrics["rows"] < 20 * len(rows)
    monkeypatch.setattr(recommendation, "ENTRIES_PER_TASK", 10_000)
    monkeypatch.setattr(recommendation, "SHARES_PER_TASK", 100)
    assert_matches_reference(collect_sorted_rows(recommend(listeners)))
