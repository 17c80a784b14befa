"""Estimate the probability that a proposed track match is correct, trained on manual reviews."""

from __future__ import annotations

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.functions.names import words
from listening_enrich.learning.folds import (
    EvaluationResult,
    Predictor,
    predict_out_of_fold,
    with_fold,
)
from listening_enrich.operators.joins import join_on
from listening_enrich.storage.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

PROPOSAL_COLUMNS = ["artist_name", "track_name", "track_id"]


def _levenshtein_similarity_sql(a: str, b: str) -> str:
    a = f"array_join({a}, ' ')"
    b = f"array_join({b}, ' ')"
    return f"1 - levenshtein({a}, {b}) / greatest(length({a}), length({b}), 1)"


def _word_overlap_sql(a: str, b: str) -> str:
    return f"array_size(array_intersect({a}, {b})) / least(array_size({a}), array_size({b}))"


# Similarity between the played and proposed names, from 0 to 1, or null if either is missing.
_SIMILARITY_FEATURES = {
    "title_letters": _levenshtein_similarity_sql("played_title", "title"),
    "title_words": _word_overlap_sql("played_title", "title"),
    "artist_letters": f"array_max(transform(credits, c -> {_levenshtein_similarity_sql('played_artist', 'c')}))",
    "artist_words": f"array_max(transform(credits, c -> {_word_overlap_sql('played_artist', 'c')}))",
}
_AGREEMENT_FEATURES = [
    *_SIMILARITY_FEATURES,
    "title_letters * artist_letters",
    "title_words * artist_words",
]
_NULL_INDICATORS = ["title_letters IS NULL", "artist_letters IS NULL", "title IS NULL"]


def train_scorer(
    reviews: DataFrame, tracks: DataFrame, model_folder: str
) -> EvaluationResult:
    """Fit a logistic regression on the `is_match` labels, save it, and score all reviews.

    Each `score` is out-of-fold, with folds grouped by proposal. The saved model is trained on all
    reviews, for use by `score_proposals`. `model_folder` must not already exist.
    """
    features_df = materialize(
        with_fold(_with_match_features(reviews, tracks), PROPOSAL_COLUMNS)
    )
    _fit_logistic_regression(features_df).save(model_folder)
    scored, metrics = materialize_with_metrics(
        predict_out_of_fold(
            features_df,
            lambda train_df: _build_predictor(_fit_logistic_regression(train_df)),
        ).drop("fold"),
        F.expr("avg(int(predicted = is_match)) AS accuracy"),
    )
    eval_df = scored.selectExpr(
        "score AS rawPrediction", "double(is_match) AS label"
    ).dropna()
    metrics["area_under_roc"] = BinaryClassificationEvaluator().evaluate(eval_df)
    logger.info("Match scorer on held-out reviews: %s", metrics)
    return EvaluationResult(scored, metrics)


def score_proposals(
    proposals: DataFrame, tracks: DataFrame, model_folder: str
) -> DataFrame:
    """Add `score` and `predicted` columns to rows with artist_name, track_name and track_id."""
    model = GeneralizedLinearRegressionModel.load(model_folder)
    return _build_predictor(model)(_with_match_features(proposals, tracks))


def _with_match_features(proposals: DataFrame, tracks: DataFrame) -> DataFrame:
    catalog_names = tracks.selectExpr(
        "track_id", "title AS _title", "artists.artist_name AS _credits"
    )
    feature_exprs = [
        f"coalesce(double({feature}), 0)"
        for feature in _AGREEMENT_FEATURES + _NULL_INDICATORS
    ]
    return (
        join_on(proposals, catalog_names, ["track_id"])
        .select(
            F.struct(*proposals.columns).alias("proposal"),
            words("artist_name").alias("played_artist"),
            words("track_name").alias("played_title"),
            words("_title").alias("title"),
            F.transform("_credits", words).alias("credits"),
        )
        .selectExpr(
            "*",
            *(
                f"{similarity} AS {name}"
                for name, similarity in _SIMILARITY_FEATURES.items()
            ),
        )
        .selectExpr("proposal.*", f"array({', '.join(feature_exprs)}) AS signals")
    )


def _fit_logistic_regression(
    features_df: DataFrame,
) -> GeneralizedLinearRegressionModel:
    labelled = features_df.selectExpr("double(is_match) AS label", "signals").dropna(
        subset="label"
    )
    # Two synthetic examples act as a prior (identical names match, dissimilar names don't), so a
    # study can start with few reviews or with reviews of only one class.
    prior_features = ", ".join(
        ["double(id)"] * len(_AGREEMENT_FEATURES) + ["0"] * len(_NULL_INDICATORS)
    )
    prior = features_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "id", f"array({prior_features})"
    )
    train_df = labelled.union(prior).withColumn(
        "features", array_to_vector(F.col("signals"))
    )
    # With so few features, reweighted least squares needs far fewer passes than a gradient method.
    return GeneralizedLinearRegression(family="binomial", regParam=0.001, tol=0.01).fit(
        train_df
    )


def _build_predictor(model: GeneralizedLinearRegressionModel) -> Predictor:
    """Build a predictor from a SQL expression, so only the coefficients are sent to executors."""
    terms = [
        f"{weight}D * signals[{i}]"
        for i, weight in enumerate(model.coefficients.toArray())
    ]
    score = f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)}))) AS score"
    return lambda df: df.selectExpr(
        "* EXCEPT (signals)", score, "score >= 0.5 AS predicted"
    )
