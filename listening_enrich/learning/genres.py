"""Classify artists into genre families from the audio features of their tracks."""

from __future__ import annotations

import logging

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.functions.names import genre_family
from listening_enrich.functions.sql_text import is_finite
from listening_enrich.learning.folds import (
    EvaluationResult,
    Predictor,
    predict_out_of_fold,
    with_fold,
)
from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.enrich import add_artist_info
from listening_enrich.schemas import CONTINUOUS_FEATURES
from listening_enrich.storage.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)


def predict_genre_families(catalog: Catalog) -> EvaluationResult:
    """Return `tracks`, `family` and `predicted_family` for each main artist with audio features.

    Fits Gaussian naive Bayes, which trains in one pass, on per-artist feature means. Missing means
    are imputed with the mean over all artists. Predictions are out-of-fold, so the accuracy in
    `quality` is measured on held-out artists.
    """
    artists, stats = materialize_with_metrics(
        with_fold(_build_artist_features(catalog), ["artistID"]),
        F.expr(
            "bit_count(bit_or(IF(family IS NULL, 0, 1 << int(fold)))) AS taught_folds"
        ),
        F.expr("min(family) AS some_family"),
        *(
            F.expr(f"coalesce(avg({name}), 0) AS {name}")
            for name in CONTINUOUS_FEATURES
        ),
    )
    if (stats["taught_folds"] or 0) > 1:
        imputed = artists.fillna({name: stats[name] for name in CONTINUOUS_FEATURES})
        features_df = imputed.withColumn(
            "features", array_to_vector(F.array(*CONTINUOUS_FEATURES))
        )
        predictions = predict_out_of_fold(features_df, _fit_naive_bayes)
    else:
        fallback_family = F.lit(stats["some_family"]).cast("string")
        predictions = artists.withColumn("predicted_family", fallback_family)
    result, metrics = materialize_with_metrics(
        predictions.select("artistID", "tracks", "family", "predicted_family"),
        F.expr("avg(int(family = predicted_family)) AS accuracy"),
    )
    logger.info("Genre families on held-out artists: %s", metrics)
    return EvaluationResult(result, metrics)


def _build_artist_features(catalog: Catalog) -> DataFrame:
    mean_exprs = [
        f"avg(IF({is_finite(name)}, {name}, NULL)) AS {name}"
        for name in CONTINUOUS_FEATURES
    ]
    artist_features = (
        catalog.main_artists()
        .filter("artistID IS NOT NULL")
        .join(catalog.audio_features(), "trackID")
        .groupBy("artistID")
        .agg(F.expr("count(*) AS tracks"), *map(F.expr, mean_exprs))
    )
    families = catalog.artist_info().select("artistID", genre_family().alias("family"))
    return add_artist_info(artist_features, families)


def _fit_naive_bayes(artists: DataFrame) -> Predictor:
    labelled = artists.filter("family IS NOT NULL")
    indexer = StringIndexer(inputCol="family", outputCol="label").fit(labelled)
    model = NaiveBayes(modelType="gaussian", probabilityCol="").fit(
        indexer.transform(labelled)
    )
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_family",
        labels=indexer.labelsArray[0],
    )
    return lambda df: label_converter.transform(model.transform(df))
