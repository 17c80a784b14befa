"""Impute missing audio features for tracks."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import functions as F

from listening_enrich.functions.names import genre_family
from listening_enrich.functions.sql_text import is_finite
from listening_enrich.learning.folds import EvaluationResult
from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.enrich import add_artist_info, add_audio_features
from listening_enrich.operators.joins import lookup_join
from listening_enrich.storage.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# Prior weight, as a pseudo-count of tracks, for shrinking a group's mean towards its parent's.
PRIOR_TRACKS = 1

# Values are summed as fixed-point integers so that the leave-one-out subtraction is exact.
_SCALE = 1_000_000


def impute_features(
    catalog: Catalog, features: Sequence[str] = ("valence", "energy", "danceability")
) -> EvaluationResult:
    """Return `observed`, `predicted` and `filled` for each track and unit-interval feature.

    The model applies hierarchical shrinkage to the global, genre family and main artist means. All
    means are leave-one-out, so `quality` (each feature's RMSE, alongside its standard deviation) is
    measured on held-out tracks.
    """
    families = catalog.artist_info().select("artistID", genre_family().alias("family"))
    tracks = add_artist_info(catalog.main_artists(), families)
    scaled_value = f"bigint(least(greatest(observed, 0), 1) * {_SCALE})"
    observations = materialize(
        add_audio_features(tracks, catalog.audio_features())
        .unpivot(
            ["trackID", "artistID", "family"], list(features), "feature", "observed"
        )
        .selectExpr("*", f"IF({is_finite('observed')}, {scaled_value}, NULL) AS amount")
    )

    estimates = observations.withColumn("predicted", F.lit(0.5))
    leave_one_out_sum = f"coalesce(total - coalesce(amount, 0), 0) / {_SCALE}"
    weight = f"known - int(amount IS NOT NULL) + {PRIOR_TRACKS}"
    smoothed_mean = F.expr(
        f"({leave_one_out_sum} + {PRIOR_TRACKS} * predicted) / ({weight})"
    )
    agg_exprs = F.expr("sum(amount) AS total"), F.expr("count(amount) AS known")
    for group_keys in (["feature"], ["feature", "family"], ["feature", "artistID"]):
        totals = observations.groupBy(*group_keys).agg(
            *agg_exprs, F.expr("count(*) AS size")
        )
        estimates = lookup_join(estimates, totals, group_keys, "size")
        estimates = estimates.withColumn("predicted", smoothed_mean).drop(
            "total", "known"
        )

    metric_exprs = []
    for name in features:
        value = f"IF(feature = '{name}' AND {is_finite('observed')}, observed, NULL)"
        metric_exprs.append(f"sqrt(avg(pow({value} - predicted, 2))) AS {name}_error")
        metric_exprs.append(f"stddev_pop({value}) AS {name}_deviation")
    imputed = estimates.selectExpr(
        "trackID",
        "feature",
        "observed",
        "predicted",
        "coalesce(observed, predicted) AS filled",
    )
    result, metrics = materialize_with_metrics(imputed, *map(F.expr, metric_exprs))
    logger.info("Imputed features on held-out tracks: %s", metrics)
    return EvaluationResult(result, metrics)
