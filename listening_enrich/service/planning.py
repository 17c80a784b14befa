"""Estimate the service lookups a study requires without making any calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.resolve import (
    ATTEMPT_REMOVALS,
    get_distinct_pairs,
    filter_matched,
    resolve,
)
from listening_enrich.operators.joins import join_on
from listening_enrich.schemas import MISSING, PAIR_COLUMNS
from listening_enrich.service.responses import ARTISTS, AUDIO_FEATURES
from listening_enrich.storage.scratch import materialize

# 2^14 registers give a standard error of 0.8% using at most 16 kB per sketch.
SKETCH_BITS = 14


def get_lookup_ids(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the track and artist ids that `history` requires, flagged `stored` if in `catalog`."""
    required_ids = (
        filter_matched(catalog.match(get_distinct_pairs(history)))
        .selectExpr(
            "stack(2, 'track', trackID, 'artist', artistID) AS (kind, lookup_id)"
        )
        .filter("lookup_id IS NOT NULL")
        .groupBy("kind", "lookup_id")
        .agg(F.expr("count(*) AS pairs"))
    )
    track_ids = catalog.audio_features().selectExpr(
        "'track' AS kind", "trackID AS lookup_id"
    )
    stored_ids = track_ids.union(
        catalog.artist_info().selectExpr("'artist'", "artistID")
    )
    return required_ids.join(
        stored_ids.selectExpr("*", "true AS stored"), ["kind", "lookup_id"], "left"
    ).fillna({"stored": False})


def compute_call_budget(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the calls required per person (scope ``person``) and deduplicated overall (``all``)."""
    search_count_expr = (
        f"coalesce(attempt, IF(trackID = '{MISSING}', {len(ATTEMPT_REMOVALS)}, 0))"
    )
    cost_exprs = [
        f"{search_count_expr} AS searches",
        "IF(attempt > 0, trackID, NULL) AS trackID",
        "artistID",
    ]
    matches = resolve(get_distinct_pairs(history), catalog.tracks)
    pair_costs = materialize(matches.selectExpr(*PAIR_COLUMNS, *cost_exprs))
    agg_exprs = [
        "count(*) AS pairs",
        "coalesce(sum(searches), 0) AS search_calls",
        f"ceil(count(DISTINCT trackID) / {AUDIO_FEATURES.batch_size}) AS feature_calls",
        f"ceil(count(DISTINCT artistID) / {ARTISTS.batch_size}) AS artist_calls",
    ]
    person_pairs = join_on(
        history.select("personID", *PAIR_COLUMNS).distinct(), pair_costs, PAIR_COLUMNS
    )
    person_totals = person_pairs.groupBy("personID").agg(*map(F.expr, agg_exprs))
    overall_totals = pair_costs.selectExpr(
        "'all' AS scope", "string(NULL) AS personID", *agg_exprs
    )
    return person_totals.selectExpr("'person' AS scope", "*").union(overall_totals)


def estimate_lookup_volume(history: DataFrame) -> DataFrame:
    """Count plays and estimate monthly and cumulative distinct pairs by month of received_at.

    Builds one HyperLogLog sketch per month in a single pass, without shuffling the pairs.
    """
    pair_key_expr = "concat(length(artistName), ':', artistName, trackName)"
    sketch_expr = f"hll_sketch_agg({pair_key_expr}, {SKETCH_BITS}) AS sketch"
    # An unpartitioned window is safe here because there is only one row per month.
    cumulative_sketch_expr = "hll_union_agg(sketch) OVER (ORDER BY month)"
    return (
        history.groupBy(F.expr("trunc(date(received_at), 'month') AS month"))
        .agg(F.expr("count(*) AS plays"), F.expr(sketch_expr))
        .selectExpr(
            "month",
            "plays",
            "hll_sketch_estimate(sketch) AS pairs",
            f"hll_sketch_estimate({cumulative_sketch_expr}) AS pairs_so_far",
        )
    )
