"""Recommend new artists to listeners using item-based collaborative filtering."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.analysis.plays import with_end_timestamp, with_artist
from listening_enrich.learning.folds import EvaluationResult
from listening_enrich.matching.catalog import Catalog
from listening_enrich.operators.codes import with_ordinal_codes
from listening_enrich.operators.joins import SHARES_PER_TASK, join_on
from listening_enrich.operators.windows import SlicedWindow, top_per_group
from listening_enrich.session import compute_task_count
from listening_enrich.storage.scratch import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# Number of nearest neighbours kept per artist.
NUM_NEIGHBOURS = 30

# Each artist is paired with this many preceding and following artists in a listener's discovery
# order. This keeps the cost linear in the input size, even for listeners with many artists.
DISCOVERY_WINDOW = 12

# Pairs and votes are shuffled as arrays. Each task explodes about this many entries and aggregates
# them in memory.
ENTRIES_PER_TASK = 1_000_000


def recommend(listeners: DataFrame, count: int = 10) -> DataFrame:
    """Recommend `count` unplayed artists for each personID, ranked by `place`.

    `listeners` holds listener-artist pairs, as from `get_artist_listeners`. Candidates are scored
    by their total affinity to the listener's artists. Affinity reflects how often two artists were
    discovered around the same time, according to the optional `first_play` column. Lists with too
    few candidates are padded with the artists that have the most listeners.
    """
    artists = with_ordinal_codes(
        listeners.groupBy("artistID").agg(F.expr("count(*) AS fame")), "artistID"
    )
    time_cols = ["first_play"] if "first_play" in listeners.columns else []
    encoded, stats = materialize_with_metrics(
        join_on(listeners, artists, ["artistID"], "inner").selectExpr(
            "personID",
            "code",
            "fame",
            *time_cols,
            "xxhash64(personID, artistID) AS draw",
        ),
        F.expr("count(*) AS rows"),
    )
    num_partitions = compute_task_count(
        listeners.sparkSession, stats["rows"] * NUM_NEIGHBOURS, ENTRIES_PER_TASK
    )
    neighbours = materialize(
        _compute_co_discovery_neighbours(
            encoded, artists, [*time_cols, "draw"], num_partitions
        )
    )
    votes = join_on(encoded, neighbours, ["code"], "inner").select(
        "personID", "codes", "affinities"
    )
    popular_candidates = _get_popular_candidates(encoded, artists, count).selectExpr(
        "personID", "array(code) AS codes", "fame"
    )
    already_played = encoded.selectExpr(
        "personID", "array(code) AS codes", "true AS known"
    )
    agg_exprs = [
        "sum(affinities[entry]) AS votes",
        "max(fame) AS fame",
        "any(known) AS known",
    ]
    candidates = (
        votes.unionByName(popular_candidates, allowMissingColumns=True)
        .unionByName(already_played, allowMissingColumns=True)
        .repartition(num_partitions, "personID")
        .selectExpr("*", "posexplode(codes) AS (entry, code)")
        .groupBy("personID", "code")
        .agg(*map(F.expr, agg_exprs))
        .filter("known IS NULL")
    )
    top_candidates = top_per_group(
        candidates, ["personID"], "votes DESC, fame DESC, code", count
    )
    recommendations = join_on(top_candidates, artists.drop("fame"), ["code"], "inner")
    return recommendations.select("personID", "place", "artistID")


def evaluate_leave_last_out(
    history: DataFrame, catalog: Catalog, count: int = 10
) -> EvaluationResult:
    """Hold out each listener's most recently discovered artist and recommend from the rest.

    Listeners with a single artist stay in the training set but get no recommendations. `quality`
    contains `hit_rate`: the fraction of test listeners whose `held_out_artistID` was recommended.
    """
    discoveries = materialize(
        with_end_timestamp(with_artist(history, catalog))
        .groupBy("personID", "artistID")
        .agg(F.expr("min(ended_at) AS first_play"))
    )
    latest_artist = "max((first_play, artistID)).artistID AS artistID"
    held_out, test_stats = materialize_with_metrics(
        discoveries.groupBy("personID")
        .agg(F.expr(latest_artist), F.expr("count(*) AS artists"))
        .filter("artists > 1"),
        F.expr("count(*) AS persons"),
    )
    train_df = materialize(discoveries.join(held_out, ["personID", "artistID"], "anti"))
    ground_truth = held_out.selectExpr("personID", "artistID AS held_out_artistID")
    recommendations, hit_stats = materialize_with_metrics(
        recommend(train_df, count).join(ground_truth, "personID"),
        F.expr("count_if(artistID = held_out_artistID) AS hits"),
    )
    metrics = {
        "hit_rate": (
            hit_stats["hits"] / test_stats["persons"] if test_stats["persons"] else None
        )
    }
    logger.info("Recommendations on held-out artists: %s", metrics)
    return EvaluationResult(recommendations, metrics)


def _compute_co_discovery_neighbours(
    listeners: DataFrame, artists: DataFrame, order: list[str], num_partitions: int
) -> DataFrame:
    """Return the `codes` and `affinities` of each artist's top `NUM_NEIGHBOURS` neighbours.

    Affinity is a Jaccard-style ratio of co-discoveries to the two artists' combined listeners. To
    reduce skew, a popular artist's pairs are sharded across tasks by the other artist's code.
    """
    frame = (
        f"ROWS BETWEEN {DISCOVERY_WINDOW} PRECEDING AND {DISCOVERY_WINDOW} FOLLOWING"
    )
    window_codes = f"collect_list(code) OVER (PARTITION BY personID ORDER BY {', '.join(order)} {frame})"
    num_shards = f"ceil(fame * {2 * DISCOVERY_WINDOW * SHARES_PER_TASK} / {ENTRIES_PER_TASK}) AS shares"
    shard_ids = "IF(shares = 1, array(0), array_distinct(transform(near, other -> other % shares)))"
    shard_codes = "IF(shares = 1, near, filter(near, other -> other % shares = share))"
    pair_counts = (
        listeners.selectExpr(
            "code", "fame", f"array_remove({window_codes}, code) AS near", num_shards
        )
        .selectExpr("*", f"explode_outer({shard_ids}) AS share")
        .selectExpr("code", "fame", "share", f"{shard_codes} AS near")
        .repartition(num_partitions, "code", "share")
        .selectExpr("code", "fame", "share", "explode(near) AS other")
        .groupBy("code", "share", "fame", "other")
        .agg(F.expr("count(*) AS shared"))
        .filter("shared > 1")
    )
    other_artists = artists.selectExpr("code AS other", "fame AS other_fame")
    scored_pairs = join_on(pair_counts, other_artists, ["other"]).selectExpr(
        "code", "other", "shared / (fame + other_fame - shared) AS affinity"
    )
    return (
        top_per_group(scored_pairs, ["code"], "affinity DESC, other", NUM_NEIGHBOURS)
        .groupBy("code")
        .agg(F.expr("collect_list((other, affinity)) AS best"))
        .selectExpr("code", "best.other AS codes", "best.affinity AS affinities")
    )


def _get_popular_candidates(
    listeners: DataFrame, artists: DataFrame, count: int
) -> DataFrame:
    """Return enough of the most popular artists per listener to include `count` unplayed ones."""
    popularity_window = SlicedWindow(
        [], ["obscurity", "artistID"], "struct(obscurity, left(artistID, 1))"
    )
    ranked = popularity_window.sum_before(
        artists.selectExpr("*", "-fame AS obscurity"), "1", "ahead"
    )
    candidate_ranks = (
        listeners.groupBy("personID")
        .count()
        .selectExpr("personID", f"explode(sequence(0L, count + {count - 1})) AS ahead")
    )
    return join_on(candidate_ranks, ranked, ["ahead"], "inner")
