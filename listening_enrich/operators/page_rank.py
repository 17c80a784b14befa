"""Weighted PageRank, iterated to convergence.

Teleportation and the scores of dangling nodes are distributed uniformly over all nodes. That term
only affects the scale of the scores, so each node starts with a residual (`gain`) of 1. Residuals
are repeatedly damped and propagated along the edges, and their sums are normalised at the end.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.operators.joins import join_on
from listening_enrich.session import compute_task_count
from listening_enrich.storage.scratch import drop_materialized, materialize_with_metrics

# Number of steps run in a single query plan between checkpoints.
STEPS_PER_PASS = 6

# Each task emits one partial sum per target node, so fewer, larger tasks shuffle less data.
LINKS_PER_TASK = 4_000_000

_GAIN_COLUMNS = [f"gain{step}" for step in range(STEPS_PER_PASS + 1)]


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return the `score` of each `node`, given (source, target, weight) `edges`. Scores sum to 1.

    After each pass, its iterates are combined to minimise the residual (reduced rank
    extrapolation), which roughly halves the number of steps. Iteration stops once the residual is
    at most `tolerance` of the total score.
    """
    links, metrics = materialize_with_metrics(
        _build_transition_links(nodes, edges, damping),
        F.expr("sum(own) AS nodes"),
        F.expr("count(*) AS links"),
    )
    state = links.filter("own = 1").selectExpr("node", "0D AS score", "1D AS gain0")
    # Shuffle and sort the links once. Each step co-partitions the state with them.
    num_partitions = compute_task_count(
        links.sparkSession, metrics["links"], LINKS_PER_TASK
    )
    links = (
        links.repartition(num_partitions, "node").sortWithinPartitions("node").persist()
    )
    dot_products_sql = [
        f"sum({a} * {b}) AS {a}_{b}"
        for a, b in combinations_with_replacement(_GAIN_COLUMNS, 2)
    ]
    residual = 1.0 if metrics["nodes"] else 0.0
    extrapolate = True
    checkpoint = None
    while residual > tolerance:
        for _ in range(STEPS_PER_PASS):
            state = _propagate_gain(links, state.repartition(num_partitions, "node"))
        state, dot_products = materialize_with_metrics(
            state, *map(F.expr, dot_products_sql)
        )
        if checkpoint is not None:
            drop_materialized(checkpoint)
        checkpoint = state
        gram = np.array(
            [
                [dot_products["_".join(sorted((a, b)))] for a in _GAIN_COLUMNS]
                for b in _GAIN_COLUMNS
            ]
        )
        weights, norm = (
            _solve_extrapolation_weights(gram)
            if extrapolate
            else _get_last_step_weights(gram)
        )
        state = _combine_iterates(state, weights)
        # Every score is at least 1, so this bounds the residual as a fraction of the total.
        previous_residual = residual
        residual = norm / math.sqrt(metrics["nodes"])
        # Extrapolation can stall on long chains, whereas plain iteration always converges.
        extrapolate = extrapolate and residual < previous_residual * damping
    links.unpersist()
    total_score = state.agg(F.sum("score")).first()[0] or 1.0
    return state.selectExpr("node", f"score / {total_score}D AS score")


def _build_transition_links(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return damped transition weights (`share`), plus self-loops (`own`) that carry node state."""
    edges = edges.toDF("node", "target", "weight")
    out_weights = edges.groupBy("node").agg(F.expr("sum(weight) AS outflow"))
    transitions = join_on(edges, out_weights, ["node"]).selectExpr(
        "node", "target", f"{damping}D * weight / outflow AS share", "0 AS own"
    )
    return transitions.union(nodes.toDF("node").selectExpr("node", "node", "0", "1"))


def _propagate_gain(links: DataFrame, state: DataFrame) -> DataFrame:
    """Propagate the latest residual along `links` and append it to `state` as a new gain column."""
    _, score_column, *gain_columns = state.columns
    passthrough_sql = [
        f"sum(own * {column}) AS {column}" for column in (score_column, *gain_columns)
    ]
    next_gain_sql = (
        f"sum(share * {gain_columns[-1]}) AS {_GAIN_COLUMNS[len(gain_columns)]}"
    )
    by_target = links.join(state.hint("merge"), "node").groupBy(
        F.expr("target AS node")
    )
    return by_target.agg(*map(F.expr, [*passthrough_sql, next_gain_sql]))


def _solve_extrapolation_weights(gram: np.ndarray) -> tuple[np.ndarray, float]:
    """Return weights that sum to 1 and minimise the combined residual's norm, and that norm."""
    norms = np.sqrt(np.diag(gram))
    if not norms.all():
        return _get_last_step_weights(gram)
    cosines = gram / np.outer(norms, norms) + 1e-13 * np.eye(len(gram))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum(), abs(weights.sum()) ** -0.5


def _get_last_step_weights(gram: np.ndarray) -> tuple[np.ndarray, float]:
    return np.eye(len(gram))[-1], math.sqrt(gram[-1, -1])


def _combine_iterates(state: DataFrame, weights: np.ndarray) -> DataFrame:
    """Combine iterates by weight. Each adds earlier gains to its score and has one as residual."""

    def weighted_sum_sql(factors: np.ndarray) -> str:
        return " + ".join(
            f"{factor}D * {column}" for factor, column in zip(factors, _GAIN_COLUMNS)
        )

    score_delta_sql = weighted_sum_sql(1 - np.cumsum(weights))
    return state.selectExpr(
        "node",
        f"score + {score_delta_sql} AS score",
        f"{weighted_sum_sql(weights)} AS gain0",
    )
