"""Graph algorithms implemented as iterative joins and aggregations.

No step collects a node's neighbours, so high-degree nodes are safe. The state is checkpointed to
shared storage after each iteration, which keeps query plans short and limits the cost of a lost
executor to one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.operators.joins import join_on
from listening_enrich.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)


def with_connected_component(
    df: DataFrame, node_column: str, links: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column` with the smallest node in the connected component of `node_column`.

    `links` is a two-column edge list. An isolated node is its own component. Uses the alternating
    large-star and small-star algorithm of Kiveris et al. (2014), whose iteration count grows with
    the logarithm of the longest chain.
    """
    edges = materialize(
        links.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        drop_materialized(previous_edges)
    labelled = join_on(df, edges.toDF(node_column, output_column), [node_column])
    return labelled.withColumn(output_column, F.coalesce(output_column, node_column))


def find_nearest_source(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its distance in `hops` for each reachable `node`.

    `memberships` has (group, node) rows, and members of a group are one hop apart. A multi-source
    breadth-first search traverses the groups, which avoids generating all pairs of members. Ties
    are broken by the smallest source.
    """
    sources = sources.toDF("node").selectExpr("node", "node AS source")
    levels = [sources.selectExpr("*", "0 AS hops")]
    metric_exprs = [
        F.expr("count(source) AS frontier"),
        F.expr("count_if(source IS NULL) AS waiting"),
    ]
    members = join_on(memberships.toDF("group", "node"), sources, ["node"])
    members, metrics = materialize_with_metrics(members, *metric_exprs)
    while metrics["frontier"] and metrics["waiting"]:
        min_source = F.expr("min(source) AS source")
        group_sources = (
            members.filter("source IS NOT NULL").groupBy("group").agg(min_source)
        )
        unvisited = members.filter("source IS NULL").drop("source")
        discovered = (
            join_on(unvisited, group_sources, ["group"], "inner")
            .groupBy("node")
            .agg(min_source)
        )
        members, metrics = materialize_with_metrics(
            join_on(unvisited, discovered, ["node"]), *metric_exprs
        )
        frontier = members.filter("source IS NOT NULL")
        levels.append(frontier.selectExpr("node", "source", f"{len(levels)} AS hops"))
    return reduce(DataFrame.union, levels).distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(parent) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined = join_on(
        edges, _get_min_parents(edges).toDF("parent", "lowest"), ["parent"]
    )
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that one."""
    joined = join_on(edges, _get_min_parents(edges), ["node"], "inner")
    reparented = joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    return reparented.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    node_flags = endpoints.groupBy("node").agg(
        F.expr("any(has_parent) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
