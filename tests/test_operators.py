"""Test the generic operators against brute force on inputs with skew, ties and long chains."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from listening_enrich.operators import joins, neighbours, overlaps
from listening_enrich.operators.graphs import (
    find_nearest_source,
    with_connected_component,
)
from listening_enrich.operators.neighbours import find_nearest_neighbours
from listening_enrich.operators.page_rank import page_rank
from listening_enrich.operators.similar_sets import find_similar_sets
from listening_enrich.operators.windows import SlicedWindow
from tests.helpers import make_df, get_physical_plan, collect_sorted_rows, shuffle_count


def max_partition_size(df):
    sizes = df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    return max(count for _, count in collect_sorted_rows(sizes))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_above_broadcast_threshold_spreads_hot_keys_across_partitions(
    spark, settings, monkeypatch, how
):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'hit' WHEN 1 THEN NULL ELSE string(id) END AS name"
    )
    df = spark.range(0, 3000, numPartitions=10).selectExpr("id", key_expr)
    lookup = (
        df.filter("id > 99")
        .groupBy("name")
        .count()
        .selectExpr("*", "length(name) AS size")
    )
    joined = joins.lookup_join(df, lookup, ["name"], "count", how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        joins.join_on(df, lookup.drop("count"), ["name"], how)
    )
    for hot_key_expr in ("name = 'hit'", "name IS NULL"):
        rows = collect_sorted_rows(
            joined.selectExpr(hot_key_expr, "spark_partition_id()")
        )
        assert (
            max(
                Counter(
                    partition_id for is_hot, partition_id in rows if is_hot
                ).values()
            )
            <= 400
        )


def test_join_with_own_aggregate_uses_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id) AS k"
    )
    df = df.selectExpr("id", "nullif(k, 1) AS k")
    joined = joins.join_on(df, df.groupBy("k").count(), ["k"])
    assert len(joined.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined)


def test_bucket_join_splits_large_bucket_without_losing_pairs(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(joins, "COMBINATIONS_PER_TASK", 50)
    left = [(0 if n < 90 else n, n) for n in range(100)]
    right = [(0 if n < 40 else n + 50, n) for n in range(60)]
    joined = joins.bucket_join(
        make_df(spark, "bucket long, a int", left),
        make_df(spark, "bucket long, b int", right),
    )
    assert collect_sorted_rows(joined) == sorted(
        (x, a, b) for x, a in left for y, b in right if x == y
    )
    assert max_partition_size(joined) < 90 * 40 / 3


@pytest.mark.parametrize("descending", [False, True])
def test_sliced_window_matches_unsliced_window(spark, descending):
    choice = random.Random(4).choice
    rows = [(choice(["a", "a", None]), n, choice([None, None, n])) for n in range(200)]
    window = SlicedWindow(["k"], ["n"], "n DIV 4", descending)
    summed = window.sum_before(
        make_df(spark, "k string, n int, v int", rows), "v", "total"
    )
    actual = collect_sorted_rows(window.last_before(summed, "v", "last"))
    assert len(actual) == len(rows)
    for key, n, _, total, last in actual:
        preceding = rows[:n:-1] if descending else rows[:n]
        values = [v for k, _, v in preceding if k == key and v is not None]
        assert (total, last) == (sum(values), values[-1] if values else None)


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    nodes = random.Random(5).sample(range(1000), 161)
    chain = nodes[:100]
    star = nodes[100:160]
    isolated = nodes[160:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        (chain[1], chain[0]),
    ]
    nodes_df = make_df(spark, "n int", [(node,) for node in nodes])
    labelled = with_connected_component(
        nodes_df, "n", make_df(spark, "a int, b int", edges), "root"
    )
    assert collect_sorted_rows(labelled) == sorted(
        (n, min(component)) for component in (chain, star, isolated) for n in component
    )


def test_nearest_source_breaks_ties_by_smallest_id(spark):
    groups = ["za", "ab", "bc", "cy", "cd", "def", "pq", "zy"]
    members = make_df(
        spark, "g string, n string", [(g, node) for g in groups for node in g]
    )
    reached = find_nearest_source(
        members, make_df(spark, "n string", [("z",), ("y",), ("x",)])
    )
    assert {
        node: f"{source}{hops}" for node, source, hops in collect_sorted_rows(reached)
    } == dict(x="x0", y="y0", z="z0", a="z1", c="y1", b="y2", d="y2", e="y3", f="y3")


@pytest.mark.parametrize("edge_count", [0, 300])
def test_page_rank_converges_to_fixed_point(spark, edge_count):
    rng = random.Random(6)
    weights = np.zeros((40, 40))
    for _ in range(edge_count):
        weights[rng.randrange(35), rng.choice([0, rng.randrange(39)])] += 1
    edges = [(int(a), int(b), weights[a, b]) for a, b in zip(*weights.nonzero())]
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(40) - 0.85 * transition_matrix.T, np.full(40, 0.15 / 40)
    )
    scores = page_rank(
        spark.range(40), make_df(spark, "a long, b long, w double", edges)
    )
    assert [score for _, score in collect_sorted_rows(scores)] == pytest.approx(
        expected, rel=1e-8
    )


def generate_random_sets(spark, everywhere):
    """Generate clustered random sets, adding `everywhere` hub members that occur in most sets."""
    rng, sets = random.Random(7), defaultdict(set)
    for n in range(150):
        cluster = rng.randrange(6)
        sets[f"é{n}"] = {
            f"m{cluster}-{rng.randrange(12)}" for _ in range(rng.randrange(14))
        }
        sets[f"é{n}"] |= {f"hub{i}" for i in range(everywhere) if rng.random() < 0.8}
    rows = [(name, member) for name, members in sets.items() for member in members]
    return sets, make_df(spark, "name string, member string", rows)


@pytest.mark.parametrize("hub_sets, hubs", [(10**6, 4), (1, 4), (50, 20)])
def test_top_k_similar_sets_are_exact_for_any_hub_threshold(
    spark, monkeypatch, hub_sets, hubs
):
    monkeypatch.setattr(overlaps, "HUB_SETS", hub_sets)
    monkeypatch.setattr(overlaps, "_PAIRS_AT_ONCE", 500)
    sets, members = generate_random_sets(spark, everywhere=hubs)
    expected = []
    for name, query_set in sets.items():
        candidates = [
            (other, query_set & other_set, query_set | other_set)
            for other, other_set in sets.items()
        ]
        ranked = sorted(
            (-len(intersection) / len(union), other, len(intersection))
            for other, intersection, union in candidates
            if other != name and len(intersection) >= 2
        )
        for rank, (neg_jaccard, other, overlap) in enumerate(ranked[:3], 1):
            expected.append((name, rank, other, overlap, -neg_jaccard))
    assert collect_sorted_rows(
        overlaps.find_top_k_similar_sets(members, 3, 2)
    ) == sorted(expected)


@pytest.mark.parametrize("threshold", [0.4, 0.7])
def test_find_similar_sets_returns_pairs_meeting_jaccard_threshold(spark, threshold):
    sets, members = generate_random_sets(spark, everywhere=1)
    expected = [
        (a, b, overlap, overlap / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap / len(sets[a] | sets[b]) >= threshold
    ]
    assert any(row[3] == threshold for row in expected)
    assert collect_sorted_rows(find_similar_sets(members, threshold)) == expected
    lsh_pairs = collect_sorted_rows(
        find_similar_sets(members, threshold, miss_rate=0.01)
    )
    assert set(lsh_pairs) <= set(expected) and len(set(lsh_pairs)) >= 0.99 * len(
        expected
    )


@pytest.mark.parametrize("size", [0, 1, 4, 6000])
def test_nearest_neighbours_are_distinct_with_exact_distances_and_high_recall(
    spark, size
):
    points = np.random.default_rng(8).random((size, 7))
    points[::3] = 0.5
    points[1:2] = 1e6
    feature_cols = list("abcdefg")
    rows = [(f"{n:04}", *point) for n, point in enumerate(points.tolist())]
    df = make_df(
        spark,
        ", ".join(["n string", *(f"{name} double" for name in feature_cols)]),
        rows,
    )
    neighbours_by_id = defaultdict(list)
    for point_id, neighbour_id, rank, distance in collect_sorted_rows(
        find_nearest_neighbours(df, "n", feature_cols, 5)
    ):
        neighbours_by_id[int(point_id)].append((rank, distance, int(neighbour_id)))

    k, in_top_k = min(5, size - 1), []
    for point_id, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        ranked = sorted(neighbours_by_id[point_id], key=lambda row: row[1:])
        assert [rank for rank, _, _ in ranked] == list(range(1, k + 1))
        assert len({neighbour_id for _, _, neighbour_id in ranked} - {point_id}) == k
        assert all(
            distance == distances[neighbour_id] for _, distance, neighbour_id in ranked
        )
        in_top_k += [
            distance <= np.partition(distances, k)[k] for _, distance, _ in ranked
        ]
    assert sum(in_top_k) >= 0.97 * len(in_top_k)


def test_nearest_neighbours_are_independent_of_sort_partitioning(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MARGIN", 8)
    feature_cols = list("abcde")
    coordinates = [
        f"pmod(xxhash64(id, '{name}'), 50) / 50 AS {name}" for name in feature_cols
    ]
    results = []
    for num_partitions, chunk_size in [(1, 4096), (4, 100), (16, 333)]:
        monkeypatch.setattr(neighbours, "STRETCH", chunk_size)
        points = spark.range(0, 2000, 1, num_partitions).selectExpr(
            "string(id) AS n", *coordinates
        )
        results.append(
            collect_sorted_rows(
                find_nearest_neighbours(
                    points, "n", feature_cols, 5, curves=2, ranges=num_partitions
                )
            )
        )
    assert results[0] == results[1] == results[2]


def test_page_rank_aggregates_contributions_per_node_before_shuffle(
    spark, settings, tmp_path
):
    settings({"spark.sql.shuffle.partitions": "32"})
    edges = spark.range(64 * 64).selectExpr(
        "id DIV 64 AS a", "id % 64 AS b", "1D + id % 64 AS w"
    )
    with shuffle_count(spark, tmp_path / "log") as metrics:
        scores = collect_sorted_rows(page_rank(spark.range(64), edges))
    expected = [0.15 / 64 + 0.85 * weight / sum(range(65)) for weight in range(1, 65)]
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-8)
    assert 0 < metrics["rows"] < 3 * 64 * 64
