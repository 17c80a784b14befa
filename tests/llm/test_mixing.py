"""Tests for weighted source mixing with per-source target sizes."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from listening_enrich.llm.frames import uniform
from listening_enrich.llm.mixing import fit_budget, mix_sources, assign_cyclic_weights
from listening_enrich.llm.words import word_count
from listening_enrich.operators import joins
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import documents, with_conflicting_columns, words_of

SIZED_DOC_SCHEMA = "doc_id bigint, source string, size bigint, target string"


def compute_reference_targets(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if scale * uncapped[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_fit_budget_finds_closest_achievable_sum():
    rng = random.Random(3)
    for _ in range(300):
        sizes = np.array(sorted(rng.sample(range(40), 4)))
        counts = np.array([rng.randint(1, 5) for _ in sizes])
        budget = rng.randint(0, sizes @ counts)
        selected_counts = fit_budget(sizes, counts, budget)
        achievable_sums = (
            np.array(list(product(*(range(count + 1) for count in counts)))) @ sizes
        )
        assert (0 <= selected_counts).all() and (selected_counts <= counts).all()
        assert (
            abs(sizes @ selected_counts - budget)
            == np.abs(achievable_sums - budget).min()
        )


def test_fit_budget_meets_large_budget_exactly_with_uniform_sampling_rate():
    sizes = np.arange(1, 20_001)
    counts = 10**10 // sizes
    budget = int(sizes @ counts) // 3
    selected_counts = fit_budget(sizes, counts, budget)
    assert sizes @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(1 / 3, abs=1e-3)


def test_meets_source_targets_regardless_of_partitioning(spark):
    choice = random.Random(4).choice
    sources = ["hot"] * 6 + ["Z", "a", "a", "é", "é", "", None, None]
    rows = [
        (doc_id, choice(sources), choice([7, choice(range(90))]))
        for doc_id in range(900)
    ]
    rows += [rows[0], (None, "a", 5), (901, "empty", None), (902, "hot", 3000)]
    docs_df = with_conflicting_columns(make_df(spark, SIZED_DOC_SCHEMA, rows))
    weights_df = assign_cyclic_weights(docs_df, [5, 2, 1])
    expected_weights = dict(
        zip(["", "Z", "a", "empty", "hot", "é", None], [5, 2, 1] * 3)
    )
    assert dict(collect_sorted_rows(weights_df)) == expected_weights

    mixed_df = mix_sources(docs_df, weights_df, budget=1.5, max_epochs=2)
    assert mixed_df.columns == [
        *docs_df.drop("target").columns,
        "source_size",
        "target",
        "copies",
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    actual = collect_sorted_rows(
        mixed_df, "doc_id", "source", "size", "source_size", "target", "copies"
    )
    for _, source, size, _, _, copies in actual:
        assert 0 <= copies <= (2 if size else 0)
        source_sizes[source] += size or 0
        sampled_sizes[source] += (size or 0) * copies
    targets = compute_reference_targets(source_sizes, expected_weights, 1.5, 2)
    assert len(actual) == len(rows)
    assert {row[1]: row[3] for row in actual} == source_sizes
    assert {row[1]: row[4] for row in actual} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, abs=0.5)

    repartitioned_mix_df = mix_sources(
        docs_df.repartition(5), weights_df, budget=1.5, max_epochs=2
    )
    assert collect_sorted_rows(repartitioned_mix_df) == collect_sorted_rows(mixed_df)


def test_excludes_unweighted_sources_and_respects_max_epochs(spark):
    docs_df = make_df(spark, SIZED_DOC_SCHEMA, [(1, "a", 10), (2, "b", 90)])
    weights_df = make_df(
        spark, "source string, weight double", [("a", 1.0), ("absent", 9.0)]
    )
    assert collect_sorted_rows(
        mix_sources(docs_df, weights_df, max_epochs=3), "doc_id", "copies"
    ) == [(1, 3), (2, 0)]
    assert collect_sorted_rows(mix_sources(docs_df.limit(0), weights_df)) == []


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_selects_documents_in_seeded_random_order(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "'hot' AS source", "10L AS size"
    )
    mixed_df = mix_sources(
        docs_df, assign_cyclic_weights(docs_df, [1]), budget=0.3, seed=7
    )
    expected_df = docs_df.orderBy(uniform(7, "doc_id")).limit(1500)
    assert collect_sorted_rows(
        mixed_df.filter("copies = 1"), "doc_id"
    ) == collect_sorted_rows(expected_df, "doc_id")


def test_meets_budget_when_cutoff_falls_among_duplicate_rows(spark):
    docs_df = spark.range(0, 1000, 1, 4).selectExpr(
        "1L AS doc_id", "'a' AS source", "3L AS size"
    )
    mixed_df = mix_sources(
        with_conflicting_columns(docs_df),
        assign_cyclic_weights(docs_df, [1]),
        budget=1.6,
        max_epochs=2,
    )
    assert Counter(collect_sorted_rows(mixed_df, "copies")) == {(1,): 400, (2,): 600}


def test_word_count_and_mixing_do_not_shuffle_texts(spark, capsys):
    texts = [None, "", " \t", "one", " a\x0bb\r\nc ", "no\xa0break", "long " * 300_000]
    docs_df = documents(spark, enumerate(texts)).selectExpr("*", "'a' AS source")
    mixed_df = mix_sources(
        docs_df.withColumn("size", word_count("text")),
        assign_cyclic_weights(docs_df, [1]),
    )
    mixed_df.explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange hashpartitioning" not in plan and plan.count("ArrowEvalPython") == 1
    )
    assert collect_sorted_rows(mixed_df, "doc_id", "size") == list(
        enumerate(map(len, map(words_of, texts)))
    )
