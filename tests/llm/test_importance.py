"""Tests for importance resampling. The low-quality texts are deliberately corrupted."""

import math
from collections import Counter

import pytest

from listening_enrich.llm.importance import (
    ImportanceModel,
    compute_gumbel_keys,
    gumbel_top_k,
    resample_by_quality,
)
from tests.helpers import make_df, collect_sorted_rows, get_study_dir
from tests.llm.corpora import documents, generate_words

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_log_weights_sum_unigram_and_bigram_log_ratios(spark):
    def extract_ngrams(text):
        tokens = text.lower().replace("!", " !").split()
        return [*tokens, *zip(tokens, tokens[1:])]

    target_texts = ["red fox", "Red hen"]
    raw_texts = ["red fox", "buy now!", "now buy red"]
    target_counts, raw_counts = (
        Counter(sum(map(extract_ngrams, texts), []))
        for texts in (target_texts, raw_texts)
    )
    scale = target_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log((target_counts[ngram] + 1) / (scale * raw_counts[ngram] + 1))
            for ngram in extract_ngrams(text)
        )
        for text in raw_texts
    ]
    docs_df = documents(spark, enumerate(raw_texts))
    model = ImportanceModel.fit(
        documents(spark, enumerate(target_texts)), docs_df, smoothing=1
    )
    weights = collect_sorted_rows(
        compute_gumbel_keys(docs_df, model), "doc_id", "log_weight"
    )
    assert [weight for _, weight in weights] == pytest.approx(expected)


def test_samples_documents_in_proportion_to_weight(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'a', 'b') AS text"
    )
    target_df = documents(spark, enumerate(["a", "a", "a", "b"]))
    keys_df = compute_gumbel_keys(
        docs_df, ImportanceModel.fit(target_df, docs_df, smoothing=1e-9)
    )
    sampled_classes = [
        row.doc_id % 2
        for row in gumbel_top_k(keys_df, 1000).where("selected").collect()
    ]
    assert len(sampled_classes) == 1000 and sampled_classes.count(0) == pytest.approx(
        750, abs=45
    )


def test_filters_held_out_documents_by_quality(spark):
    docs_df, labels_df = (
        spark.read.parquet(f"{get_study_dir('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    result_df = resample_by_quality(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_pdf = result_df.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).toPandas()
    selection_rates = held_out_pdf.groupby("quality").selected.mean()
    assert selection_rates[1] > 0.97 and selection_rates[0] < 0.1


def test_sets_selected_flag_for_edge_case_rows(spark):
    clean_texts = [" ".join(generate_words(seed, 300)) for seed in range(8)]
    repetitive_text, noisy_text = "kalo " * 500, "### ".join(generate_words(9, 300))
    rows = [
        *enumerate(clean_texts),
        (8, repetitive_text),
        (9, noisy_text),
        (10, None),
        (11, " \n"),
        (0, clean_texts[0]),
    ]
    rows += [
        (None, clean_texts[1]),
        (None, repetitive_text),
        (12, " ".join(clean_texts * 2)),
    ]
    labels = [
        *((doc_id, 1) for doc_id in range(8)),
        (8, 0),
        (9, 0),
        (9, 1),
        (None, 1),
        (12, None),
        (99, 1),
    ]
    result_df = resample_by_quality(
        documents(spark, rows), make_df(spark, LABEL_SCHEMA, labels)
    )
    assert result_df.count() == len(rows)
    assert collect_sorted_rows(result_df.where("NOT selected"), "doc_id") == [
        (None,),
        (8,),
        (9,),
        (10,),
        (11,),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "one"), (2, "word " * 400_000)]], ids=["none", "long"]
)
def test_selects_all_documents_when_labels_are_empty(spark, rows):
    result_df = resample_by_quality(
        documents(spark, rows), make_df(spark, LABEL_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "doc_id", "selected") == [
        (doc_id, True) for doc_id, _ in rows
    ]
