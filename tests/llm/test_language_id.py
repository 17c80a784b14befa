"""Tests for language identification on held-out texts. Languages generated here are synthetic."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from listening_enrich.llm import language_id, queries
from listening_enrich.llm.language_id import (
    LanguageModel,
    generate_codewords,
    fit_language_model,
)
from tests.helpers import make_df, collect_sorted_rows, get_study_dir
from tests.llm.corpora import documents, generate_words, with_conflicting_columns

LABELLED_TEXT_SCHEMA = "lang string, text string"
ALPHABETS = ["abcd", "cdef", "efgh", "mnop", "opqr", "абвг", "αβγδ", "日本語文", "éèçà"]


def collect_predictions(spark, model, texts):
    docs_df = documents(spark, enumerate(texts))
    prediction_cols = F.inline(F.array(model.predict("text")))
    return [
        row[1:]
        for row in collect_sorted_rows(docs_df.select("doc_id", prediction_cols))
    ]


@pytest.mark.parametrize("languages", [4, 6, 40])
def test_decode_corrects_bit_errors_below_half_min_hamming_distance(languages):
    codewords = generate_codewords(languages)
    min_distance = min((a != b).sum() for a, b in combinations(codewords, 2))
    assert min_distance >= codewords.shape[1] / 4
    margins = 3.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    model = LanguageModel(
        [], codewords, None, np.full(codewords.shape, 1 / codewords.shape[1])
    )
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(languages))


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -3.0]])
    for reliability, expected_class in [([0.5, 0.5], 1), ([0.9, 0.1], 0)]:
        model = LanguageModel([], codewords, None, np.array([reliability] * 2))
        assert model.decode(margins).argmax() == expected_class


def test_handles_imbalanced_languages_and_edge_case_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "DOCS_PER_FIT", 90)

    def generate_text(alphabet, seed, num_words=40):
        return " ".join(generate_words(seed, num_words, alphabet))

    doc_counts = dict(zip(ALPHABETS, [400, 3, 20, 20, 20, 20, 20, 20, 20]))
    rows = [
        (lang, generate_text(lang, seed))
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    rows += [rows[0], (None, "unlabelled"), ("no text", None), ("no letter", "123")]
    model = fit_language_model(
        with_conflicting_columns(make_df(spark, LABELLED_TEXT_SCHEMA, rows)),
        max_docs=300,
    )
    assert model.languages == sorted(ALPHABETS)

    monolingual_texts = [generate_text(lang, "new").upper() for lang in ALPHABETS]
    minority_prefix_text = (
        generate_text("mnop", 1, 2000) + " " + generate_text("абвг", 1, 100_000)
    )
    mixed_text = generate_text("mnop", 2) + " " + generate_text("efgh", 2)
    predictions = collect_predictions(
        spark,
        model,
        [*monolingual_texts, minority_prefix_text, mixed_text, None, "", "12 – 3 ½"],
    )
    assert [(lang, ambiguous) for lang, _, ambiguous in predictions[:10]] == [
        (lang, False) for lang in [*ALPHABETS, "абвг"]
    ]
    assert predictions[10][0] in ("mnop", "efgh") and predictions[10][2]
    assert predictions[11:] == [("und", 0.0, True)] * 3


def test_handles_single_language_and_empty_training_sets(spark):
    for rows, expected in [
        ([("xx", "abc")], ("xx", 1.0, False)),
        ([], ("und", 0.0, True)),
    ]:
        model = fit_language_model(make_df(spark, LABELLED_TEXT_SCHEMA, rows))
        assert collect_predictions(spark, model, ["text"]) == [expected]
    assert collect_predictions(spark, model, []) == []


def test_predicts_language_of_held_out_documents(spark):
    docs_df = spark.read.parquet(f"{get_study_dir('sf0.01')}/documents.parquet")
    predictions_pdf = (
        queries.document_languages(spark, get_study_dir("sf0.01"))
        .join(docs_df, "doc_id")
        .toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert (
        len(predictions_pdf) == docs_df.count()
        and predictions_pdf.score.between(0, 1).all()
    )
    assert (
        len(held_out_pdf) > 150
        and (held_out_pdf.lang_pred == held_out_pdf.lang).mean() > 0.98
    )
