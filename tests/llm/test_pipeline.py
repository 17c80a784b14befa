"""Tests for the corpus pipeline stages. The low-quality text is deliberately corrupted."""

from collections import Counter

import corpus_pipeline
from listening_enrich.llm.corpus import read_table
from listening_enrich.storage.scratch import materialize
from tests.helpers import make_df, collect_sorted_rows, get_study_dir
from tests.llm.corpora import generate_words, with_conflicting_columns, words_of

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def compute_stage_results(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, data_dir))
        )
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: " ".join(generate_words(doc_id, 400)) for doc_id in range(8)}
    unique_text = " ".join(generate_words(8, 300))
    repeated_text = " ".join(generate_words(1, 60))
    texts |= {
        8: f"{unique_text} {repeated_text}",
        9: texts[0] + " more",
        10: repeated_text,
        11: "### " * 300,
    }
    texts |= {
        12: None,
        13: "",
        14: " ".join(generate_words(14, 20_000)),
        None: " ".join(generate_words(15, 400)),
    }
    rows = [
        (doc_id, text, None, "web" if doc_id else None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [*rows, rows[2]])
    ).selectExpr(
        "*", "'mine' AS size", "'mine' AS copies", "'mine' AS n_words", "'mine' AS ids"
    )
    labels_df = make_df(
        spark, "doc_id bigint, quality int", [(0, 1), (3, 1), (14, 1), (11, 0)]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    filtered_df, deduplicated_df, trimmed_df, mixed_df, encoded_df = (
        compute_stage_results(spark, docs_df, str(tmp_path))
    )

    def collect_doc_ids(df):
        return [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]

    assert collect_doc_ids(filtered_df) == [None, 0, 1, 2, *range(2, 11), 14]
    assert collect_doc_ids(deduplicated_df) == [None, *range(9), 10, 14]
    expected_texts = {
        doc_id: unique_text if doc_id == 8 else texts[doc_id]
        for doc_id in [None, *range(9), 14]
    }
    expected = [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()]
    assert collect_sorted_rows(trimmed_df, "doc_id", "text", "n_chars") == expected
    assert set(Counter(collect_doc_ids(mixed_df)).values()) == {1, 2} and set(
        collect_doc_ids(mixed_df)
    ) == set(expected_texts)
    assert collect_doc_ids(encoded_df) == collect_doc_ids(mixed_df)
    assert all(
        n_tokens >= len(words_of(expected_texts[doc_id]))
        for doc_id, n_tokens in collect_sorted_rows(encoded_df, "doc_id", "n_tokens")
    )


def test_stages_handle_edge_case_rows_and_empty_input(spark):
    edge_case_rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (None, "word", "en", "a", 4),
    ] * 2
    docs_df = make_df(spark, DOCUMENT_SCHEMA, edge_case_rows)
    data_dir = get_study_dir("sf0.001")
    counts = [
        len(stage(spark, docs_df, data_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [2, 4, 6, 3, 6]
    assert all(
        df.isEmpty() for df in compute_stage_results(spark, docs_df.limit(0), data_dir)
    )


def test_run_filters_by_quality_and_reuses_existing_output(spark, tmp_path):
    data_dir = get_study_dir("sf0.001")
    labels_df = read_table(spark, data_dir, "labels")
    corpus_pipeline.run(spark, data_dir, str(tmp_path))
    filtered_df = spark.read.parquet(str(tmp_path / "quality_classifier"))
    assert labels_df.filter("quality = 1").join(filtered_df, "doc_id", "anti").isEmpty()

    output_paths = set(tmp_path.rglob("*"))
    tokens_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert set(tmp_path.rglob("*")) == output_paths
    assert tokens_df.columns == ["doc_id", "source", "n_tokens", "ids"]
    assert tokens_df.join(labels_df.filter("quality = 0"), "doc_id").isEmpty()
    assert set(collect_sorted_rows(tokens_df, "source")) == set(
        collect_sorted_rows(filtered_df, "source")
    )
