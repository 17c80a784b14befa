"""Compare substring deduplication with a brute-force scan of all word n-grams."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listening_enrich.llm import segment_routes, substring_dedup
from listening_enrich.llm.substring_dedup import remove_repeated_spans
from listening_enrich.llm.suffix_automaton import SuffixAutomaton
from listening_enrich.operators import joins
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, generate_words, words_of

PASSAGES_STRATEGY = st.lists(
    st.tuples(st.integers(-2, 3), st.text("abc", max_size=25)), min_size=1
)


@settings(deadline=None, database=None)
@given(PASSAGES_STRATEGY, PASSAGES_STRATEGY)
def test_matching_statistics_give_longest_match_in_earlier_documents(
    reference_docs, query_docs
):
    def to_columns(rows):
        ids, texts = zip(*rows)
        return pa.array(map(list, texts), pa.list_(pa.string())), np.array(ids)

    expected = [
        max(
            end - start
            for start in range(end + 1)
            if start == end
            or any(
                ref_id < doc_id and text[start:end] in ref_text
                for ref_id, ref_text in reference_docs
            )
        )
        for doc_id, text in query_docs
        for end in range(1, len(text) + 1)
    ]
    automaton = SuffixAutomaton.from_bytes(
        SuffixAutomaton.build(*to_columns(reference_docs)).to_bytes()
    )
    assert automaton.matching_statistics(*to_columns(query_docs)).tolist() == expected


def brute_force_substring_dedup(rows, ngram_size):
    def extract_ngrams(text):
        return list(zip(*(words_of(text)[i:] for i in range(ngram_size))))

    first_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for ngram in extract_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        ngrams = [] if doc_id is None else extract_ngrams(text)
        duplicate_starts = [
            i for i, ngram in enumerate(ngrams) if first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + i for start in duplicate_starts for i in range(ngram_size)
        }
        remaining_words = [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ]
        yield doc_id, len(words_of(text)), len(removed_positions), remaining_words


def make_overlapping_docs():
    """Build documents from random words, spans of other documents, and one high-frequency passage."""
    rng = random.Random(8)
    boilerplate = generate_words("common", 20)
    texts = [generate_words("first", 700)]
    for doc_index in range(60):
        words = []
        for span_index in range(rng.randint(1, 6)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            words += source[start : start + rng.choice([12, 13, 14, 300])]
            words += generate_words(
                f"{doc_index}-{span_index}", rng.choice([1, 5, 200])
            )
            words += boilerplate * rng.randrange(2)
        texts.append(words)
    texts += [
        texts[3],
        generate_words("long", 40_000) + texts[0],
        ["x"] * 500,
        ["x"] * 13,
        ["X"] * 13,
    ]
    ids = rng.sample(range(-(2**62), 2**62, 2**40), len(texts))
    rows = [
        (doc_id, rng.choice([" ", "\n", " \t"]).join(words))
        for doc_id, words in zip(ids, texts)
    ]
    return [
        *rows,
        rows[7],
        (ids[8], rows[9][1]),
        (None, rows[0][1]),
        (1, None),
        (2, ""),
        (3, " "),
    ]


@pytest.mark.parametrize("small_tasks", [False, True])
def test_removed_words_match_brute_force(spark, monkeypatch, small_tasks):
    if small_tasks:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(substring_dedup, "BROADCAST_AUTOMATA_BYTES", 500_000)
        monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_SHARD", 8)
        monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_STREAM", 16)
        monkeypatch.setattr(segment_routes, "BUCKET_TEXT_BYTES", 20_000)
        monkeypatch.setattr(segment_routes, "_PACKED_TEXT_BYTES", 5000)
        monkeypatch.setattr(segment_routes, "BITS_PER_STEP", 2)
    rows = make_overlapping_docs()
    cleaned_df = remove_repeated_spans(documents(spark, rows).repartition(3), 13)
    actual = collect_sorted_rows(cleaned_df, "doc_id", "n_words", "n_removed", "text")
    actual = [(*row, words_of(text)) for *row, text in actual]
    assert sorted(actual, key=repr) == sorted(
        brute_force_substring_dedup(rows, 13), key=repr
    )


def test_preserves_remaining_whitespace_and_other_columns(spark):
    texts = [
        "a b c d",
        " x\n\na  b\tc y \n",
        "p\nq b c d\n",
        "a b c",
        None,
        "r s t r s t",
    ]
    docs_df = documents(spark, enumerate(texts)).selectExpr("*", "'old' AS n_words")
    cleaned_df = remove_repeated_spans(docs_df, 3)
    assert cleaned_df.columns == [*docs_df.columns, "n_removed", "removed_spans"]
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "removed_spans", "doc"
    ) == [
        (0, "a b c d", [], "mine"),
        (1, " x\n\ny \n", [{"start": 1, "end": 4}], "mine"),
        (2, "p\nq", [{"start": 2, "end": 5}], "mine"),
        (3, "", [{"start": 0, "end": 3}], "mine"),
        (4, None, [], "mine"),
        (5, "r s t r s t", [], "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeated_spans(documents(spark, []))) == []
