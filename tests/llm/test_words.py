"""Tests for word tokenization, hashing, and the shared DataFrame helpers."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listening_enrich.llm.frames import bounded_sample, kth_largest
from listening_enrich.llm.words import TokenizedTexts, ngram_hashes, text_slices
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x1c\xa0é\0", max_size=40), max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 3))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, ngram_size):
    tokenized = TokenizedTexts.of(pa.array(["sliced off", *texts], pa.string())[1:])
    hashes, offsets = ngram_hashes(tokenized.hashes(), tokenized.offsets, ngram_size)
    ngrams_per_text = [
        list(zip(*(words_of(text)[i:] for i in range(ngram_size)))) for text in texts
    ]
    assert [len(ngrams) for ngrams in ngrams_per_text] == (
        offsets[1:] - offsets[:-1]
    ).tolist()
    pairs = set(zip(sum(ngrams_per_text, []), hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "x" * position + "y" + "x" * (299 - position) for position in range(300)
    ]
    assert len(set(TokenizedTexts.of(pa.array(variants)).hashes().tolist())) == 300


def test_slices_cover_all_texts_in_order():
    texts = pa.array(["a" * 7, None, "b" * 50, "", "c"])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in text_slices(texts, 10)
    ] == [
        ["a" * 7, None, "b" * 50],
        ["", "c"],
    ]


@pytest.mark.parametrize("k", [1, 150, 299, 5000])
def test_kth_largest_is_exact_with_ties_and_outliers(spark, k):
    rng = random.Random(1)
    values = [rng.gauss(0, 1e-9) for _ in range(200)] + [0.0] * 98 + [1e12, -1e12]
    df = make_df(spark, "x double", [(value,) for value in [*values, None]])
    assert kth_largest(df, "x", k) == sorted(values)[-min(k, len(values))]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first_df, second_df = (
        bounded_sample(spark.range(0, 900, 1, num_partitions), ["id"], 100)
        for num_partitions in (1, 7)
    )
    assert 70 < first_df.count() <= 100 and collect_sorted_rows(
        first_df
    ) == collect_sorted_rows(second_df)
