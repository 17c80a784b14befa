"""Helpers for building small synthetic corpora."""

import random

from tests.helpers import make_df

DOC_SCHEMA = "doc_id bigint, text string"

# Column names that could conflict with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "count",
    "bucket",
    "star",
    "rank",
    "doc",
    "version",
    "group",
    "weight",
    "a.b",
]


def generate_words(
    seed, num_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ré", "vo")
) -> list[str]:
    """Generate seeded random words, varied enough that accidental duplicate 5-grams are unlikely."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def with_conflicting_columns(df):
    """Add a constant column for each name in `CONFLICTING_COLUMNS`."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, rows):
    return with_conflicting_columns(make_df(spark, DOC_SCHEMA, rows))


def words_of(text) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
