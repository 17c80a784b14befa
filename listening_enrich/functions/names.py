"""Column expressions for artist names, titles, genres and match status."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from listening_enrich.schemas import ERROR, MISSING


def fold(name: Column | str) -> Column:
    """Normalize a name for comparison by trimming and lowercasing it."""
    return F.lower(F.trim(name))


def strip_literal(name: Column | str, literal: str) -> Column:
    """Remove every occurrence of `literal` (plain text, not a regex) in one pass."""
    return F.replace(name, F.lit(literal))


def words(name: Column | str) -> Column:
    """Tokenize a name into distinct lowercase words, stripping accents and apostrophes.

    A name with no letters or digits is treated as a single token.
    """
    normalized = F.regexp_replace(
        F.translate(fold(name), *_accented_letters()), r"[\p{M}'’]", ""
    )
    tokens = F.regexp_extract_all(
        normalized, F.lit(r"[\p{L}\p{N}]+|\A[^\p{L}\p{N}]*\z"), 0
    )
    return F.array_distinct(tokens)


def search_query(artist: Column | str, title: Column | str) -> Column:
    """Build the unescaped query for the service's search. Null if either name is null."""
    return F.concat(F.lit("artist:"), artist, F.lit(" track:"), title)


def match_status(track_id: Column | str, failed: Column) -> Column:
    """Return the trackID value: ERROR if the search `failed`, else the matched id or MISSING."""
    return F.when(failed, ERROR).otherwise(F.coalesce(track_id, F.lit(MISSING)))


def is_matched() -> Column:
    """Check whether trackID is a real id rather than a sentinel value."""
    return F.expr(f"trackID NOT IN ('{MISSING}', '{ERROR}')")


def outcome_counts() -> list[Column]:
    """Return aggregates that count rows by match status: `found`, `missing` and `errors`."""
    return [
        F.count_if(is_matched()).alias("found"),
        F.expr(f"count_if(trackID = '{MISSING}') AS missing"),
        F.expr(f"count_if(trackID = '{ERROR}') AS errors"),
    ]


def main_genre() -> Column:
    """Return the first non-null element of `genres`."""
    return F.expr("get(array_compact(genres), 0)")


def genre_family() -> Column:
    """Return the genre family, defined as the last word of the main genre."""
    return F.substring_index(main_genre(), " ", -1)


@cache
def _accented_letters() -> tuple[str, str]:
    """Return precomposed Unicode letters and their base letters, as arguments for `F.translate`."""
    base_letters = {}
    for letter in map(chr, range(0xC0, 0x3100)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and letter.isalpha() and not letter.isupper():
            base_letters[letter] = base
    return "".join(base_letters), "".join(base_letters.values())
