"""Resolve (artist, title) pairs to catalog tracks.

A track is a candidate for a pair if its title and any of its credited artists match the pair,
ignoring case and leading or trailing spaces. Up to three search attempts are made, and the match is
the top-ranked candidate from the first attempt that returns any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listening_enrich.functions.names import (
    fold,
    is_matched,
    match_status,
    strip_literal,
)
from listening_enrich.operators.windows import SlicedWindow, first_per_group
from listening_enrich.schemas import MATCH_COLUMNS, PAIR_COLUMNS

# Substrings removed from both names in attempts 1, 2 and 3. Removals are not cumulative.
ATTEMPT_REMOVALS = ("", "'", "- ")

NAME_KEYS = ["artist_key", "title_key"]
HIT_ORDER = "search_rank NULLS LAST, trackID"


def select_track_keys(history: DataFrame) -> DataFrame:
    """Select the artist and title columns. Raises `KeyError` if either is missing."""
    require_name_columns(history)
    return history.select(*PAIR_COLUMNS)


def require_name_columns(history: DataFrame) -> None:
    """Raise `KeyError` unless `history` has both name columns (case-sensitive)."""
    missing_columns = [name for name in PAIR_COLUMNS if name not in history.columns]
    if missing_columns:
        raise KeyError(
            f"A history needs the columns {PAIR_COLUMNS}, but lacks {missing_columns}"
        )


def get_distinct_pairs(history: DataFrame) -> DataFrame:
    """Return the distinct pairs without normalizing them. Pairs containing nulls are kept."""
    return select_track_keys(history).distinct()


def count_pairs(history: DataFrame, *, persons: bool = False) -> DataFrame:
    """Count the `plays` and, optionally, the distinct `persons` for each pair."""
    require_name_columns(history)
    agg_exprs = [
        "count(*) AS plays",
        *(["count(DISTINCT personID) AS persons"] if persons else []),
    ]
    return history.groupBy(*PAIR_COLUMNS).agg(*map(F.expr, agg_exprs))


def filter_matched(df: DataFrame) -> DataFrame:
    """Drop the rows whose trackID is a sentinel value."""
    return df.filter(is_matched())


def build_search_attempts(pairs: DataFrame) -> DataFrame:
    """Return one row per pair and `attempt`, with search terms `tried_artist` and `tried_title`.

    Fallbacks that leave both names unchanged are skipped, since they would repeat attempt 1.
    """
    attempts = [
        F.struct(
            F.lit(attempt), *(strip_literal(name, substring) for name in PAIR_COLUMNS)
        )
        for attempt, substring in enumerate(ATTEMPT_REMOVALS, start=1)
    ]
    attempt_columns = F.inline(F.array(*attempts)).alias(
        "attempt", "tried_artist", "tried_title"
    )
    return pairs.select("*", attempt_columns).filter(
        "attempt = 1 OR tried_artist != artistName OR tried_title != trackName"
    )


def build_name_keys(artist_column: str, title_column: str) -> list[Column]:
    """Build the normalized catalog join keys (`NAME_KEYS`) from artist and title columns."""
    return [
        fold(artist_column).alias("artist_key"),
        fold(title_column).alias("title_key"),
    ]


def explode_artist_credits(tracks: DataFrame) -> DataFrame:
    """Explode the catalog into one searchable row per track and distinct credited artist name.

    The match columns always report the track's first credit, whichever credit the row is keyed on.
    """
    artist_keys_expr = "transform(artists.artist_name, name -> lower(trim(name)))"
    return tracks.selectExpr(
        f"explode(array_distinct({artist_keys_expr})) AS artist_key",
        "lower(trim(title)) AS title_key",
        "track_id AS trackID",
        "get(artists, 0).artist_name AS returned_artist",
        "get(artists, 0).artist_id AS artistID",
        "title AS returned_track",
        "search_rank",
    ).filter("artist_key IS NOT NULL AND returned_track IS NOT NULL")


def select_top_candidate(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the top-ranked candidate for each value of `keys`."""
    return first_per_group(candidates, keys, HIT_ORDER)


def build_track_index(tracks: DataFrame) -> DataFrame:
    """Build a lookup table of the top-ranked track for each normalized artist and title."""
    return select_top_candidate(explode_artist_credits(tracks), NAME_KEYS)


def resolve(pairs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add the match columns and first successful `attempt` (null if unmatched) to distinct pairs.

    The catalog is deduplicated to one track per join key first, so a name with many releases does
    not fan out the join. All attempts are resolved in that single join.
    """
    return resolve_with_index(pairs, build_track_index(tracks))


def resolve_with_index(pairs: DataFrame, index: DataFrame) -> DataFrame:
    """Match pairs like `resolve`, using a precomputed index from `build_track_index`."""
    attempts = build_search_attempts(pairs).select(
        "*", *build_name_keys("tried_artist", "tried_title")
    )
    hits = attempts.join(index, NAME_KEYS, "left")
    has_null_name = F.expr("artistName IS NULL OR trackName IS NULL")
    return first_per_group(hits, PAIR_COLUMNS, "trackID IS NULL, attempt").select(
        *pairs.columns,
        match_status("trackID", failed=has_null_name).alias("trackID"),
        *MATCH_COLUMNS[1:],
        F.expr("IF(trackID IS NULL, NULL, attempt) AS attempt"),
    )


def candidates(pairs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return all hits for each pair without fallbacks, numbered by search order in `hit_no`."""
    track_credits = explode_artist_credits(tracks).selectExpr(
        "*", "search_rank IS NULL AS unranked"
    )
    window = SlicedWindow(
        keys=NAME_KEYS,
        order=["unranked", "search_rank", "trackID"],
        slice_by="struct(unranked, search_rank, left(trackID, 1))",
    )
    ranked_hits = window.sum_before(track_credits, "1", "better_hits")
    pairs_with_keys = pairs.select(*PAIR_COLUMNS, *build_name_keys(*PAIR_COLUMNS))
    return pairs_with_keys.join(ranked_hits, NAME_KEYS).selectExpr(
        *PAIR_COLUMNS, "int(better_hits + 1) AS hit_no", *MATCH_COLUMNS, "search_rank"
    )
