"""Disambiguate candidate tracks by comparing track durations with play durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.resolve import (
    NAME_KEYS,
    explode_artist_credits,
    get_distinct_pairs,
    build_name_keys,
    build_search_attempts,
)
from listening_enrich.operators.joins import join_on
from listening_enrich.operators.windows import SlicedWindow, first_per_group
from listening_enrich.schemas import PAIR_COLUMNS
from listening_enrich.storage.scratch import materialize


def select_match_by_duration(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the top-ranked hit and the hit with the fewest overlong plays per ambiguous pair.

    A play is overlong if it exceeds the hit's duration. Hits without a positive duration get a null
    count and rank last. To avoid joining every hit to every play, both are unioned and sorted by
    descending duration, and a running sum counts the plays longer than each hit.
    """
    hits = materialize(_get_ambiguous_hits(get_distinct_pairs(history), catalog))
    play_durations = (
        join_on(
            history.filter("msPlayed > 0"),
            hits.select(*PAIR_COLUMNS),
            PAIR_COLUMNS,
            "semi",
        )
        .groupBy(*PAIR_COLUMNS, F.expr("msPlayed AS length"))
        .agg(F.expr("count(*) AS plays"), F.expr("false AS is_hit"))
    )
    hits_and_plays = hits.selectExpr("*", "true AS is_hit").unionByName(
        play_durations, allowMissingColumns=True
    )
    duration_window = SlicedWindow(
        PAIR_COLUMNS, ["length", "is_hit"], "length DIV 10000", descending=True
    )
    hits_with_counts = (
        duration_window.sum_before(hits_and_plays, "plays", "longer")
        .filter("is_hit")
        .selectExpr("*", "IF(length IS NULL, NULL, longer) AS overlong")
    )
    default_order = "search_rank IS NULL, search_rank, trackID"
    return (
        hits_with_counts.groupBy(*PAIR_COLUMNS)
        .agg(
            F.expr("count(*) AS candidates"),
            F.expr(f"min(struct({default_order}, overlong)) AS first"),
            F.expr(f"min(struct(overlong IS NULL, overlong, {default_order})) AS best"),
        )
        .selectExpr(
            *PAIR_COLUMNS,
            "candidates",
            "first.trackID AS first_trackID",
            "first.overlong AS first_overlong",
            "best.trackID",
            "best.overlong",
        )
    )


def _get_ambiguous_hits(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return all hits and their `length` for pairs whose first successful attempt has several."""
    track_credits = explode_artist_credits(catalog.tracks)
    attempts = build_search_attempts(pairs).select(
        "*", *build_name_keys("tried_artist", "tried_title")
    )
    matched_attempts = attempts.join(
        track_credits.groupBy(*NAME_KEYS).count(), NAME_KEYS
    )
    ambiguous_pairs = first_per_group(matched_attempts, PAIR_COLUMNS, "attempt").filter(
        "count > 1"
    )
    durations = (
        catalog.audio_features()
        .filter("duration_ms > 0")
        .select("trackID", "duration_ms")
    )
    return join_on(
        ambiguous_pairs.join(track_credits, NAME_KEYS), durations, ["trackID"]
    ).selectExpr(*PAIR_COLUMNS, "trackID", "search_rank", "duration_ms AS length")
