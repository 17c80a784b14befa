"""Fuzzy matching of unmatched (artist, title) pairs against the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.resolve import (
    HIT_ORDER,
    build_track_index,
    explode_artist_credits,
    get_distinct_pairs,
    build_name_keys,
)
from listening_enrich.operators.joins import bucket_join, join_on
from listening_enrich.operators.similar_texts import find_similar_texts
from listening_enrich.operators.windows import first_per_group
from listening_enrich.schemas import MISSING, PAIR_COLUMNS
from listening_enrich.storage.scratch import materialize


def get_missing_pairs(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the pairs marked MISSING, with their normalized join keys."""
    missing_pairs = catalog.match(get_distinct_pairs(history)).filter(
        f"trackID = '{MISSING}'"
    )
    return materialize(
        missing_pairs.select(*PAIR_COLUMNS, *build_name_keys(*PAIR_COLUMNS))
    )


def correct_typos(
    history: DataFrame, catalog: Catalog, max_edits: int = 2
) -> DataFrame:
    """Return each missing pair's best track with one name equal and the other within `max_edits`.

    The search is exact. If a name is split into `max_edits` + 1 segments, at least one is left
    unedited, at a bounded offset from its original position (Li et al., Pass-Join, 2011). Blocking
    on segments avoids comparing every title by a prolific artist with every misspelled title.
    """
    missing_pairs = get_missing_pairs(history, catalog)
    probe_segments = [
        (segment, length_diff, shift)
        for segment in range(max_edits + 1)
        for length_diff in range(-max_edits, max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    index_segments = [(segment, 0, 0) for segment in range(max_edits + 1)]
    probe_buckets = _build_segment_buckets(
        missing_pairs, max_edits, probe_segments
    ).selectExpr(*PAIR_COLUMNS, "bucket", "kept", "varied AS typed")
    index_buckets = _build_segment_buckets(
        build_track_index(catalog.tracks), max_edits, index_segments
    ).selectExpr(
        "bucket",
        "kept AS known_kept",
        "varied",
        "trackID",
        "returned_track",
        "search_rank",
    )
    candidates = (
        bucket_join(probe_buckets, index_buckets)
        .selectExpr("*", f"levenshtein(typed, varied, {max_edits}) AS distance")
        .filter("kept = known_kept AND distance >= 0")
    )
    best_matches = first_per_group(candidates, PAIR_COLUMNS, f"distance, {HIT_ORDER}")
    return missing_pairs.join(best_matches, PAIR_COLUMNS, "left").select(
        *PAIR_COLUMNS, "trackID", "returned_track", "distance"
    )


def find_similar_names(
    history: DataFrame, catalog: Catalog, threshold: float = 0.7
) -> DataFrame:
    """Find tracks for each missing pair by trigram similarity of the combined artist and title."""
    text_expr = "concat(artist_key, ' ', title_key)"
    missing_pairs = get_missing_pairs(history, catalog).selectExpr(
        *PAIR_COLUMNS, f"{text_expr} AS text"
    )
    tracks = explode_artist_credits(catalog.tracks).selectExpr(
        "trackID", f"{text_expr} AS other_text"
    )
    text_matches = find_similar_texts(
        missing_pairs.select("text"), tracks.select("other_text"), threshold
    )
    return (
        join_on(
            tracks, missing_pairs.join(text_matches, "text"), ["other_text"], "inner"
        )
        .groupBy(*PAIR_COLUMNS, "trackID")
        .agg(F.expr("max(similarity) AS similarity"))
    )


def _build_segment_buckets(
    df: DataFrame, max_edits: int, segments: list[tuple[int, int, int]]
) -> DataFrame:
    """Emit a `bucket` blocking key for each of `segments`, for both the artist and the title.

    One name is segmented (`varied`) while the other must match exactly (`kept`). Each segment is
    given as (segment index, length difference from the catalog name, position shift).
    """
    unpivot_expr = "stack(2, '1' || artist_key, title_key, '2' || title_key, artist_key) AS (kept, varied)"
    length_expr = "(length(varied) - growth)"
    start, end = (
        f"({segment}) * {length_expr} DIV {max_edits + 1}"
        for segment in ("piece", "piece + 1")
    )
    segment_expr = f"substr(varied, int({start}) + shift + 1, int({end} - {start}))"
    return (
        df.selectExpr("*", unpivot_expr)
        .selectExpr(
            "*",
            f"inline(array({', '.join(map(str, segments))})) AS (piece, growth, shift)",
        )
        .selectExpr(
            "*", f"xxhash64(kept, {length_expr}, piece, {segment_expr}) AS bucket"
        )
    )
