"""Per-person aggregates of listening preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.analysis.plays import (
    filter_valid_plays,
    with_end_timestamp,
    with_artist,
)
from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.enrich import add_artist_info, with_track_columns
from listening_enrich.operators.windows import top_per_group
from listening_enrich.schemas import CONTINUOUS_FEATURES


def build_audio_profiles(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each person's time-weighted means of the continuous features over matched plays."""
    plays = with_track_columns(
        filter_valid_plays(history), catalog, *CONTINUOUS_FEATURES
    )
    mean_exprs = [
        f"{_weighted_sum_sql(name)} / {_total_weight_sql(name)} AS {name}"
        for name in CONTINUOUS_FEATURES
    ]
    total_exprs = ["count(*) AS plays", "sum(msPlayed) AS ms_played"]
    return plays.groupBy("personID").agg(*map(F.expr, total_exprs + mean_exprs))


def compute_daily_mood(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute time-weighted valence and energy per person and day, plus rolling 7-day valence.

    The rolling window runs over daily aggregates, so its size is independent of the play count.
    """
    plays = with_end_timestamp(
        with_track_columns(filter_valid_plays(history), catalog, "valence", "energy")
    )
    daily_stats = plays.groupBy("personID", F.expr("date(ended_at) AS day")).agg(
        F.expr("count(*) AS plays"),
        F.expr(f"{_weighted_sum_sql('valence')} AS weighted"),
        F.expr(f"{_total_weight_sql('valence')} AS weight"),
        F.expr(
            f"{_weighted_sum_sql('energy')} / {_total_weight_sql('energy')} AS energy"
        ),
    )
    window_7d = "OVER (PARTITION BY personID ORDER BY unix_date(day) RANGE 6 PRECEDING)"
    return daily_stats.selectExpr(
        "personID",
        "day",
        "plays",
        "weighted / weight AS valence",
        "energy",
        f"sum(weighted) {window_7d} / sum(weight) {window_7d} AS valence_7d",
    )


def compute_genre_shares(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each person's listening time and share per genre.

    A play's duration is split equally among its artist's genres. Unmatched plays and plays with no
    genre are assigned a null genre, so each person's shares sum to 1.
    """
    artist_totals = (
        with_track_columns(
            filter_valid_plays(history), catalog, "artistID", keep_unmatched=True
        )
        .groupBy("personID", "artistID")
        .agg(F.expr("sum(msPlayed) AS ms_played"))
    )
    genres_expr = "array_distinct(array_compact(genres)) AS genres"
    return (
        add_artist_info(
            artist_totals, catalog.artist_info().selectExpr("artistID", genres_expr)
        )
        .selectExpr(
            "personID",
            "ms_played / greatest(array_size(genres), 1) AS part",
            "explode_outer(genres) AS genre",
        )
        .groupBy("personID", "genre")
        .agg(F.expr("sum(part) AS ms_played"))
        .selectExpr(
            "*", "ms_played / sum(ms_played) OVER (PARTITION BY personID) AS share"
        )
    )


def compute_monthly_taste(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute artist count, novelty, diversity and popularity per person and month.

    `effective_artists` is the number of equally played artists that would have the same entropy.
    """
    artist_stats = (
        with_end_timestamp(with_artist(history, catalog, "popularity"))
        .groupBy(
            "personID", "artistID", F.expr("trunc(date(ended_at), 'month') AS month")
        )
        .agg(F.expr("count(*) AS n"), F.expr("max(popularity) AS fame"))
        .selectExpr(
            "*", "month = min(month) OVER (PARTITION BY personID, artistID) AS is_new"
        )
    )
    metric_exprs = [
        "sum(n) AS plays",
        "count(*) AS artists",
        "count_if(is_new) AS new_artists",
        "exp(ln(sum(n)) - sum(n * ln(n)) / sum(n)) AS effective_artists",
        "sum(n * fame) / sum(n) FILTER (WHERE fame IS NOT NULL) AS popularity",
    ]
    return artist_stats.groupBy("personID", "month").agg(*map(F.expr, metric_exprs))


def get_top_artists(history: DataFrame, catalog: Catalog, count: int = 10) -> DataFrame:
    """Return each person's top `count` artists by listening time, merging spelling variants."""
    artist_totals = (
        with_artist(filter_valid_plays(history), catalog, "trackID")
        .groupBy("personID", "artistID")
        .agg(
            F.expr("sum(msPlayed) AS ms_played"),
            F.expr("count(*) AS plays"),
            F.expr("count(DISTINCT trackID) AS tracks"),
        )
    )
    top_artists = top_per_group(
        artist_totals, ["personID"], "ms_played DESC, artistID", count
    )
    return add_artist_info(top_artists, catalog.artist_info()).select(
        "personID", "place", "artistID", "ms_played", "plays", "tracks", "popularity"
    )


def _weighted_sum_sql(feature: str) -> str:
    return f"sum({feature} * msPlayed)"


def _total_weight_sql(feature: str) -> str:
    return f"sum(msPlayed) FILTER (WHERE {feature} IS NOT NULL)"
