"""Sessionization of plays, and artist-to-artist transitions within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.analysis.plays import with_end_timestamp, with_artist
from listening_enrich.functions.names import is_matched
from listening_enrich.functions.times import time_slot
from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.enrich import with_track_columns
from listening_enrich.operators.joins import join_on
from listening_enrich.operators.page_rank import page_rank
from listening_enrich.operators.windows import with_run_start
from listening_enrich.storage.scratch import materialize

# Session gap: a play that ends more than this long after the previous one starts a new session.
GAP_MINUTES = 30

_GAP = f"INTERVAL {GAP_MINUTES} MINUTES"


def with_time_slot(history: DataFrame) -> DataFrame:
    """Add a `slot` time bucket, dropping plays without a personID or a valid end time.

    A slot never contains a session gap.
    """
    plays = with_end_timestamp(history.filter("personID IS NOT NULL"))
    return plays.withColumn("slot", time_slot("ended_at", GAP_MINUTES))


def aggregate_by_slot(plays: DataFrame) -> DataFrame:
    """Aggregate `with_time_slot` output into partial sessions, at most 48 per person and day."""
    return plays.groupBy("personID", "slot").agg(
        F.expr("min(ended_at) AS first_end"),
        F.expr("max(ended_at) AS last_end"),
        F.expr("count(*) AS plays"),
        F.expr("sum(greatest(msPlayed, 0)) AS ms_played"),
    )


def with_session_start(partial_sessions: DataFrame) -> DataFrame:
    """Add `run_start`, the start of the full session that each partial session belongs to."""
    return with_run_start(partial_sessions, ["personID"], "first_end", "last_end", _GAP)


def build_sessions(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Sessionize each person's plays.

    Returns the play count, listening time, distinct matched tracks and mean valence per session.
    """
    session_starts = with_session_start(aggregate_by_slot(with_time_slot(history)))
    plays = with_track_columns(
        history, catalog, "trackID", "valence", keep_unmatched=True
    )
    plays = with_time_slot(plays).withColumn(
        "trackID", F.when(is_matched(), F.col("trackID"))
    )
    return (
        join_on(
            plays,
            session_starts.select("personID", "slot", "run_start"),
            ["personID", "slot"],
        )
        .groupBy("personID", F.expr("run_start AS first_end"))
        .agg(
            F.expr("max(ended_at) AS last_end"),
            F.expr("count(*) AS plays"),
            F.expr("sum(greatest(msPlayed, 0)) AS ms_played"),
            F.expr("count(DISTINCT trackID) AS tracks"),
            F.expr("avg(valence) AS valence"),
        )
    )


def count_artist_transitions(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Count direct transitions from `previous` to artistID within a session, as `weight`.

    `previous` is null after a session gap or a play by the same artist. Plays in the same minute
    are ordered by artistID. The window is partitioned by person and day, so plays just before
    midnight are replicated into the next day's partition to make them available to `lag`.
    """
    plays = with_end_timestamp(with_artist(history, catalog))
    partition_days = f"array_distinct(array(date(ended_at), date(ended_at + {_GAP})))"
    window = "OVER (PARTITION BY personID, day ORDER BY ended_at, artistID)"
    is_same_session = f"ended_at - lag(ended_at) {window} <= {_GAP}"
    return (
        plays.select("personID", "ended_at", "artistID")
        .selectExpr("*", f"explode({partition_days}) AS day")
        .repartition("personID", "day")
        .distinct()
        .selectExpr(
            "*", f"IF({is_same_session}, lag(artistID) {window}, NULL) AS before"
        )
        .filter("day = date(ended_at)")
        .groupBy(F.expr("IF(before = artistID, NULL, before) AS previous"), "artistID")
        .agg(F.expr("count(*) AS weight"))
    )


def compute_artist_pagerank(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each played artist's incoming transition count (`inflow`) and PageRank `score`."""
    encoded_catalog, codes = catalog.with_artist_codes()
    transitions = materialize(count_artist_transitions(history, encoded_catalog))
    artists = transitions.groupBy(F.expr("artistID AS code")).agg(
        F.expr("sum(IF(previous IS NULL, 0, weight)) AS inflow")
    )
    scores = page_rank(
        artists.select("code"), transitions.filter("previous IS NOT NULL")
    )
    return (
        codes.join(artists, "code")
        .join(scores.toDF("code", "score"), "code")
        .drop("code")
    )
