"""Artist popularity history, derived from repeated lookups."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.analysis.plays import with_end_timestamp
from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.enrich import with_track_columns
from listening_enrich.operators.joins import join_on
from listening_enrich.operators.windows import SlicedWindow, first_per_group
from listening_enrich.service.responses import ARTISTS, NEWEST_FIRST, flatten_responses
from listening_enrich.storage.scratch import materialize


def observations(artist_log: DataFrame) -> DataFrame:
    """Return popularity observations, deduplicated to one per artist and `observed_at`."""
    entries = flatten_responses(artist_log, ARTISTS).filter("popularity IS NOT NULL")
    return first_per_group(
        entries, ["artistID", "fetched_at"], NEWEST_FIRST
    ).selectExpr("artistID", "fetched_at AS observed_at", "popularity")


def build_popularity_periods(artist_log: DataFrame) -> DataFrame:
    """Build SCD Type 2 popularity periods per artist. The latest period has a null `valid_to`."""
    window = SlicedWindow(["artistID"], ["observed_at"], "date(observed_at)")
    observed = window.last_before(
        materialize(observations(artist_log)), "popularity", "previous"
    )
    period_start = "IF(popularity = previous, NULL, observed_at) AS opens"
    observed = materialize(observed.selectExpr("*", period_start))
    # Observations in the same period share the next period's start, so it serves as a group key.
    with_valid_to = replace(window, descending=True).last_before(
        observed, "opens", "valid_to"
    )
    return (
        with_valid_to.groupBy("artistID", "valid_to", "popularity")
        .agg(
            F.expr("min(observed_at) AS valid_from"), F.expr("count(*) AS observations")
        )
        .select("artistID", "valid_from", "valid_to", "popularity", "observations")
    )


def join_popularity_as_of_play(
    history: DataFrame, catalog: Catalog, artist_log: DataFrame
) -> DataFrame:
    """As-of join each play to its artist's latest observation at or before the play's end time.

    Only matched plays with a valid end time are returned. Observations are unioned with each
    artist's distinct play minutes and forward-filled, which avoids a range join between plays and
    observations.
    """
    columns = ["personID", "endTime", "trackID", "artistID"]
    matched = with_end_timestamp(
        with_track_columns(history, catalog, "trackID", "artistID")
    )
    plays = materialize(matched.selectExpr(*columns, "ended_at AS moment"))
    observation_events = materialize(observations(artist_log)).selectExpr(
        "artistID",
        "observed_at AS moment",
        "false AS played",
        "(popularity, observed_at) AS seen",
    )
    play_events = (
        plays.select("artistID", "moment").distinct().selectExpr("*", "true AS played")
    )
    window = SlicedWindow(
        ["artistID"], ["moment", "played"], "trunc(date(moment), 'month')"
    )
    events = observation_events.unionByName(play_events, allowMissingColumns=True)
    forward_filled = window.last_before(events, "seen", "last").filter("played")
    return join_on(plays, forward_filled, ["artistID", "moment"]).select(
        *columns, "last.*"
    )
