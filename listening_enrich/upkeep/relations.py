"""Graph analysis of the catalog: duplicate recording detection and genre propagation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.functions.names import main_genre, strip_literal
from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.resolve import ATTEMPT_REMOVALS
from listening_enrich.operators.graphs import (
    find_nearest_source,
    with_connected_component,
)
from listening_enrich.operators.joins import join_on
from listening_enrich.operators.windows import with_run_start


def group_recordings(catalog: Catalog, tolerance_ms: int = 2000) -> DataFrame:
    """Return each track's `recordingID` and the number of `releases` of that recording.

    Two tracks are linked if they have the same title ignoring case and punctuation, share a
    credited artist and differ in duration by at most `tolerance_ms`. Each connected component is
    one recording. To avoid enumerating all pairwise edges, sorted durations are grouped into runs
    per title and artist, and each track is linked only to the minimum track ID in its run.
    """
    normalized_title = F.trim(
        reduce(strip_literal, ATTEMPT_REMOVALS[1:], F.lower("title"))
    )
    tracks_df = catalog.tracks.withColumnRenamed("track_id", "trackID")
    durations_df = (
        catalog.audio_features()
        .filter("duration_ms > 0")
        .select("trackID", "duration_ms")
    )
    releases_df = (
        tracks_df.join(durations_df, "trackID")
        .select(
            "trackID",
            "duration_ms",
            normalized_title.alias("core"),
            F.expr("explode(array_distinct(artists.artist_id)) AS artistID"),
            F.expr(f"duration_ms DIV {tolerance_ms + 1} AS slot"),
        )
        .dropna(subset=["core", "artistID"])
    )
    duration_bins_df = releases_df.groupBy("core", "artistID", "slot").agg(
        F.expr("min(duration_ms) AS shortest"),
        F.expr("max(duration_ms) AS longest"),
        F.expr("min(trackID) AS lowest"),
    )
    runs_df = with_run_start(
        duration_bins_df, ["core", "artistID"], "shortest", "longest", str(tolerance_ms)
    )
    run_window = "OVER (PARTITION BY core, artistID, run_start)"
    hubs_df = runs_df.selectExpr(
        "core", "artistID", "slot", f"min(lowest) {run_window} AS hub"
    )
    edges_df = join_on(releases_df, hubs_df, ["core", "artistID", "slot"]).select(
        "trackID", "hub"
    )

    components_df = with_connected_component(
        tracks_df.select("trackID"), "trackID", edges_df, "recordingID"
    )
    release_counts_df = components_df.groupBy("recordingID").agg(
        F.expr("count(*) AS releases")
    )
    return join_on(components_df, release_counts_df, ["recordingID"], "inner")


def infer_genres(catalog: Catalog) -> DataFrame:
    """Return each artist's genre, falling back to the nearest genre in the collaboration graph.

    `source_artistID` is the artist whose main genre is used, and `hops` is the distance to that
    artist in shared tracks.
    """
    artists_df = catalog.artist_info()
    credits_df = catalog.credits()
    genres_df = artists_df.select(
        F.expr("artistID AS source"), main_genre().alias("genre")
    ).dropna()
    collaborations_df = Catalog(catalog.tracks.filter("size(artists) > 1")).credits()
    nearest_df = find_nearest_source(collaborations_df, genres_df.select("source"))
    inferred_df = join_on(nearest_df, genres_df, ["source"], "inner").selectExpr(
        "node AS artistID", "genre", "source AS source_artistID", "hops"
    )
    all_artists_df = (
        artists_df.select("artistID").union(credits_df.select("artistID")).distinct()
    )
    return all_artists_df.join(inferred_df, "artistID", "left")
