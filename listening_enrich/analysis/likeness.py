"""Similarity of artists by shared listeners, listeners by shared artists, and tracks by audio."""

from __future__ import annotations

from pyspark.sql import DataFrame

from listening_enrich.analysis.plays import with_artist
from listening_enrich.functions.sql_text import is_finite
from listening_enrich.matching.catalog import Catalog
from listening_enrich.operators.neighbours import find_nearest_neighbours
from listening_enrich.operators.overlaps import find_top_k_similar_sets
from listening_enrich.operators.similar_sets import find_similar_sets
from listening_enrich.schemas import UNIT_INTERVAL_FEATURES


def get_artist_listeners(history: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the distinct (artistID, personID) pairs in the listening history."""
    return with_artist(history, catalog).select("artistID", "personID").distinct()


def find_related_artists(
    listeners: DataFrame, count: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return the top `count` other artists by listener overlap for each artist.

    `listeners` is the output of `get_artist_listeners`.
    """
    related = find_top_k_similar_sets(
        listeners.select("artistID", "personID"), count, min_shared
    )
    return related.withColumnsRenamed({"id": "artistID", "other_id": "other_artistID"})


def find_similar_listeners(
    listeners: DataFrame, threshold: float = 0.4, miss_rate: float = 1e-3
) -> DataFrame:
    """Return listener pairs whose artist sets have a Jaccard similarity of at least `threshold`.

    `listeners` is the output of `get_artist_listeners`. `miss_rate` bounds the false negative rate
    for pairs exactly at the threshold. Setting it to 0 finds every pair, at a higher cost.
    """
    pairs = find_similar_sets(
        listeners.select("personID", "artistID"), threshold, miss_rate
    )
    return pairs.withColumnsRenamed({"id": "personID", "other_id": "other_personID"})


def find_similar_tracks(features: DataFrame, count: int = 5) -> DataFrame:
    """Find `count` near neighbours of each track by Euclidean distance.

    Only tracks with finite values for all unit-interval features are included.
    """
    valid_features = features.filter(
        " AND ".join(map(is_finite, UNIT_INTERVAL_FEATURES))
    )
    neighbours = find_nearest_neighbours(
        valid_features, "trackID", UNIT_INTERVAL_FEATURES, count
    )
    return neighbours.withColumnsRenamed({"id": "trackID", "other_id": "other_trackID"})
