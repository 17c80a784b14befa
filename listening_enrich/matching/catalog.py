"""A track catalog backed by Spark tables, with lookups implemented as joins."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from listening_enrich.matching.resolve import build_track_index, resolve_with_index
from listening_enrich.operators.codes import with_ordinal_codes
from listening_enrich.operators.joins import join_on
from listening_enrich.schemas import ARTIST_COLUMNS, STORED_FEATURE_NAMES
from listening_enrich.storage.scratch import materialize


@dataclass(frozen=True)
class Catalog:
    """Track, feature and artist tables from any Spark source, each with one row per id.

    Attributes:
        tracks: `track_id`, `title`, `artists` (credits with `artist_id` and `artist_name`, main
            artist first) and `search_rank` (order among hits, lower first).
        features: `track_id` and the audio features. Only required by jobs that use them.
        artists: `artist_id`, `genres` and `popularity`. Only required by jobs that use them.
        index: The top-ranked track for each artist and title, materialized by `prepared`.
    """

    tracks: DataFrame
    features: DataFrame | None = None
    artists: DataFrame | None = None
    index: DataFrame | None = None

    def prepared(self) -> Catalog:
        """Check for duplicate ids and return the catalog with its index materialized for reuse."""
        if self.index is not None:
            return self
        self.require_unique_ids()
        return replace(self, index=materialize(build_track_index(self.tracks)))

    def match(self, pairs: DataFrame) -> DataFrame:
        """Add the match columns to distinct pairs."""
        index = build_track_index(self.tracks) if self.index is None else self.index
        return resolve_with_index(pairs, index).drop("attempt")

    def with_artist_codes(self) -> tuple[Catalog, DataFrame]:
        """Return a catalog with integer-encoded artistIDs in its matches, and the `code` mapping.

        The codes preserve the sort order of the ids and are much cheaper to shuffle.
        """
        codes = with_ordinal_codes(
            self.main_artists().select("artistID").dropna().distinct(), "artistID"
        )
        index = build_track_index(self.tracks) if self.index is None else self.index
        encoded_index = join_on(index, codes, ["artistID"]).drop("artistID")
        return (
            Catalog(
                self.tracks, index=encoded_index.withColumnRenamed("code", "artistID")
            ),
            codes,
        )

    def audio_features(self, matches: DataFrame | None = None) -> DataFrame:
        """Return features by trackID. `matches` is ignored, since the full table is available."""
        if self.features is None:
            raise ValueError(
                "Audio features were asked of a catalog without a features table"
            )
        return rename_feature_columns(self.features)

    def artist_info(self, matches: DataFrame | None = None) -> DataFrame:
        """Return genres and popularity by artistID for all artists. `matches` is ignored."""
        if self.artists is None:
            raise ValueError(
                "Artist attributes were asked of a catalog without an artists table"
            )
        return rename_artist_columns(self.artists)

    def main_artists(self) -> DataFrame:
        """Return each trackID with the artistID of its first credit, or null if it has none."""
        first_credit = "get(artists, 0).artist_id"
        return self.tracks.selectExpr(
            "track_id AS trackID", f"{first_credit} AS artistID"
        )

    def credits(self) -> DataFrame:
        """Return one row per trackID and distinct credited artistID, in any credit position."""
        return self.tracks.selectExpr(
            "track_id AS trackID",
            "explode(array_distinct(artists.artist_id)) AS artistID",
        ).filter("artistID IS NOT NULL")

    def require_unique_ids(self) -> None:
        """Raise `ValueError` if a table has duplicate ids, which would fan out plays in joins."""
        tables = [
            ("tracks", self.tracks, "track_id"),
            ("features", self.features, "track_id"),
            ("artists", self.artists, "artist_id"),
        ]
        id_dfs = [
            table.selectExpr(f"'{name}' AS table", f"{id_column} AS id")
            for name, table, id_column in tables
            if table is not None
        ]
        id_counts = reduce(DataFrame.unionByName, id_dfs).groupBy("table", "id").count()
        duplicate = id_counts.filter("count > 1").first()
        if duplicate is not None:
            raise ValueError(
                f"The {duplicate.table} table holds {duplicate.id!r} more than once"
            )


def rename_feature_columns(df: DataFrame) -> DataFrame:
    """Rename the columns of a stored feature table to their output names."""
    return df.withColumnsRenamed(
        {
            stored_name: output_name
            for output_name, stored_name in STORED_FEATURE_NAMES.items()
        }
    )


def rename_artist_columns(df: DataFrame) -> DataFrame:
    """Select the columns of a stored artist table under their output names."""
    return df.selectExpr("artist_id AS artistID", *ARTIST_COLUMNS)
