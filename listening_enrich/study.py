"""Schemas and readers for the listening study's Parquet tables, used by the named queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from listening_enrich.matching.catalog import Catalog
from listening_enrich.schemas import FEATURE_TYPES, LINK_COLUMNS, STORED_FEATURE_NAMES
from listening_enrich.session import tune_session

_CALL_LOG_FIELDS = (
    "request_id bigint, fetched_at timestamp_ntz, http_status int, response_body string"
)
_STORED_FEATURE_TYPES = {
    "trackID": "string",
    **FEATURE_TYPES,
    **dict.fromkeys(LINK_COLUMNS, "string"),
}

TABLE_SCHEMAS = {
    "plays": (
        "person_id string, end_time string, artist_name string, track_name string,"
        " ms_played bigint, received_at timestamp_ntz"
    ),
    "history_files": "file_name string, modified_at timestamp_ntz, file_text string",
    "output_files": "file_name string, size_bytes bigint, modified_at timestamp_ntz",
    "output_texts": "file_name string, file_text string",
    "catalog_tracks": (
        "track_id string, title string,"
        " artists array<struct<artist_id: string, artist_name: string>>, search_rank int"
    ),
    "audio_features": ", ".join(
        f"{STORED_FEATURE_NAMES.get(name, name)} {dtype}"
        for name, dtype in _STORED_FEATURE_TYPES.items()
    ),
    "catalog_artists": "artist_id string, genres array<string>, popularity int",
    "search_responses": f"query_text string, {_CALL_LOG_FIELDS}",
    "feature_responses": f"track_ids array<string>, {_CALL_LOG_FIELDS}",
    "artist_responses": f"artist_ids array<string>, {_CALL_LOG_FIELDS}",
    "match_reviews": (
        "review_id bigint, artist_name string, track_name string, track_id string, is_match boolean"
    ),
}


class Study:
    """A dataset folder containing ``<table>.parquet`` for each table in `TABLE_SCHEMAS`."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = tune_session(spark)
        self._data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a table with its stored column names."""
        path = f"{self._data_dir}/{name}.parquet"
        return self._spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)

    @cached_property
    def plays(self) -> DataFrame:
        """The plays table, with columns renamed to match the export and output schemas."""
        return self.table("plays").selectExpr(
            "end_time AS endTime",
            "artist_name AS artistName",
            "track_name AS trackName",
            "ms_played AS msPlayed",
            "person_id AS personID",
            "received_at",
        )

    def catalog(self, *, features: bool = False, artists: bool = False) -> Catalog:
        """Return the track catalog, optionally including the audio feature and artist tables."""
        return Catalog(
            tracks=self.table("catalog_tracks"),
            features=self.table("audio_features") if features else None,
            artists=self.table("catalog_artists") if artists else None,
        )
