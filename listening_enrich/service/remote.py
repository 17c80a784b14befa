"""Track sources that fetch matches, features and artist attributes from the catalog service."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.functions.sql_text import evaluate_once
from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.enrich import TrackSource
from listening_enrich.matching.resolve import filter_matched
from listening_enrich.operators.joins import join_on
from listening_enrich.schemas import MISSING
from listening_enrich.service.lookup import Lookup, batched_lookup, count_entries
from listening_enrich.service.responses import (
    ARTISTS,
    AUDIO_FEATURES,
    Endpoint,
    with_entries,
)
from listening_enrich.service.search import resolve_by_search
from listening_enrich.storage.scratch import materialize


@dataclass(frozen=True)
class Service:
    """A drop-in replacement for `Catalog` backed by three lookups, each required only if used.

    `extra_features` declares additional feature response fields to keep, such as ``"mood string"``.
    """

    search: Lookup | None = None
    features: Lookup | None = None
    artists: Lookup | None = None
    extra_features: str = ""

    def keeping_answers(self, folder: str) -> Service:
        """Return a copy in which each lookup caches its responses in a subfolder of `folder`."""
        lookups = {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, Lookup)
        }
        for name, lookup in lookups.items():
            lookups[name] = replace(lookup, answers_folder=f"{folder}/{name}")
        return replace(self, **lookups)

    def prepared(self) -> Service:
        """Return self, since a service needs no preparation."""
        return self

    def match(self, pairs: DataFrame) -> DataFrame:
        """Add the match columns to distinct pairs, with `failure` details for failed searches."""
        if self.search is None:
            raise ValueError("Names were given to a service without a search lookup")
        return materialize(resolve_by_search(pairs, self.search))

    def audio_features(self, matches: DataFrame) -> DataFrame:
        """Fetch audio features by trackID for the matched tracks."""
        if self.features is None:
            raise ValueError(
                "Audio features were asked of a service without a features lookup"
            )
        fields = ", ".join(
            filter(None, [AUDIO_FEATURES.entry_fields, self.extra_features])
        )
        return _get_found_entries(
            fetch_by_id(
                matches, self.features, replace(AUDIO_FEATURES, entry_fields=fields)
            )
        )

    def artist_info(self, matches: DataFrame) -> DataFrame:
        """Fetch genres and popularity by artistID for the matched artists."""
        if self.artists is None:
            raise ValueError(
                "Artist attributes were asked of a service without an artists lookup"
            )
        return _get_found_entries(fetch_by_id(matches, self.artists, ARTISTS))


@dataclass(frozen=True)
class _CatalogWithServiceFallback:
    catalog: Catalog
    service: Service

    def keeping_answers(self, folder: str) -> TrackSource:
        """Return a copy whose service caches its responses in `folder`."""
        return replace(self, service=self.service.keeping_answers(folder))

    def prepared(self) -> TrackSource:
        """Return a copy with the catalog prepared."""
        return replace(self, catalog=self.catalog.prepared())


class CatalogFirst(_CatalogWithServiceFallback):
    """A source that reads the catalog first and calls the service only for missing data."""

    def match(self, pairs: DataFrame) -> DataFrame:
        """Add the match columns to distinct pairs."""
        catalog_matches = materialize(self.catalog.match(pairs))
        missing_pairs = catalog_matches.filter(f"trackID = '{MISSING}'").select(
            *pairs.columns
        )
        resolved = catalog_matches.filter(f"trackID != '{MISSING}'")
        return resolved.unionByName(
            self.service.match(missing_pairs), allowMissingColumns=True
        )

    def audio_features(self, matches: DataFrame) -> DataFrame:
        """Return audio features by trackID."""
        catalog_features = self.catalog.audio_features()
        fetched_features = self.service.audio_features(
            _exclude_known_ids(matches, catalog_features, "trackID")
        )
        return catalog_features.unionByName(fetched_features, allowMissingColumns=True)

    def artist_info(self, matches: DataFrame) -> DataFrame:
        """Return genres and popularity by artistID."""
        catalog_artists = self.catalog.artist_info()
        return catalog_artists.unionByName(
            self.service.artist_info(
                _exclude_known_ids(matches, catalog_artists, "artistID")
            )
        )


class LocalSearch(_CatalogWithServiceFallback):
    """A source that resolves names in a catalog and fetches features and artist data remotely."""

    def match(self, pairs: DataFrame) -> DataFrame:
        """Add the match columns to distinct pairs."""
        return materialize(self.catalog.match(pairs))

    def audio_features(self, matches: DataFrame) -> DataFrame:
        """Fetch audio features by trackID for the matched tracks."""
        return self.service.audio_features(matches)

    def artist_info(self, matches: DataFrame) -> DataFrame:
        """Fetch genres and popularity by artistID for the matched artists."""
        return self.service.artist_info(matches)


def fetch_by_id(matches: DataFrame, lookup: Lookup, endpoint: Endpoint) -> DataFrame:
    """Call a batch endpoint for the distinct ids in `matches`, skipping sentinel values and nulls.

    Returns exactly one row per id, even if the service omits or duplicates entries: a `found` flag,
    the endpoint's fields, the `batch` id and that batch's number of `calls`. A truncated response
    counts as a failed call, and a batch that fails twice fails the job.
    """
    ids = filter_matched(matches).select(endpoint.id_column)
    validate_body = partial(count_entries, endpoint.list_path)
    responses = batched_lookup(ids, lookup, endpoint.batch_size, check=validate_body)
    parse_expr = f"transform(entries, entry -> {endpoint.parse_entry('entry')})"
    matching_entry_expr = "get(parsed, int(array_position(parsed.id, key)) - 1)"
    return (
        with_entries(responses.withColumn("http_status", F.lit(200)), endpoint)
        .selectExpr("*", f"{evaluate_once(parse_expr)} AS parsed")
        .selectExpr("batch", "calls", "parsed", "explode(keys) AS key")
        .selectExpr(
            "batch",
            "calls",
            f"key AS {endpoint.id_column}",
            f"{matching_entry_expr} AS entry",
        )
        .selectExpr(
            endpoint.id_column,
            "entry IS NOT NULL AS found",
            "entry.*",
            "batch",
            "calls",
        )
        .drop("id")
    )


def _get_found_entries(fetched: DataFrame) -> DataFrame:
    return fetched.filter("found").drop("found", "batch", "calls")


def _exclude_known_ids(
    matches: DataFrame, catalog_table: DataFrame, id_column: str
) -> DataFrame:
    return join_on(matches, catalog_table.select(id_column), [id_column], "anti")
