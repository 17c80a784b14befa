"""Lookups that replay responses from stored tables to reproduce a run offline.

Stored responses are joined to the keys and passed to each task as its requests, so replay scales
to tables of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.matching.catalog import Catalog
from listening_enrich.service.lookup import CallFailed, Lookup
from listening_enrich.service.remote import Service
from listening_enrich.service.responses import (
    ARTISTS,
    AUDIO_FEATURES,
    Endpoint,
    get_latest_entries,
)
from listening_enrich.service.search import get_first_calls
from listening_enrich.session import register_pickle_by_value
from listening_enrich.storage.scratch import materialize

register_pickle_by_value(__name__)


def build_replay_service(search_log: DataFrame, catalog: Catalog) -> Service:
    """Build a service that replays `search_log` and serves features and artists from `catalog`."""
    return Service(
        search=build_replay_search(search_log),
        features=build_table_lookup(catalog.audio_features(), "trackID"),
        artists=build_table_lookup(catalog.artist_info(), "artistID"),
    )


def build_service_from_logs(
    search_log: DataFrame, feature_log: DataFrame, artist_log: DataFrame
) -> Service:
    """Build a service from three call logs, using the latest logged entry for each id."""

    def build_latest_lookup(log: DataFrame, endpoint: Endpoint) -> Lookup:
        entries = get_latest_entries(log, endpoint).drop(
            "request_id", "entry_no", "fetched_at"
        )
        return build_table_lookup(entries, endpoint.id_column)

    return Service(
        build_replay_search(search_log),
        build_latest_lookup(feature_log, AUDIO_FEATURES),
        build_latest_lookup(artist_log, ARTISTS),
    )


def build_replay_search(log: DataFrame) -> Lookup:
    """Build a search lookup that replays each query's logged calls in order, including failures."""
    ordered_calls_expr = "sort_array(collect_list(struct(call_no, http_status, response_body))) AS request"
    calls = materialize(
        get_first_calls(log)
        .groupBy(F.expr("query_text AS key"))
        .agg(F.expr(ordered_calls_expr))
    )
    return Lookup(
        lambda: _replay_next_call, requests=lambda keys: keys.join(calls, "key", "left")
    )


def build_table_lookup(table: DataFrame, id_column: str) -> Lookup:
    """Build a batch lookup that returns each id's row from `table`, or null for unknown ids."""
    entries = table.withColumnRenamed(id_column, "id").selectExpr(
        "id AS key", "struct(*) AS entry"
    )

    def build_requests(keys: DataFrame) -> DataFrame:
        # JSON is several times larger than the source row, so serialize only the requested rows.
        return keys.join(entries, "key", "left").selectExpr(
            "key", "to_json(entry) AS request"
        )

    client = _format_artists_response if id_column == "artistID" else _format_json_array
    return Lookup(lambda: client, requests=build_requests)


def _replay_next_call(calls: list[dict] | None) -> str:
    if not calls:
        raise LookupError("No call was logged for this query")
    call = calls.pop(0) if len(calls) > 1 else calls[0]
    if call["http_status"] is None:
        raise TimeoutError("The logged call got no response")
    if call["http_status"] != 200:
        raise CallFailed(call["http_status"])
    return call["response_body"]


def _format_json_array(entries: list[str | None]) -> str:
    return "[" + ",".join(entry or "null" for entry in entries) + "]"


def _format_artists_response(entries: list[str | None]) -> str:
    return '{"artists":' + _format_json_array(entries) + "}"
