"""Parse live and logged service responses.

A response is a row with `http_status` and `response_body`. It is valid if the status is 200 and the
body is well-formed JSON containing the expected list. List entries are parsed individually, so a
malformed entry does not affect the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listening_enrich.functions.json_text import PARSED_DOCUMENT_SQL, parse_document
from listening_enrich.functions.names import match_status
from listening_enrich.operators.windows import first_per_group
from listening_enrich.schemas import FEATURE_FIELDS, LINK_COLUMNS


@dataclass(frozen=True)
class Endpoint:
    """Batch limit and response schema of a service endpoint.

    Attributes:
        id_column: Column name used for an entry's `id` in tables.
        batch_size: Maximum number of keys the service accepts per call.
        list_path: Path to the entry list within the response body.
        entry_fields: DDL schema of the entry fields to keep, excluding `id`.
    """

    id_column: str
    batch_size: int
    list_path: tuple[str, ...]
    entry_fields: str

    def parse_entry(self, json_expr: str) -> str:
        """Return a SQL expression that parses the JSON entry in `json_expr` into a struct."""
        return f"from_json({json_expr}, 'id string, {self.entry_fields}')"


SEARCH = Endpoint(
    id_column="trackID",
    batch_size=1,
    list_path=("tracks", "items"),
    entry_fields="name string, artists array<struct<id: string, name: string>>",
)
AUDIO_FEATURES = Endpoint(
    id_column="trackID",
    batch_size=100,
    list_path=(),
    entry_fields=", ".join(
        [FEATURE_FIELDS, *(f"{link} string" for link in LINK_COLUMNS)]
    ),
)
ARTISTS = Endpoint(
    id_column="artistID",
    batch_size=50,
    list_path=("artists",),
    entry_fields="genres array<string>, popularity int",
)

NEWEST_FIRST = "fetched_at DESC, request_id DESC, entry_no"


def with_entries(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Replace status and body with `entries`: an array of JSON strings, or null if invalid."""
    body_schema = "array<string>"
    for field in reversed(endpoint.list_path):
        body_schema = f"struct<{field}: {body_schema}>"
    passthrough_columns = [
        name
        for name in responses.columns
        if name not in ("http_status", "response_body")
    ]
    entries_expr = ".".join([PARSED_DOCUMENT_SQL, *endpoint.list_path])
    return (
        responses.selectExpr(
            *passthrough_columns, "IF(http_status = 200, response_body, NULL) AS body"
        )
        .select(*passthrough_columns, parse_document("body", body_schema))
        .selectExpr(*passthrough_columns, f"{entries_expr} AS entries")
    )


def deduplicate_calls(log: DataFrame, *columns: str) -> DataFrame:
    """Select distinct `request_id` and `columns`, since the log may contain exact duplicates."""
    return log.select("request_id", *columns).distinct()


def flatten_responses(log: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Flatten a call log's valid responses into one typed row per entry with a non-null id.

    `entry_no` is the entry's 1-based position in its list, counting empty entries.
    """
    calls = deduplicate_calls(log, "fetched_at", "http_status", "response_body")
    return (
        with_entries(calls.filter("http_status = 200"), endpoint)
        .selectExpr("request_id", "fetched_at", "posexplode(entries) AS (place, entry)")
        .selectExpr(
            "request_id",
            "place + 1 AS entry_no",
            "fetched_at",
            f"inline(array({endpoint.parse_entry('entry')}))",
        )
        .filter("id IS NOT NULL")
        .withColumnRenamed("id", endpoint.id_column)
    )


def get_latest_entries(log: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the latest `flatten_responses` row for each id."""
    return first_per_group(
        flatten_responses(log, endpoint), [endpoint.id_column], NEWEST_FIRST
    )


def extract_hit(responses: DataFrame) -> DataFrame:
    """Replace each search response with its `hits` count and the first hit's match columns.

    An empty list maps to MISSING. An invalid response, or a first hit with no id, maps to ERROR.
    """
    parsed = with_entries(responses, SEARCH)
    first_hits = parsed.selectExpr(
        "*", f"inline(array({SEARCH.parse_entry('get(entries, 0)')}))"
    )
    is_error = F.expr("id IS NULL AND NOT (array_size(entries) <=> 0)")
    return first_hits.withColumn("trackID", match_status("id", is_error)).selectExpr(
        *parsed.drop("entries").columns,
        "array_size(entries) AS hits",
        "trackID",
        "IF(id IS NULL, NULL, get(artists, 0).name) AS returned_artist",
        "IF(id IS NULL, NULL, get(artists, 0).id) AS artistID",
        "IF(id IS NULL, NULL, name) AS returned_track",
    )
