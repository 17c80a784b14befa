"""Resolve names using the service's search, which matches more loosely than the catalog join."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listening_enrich.functions.names import search_query, strip_literal
from listening_enrich.matching.resolve import ATTEMPT_REMOVALS, build_search_attempts
from listening_enrich.operators.joins import join_on
from listening_enrich.operators.windows import first_per_group, top_per_group
from listening_enrich.schemas import ERROR, MATCH_COLUMNS, MISSING, PAIR_COLUMNS
from listening_enrich.service.lookup import (
    MAX_CALL_ATTEMPTS,
    Lookup,
    batched_lookup,
    count_entries,
)
from listening_enrich.service.responses import SEARCH, deduplicate_calls, extract_hit
from listening_enrich.storage.scratch import materialize_with_metrics


def build_search_queries(pairs: DataFrame) -> DataFrame:
    """Return one row per pair and `attempt` with its `query_text`, null if either name is null."""
    query = search_query("tried_artist", "tried_title").alias("query_text")
    return build_search_attempts(pairs).select(*pairs.columns, "attempt", query)


def plan_search_requests(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """Return the candidate searches for `pairs`, flagged `stored` if successful in `log`."""
    stored_queries = log.filter("http_status = 200").select("query_text").distinct()
    return (
        build_search_queries(pairs)
        .filter("query_text IS NOT NULL")
        .join(stored_queries.selectExpr("*", "true AS stored"), "query_text", "left")
        .selectExpr(
            *pairs.columns, "attempt", "query_text", "stored IS NOT NULL AS stored"
        )
    )


def resolve_by_search(pairs: DataFrame, search: Lookup) -> DataFrame:
    """Add the match columns to distinct pairs by calling `search`.

    Runs at most one pass of calls per attempt. Each pass covers only pairs whose previous searches
    all returned no hits, and skips queries that were already sent. If a query fails twice, its
    pairs are marked ERROR, with details in `failure`.
    """
    pair_queries, metrics = materialize_with_metrics(
        _with_queries(pairs), F.expr("count(queries[0]) AS due")
    )
    initial_queries = pair_queries.selectExpr("queries[0] AS query_text")
    calls = latest_calls = send_searches(initial_queries, search, metrics["due"])
    pending_steps = _explode_query_steps(pair_queries.filter("size(queries) > 1"))
    for _ in ATTEMPT_REMOVALS[1:]:
        remaining_steps = _get_pending_steps(pending_steps, latest_calls)
        pending_steps, metrics = materialize_with_metrics(
            remaining_steps, F.expr("count_if(is_next) AS due")
        )
        if not metrics["due"]:
            break
        latest_calls = send_searches(
            pending_steps.filter("is_next"), search, metrics["due"]
        )
        calls = calls.union(latest_calls)
    cause_expr = "IF(error IS NULL, NULL, struct(reason, query_text, http_status, error)) AS cause"
    responses = calls.selectExpr(
        "query_text", cause_expr, "200 AS http_status", "response_body"
    )
    attempt = F.array_position(
        _build_attempt_queries(), F.col("cause.query_text")
    ).cast("int")
    matches = _select_matches(pair_queries, extract_hit(responses), "cause")
    return matches.withColumn(
        "failure", F.col("cause").withField("attempt", attempt)
    ).drop("cause")


def resolve_from_log(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """Reproduce the matches of `resolve_by_search` from `log` without calling the service.

    A query's first two logged calls are treated as its initial call and retry. A query that is
    absent from the log counts as failed.
    """
    valid_results = extract_hit(get_first_calls(log)).filter(f"trackID != '{ERROR}'")
    return _select_matches(
        _with_queries(pairs), first_per_group(valid_results, ["query_text"], "call_no")
    )


def get_first_calls(log: DataFrame) -> DataFrame:
    """Return each query's initial call and retry from a search log, numbered by `call_no`."""
    calls = deduplicate_calls(
        log, "query_text", "fetched_at", "http_status", "response_body"
    )
    return top_per_group(
        calls, ["query_text"], "fetched_at, request_id", MAX_CALL_ATTEMPTS, "call_no"
    )


def send_searches(
    queries: DataFrame, search: Lookup, expected_keys: int = 0
) -> DataFrame:
    """Send each distinct query_text and return its `hits` and other `batched_lookup` columns."""
    calls = batched_lookup(
        queries.select("query_text"),
        search,
        SEARCH.batch_size,
        on_error="mark",
        check=partial(count_entries, SEARCH.list_path, first_needs_id=True),
        expected_keys=expected_keys,
    )
    return calls.selectExpr(
        "keys[0] AS query_text", "found AS hits", "* EXCEPT (keys, found)"
    )


def _build_attempt_queries() -> Column:
    """Build an array column containing a pair's search query for each attempt."""
    queries = [
        search_query(*(strip_literal(name, substring) for name in PAIR_COLUMNS))
        for substring in ATTEMPT_REMOVALS
    ]
    return F.array(*queries)


def _with_queries(pairs: DataFrame) -> DataFrame:
    """Add each pair's distinct `queries` in attempt order."""
    return pairs.withColumn("queries", F.array_distinct(_build_attempt_queries()))


def _explode_query_steps(pair_queries: DataFrame) -> DataFrame:
    """Explode each pair's `queries` into rows with `step` and `query_text`."""
    return pair_queries.selectExpr(
        "* EXCEPT (queries)", "posexplode(queries) AS (step, query_text)"
    )


def _get_pending_steps(steps: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the `steps` still pending after `calls`, flagging each pair's first as `is_next`.

    An empty result removes only its own step. A hit or failure also removes the pair's later steps.
    """
    running_window = f"OVER (PARTITION BY {', '.join(PAIR_COLUMNS)} ORDER BY step)"
    return (
        steps.join(
            calls.selectExpr("query_text", "hits <=> 0 AS is_empty"),
            "query_text",
            "left",
        )
        .filter("is_empty IS NOT TRUE")
        .withColumn("is_next", F.expr(f"step = min(step) {running_window}"))
        .withColumn("settled", F.expr(f"any(is_empty IS FALSE) {running_window}"))
        .filter("NOT settled")
        .select(*PAIR_COLUMNS, "step", "query_text", "is_next")
    )


def _select_matches(
    pair_queries: DataFrame, results: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select each pair's first hit or error, or MISSING if all its searches returned no hits."""
    steps = _explode_query_steps(pair_queries)
    step_results = join_on(
        steps,
        results.select("query_text", *MATCH_COLUMNS, *extra_columns),
        ["query_text"],
    )
    return first_per_group(
        step_results, PAIR_COLUMNS, f"trackID <=> '{MISSING}', step"
    ).selectExpr(
        *pair_queries.drop("queries").columns,
        f"coalesce(trackID, '{ERROR}') AS trackID",
        *MATCH_COLUMNS[1:],
        *extra_columns,
    )
