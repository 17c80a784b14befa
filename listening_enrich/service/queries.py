"""Service lookups on a study's tables, replayed from its call logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listening_enrich.matching.enrich import enrich_tracks, get_error_reasons, hydrate
from listening_enrich.matching.resolve import count_pairs, get_distinct_pairs
from listening_enrich.service import planning, responses, search
from listening_enrich.service.remote import CatalogFirst, Service
from listening_enrich.service.replay import (
    build_service_from_logs,
    build_replay_search,
    build_replay_service,
)
from listening_enrich.study import Study


def hydrate_from_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every play using search, feature and artist calls."""
    study = Study(spark, data_dir)
    catalog = study.catalog(features=True, artists=True)
    service = build_replay_service(study.table("search_responses"), catalog)
    return hydrate(study.plays.drop("received_at"), service, return_all=True)


def enrich_catalog_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every distinct pair from the catalog, falling back to the service for missing data."""
    study = Study(spark, data_dir)
    catalog = study.catalog(features=True, artists=True)
    logs = (
        study.table(f"{endpoint}_responses")
        for endpoint in ("search", "feature", "artist")
    )
    return enrich_tracks(
        study.plays,
        CatalogFirst(catalog, build_service_from_logs(*logs)),
        return_all=True,
    )


def resolve_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every distinct pair using search calls, with fallbacks and retries."""
    study = Study(spark, data_dir)
    service = Service(search=build_replay_search(study.table("search_responses")))
    return enrich_tracks(study.plays, service, report=True)


def search_error_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ERROR pair's failure reason: a null name, rate limit, outage or bad response."""
    study = Study(spark, data_dir)
    lookup = build_replay_search(study.table("search_responses"))
    matches = search.resolve_by_search(count_pairs(study.plays, persons=True), lookup)
    return get_error_reasons(matches).drop("error")


def search_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every candidate search query and report its call count and whether it failed."""
    study = Study(spark, data_dir)
    queries = search.build_search_queries(get_distinct_pairs(study.plays))
    calls = search.send_searches(
        queries, build_replay_search(study.table("search_responses"))
    )
    return calls.selectExpr("query_text", "calls", "error IS NOT NULL AS failed")


def search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate search queries for each pair with non-null artist and track names."""
    return search.build_search_queries(
        get_distinct_pairs(Study(spark, data_dir).plays).dropna()
    )


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's candidate searches, flagging those with a stored response."""
    study = Study(spark, data_dir)
    return search.plan_search_requests(
        get_distinct_pairs(study.plays), study.table("search_responses")
    )


def extract_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first hit from every logged search call."""
    log = Study(spark, data_dir).table("search_responses")
    calls = responses.deduplicate_calls(
        log, "query_text", "http_status", "response_body"
    )
    return responses.extract_hit(calls)


def flatten_search_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the logged search responses into one typed row per hit."""
    log = Study(spark, data_dir).table("search_responses")
    return responses.flatten_responses(log, responses.SEARCH).selectExpr(
        "* EXCEPT (artists)", "artists.id AS artist_ids", "artists.name AS artist_names"
    )


def flatten_feature_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the logged feature responses into one typed row per track."""
    log = Study(spark, data_dir).table("feature_responses")
    return responses.flatten_responses(log, responses.AUDIO_FEATURES)


def flatten_artist_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the logged artist responses into one typed row per artist."""
    log = Study(spark, data_dir).table("artist_responses")
    return responses.flatten_responses(log, responses.ARTISTS)


def lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track and artist ids the plays require, and whether each is in the catalog."""
    study = Study(spark, data_dir)
    return planning.get_lookup_ids(
        study.plays, study.catalog(features=True, artists=True)
    )


def lookup_call_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the service calls required per person and deduplicated across the study."""
    study = Study(spark, data_dir)
    return planning.compute_call_budget(study.plays, study.catalog())


def approx_lookup_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct pair counts by ingestion month."""
    return planning.estimate_lookup_volume(Study(spark, data_dir).plays)
