"""Test API calls against a fake service with simulated responses and failures."""

import json
import time
from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from listening_enrich import (
    CallFailed,
    CatalogFirst,
    FolderJob,
    Lookup,
    Service,
    hydrate,
)
from listening_enrich.service import lookup, queries
from listening_enrich.service.lookup import batched_lookup
from listening_enrich.service.replay import build_table_lookup
from listening_enrich.service.responses import ARTISTS, extract_hit, flatten_responses
from listening_enrich.service.search import resolve_by_search
from listening_enrich.study import TABLE_SCHEMAS
from tests.helpers import (
    PAIR_SCHEMA,
    export,
    make_df,
    history,
    get_physical_plan,
    play,
    collect_sorted_rows,
    shuffle_count,
    get_study_dir,
    write_folder,
)


def hits(*items):
    return json.dumps({"tracks": {"items": list(items)}})


def make_search_result(track_id, artist_id=None):
    artists = [{"id": artist_id, "name": "Ada"}] if artist_id else []
    return {"id": track_id, "name": "Title", "artists": artists}


def make_logged_lookup(log_path, handler, parallel_calls=1):
    """Build a lookup that logs requests to a file.

    `handler` receives the request and the call count for the current connection.
    """

    def connect():
        requests = []

        def call(request):
            with open(log_path, "a") as file:
                file.write(json.dumps(request) + "\n")
            requests.append(request)
            return handler(request, len(requests))

        return call

    return Lookup(connect, parallel_calls)


def read_logged_calls(log_path):
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def make_fake_service(log_dir, responses):
    def fetch_features(ids, _):
        return [
            None,
            {},
            *({"id": i, "valence": 0.5, "uri": "u"} for i in ids * 2 if i != "t3"),
        ]

    def fetch_artists(ids, _):
        return {"artists": [{"id": i, "popularity": 9} for i in ids]}

    return Service(
        search=make_logged_lookup(
            log_dir / "search", lambda query, _: responses[query], parallel_calls=2
        ),
        features=make_logged_lookup(log_dir / "features", fetch_features),
        artists=make_logged_lookup(log_dir / "artists", fetch_artists),
    )


def test_hydrate_avoids_unnecessary_and_duplicate_calls(spark, tmp_path):
    responses = {
        "artist:Ada track:Its": hits(
            make_search_result("t1", "a1"), make_search_result("t9", "a9")
        ),
        "artist:Ada track:It's": hits(),
        "artist:Ada track:A - B's": hits(),
        "artist:Ada track:A - Bs": hits(),
        "artist:Ada track:A B's": hits(make_search_result("t3")),
        "artist:Ada track:Found's": hits(make_search_result("t1", "a1")),
        "artist:Ada track:None": hits(),
        "artist:Ada track:Cut's": '{"tracks": {"items": [',
    }
    titles = [
        "Its",
        "Its",
        "It's",
        "A - B's",
        "Found's",
        "None",
        "Cut's",
        "Refused",
        None,
    ]
    plays = history(
        spark, *(play("Ada", title, person=f"P{i}") for i, title in enumerate(titles))
    )
    enriched = hydrate(plays, make_fake_service(tmp_path, responses), return_all=True)

    assert enriched.count() == 9 and len(enriched.columns) == 25
    rows = collect_sorted_rows(enriched, "personID", "trackID", "valence", "popularity")
    assert [row[1:] for row in rows] == [
        *[("t1", 0.5, 9)] * 3,
        ("t3", None, None),
        ("t1", 0.5, 9),
        ("MISSING", None, None),
        *[("ERROR", None, None)] * 3,
    ]
    retried = ["artist:Ada track:Cut's", *["artist:Ada track:Refused"] * 2]
    assert Counter(read_logged_calls(tmp_path / "search")) == Counter(
        [*responses, *retried]
    )
    assert read_logged_calls(tmp_path / "features") == [["t1", "t3"]]
    assert read_logged_calls(tmp_path / "artists") == [["a1"]]


def test_catalog_first_calls_service_only_for_catalog_misses(spark, tmp_path, catalog):
    service = make_fake_service(
        tmp_path, {"artist:Zed track:New": hits(make_search_result("t8", "id-Ada"))}
    )
    plays = history(
        spark, play("Ada", "Harbor"), play("Cy", "Moss Live"), play("Zed", "New")
    )
    enriched = hydrate(plays, CatalogFirst(catalog, service), return_all=True)
    assert collect_sorted_rows(enriched, "trackID", "valence", "popularity") == [
        ("t1", 0.25, 70),
        ("t4", 0.5, 9),
        ("t8", 0.5, 70),
    ]
    assert [
        read_logged_calls(tmp_path / name) for name in ("search", "features", "artists")
    ] == [
        ["artist:Zed track:New"],
        [["t4", "t8"]],
        [["id-Cy"]],
    ]


def test_batch_size_is_100_for_tracks_and_50_for_artists(spark, tmp_path):
    responses = {
        f"artist:Ada track:{i}": hits(make_search_result(f"t{i}", f"a{i % 51}"))
        for i in range(101)
    }
    uploads = {
        "P1_History_music_0.json": export(*(("Ada", str(i)) for i in range(101)))
    }
    write_folder(tmp_path / "in", uploads)
    service = make_fake_service(tmp_path, responses)
    FolderJob(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), service, return_all=True
    ).run()
    assert (tmp_path / "out" / "P1_hydrated.tsv").read_text().count("\n") == 102
    assert [len(ids) for ids in read_logged_calls(tmp_path / "features")] == [100, 1]
    assert [len(ids) for ids in read_logged_calls(tmp_path / "artists")] == [50, 1]


def test_each_partition_gets_keys_and_at_most_one_partial_batch(spark):
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = spark.range(500).selectExpr("string(id)")
    batches = collect_sorted_rows(
        batched_lookup(keys, Lookup(lambda: list, num_partitions), 10), "batch", "keys"
    )
    assert len({batch_id.split("-")[0] for batch_id, _ in batches}) == num_partitions
    assert sum(len(batch) < 10 for _, batch in batches) <= num_partitions


def test_retry_refreshes_expired_credentials(spark, tmp_path):
    def expire_after_two_calls(ids, call_count):
        if call_count > 2:
            raise PermissionError("expired")
        return ids

    keys = spark.range(10).selectExpr("string(id)")
    batches = batched_lookup(
        keys, make_logged_lookup(tmp_path / "log", expire_after_two_calls), 2
    )
    assert [
        call_count for _, call_count in collect_sorted_rows(batches, "batch", "calls")
    ] == [1, 1, 2, 1, 2]
    assert len(read_logged_calls(tmp_path / "log")) == 7


def test_failed_retry_raises_or_marks_batch_as_failed(spark, tmp_path):
    keys = spark.range(1).selectExpr("'a'")
    failing_lookup = make_logged_lookup(tmp_path / "log", lambda *_: 1 / 0)
    failed_batch = batched_lookup(keys, failing_lookup, 2, on_error="mark").first()
    assert (failed_batch.calls, failed_batch.response_body) == (
        2,
        None,
    ) and "ZeroDivision" in failed_batch.error
    with pytest.raises(Exception, match="failed 2 times"):
        batched_lookup(keys, failing_lookup, 2)
    with pytest.raises(Exception, match="ZeroDivision"):
        batched_lookup(keys, Lookup(lambda: 1 / 0), 2, on_error="mark")


def test_interrupted_lookup_resumes_without_repeating_successful_calls(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "BATCHES_PER_WAVE", 4)
    keys = spark.range(10, 53).selectExpr("string(id)")

    def run_lookup(log_name, handler, requested_keys=keys):
        resumable = replace(
            make_logged_lookup(tmp_path / log_name, handler, 2),
            answers_folder=f"{tmp_path}/kept",
        )
        return [
            batch
            for (batch,) in collect_sorted_rows(
                batched_lookup(requested_keys, resumable, 2), "keys"
            )
        ]

    with pytest.raises(RuntimeError, match="failed 2 times"):
        run_lookup("first", lambda ids, _: 1 / 0 if "35" in ids else ids)
    batches = run_lookup("second", lambda ids, _: ids)
    successful_calls = [
        ids for ids in read_logged_calls(tmp_path / "first") if "35" not in ids
    ]
    assert (
        len(successful_calls) > 8
        and sorted(successful_calls + read_logged_calls(tmp_path / "second")) == batches
    )
    assert sorted(sum(batches, [])) == [str(n) for n in range(10, 53)]
    assert run_lookup("third", None, keys.filter("id = 35")) == [["35"]]


def test_chunked_search_builds_requests_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookup, "BATCHES_PER_WAVE", 5)
    source_df = spark.range(5000).selectExpr(
        "'artist:Ada track:' || id AS key", "id AS request"
    )
    source_df.write.parquet(str(tmp_path / "table"))
    requests_df = spark.read.parquet(str(tmp_path / "table"))
    search = replace(
        make_logged_lookup(
            tmp_path / "log",
            lambda number, _: hits(make_search_result(f"t{number}")),
            2,
        ),
        requests=lambda keys: keys.join(requests_df, "key", "left"),
        answers_folder=str(tmp_path / "kept"),
    )
    pairs = make_df(spark, PAIR_SCHEMA, [("Ada", str(n)) for n in range(25)])
    with shuffle_count(spark, tmp_path / "events") as metrics:
        matches = collect_sorted_rows(
            resolve_by_search(pairs, search), "trackName", "trackID"
        )
    assert matches == sorted((str(n), f"t{n}") for n in range(25))
    assert (
        collect_sorted_rows(resolve_by_search(pairs, search), "trackName", "trackID")
        == matches
    )
    assert sorted(read_logged_calls(tmp_path / "log")) == list(range(25))
    assert 5000 <= metrics["read"] < 2 * 5000


def test_later_fallbacks_read_only_unresolved_pairs(spark, tmp_path):
    search = make_logged_lookup(
        tmp_path / "log",
        lambda query, _: hits() if "-" in query else hits(make_search_result("t1")),
    )
    pairs = make_df(
        spark, PAIR_SCHEMA, [("Ada", "A - B's"), *(("Ada", str(n)) for n in range(999))]
    )
    with shuffle_count(spark, tmp_path / "events") as metrics:
        matches = resolve_by_search(pairs, search)
    assert collect_sorted_rows(matches, "trackID") == [("t1",)] * 1000
    assert 0 < metrics["read"] < 3.1 * 1000


def test_fallbacks_reuse_responses_across_distinct_and_duplicate_pairs(
    spark, tmp_path, monkeypatch
):
    responses = {
        "A - B's": hits(),
        "A - Bs": hits(),
        "A B's": hits(make_search_result("t1")),
        "A Bs": hits(),
    }
    responses |= {
        "C - D's": hits(),
        "C - Ds": "{",
        "E - F's": hits(),
        "E - Fs": hits(make_search_result("t2")),
    }
    responses |= {"E F's": hits(make_search_result("t3")), "'": hits(), "": hits()}
    search = make_logged_lookup(
        tmp_path / "log", lambda query, _: responses[query.rpartition(":")[2]]
    )
    expected = {
        "A - B's": "t1",
        "A - Bs": "MISSING",
        "C - D's": "ERROR",
        "C - Ds": "ERROR",
    }
    expected |= {"E - F's": "t2", "E F's": "t3", "'": "MISSING", None: "ERROR"}
    pairs = make_df(spark, PAIR_SCHEMA, [("Ada", title) for title in expected] * 2)
    monkeypatch.setattr(lookup, "BATCHES_PER_WAVE", 7)

    matches = collect_sorted_rows(
        resolve_by_search(pairs, search), "trackName", "trackID"
    )
    assert Counter(matches) == Counter(expected.items())
    null_name_matches = resolve_by_search(pairs.filter("trackName IS NULL"), search)
    assert collect_sorted_rows(null_name_matches, "trackID") == [("ERROR",)]
    assert resolve_by_search(pairs.limit(0), search).isEmpty()
    requested_titles = [
        query.rpartition(":")[2] for query in read_logged_calls(tmp_path / "log")
    ]
    assert Counter(requested_titles) == Counter([*responses, "C - Ds"])


def test_retry_respects_retry_after_or_default_delay(spark, tmp_path):
    def raise_rate_limit(key, _):
        with open(tmp_path / key, "a") as timestamp_log:
            timestamp_log.write(f"{time.time()} ")
        raise CallFailed(429, retry_after=0.6 if key == "told" else None)

    keys = make_df(spark, "key string", [("told",), ("untold",)])
    backoff_lookup = replace(
        make_logged_lookup(tmp_path / "log", raise_rate_limit), retry_wait=0.3
    )
    batched_lookup(keys, backoff_lookup, 1, on_error="mark")
    for key, seconds in {"told": 0.6, "untold": 0.3}.items():
        first_call_time, retry_time = map(float, (tmp_path / key).read_text().split())
        assert retry_time - first_call_time >= seconds


def test_job_reports_search_failure_reasons_and_preserves_extra_fields(spark, tmp_path):
    failures = {"Its": CallFailed(429), "Late": TimeoutError(), "Lost": OSError()}
    responses = {"It's": hits(), "Cut": "{", "Found": hits(make_search_result("t1"))}

    def search(query, _):
        if (title := query.rpartition(":")[2]) in failures:
            raise failures[title]
        return responses[title]

    features = make_logged_lookup(
        tmp_path / "features", lambda ids, _: [{"id": "t1", "mood": "calm"}]
    )
    service = Service(
        make_logged_lookup(tmp_path / "search", search),
        features,
        extra_features="mood string",
    )
    upload = export(*(("Ada", title) for title in ["Late", "Lost", *responses, None]))
    upload = upload.replace('"msPlayed"', '"platform": "tv", "msPlayed"')
    write_folder(tmp_path / "in", {"P1_History_music_0.json": upload})
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    job = FolderJob(
        spark, *folders, service, audio_features=True, extra_fields="platform string"
    )
    report = job.run()
    assert collect_sorted_rows(
        report.errors, "trackName", "reason", "attempt", "http_status"
    ) == [
        (None, "null_name", None, None),
        ("Cut", "bad_response", 1, 200),
        ("It's", "rate_limit", 2, 429),
        ("Late", "timeout", 1, None),
        ("Lost", "no_answer", 1, None),
    ]
    assert collect_sorted_rows(report.summary()) == [
        ("P1", "written", 6, 6, 1, 0, 5, 4)
    ]
    assert collect_sorted_rows(
        report.plays.filter("trackID = 't1'"), "platform", "mood"
    ) == [("tv", "calm")]


def test_replayed_service_supplies_features_missing_from_table(spark):
    tracks = queries.enrich_catalog_first(spark, get_study_dir("sf0.01"))
    features = spark.read.parquet(f"{get_study_dir('sf0.01')}/audio_features.parquet")
    unmatched_tracks = tracks.join(
        features, tracks.trackID == features.track_id, "anti"
    )
    assert not unmatched_tracks.filter("valence IS NOT NULL").isEmpty()


def test_extract_hit_handles_valid_and_invalid_responses(spark):
    null_fields = (None, None, None)
    cases = [
        (
            200,
            hits(make_search_result("t1", "a1"), 7, "odd", {"artists": 1}),
            (4, "t1", "Ada", "a1", "Title"),
        ),
        (200, hits(make_search_result("t1")), (1, "t1", None, None, "Title")),
        (200, hits(), (0, "MISSING", *null_fields)),
        (200, hits(None, make_search_result("t1")), (2, "ERROR", *null_fields)),
        (200, hits(make_search_result(None, "a1")), (1, "ERROR", *null_fields)),
        (200, hits(make_search_result("t1"))[:-1], (None, "ERROR", *null_fields)),
        (200, f"[{hits(make_search_result('t1'))}]", (None, "ERROR", *null_fields)),
        (200, '{"tracks": {"items": {"id": "t1"}}}', (None, "ERROR", *null_fields)),
        (200, None, (None, "ERROR", *null_fields)),
        (429, hits(make_search_result("t1")), (None, "ERROR", *null_fields)),
        (None, hits(make_search_result("t1")), (None, "ERROR", *null_fields)),
    ]
    responses = [(i, status, body) for i, (status, body, _) in enumerate(cases)]
    actual = extract_hit(
        make_df(spark, "n int, http_status int, response_body string", responses)
    )
    assert [row[1:] for row in collect_sorted_rows(actual)] == [
        expected for _, _, expected in cases
    ]


def test_flatten_responses_preserves_entry_positions_and_deduplicates_calls(spark):
    body = '{"artists": [null, {}, {"id": "a", "genres": ["x", null, "x"], "name": "Ada"}]}'
    call = {"request_id": 1, "fetched_at": datetime(2024, 1, 1), "http_status": 200}
    calls = [{**call, "response_body": body}] * 2
    calls.append({**call, "request_id": 2, "response_body": body[:-1]})
    entries = flatten_responses(
        make_df(spark, TABLE_SCHEMAS["artist_responses"], calls), ARTISTS
    )
    assert collect_sorted_rows(entries) == [
        (1, 3, datetime(2024, 1, 1), "a", ["x", None, "x"], None)
    ]


def test_table_lookup_serializes_only_requested_rows(spark):
    table = spark.range(100).selectExpr(
        "'t' || id AS trackID", "id AS key", "int(NULL) AS mode"
    )
    keys = make_df(spark, "key string", [("t7",), ("x",)])
    requests = build_table_lookup(table, "trackID").requests(keys)
    after_join, before_join = get_physical_plan(requests).lower().split("join", 1)
    assert "json" in after_join and "json" not in before_join
    assert collect_sorted_rows(requests) == [("t7", '{"id":"t7","key":7}'), ("x", None)]
