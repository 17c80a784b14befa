"""Parallel, batched key lookups through a user-supplied client, with one retry per call."""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import KW_ONLY, dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from listening_enrich.session import register_pickle_by_value
from listening_enrich.sources.stored_table import StoredTable
from listening_enrich.storage.scratch import new_scratch_folder

register_pickle_by_value(__name__)

# The initial call plus one retry.
MAX_CALL_ATTEMPTS = 2

# Batches each task sends per round ("wave") before responses are checkpointed. An interruption or
# lost executor repeats at most one round. Hash-partitioned rounds may be slightly larger.
BATCHES_PER_WAVE = 20_000

# Failure reason by HTTP status. Any other status maps to ``http_error``.
_ERROR_REASONS_BY_STATUS = {
    None: "no_answer",
    200: "bad_response",
    401: "unauthorized",
    429: "rate_limit",
}

_RESPONSES_PER_BATCH = 256
_RESPONSE_SCHEMA = pa.schema(
    {
        "batch": pa.string(),
        "keys": pa.list_(pa.string()),
        "calls": pa.int32(),
        "found": pa.int32(),
        "response_body": pa.string(),
        "error": pa.string(),
        "reason": pa.string(),
        "http_status": pa.int32(),
    }
)

Client = Callable[[Any], Any]


class CallFailed(Exception):
    """Raised by a client to report a call's HTTP status and optional retry delay in seconds.

    Exceptions from common HTTP libraries already expose their status and need no wrapping.
    """

    def __init__(self, http_status: int, retry_after: float | None = None) -> None:
        super().__init__(http_status)
        self.http_status = http_status
        self.retry_after = retry_after


@dataclass(frozen=True)
class Lookup:
    """User-supplied configuration for one catalog service endpoint.

    Attributes:
        connect: Authenticates and returns a client function that makes one call. The client takes
            a query (search) or a list of ids (features, artists), returns the response as JSON text
            or decoded JSON, and raises on failure. `connect` runs on the executors: before a task's
            first call, and again after each failure to refresh expired credentials. It should read
            secrets there so that they never appear in a query plan. Spark reruns lost tasks, so
            calls must be idempotent.
        parallel_calls: Maximum number of concurrent calls. Defaults to one per core.
        requests: Optional transform from a DataFrame of `key` to one of `key` and `request`. The
            request is passed to the client instead of the key.
        retry_wait: Seconds to wait before a retry, unless the exception provides `retry_after`.
        answers_folder: Cache directory for this endpoint's successful responses. Cached keys are
            not requested again, so an interrupted run resumes where it left off.
    """

    connect: Callable[[], Client]
    parallel_calls: int | None = None
    requests: Callable[[DataFrame], DataFrame] | None = None
    _: KW_ONLY
    retry_wait: float = 0.0
    answers_folder: str | None = None


def batched_lookup(
    keys: DataFrame,
    lookup: Lookup,
    batch_size: int,
    *,
    on_error: str = "raise",
    check: Callable[[str], int] | None = None,
    expected_keys: int = 0,
) -> DataFrame:
    """Call `lookup` for the distinct non-null values in the single-column DataFrame `keys`.

    Returns one row per batch: its id, its keys, the number of `calls` made and the
    `response_body`. The result is materialized, so rereading it triggers no further calls. Only
    the last batch in each partition can be smaller than `batch_size`.

    Args:
        batch_size: Keys per call. If 1, the client receives a single key rather than a list.
        on_error: Behavior when the retry also fails. ``raise`` fails the job after saving the
            responses received so far. ``mark`` continues, recording the batch with a null body, the
            `error`, its `http_status` and its `reason`: no_answer, timeout, unauthorized,
            rate_limit, http_error or bad_response.
        check: Validates a response body and returns its entry count, which is stored as `found`.
            If it raises, the call is treated as failed.
        expected_keys: Approximate key count, if known. This hint never affects the responses, but
            saves a pass over the requests when single-key calls span several rounds.
    """
    if on_error not in ("raise", "mark"):
        raise ValueError(f"on_error must be 'raise' or 'mark', not {on_error!r}")
    spark = keys.sparkSession
    schema = from_arrow_schema(_RESPONSE_SCHEMA)
    pending_keys = keys.toDF("key").where("key IS NOT NULL").distinct()
    cache = cached_responses = None
    if lookup.answers_folder:
        cache = StoredTable(spark, lookup.answers_folder, schema)
        pending_keys, cached_responses = _split_pending_and_cached(
            pending_keys, cache.read()
        )
        if cache.exists():
            # Ignore the estimate, since any number of the keys may already be cached.
            expected_keys = 0

    output_dir = new_scratch_folder(spark, "answers")
    output_dir.make_folder()
    caller = _Caller(lookup.connect, check, lookup.retry_wait)
    parallelism = lookup.parallel_calls or spark.sparkContext.defaultParallelism
    requests = (lookup.requests or _keys_as_requests)(pending_keys).select(
        "key", "request"
    )
    for round_no, round_requests in enumerate(
        _iter_request_rounds(requests, parallelism, batch_size, expected_keys)
    ):
        run_id = uuid.uuid4().hex[:12]
        fetch_partition = partial(
            _call_in_batches, caller, run_id, batch_size > 1, on_error == "raise"
        )
        observation = Observation()
        round_path = f"{output_dir}/{round_no}"
        metrics = F.count("*").alias("batches"), F.min("error").alias("error")
        round_requests.mapInArrow(fetch_partition, schema).observe(
            observation, *metrics
        ).write.parquet(round_path)
        if cache and observation.get["batches"]:
            cache.append(
                spark.read.schema(schema).parquet(round_path).where("error IS NULL")
            )
        if on_error == "raise" and observation.get["error"]:
            raise RuntimeError(
                f"A lookup failed {MAX_CALL_ATTEMPTS} times: {observation.get['error']}"
            )
    responses = spark.read.schema(schema).parquet(
        str(output_dir), recursiveFileLookup=True
    )
    return (
        responses
        if cached_responses is None
        else responses.unionByName(cached_responses)
    )


def count_entries(
    path: tuple[str, ...], body: str, *, first_needs_id: bool = False
) -> int:
    """Validate that `body` is JSON with a list at `path` and return its length. Used as `check`."""
    entries = json.loads(body)
    for field in path:
        entries = entries[field]
    if not isinstance(entries, list):
        raise ValueError("The response holds no list")
    if first_needs_id and entries and entries[0]["id"] is None:
        raise ValueError("The first entry of the response has no id")
    return len(entries)


@dataclass
class _Caller:
    """Per-task client wrapper that handles connection, retries and response validation."""

    connect: Callable[[], Client]
    check: Callable[[str], int] | None
    retry_wait: float
    client: Client | None = None

    def answer(self, request: Any) -> dict[str, Any]:
        for attempt in range(1, MAX_CALL_ATTEMPTS + 1):
            # A failure in connect() is not specific to one key, so it always fails the task.
            self.client, status = self.client or self.connect(), None
            try:
                response, status = self.client(request), 200
                return {"calls": attempt, **self._checked(response)}
            except Exception as error:
                self.client, failure = None, _describe_error(
                    error, status or _get_http_status(error)
                )
                if attempt < MAX_CALL_ATTEMPTS:
                    time.sleep(getattr(error, "retry_after", None) or self.retry_wait)
        return {"calls": MAX_CALL_ATTEMPTS, **failure}

    def _checked(self, response: Any) -> dict[str, Any]:
        if isinstance(response, bytes):
            response = response.decode()
        body = response if isinstance(response, str) else json.dumps(response)
        return {
            "response_body": body,
            "found": self.check(body) if self.check else None,
        }


def _get_http_status(error: Exception) -> int | None:
    for source in (error, getattr(error, "response", None)):
        for attr in ("http_status", "status_code", "status"):
            if isinstance(status := getattr(source, attr, None), int):
                return status
    return None


def _describe_error(error: Exception, status: int | None) -> dict[str, Any]:
    timed_out = status is None and any(
        "Timeout" in cls.__name__ for cls in type(error).__mro__
    )
    reason = (
        "timeout" if timed_out else _ERROR_REASONS_BY_STATUS.get(status, "http_error")
    )
    return {"error": repr(error), "reason": reason, "http_status": status}


def _keys_as_requests(keys: DataFrame) -> DataFrame:
    return keys.selectExpr("key", "key AS request")


def _split_pending_and_cached(
    requested_keys: DataFrame, stored: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the uncached keys, and the cached batches filtered to the requested keys."""
    cached_keys = stored.selectExpr("batch", "explode(keys) AS key")
    hits_by_batch = cached_keys.join(requested_keys, "key", "semi").groupBy("batch")
    batch_keys = hits_by_batch.agg(F.expr("sort_array(collect_list(key)) AS keys"))
    return requested_keys.join(cached_keys, "key", "anti"), stored.drop("keys").join(
        batch_keys, "batch"
    )


def _iter_request_rounds(
    requests: DataFrame, parallelism: int, batch_size: int, expected_keys: int
) -> Iterator[DataFrame]:
    """Yield batched requests one round at a time. Execute each round before requesting the next.

    Single-key calls have no batches to fill, so when many are expected they are hash-partitioned
    into rounds. Most other runs fit in one round, so later rounds are only materialized if the
    metrics observed during the first show that they are needed.
    """
    num_rounds = math.ceil(expected_keys / (parallelism * BATCHES_PER_WAVE))
    if batch_size == 1 and num_rounds > 1:
        partition_id = F.expr(f"int(pmod(xxhash64(key), {num_rounds * parallelism}))")
        partitioned = requests.withColumn("share", partition_id).repartitionById(
            num_rounds * parallelism, "share"
        )
        yield from _materialize_request_rounds(
            partitioned, f"share div {parallelism}", num_rounds, parallelism, batch_size
        )
        return

    round_expr = f"batch_no div {BATCHES_PER_WAVE}"
    observation = Observation()
    batched = _assign_batches(requests, parallelism, batch_size)
    observed = batched.observe(
        observation, F.expr(f"coalesce(max({round_expr}), 0) + 1 AS waves")
    )
    yield observed.where(f"{round_expr} = 0")
    if (num_rounds := observation.get["waves"]) > 1:
        yield from _materialize_request_rounds(
            batched.where(f"{round_expr} > 0"),
            round_expr,
            num_rounds,
            parallelism,
            batch_size,
        )


def _materialize_request_rounds(
    requests: DataFrame,
    round_expr: str,
    num_rounds: int,
    parallelism: int,
    batch_size: int,
) -> Iterator[DataFrame]:
    """Write requests partitioned by `round_expr`, then batch and yield each non-empty round."""
    spark = requests.sparkSession
    staging_dir = new_scratch_folder(spark, "waves")
    rows = requests.selectExpr("key", "request", f"{round_expr} AS wave")
    rows.write.partitionBy("wave").parquet(str(staging_dir))
    reader = spark.read.schema(rows.drop("wave").schema)
    for round_no in range(num_rounds):
        if (round_path := staging_dir / f"wave={round_no}").exists():
            yield _assign_batches(
                reader.parquet(str(round_path)), parallelism, batch_size
            )


def _assign_batches(
    requests: DataFrame, parallelism: int, batch_size: int
) -> DataFrame:
    """Hash-partition the requests by key, adding `caller` (the partition id) and `batch_no`."""
    row_index_expr = "row_number() OVER (PARTITION BY caller ORDER BY key) - 1"
    return (
        requests.withColumn(
            "caller", F.expr(f"int(pmod(xxhash64(key), {parallelism}))")
        )
        .repartitionById(parallelism, "caller")
        .withColumn("batch_no", F.expr(f"({row_index_expr}) div {batch_size}"))
    )


def _call_in_batches(
    caller: _Caller,
    run: str,
    as_list: bool,
    stop_on_error: bool,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_responses() -> Iterator[dict[str, Any]]:
        request_rows = (row for chunk in rows for row in chunk.to_pylist())
        for (partition_id, batch_no), batch in groupby(
            request_rows, itemgetter("caller", "batch_no")
        ):
            keys, requests = zip(*map(itemgetter("key", "request"), batch))
            response = caller.answer(list(requests) if as_list else requests[0])
            yield {
                "batch": f"{partition_id}-{batch_no}-{run}",
                "keys": keys,
                **response,
            }
            if stop_on_error and "error" in response:
                return

    for chunk in _iter_chunks(iter_responses(), _RESPONSES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, _RESPONSE_SCHEMA)


def _iter_chunks(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while chunk := list(islice(items, size)):
        yield chunk
