"""Tables maintained incrementally from a stream of plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listening_enrich.analysis.plays import repartition_by_person_and_month
from listening_enrich.analysis.sessions import (
    aggregate_by_slot,
    with_time_slot,
    with_session_start,
)
from listening_enrich.functions.names import outcome_counts, search_query
from listening_enrich.functions.times import parse_end_time
from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.enrich import with_track_columns
from listening_enrich.matching.resolve import get_distinct_pairs
from listening_enrich.operators.windows import first_per_group
from listening_enrich.schemas import MISSING, PAIR_COLUMNS, PLAY_COLUMNS, PLAY_FIELDS
from listening_enrich.sources.stored_table import StoredTable
from listening_enrich.storage.scratch import materialize, materialize_with_metrics
from listening_enrich.streaming.base import StreamJob


class LookupQueue(StreamJob):
    """Enqueues each artist/track pair with no catalog match the first time it appears.

    Pairs are deduplicated against the queue table itself, so no state is kept for matched pairs.
    """

    def __init__(self, spark: SparkSession, folder: str, catalog: Catalog) -> None:
        super().__init__(spark, folder)
        self._catalog = catalog.prepared()
        schema = "artistName string, trackName string, query_text string"
        self._queue = StoredTable(
            spark, f"{folder}/queue", schema, bucket_by=PAIR_COLUMNS
        )

    def read(self) -> DataFrame:
        return self._queue.read()

    def apply(self, batch_df: DataFrame, label: str) -> None:
        matches_df = self._catalog.match(get_distinct_pairs(batch_df))
        unmatched_df = materialize(
            matches_df.filter(f"trackID = '{MISSING}'").select(*PAIR_COLUMNS)
        )
        new_pairs_df = unmatched_df.join(
            self._queue.read(near=unmatched_df), PAIR_COLUMNS, "anti"
        )
        self._queue.append(
            new_pairs_df.withColumn("query_text", search_query(*PAIR_COLUMNS)), label
        )


class DailyMatchRates(StreamJob):
    """Counts found, missing and errored plays per day. Invalid timestamps count under a null day."""

    _COUNTS = ["found", "missing", "errors"]

    def __init__(self, spark: SparkSession, folder: str, catalog: Catalog) -> None:
        super().__init__(spark, folder)
        self._catalog = catalog.prepared()
        schema = "day date, found bigint, missing bigint, errors bigint"
        self._days = StoredTable(spark, f"{folder}/days", schema, keys=["day"])

    def read(self) -> DataFrame:
        return self._days.read().selectExpr(
            "day",
            "found + missing + errors AS plays",
            *self._COUNTS,
            "found / plays AS match_rate",
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        plays_df = with_track_columns(
            batch_df, self._catalog, "trackID", keep_unmatched=True
        )
        day = parse_end_time().cast("date").alias("day")
        batch_counts_df = plays_df.groupBy(day).agg(
            *outcome_counts(), F.expr("true AS touched")
        )
        sum_exprs = [f"sum({name}) AS {name}" for name in self._COUNTS]
        daily_totals_df = (
            batch_counts_df.unionByName(self._days.read(), allowMissingColumns=True)
            .groupBy("day")
            .agg(*map(F.expr, [*sum_exprs, "any(touched) AS touched"]))
        )
        self._days.merge(daily_totals_df.filter("touched"), label)


class LiveSessions(StreamJob):
    """Maintains each person's listening sessions, deduplicating redelivered plays.

    Each batch is deduplicated against the stored plays of the persons it contains. New plays are
    sessionized together with those persons' existing sessions, and only extended, merged or new
    sessions are written.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "personID string, first_end timestamp_ntz, last_end timestamp_ntz,"
            " plays bigint, ms_played bigint"
        )
        keys = ["personID", "first_end"]
        self._sessions = StoredTable(
            spark, f"{folder}/sessions", schema, keys, ["personID"]
        )
        self._counted = StoredTable(
            spark,
            f"{folder}/plays",
            f"personID string, {PLAY_FIELDS}",
            bucket_by=["personID"],
        )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def apply(self, batch_df: DataFrame, label: str) -> None:
        persons_df, metrics = materialize_with_metrics(
            batch_df.filter("personID IS NOT NULL").groupBy("personID").count(),
            F.expr("coalesce(sum(count), 0) AS plays"),
            self._counted.bucket_list().alias("play_buckets"),
            self._sessions.bucket_list().alias("session_buckets"),
        )
        stored_plays_df = self._counted.read(buckets=metrics["play_buckets"])
        self._counted.append(
            self._new_plays(batch_df, metrics["plays"], stored_plays_df), label
        )
        # If the batch fails here, the retry reads back the same new plays by their commit label.
        partial_sessions_df = aggregate_by_slot(
            with_time_slot(self._counted.appended(label))
        ).drop("slot")
        sessions_df = self._sessions.read(buckets=metrics["session_buckets"])
        self._extend_sessions(
            sessions_df.join(persons_df, "personID", "semi"), partial_sessions_df, label
        )

    @staticmethod
    def _new_plays(
        batch_df: DataFrame, batch_size: int, stored_plays_df: DataFrame
    ) -> DataFrame:
        incoming_df = with_time_slot(batch_df).select("personID", *PLAY_COLUMNS)
        combined_df = incoming_df.selectExpr("*", "false AS known").union(
            stored_plays_df.selectExpr("*", "true")
        )
        repartitioned_df = repartition_by_person_and_month(
            combined_df, batch_size + stored_plays_df.count()
        )
        # This key order sorts a person's identical names together, which improves compression.
        dedup_keys = ["personID", *PAIR_COLUMNS, "month", "endTime", "msPlayed"]
        return first_per_group(repartitioned_df, dedup_keys, "known DESC").filter(
            "NOT known"
        )

    def _extend_sessions(
        self, sessions_df: DataFrame, partial_sessions_df: DataFrame, label: str
    ) -> None:
        new_df = partial_sessions_df.selectExpr("*", "true AS is_new")
        sessionized_df = with_session_start(
            sessions_df.selectExpr("*", "false AS is_new").union(new_df)
        )
        # Upsert each session's totals into its earliest row and delete its later stored rows.
        session_window = "OVER (PARTITION BY personID, run_start)"
        changes_df = sessionized_df.selectExpr(
            "personID",
            "first_end",
            f"max(last_end) {session_window} AS last_end",
            f"sum(plays) {session_window} AS plays",
            f"sum(ms_played) {session_window} AS ms_played",
            "first_end > run_start AS absorbed",
            f"any(is_new) {session_window} AND NOT (is_new AND first_end > run_start) AS matters",
        )
        self._sessions.merge(
            changes_df.filter("matters").distinct(), label, delete_if="absorbed"
        )
