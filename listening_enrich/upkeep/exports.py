"""Merge overlapping exports into one deduplicated history per person."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listening_enrich.analysis.plays import repartition_by_person_and_month
from listening_enrich.operators.joins import join_on, lookup_join
from listening_enrich.schemas import PAIR_COLUMNS, PLAY_COLUMNS, PLAY_FIELDS
from listening_enrich.sources.stored_table import StoredTable
from listening_enrich.storage.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

# Rewrite the full table when the ratio of new to existing exports reaches this threshold, which
# avoids a large join on every read. Smaller merges write only the changed plays.
REWRITE_THRESHOLD = 0.25

_PLAY_KEYS = ["personID", *PLAY_COLUMNS]
_EXPORT_KEYS = ["personID", "export"]


class MergedHistory:
    """A stored table of distinct plays, with `copies` and `exports` counts for each.

    Playing a song twice in a minute produces identical rows within one export, while overlapping
    exports duplicate rows across exports. `copies` is therefore the maximum count in any one export.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"personID string, {PLAY_FIELDS}, copies bigint, exports bigint"
        self._plays = StoredTable(spark, f"{folder}/plays", schema, keys=_PLAY_KEYS)
        self._ledger = StoredTable(
            spark,
            f"{folder}/exports",
            "personID string, export string, merged_by string",
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the merged history."""
        return self._plays.read()

    def merge(self, plays_df: DataFrame) -> None:
        """Merge plays into the history. The `export` column identifies each of a person's exports.

        Previously merged exports are skipped. Plays with a null person ID are dropped, and their
        count is logged.
        """
        plays_df = plays_df.selectExpr(*_PLAY_KEYS, "string(export) AS export")
        # The ledger is written first, so its entries are only valid once their merge has committed.
        committed_exports_df = self._ledger.read().filter(
            F.col("merged_by").isin(self._plays.labels())
        )
        new_exports_df, metrics = materialize_with_metrics(
            join_on(
                plays_df.groupBy(*_EXPORT_KEYS).count(),
                committed_exports_df,
                _EXPORT_KEYS,
                "anti",
            ),
            F.expr("sum(IF(personID IS NULL, count, 0)) AS left_out"),
            F.expr("coalesce(sum(count), 0) AS plays"),
            F.expr("count(personID) AS exports"),
        )
        if metrics["left_out"]:
            logger.warning("Leaving out %(left_out)d play(s) without a person", metrics)
        new_exports_df = new_exports_df.filter("personID IS NOT NULL")
        label = uuid.uuid4().hex
        self._ledger.append(new_exports_df.withColumn("merged_by", F.lit(label)))

        totals_df = self._totals(
            lookup_join(plays_df, new_exports_df, _EXPORT_KEYS, "count", "inner"),
            metrics["plays"],
        )
        full_rewrite = (
            metrics["exports"] >= REWRITE_THRESHOLD * committed_exports_df.count()
        )
        self._plays.merge(
            totals_df if full_rewrite else totals_df.filter("changed"),
            label,
            "false",
            full_rewrite,
        )

    def _totals(self, new_plays_df: DataFrame, estimated_new_rows: int) -> DataFrame:
        """Recompute per-play counts including `new_plays_df`, flagging affected plays as `changed`."""
        combined_df = new_plays_df.unionByName(self.read(), allowMissingColumns=True)
        per_export_aggs = [
            "count_if(copies IS NULL) AS sent",
            "max(copies) AS copies",
            "max(exports) AS exports",
        ]
        per_play_aggs = [
            "greatest(max(copies), max(sent)) AS copies",
            "coalesce(max(exports), 0) + count_if(sent > 0) AS exports",
            "max(sent) > 0 AS changed",
        ]
        return (
            repartition_by_person_and_month(
                combined_df, estimated_new_rows + self._plays.stored_rows()
            )
            .groupBy(*_PLAY_KEYS, "month", "export")
            .agg(*map(F.expr, per_export_aggs))
            .groupBy(*_PLAY_KEYS, "month")
            .agg(*map(F.expr, per_play_aggs))
            .sortWithinPartitions("personID", *PAIR_COLUMNS, "endTime")
        )
