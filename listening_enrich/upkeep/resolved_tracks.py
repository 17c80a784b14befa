"""A persistent cache of resolved artist/track pairs that avoids repeated lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listening_enrich.matching.enrich import TrackSource
from listening_enrich.matching.resolve import count_pairs
from listening_enrich.operators.joins import join_on
from listening_enrich.schemas import MATCH_COLUMNS, PAIR_COLUMNS
from listening_enrich.sources.stored_table import StoredTable


class ResolvedTracks:
    """Stores each artist/track pair with its match, first delivery (`added_in`) and `plays` count."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        string_fields = ", ".join(
            f"{name} string" for name in PAIR_COLUMNS + MATCH_COLUMNS
        )
        self._table = StoredTable(
            spark,
            folder,
            f"{string_fields}, added_in int, plays bigint",
            keys=PAIR_COLUMNS,
        )

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._table.read()

    def apply(
        self, delivery_id: int, history_df: DataFrame, source: TrackSource
    ) -> None:
        """Update play counts from a delivery and resolve new pairs. Idempotent per `delivery_id`."""
        label = f"delivery-{delivery_id}"
        if label in self._table.labels():
            return
        stored_df = self.read()
        incoming_df = count_pairs(history_df)
        existing_df = join_on(
            stored_df,
            incoming_df.withColumnRenamed("plays", "more"),
            PAIR_COLUMNS,
            "inner",
        )
        updates_df = existing_df.withColumn("plays", F.expr("plays + more")).drop(
            "more"
        )
        inserts_df = source.match(
            join_on(incoming_df, stored_df.select(*PAIR_COLUMNS), PAIR_COLUMNS, "anti")
        )
        self._table.merge(
            updates_df.unionByName(
                inserts_df.withColumn("added_in", F.lit(delivery_id))
            ),
            label,
        )
