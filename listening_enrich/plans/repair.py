"""Repair existing outputs by retrying searches that failed, for example during an outage."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listening_enrich.matching.enrich import (
    TrackSource,
    add_artist_info,
    add_audio_features,
)
from listening_enrich.operators.joins import join_on, lookup_join
from listening_enrich.schemas import (
    ARTIST_COLUMNS,
    ERROR,
    FEATURE_COLUMNS,
    MATCH_COLUMNS,
    PAIR_COLUMNS,
)
from listening_enrich.sources.files import write_files
from listening_enrich.sources.outputs import parse_column_value, read_outputs
from listening_enrich.sources.tsv import NULL_TEXT, format_field_sql
from listening_enrich.storage.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairReport:
    """The results of a repair run.

    Attributes:
        retried: file_name, stored_name, record_no and the new trackID of each retried row.
    """

    retried: DataFrame

    def files(self) -> DataFrame:
        """Return the `mended` and `still_failing` row counts for each rewritten file."""
        return self.retried.groupBy("file_name").agg(*_build_outcome_counts())


def repair_failed_searches(
    spark: SparkSession, folder: str, source: TrackSource
) -> RepairReport:
    """Retry the search for ERROR rows in `folder` that have both an artist and a track name.

    Each distinct pair is searched once across all files, and no input files are needed. In a failed
    row, only the enrichment columns already in its file are updated; all other bytes are preserved.
    Each file is replaced atomically, so an interrupted repair is safe to rerun.
    Configure an `answers_folder` for the lookups so that a rerun reuses cached responses.
    """
    records = read_outputs(spark, folder).records
    parsed = records.withColumns(
        {name: parse_column_value(name) for name in PAIR_COLUMNS}
    )
    failed = parsed.filter(parse_column_value("trackID") == ERROR).dropna(
        subset=PAIR_COLUMNS
    )
    new_fields = F.zip_with(
        "header", "fields", lambda name, old: F.coalesce(F.col("texts")[name], old)
    )
    record_keys = ["stored_name", "record_no"]
    retried, counts = materialize_with_metrics(
        lookup_join(
            failed, _fetch_replacement_values(failed, source), PAIR_COLUMNS, "plays"
        ).select("file_name", *record_keys, "trackID", new_fields.alias("new_fields")),
        *_build_outcome_counts(),
    )

    records_to_rewrite = join_on(
        records, retried.select("stored_name").distinct(), ["stored_name"], "semi"
    )
    lines = (
        records_to_rewrite.join(
            retried.select(*record_keys, "new_fields"), record_keys, "left"
        )
        .repartition("stored_name")
        .sortWithinPartitions(*record_keys)
        .selectExpr(
            "stored_name AS file_name",
            r"concat(array_join(coalesce(new_fields, fields), '\t'), ending) AS line",
        )
    )
    write_files(lines, folder, lambda name: "")
    logger.info("Mended %(mended)d row(s); %(still_failing)d still fail", counts)
    return RepairReport(retried.drop("new_fields"))


def _fetch_replacement_values(failed: DataFrame, source: TrackSource) -> DataFrame:
    """Return each failed pair's trackID and `texts`, a map of column name to formatted value.

    Audio features and artist info are only fetched for pairs whose files have those columns.
    """

    def any_header_contains(columns: list[str]) -> Column:
        return F.bool_or(F.arrays_overlap("header", F.lit(columns)))

    pairs = failed.groupBy(*PAIR_COLUMNS).agg(
        F.count("*").alias("plays"),
        any_header_contains(FEATURE_COLUMNS).alias("needs_features"),
        any_header_contains(ARTIST_COLUMNS).alias("needs_artist"),
    )
    matches, required_lookups = materialize_with_metrics(
        source.match(pairs),
        F.expr("any(needs_features) AS features"),
        F.expr("any(needs_artist) AS artist"),
    )
    tracks = matches
    if required_lookups["features"]:
        tracks = add_audio_features(
            tracks, source.audio_features(matches.filter("needs_features"))
        )
    if required_lookups["artist"]:
        tracks = add_artist_info(
            tracks, source.artist_info(matches.filter("needs_artist"))
        )

    enrichment_columns = {*MATCH_COLUMNS, *(set(tracks.columns) - set(matches.columns))}
    map_entries = ", ".join(
        f"'{field.name}', coalesce({format_field_sql(field)}, '{NULL_TEXT}')"
        for field in tracks.schema
        if field.name in enrichment_columns
    )
    return tracks.selectExpr(
        *PAIR_COLUMNS, "plays", "trackID", f"map({map_entries}) AS texts"
    )


def _build_outcome_counts() -> list[Column]:
    is_error = F.col("trackID") == ERROR
    return [
        F.count_if(~is_error).alias("mended"),
        F.count_if(is_error).alias("still_failing"),
    ]
