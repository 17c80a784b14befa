"""Streaming enrichment of incoming history files.

Spark's file source skips empty files and names that start with ``_`` or ``.``, and fails on names
that contain a colon. The stream therefore reads a manifest of file names, and each micro-batch
opens only its own files, in the same way as a batch run over a folder.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession

from listening_enrich.functions.file_names import (
    PERSON_PATTERN,
    extract_input_person_id,
)
from listening_enrich.matching.enrich import TrackSource, hydrate
from listening_enrich.sources.files import list_files, read_texts
from listening_enrich.sources.histories import Histories, load_histories
from listening_enrich.sources.stored_table import StoredTable
from listening_enrich.storage.paths import StoragePath, literal_path
from listening_enrich.storage.scratch import materialize, scratch_scope
from listening_enrich.streaming.base import StreamJob

_FILE_ARRIVAL_SCHEMA = "file_name string, size_bytes bigint"


class FileHydration(StreamJob):
    """Watches an input folder and appends the enriched plays of each person's file, exactly once.

    Producers should add the ``.json`` extension only once a file is complete. Malformed files are
    quarantined without blocking other files. See `FolderJob` for `extra_fields` and
    `person_pattern`; `hydrate_options` are passed to `hydrate`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        input_folder: str,
        source: TrackSource,
        *,
        extra_fields: str = "",
        person_pattern: str = PERSON_PATTERN,
        **hydrate_options: bool,
    ) -> None:
        super().__init__(spark, folder)
        self._input_folder = input_folder
        self._source = source.prepared()
        self._extra_fields = extra_fields
        self._person_pattern = person_pattern
        self._flags = hydrate_options
        self._manifest = StoragePath(spark, f"{folder}/arrivals")
        self._manifest.make_folder()
        self._plays = StoredTable(spark, f"{folder}/plays")
        self._quarantine = StoredTable(
            spark,
            f"{folder}/quarantine",
            "file_name string, personID string, problem string",
        )

    def arrivals(
        self, files_per_batch: int | None = None, file_names_df: DataFrame | None = None
    ) -> DataFrame:
        """Add new files that have a person ID to the manifest and return it as a stream for `start`.

        The input folder is listed once, unless `file_names_df` supplies each new file_name, for
        example from upload notifications. A running stream also picks up the added files.

        A micro-batch processes all pending files unless `files_per_batch` is set. Every batch scans
        the full catalog and may broadcast its tracks, so a limit multiplies those costs.
        """
        manifest_path = literal_path(self._manifest)
        with scratch_scope(self.spark):
            files_df = list_files(
                self.spark, self._input_folder, manifest=file_names_df
            )
            person_files_df = files_df.filter(
                extract_input_person_id(pattern=self._person_pattern).isNotNull()
            )
            manifest_df = self.spark.read.schema(_FILE_ARRIVAL_SCHEMA).parquet(
                manifest_path, recursiveFileLookup=True
            )
            new_files_df = materialize(
                person_files_df.join(manifest_df, "file_name", "anti").to(
                    manifest_df.schema
                )
            )
            if file_count := new_files_df.count():
                with StoragePath(self.spark, self.folder).new_subfolder(
                    "arriving"
                ) as staging:
                    if files_per_batch:
                        new_files_df = new_files_df.repartition(
                            math.ceil(file_count / files_per_batch)
                        )
                    new_files_df.write.parquet(str(staging / "names"))
                    (staging / "names").rename(self._manifest / staging.name)
        reader = self.spark.readStream.schema(_FILE_ARRIVAL_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", 1)
        return reader.parquet(manifest_path, recursiveFileLookup=True)

    def watch(self, poll_interval_seconds: float) -> None:
        """Poll for new files and enrich them until the process is stopped."""
        while True:
            self.catch_up(self.arrivals())
            time.sleep(poll_interval_seconds)

    def read(self) -> DataFrame:
        if self._plays.exists():
            return self._plays.read()
        empty_histories = self._load(
            self.spark.createDataFrame([], _FILE_ARRIVAL_SCHEMA)
        )
        return hydrate(empty_histories.plays, self._source, **self._flags)

    def quarantined(self) -> DataFrame:
        """The malformed files so far, each with its `problem`."""
        return self._quarantine.read()

    def apply(self, batch_df: DataFrame, label: str) -> None:
        histories = self._load(batch_df)
        self._quarantine.append(histories.malformed, label)
        self._plays.append(hydrate(histories.plays, self._source, **self._flags), label)

    def _load(self, files_df: DataFrame) -> Histories:
        return load_histories(
            read_texts(files_df, self._input_folder),
            extra_fields=self._extra_fields,
            skip_malformed=True,
            person_pattern=self._person_pattern,
        )
