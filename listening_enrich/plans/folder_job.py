"""The main job: read a folder of JSON histories and write one enriched TSV file per person."""

from __future__ import annotations

import logging
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listening_enrich.functions.file_names import (
    PERSON_PATTERN,
    is_history_file,
    person_file_prefix,
)
from listening_enrich.functions.names import outcome_counts
from listening_enrich.matching.enrich import (
    TrackSource,
    get_error_reasons,
    hydrate_from_matches,
)
from listening_enrich.matching.resolve import count_pairs
from listening_enrich.operators.joins import join_on
from listening_enrich.operators.windows import top_per_group
from listening_enrich.plans.progress import audit_progress, skip_completed_persons
from listening_enrich.schemas import ERROR, PAIR_COLUMNS
from listening_enrich.sources.files import list_files, read_texts
from listening_enrich.sources.histories import (
    Histories,
    discover_persons,
    load_histories,
    with_person_id,
)
from listening_enrich.sources.tsv import (
    list_outputs,
    write_combined_tsv,
    write_person_tsv,
)
from listening_enrich.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Maximum number of persons or files logged per outcome. `RunReport.files` has the full list.
MAX_LOGGED_NAMES = 20

_LOG_MESSAGES = {
    "skipped": "Skipped %d person(s) whose output already exists: %s",
    "held_back": "Held back %d person(s) because of a malformed file: %s",
    "ignored": "Ignored %d file(s) that are no person's history: %s",
}


@dataclass(frozen=True)
class RunReport:
    """The results of a job run.

    Attributes:
        plays: The enriched plays that were written.
        files: One row per file that the run considered, with its personID, the `problem` if it is
            malformed, and its `outcome`: written, left_out, held_back, skipped or ignored.
        errors: Pairs that resolved to ERROR, with `reason` (see `get_error_reasons`) and `plays`.
    """

    plays: DataFrame
    files: DataFrame
    errors: DataFrame

    def summary(self) -> DataFrame:
        """Return each person's `status`: written, skipped or held_back.

        Written persons also get counts of `plays`, distinct `pairs`, pairs by outcome (`found`,
        `missing`, `errors`) and repairable errors (`failed_searches`). A combined output is
        reported under a null personID.
        """
        person_id_sql = (
            "personID"
            if "personID" in self.plays.columns
            else "string(NULL) AS personID"
        )
        status_sql = "IF(outcome = 'left_out', 'written', outcome) AS status"
        persons = (
            self.files.filter("outcome != 'ignored'")
            .selectExpr(person_id_sql, status_sql)
            .distinct()
        )
        is_failed_search = (
            f"trackID = '{ERROR}' AND artistName IS NOT NULL AND trackName IS NOT NULL"
        )
        counts = (
            self.plays.groupBy(F.expr(person_id_sql), *PAIR_COLUMNS, "trackID")
            .count()
            .groupBy("personID")
            .agg(
                F.expr("sum(count) AS plays"),
                F.expr("count(*) AS pairs"),
                *outcome_counts(),
                F.expr(f"count_if({is_failed_search}) AS failed_searches"),
            )
        )
        count_exprs = [
            f"IF(status = 'written', nvl({c}, 0), NULL) AS {c}"
            for c in counts.columns[1:]
        ]
        return join_on(persons, counts, ["personID"]).selectExpr(
            "personID", "status", *count_exprs
        )

    def persons(self, outcome: str) -> DataFrame:
        """Return the personIDs with the given outcome, such as ``skipped`` or ``held_back``."""
        matching_files = self.files.filter(F.col("outcome") == outcome).filter(
            "personID IS NOT NULL"
        )
        return matching_files.select("personID").distinct()

    def log(self) -> RunReport:
        """Log one warning per skipped, held_back or ignored outcome, with a count and sample names."""
        subjects = (
            self.files.filter(F.col("outcome").isin(*_LOG_MESSAGES))
            .selectExpr(
                "outcome", "IF(outcome = 'ignored', file_name, personID) AS subject"
            )
            .distinct()
        )
        top_subjects = top_per_group(subjects, ["outcome"], "subject", MAX_LOGGED_NAMES)
        names_by_outcome = top_subjects.groupBy("outcome").agg(
            F.expr("sort_array(collect_list(subject))")
        )
        summary = subjects.groupBy("outcome").count().join(names_by_outcome, "outcome")
        for outcome, count, names in sorted(summary.collect()):
            suffix = ", ..." if count > len(names) else ""
            logger.warning(_LOG_MESSAGES[outcome], count, ", ".join(names) + suffix)
        return self


@dataclass(frozen=True)
class FolderJob:
    """Enriches the histories in one folder and writes them to another.

    All persons in a run share one query plan, so a track played by many of them is looked up once.
    File listings are filtered first, and only the selected files are opened. A duplicate catalog
    id would fan out plays, so it fails the run before anything is written.

    Attributes:
        input_folder: Contains files like ``<person>_StreamingHistory_music_0.json``.
        output_folder: Destination for ``<person>_hydrated.tsv``. Created if it does not exist.
        source: The `Catalog` or `Service` used to look up names.
        audio_features: Add each track's audio features.
        artist_info: Add the main artist's genres and popularity.
        return_all: Add both audio features and artist info.
        extra_fields: Additional play fields to keep, such as ``"platform string"``.
        skip_malformed: Continue despite malformed files. By default they fail the run before
            anything is written.
        person_pattern: A regular expression whose first group captures the personID in a file name.
        manifest: A table of input files to use instead of listing the folder (see `list_files`).
    """

    spark: SparkSession
    input_folder: str
    output_folder: str
    source: TrackSource
    _: KW_ONLY
    audio_features: bool = False
    artist_info: bool = False
    return_all: bool = False
    extra_fields: str = ""
    skip_malformed: bool = False
    person_pattern: str = PERSON_PATTERN
    manifest: DataFrame | None = None

    def persons(self) -> DataFrame:
        """List the persons in the input folder without opening any files."""
        return discover_persons(self._input_files(), self.person_pattern)

    def run(self, *, overwrite: bool = False, single_file: bool = False) -> RunReport:
        """Write an output for each person who has none yet, or for everyone if `overwrite` is set.

        A person with a malformed file is held back and stays pending until the file is fixed.
        Falls back to `run_combined` if no file name has a personID; `single_file` only applies then.
        """
        files = self._input_files()
        selected = files.filter("personID IS NOT NULL")
        if selected.isEmpty():
            logger.warning(
                "No file name has a person, so all files are enriched together"
            )
            return self._write_combined(files, single_file)
        if not overwrite:
            selected = materialize(
                skip_completed_persons(
                    selected, list_outputs(self.spark, self.output_folder)
                )
            )
        return self._write_persons(files, selected, hold_back=True)

    def redo_stale(self) -> RunReport:
        """Rebuild outputs that are empty or older than any of that person's input files."""
        files = self._input_files()
        outputs = list_outputs(self.spark, self.output_folder)
        stale = (
            audit_progress(files, outputs, self.person_pattern)
            .filter("stale")
            .select("personID")
        )
        selected = materialize(join_on(files, stale, ["personID"], "semi"))
        return self._write_persons(selected, selected, hold_back=True)

    def run_person(self, person: str) -> RunReport:
        """Write one person's output from their well-formed files, overwriting any existing one."""
        files = self._input_files(person_file_prefix(person, self.person_pattern))
        files = files.filter(F.col("personID") == person)
        if files.isEmpty():
            raise FileNotFoundError(
                f"{self.input_folder} holds no history of {person!r}"
            )
        return self._write_persons(files, files, hold_back=False)

    def run_combined(self, *, single_file: bool = False) -> RunReport:
        """Write the plays of all history files, whoever they belong to, as ``hydrated.tsv``."""
        return self._write_combined(self._input_files(), single_file)

    def _input_files(self, prefix: str = "") -> DataFrame:
        files = list_files(
            self.spark, self.input_folder, prefix=prefix, manifest=self.manifest
        )
        return with_person_id(files, self.person_pattern)

    def _load(self, files: DataFrame) -> Histories:
        return load_histories(
            read_texts(files, self.input_folder),
            extra_fields=self.extra_fields,
            skip_malformed=self.skip_malformed,
            person_pattern=self.person_pattern,
        )

    def _hydrate(self, plays: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the enriched plays and the pairs that resolved to ERROR."""
        source = self.source.prepared()
        matches = source.match(count_pairs(plays))
        enriched = hydrate_from_matches(
            plays.drop("file_name"),
            matches,
            source,
            audio_features=self.audio_features,
            artist_info=self.artist_info,
            return_all=self.return_all,
        )
        return enriched, get_error_reasons(matches)

    def _write_persons(
        self, files: DataFrame, selected: DataFrame, *, hold_back: bool
    ) -> RunReport:
        histories = self._load(selected)
        plays = histories.plays
        malformed = histories.malformed
        eligible_files = selected
        if hold_back:
            # These few rows are stored among all the plays. Materializing them avoids repeated scans
            # and gives the planner their real size, so it can join without shuffling the plays.
            malformed = materialize(malformed)
            excluded_persons = malformed.select("personID")
            plays = join_on(plays, excluded_persons, ["personID"], "anti")
            eligible_files = join_on(selected, excluded_persons, ["personID"], "anti")
        enriched, errors = self._hydrate(plays)
        write_person_tsv(enriched, self.output_folder, persons=eligible_files)
        outcomes = _classify_file_outcomes(
            files, selected, malformed, hold_back=hold_back
        )
        return RunReport(enriched, outcomes, errors).log()

    def _write_combined(self, files: DataFrame, single_file: bool) -> RunReport:
        selected = files.filter(is_history_file())
        histories = self._load(selected)
        enriched, errors = self._hydrate(histories.plays.drop("personID"))
        write_combined_tsv(enriched, self.output_folder, single_file=single_file)
        outcomes = _classify_file_outcomes(
            files, selected, histories.malformed, hold_back=False
        )
        return RunReport(enriched, outcomes, errors).log()


def _classify_file_outcomes(
    files: DataFrame, selected: DataFrame, malformed: DataFrame, *, hold_back: bool
) -> DataFrame:
    """Assign each file an `outcome` based on whether it was `selected` for reading and written."""
    is_held_back = (
        "count(problem) OVER (PARTITION BY personID) > 0" if hold_back else "false"
    )
    selected_outcomes = selected.join(
        malformed.select("file_name", "problem"), "file_name", "left"
    ).selectExpr(
        "file_name",
        f"""CASE WHEN {is_held_back} THEN 'held_back'
                 WHEN problem IS NULL THEN 'written'
                 ELSE 'left_out' END AS outcome""",
        "problem",
    )
    return files.join(selected_outcomes, "file_name", "left").selectExpr(
        "file_name",
        "personID",
        "coalesce(outcome, IF(personID IS NULL, 'ignored', 'skipped')) AS outcome",
        "problem",
    )
