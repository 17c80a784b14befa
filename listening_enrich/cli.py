"""CLI to enrich, watch, reconcile and repair folders, or run a named query over a study."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from listening_enrich.functions.file_names import PERSON_PATTERN
from listening_enrich.matching.enrich import TrackSource
from listening_enrich.plans.folder_job import FolderJob
from listening_enrich.plans.repair import repair_failed_searches
from listening_enrich.quality.outputs import reconcile_folders
from listening_enrich.session import build_session
from listening_enrich.sources.histories import MalformedHistoryError
from listening_enrich.sources.outputs import load_output_folder
from listening_enrich.storage.scratch import scratch_scope
from listening_enrich.streaming.files import FileHydration
from listening_enrich.study import Study

logger = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "sources",
    "matching",
    "service",
    "plans",
    "quality",
    "upkeep",
    "analysis",
    "learning",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions defined in each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"listening_enrich.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:30}{function.__doc__}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("listening_enrich").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            options.action(spark, options)
    except (MalformedHistoryError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _flags(options: argparse.Namespace) -> dict[str, bool]:
    return {
        "audio_features": options.audio_features or options.all,
        "artist_info": options.artist_info or options.all,
    }


def _source(
    spark: SparkSession,
    options: argparse.Namespace,
    audio_features: bool,
    artist_info: bool,
) -> TrackSource:
    if not options.service:
        return Study(spark, options.catalog).catalog(
            features=audio_features, artists=artist_info
        )
    service = pkgutil.resolve_name(options.service)
    return service.keeping_answers(options.answers) if options.answers else service


def _watch_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    job = FileHydration(
        spark,
        options.table_folder,
        options.input_folder,
        _source(spark, options, **_flags(options)),
        **_flags(options),
        extra_fields=options.extra_fields,
        person_pattern=options.person_pattern,
    )
    if options.every:
        job.watch(options.every.total_seconds())
    else:
        job.catch_up(job.arrivals())


def _run_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    job = FolderJob(
        spark,
        options.input_folder,
        options.output_folder,
        _source(spark, options, **_flags(options)),
        **_flags(options),
        extra_fields=options.extra_fields,
        skip_malformed=options.skip_malformed,
        person_pattern=options.person_pattern,
        manifest=spark.read.parquet(options.manifest) if options.manifest else None,
    )
    if options.person is not None:
        report = job.run_person(options.person)
    elif options.combined:
        report = job.run_combined(single_file=options.single_file)
    elif options.redo_stale:
        report = job.redo_stale()
    else:
        report = job.run(overwrite=options.overwrite, single_file=options.single_file)
    if options.report:
        tables = {
            "files": report.files,
            "persons": report.summary(),
            "errors": report.errors,
        }
        for name, df in tables.items():
            df.write.json(f"{options.report}/{name}")


def _repair_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    source = _source(spark, options, audio_features=True, artist_info=True)
    _write_or_show(
        repair_failed_searches(spark, options.output_folder, source).files(), options
    )


def _reconcile_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    folders = options.input_folder, options.output_folder
    _write_or_show(reconcile_folders(spark, *folders, options.person_pattern), options)


def _load_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    load_output_folder(spark, options.output_folder, options.table_folder)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    accepts_save_to = "save_to" in inspect.signature(query).parameters
    if options.save_to and not accepts_save_to:
        raise SystemExit(
            f"{options.name} saves nothing besides its result; use --output"
        )
    if accepts_save_to and not options.save_to:
        logger.warning(
            "Without --save-to, what %s saves is removed at the end", options.name
        )
    query_kwargs = {"save_to": options.save_to} if accepts_save_to else {}
    _write_or_show(query(spark, options.data_dir, **query_kwargs), options)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="listening_enrich", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the named queries")

    output_args, input_args, source_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    output_args.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    input_args.add_argument("input_folder")
    input_args.add_argument(
        "--person-pattern", default=PERSON_PATTERN, help="group 1 is the person"
    )
    source = source_args.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--catalog", metavar="FOLDER", help="the folder of the catalog tables"
    )
    source.add_argument(
        "--service", metavar="MODULE:NAME", help="a Service to call instead"
    )
    source_args.add_argument(
        "--answers", metavar="FOLDER", help="keep the service's answers here"
    )

    query = commands.add_parser(
        "query", parents=[output_args], help="run a named query over a study"
    )
    query.set_defaults(action=_run_query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir", help="the folder of the study's Parquet tables")
    query.add_argument(
        "--save-to", metavar="FOLDER", help="keep its model, table or files here"
    )

    repair = commands.add_parser(
        "repair",
        parents=[source_args, output_args],
        help="search again where outputs are in ERROR",
    )
    repair.set_defaults(action=_repair_folder)
    repair.add_argument("output_folder")

    reconcile = commands.add_parser(
        "reconcile",
        parents=[input_args, output_args],
        help="compare outputs with inputs, play by play",
    )
    reconcile.set_defaults(action=_reconcile_folders)
    reconcile.add_argument("output_folder")

    load = commands.add_parser(
        "load", help="save all outputs of a folder as one typed table"
    )
    load.set_defaults(action=_load_folder)
    load.add_argument("output_folder")
    load.add_argument(
        "table_folder", help="a new folder for the plays and the unreadable files"
    )

    enrich_args = argparse.ArgumentParser(
        add_help=False, parents=[input_args, source_args]
    )
    enrich_args.add_argument(
        "--extra-fields", default="", help="more fields: 'platform string'"
    )
    enrich_args.add_argument(
        "--audio-features", action="store_true", help="add audio features"
    )
    enrich_args.add_argument(
        "--artist-info", action="store_true", help="add genres and popularity"
    )
    enrich_args.add_argument("--all", action="store_true", help="add both")

    watch = commands.add_parser(
        "watch", parents=[enrich_args], help="enrich files as they arrive"
    )
    watch.set_defaults(action=_watch_folder)
    watch.add_argument(
        "table_folder", help="where the plays, quarantine and checkpoint are kept"
    )
    watch.add_argument(
        "--every", type=pd.Timedelta, help="keep looking, such as '1 minute' apart"
    )

    run = commands.add_parser(
        "run", parents=[enrich_args], help="enrich a folder into TSV files"
    )
    run.set_defaults(action=_run_folder)
    run.add_argument("output_folder")
    mode = run.add_mutually_exclusive_group()
    mode.add_argument("--person", help="only this person, replacing their output")
    mode.add_argument(
        "--combined", action="store_true", help="all files together, without persons"
    )
    mode.add_argument(
        "--redo-stale", action="store_true", help="only empty and outdated outputs"
    )
    mode.add_argument(
        "--overwrite", action="store_true", help="even those who have an output"
    )
    run.add_argument(
        "--skip-malformed", action="store_true", help="go on despite malformed files"
    )
    run.add_argument(
        "--single-file", action="store_true", help="a combined output in one piece"
    )
    run.add_argument(
        "--manifest", metavar="TABLE", help="the input's file names, as Parquet"
    )
    run.add_argument(
        "--report", metavar="FOLDER", help="write files, persons and errors as JSON"
    )
    return parser
