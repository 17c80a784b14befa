"""Enrich music listening histories with catalog ids, audio features and genres, on Spark."""

from listening_enrich.matching.catalog import Catalog
from listening_enrich.matching.enrich import enrich_tracks, hydrate, track_details
from listening_enrich.plans.folder_job import FolderJob, RunReport
from listening_enrich.plans.repair import repair_failed_searches
from listening_enrich.quality.outputs import reconcile_folders
from listening_enrich.service.lookup import CallFailed, Lookup
from listening_enrich.service.remote import CatalogFirst, LocalSearch, Service
from listening_enrich.session import build_session, tune_session
from listening_enrich.sources.histories import MalformedHistoryError, read_histories
from listening_enrich.sources.outputs import load_output_folder, read_outputs
from listening_enrich.storage.scratch import clear_scratch
from listening_enrich.study import Study

__all__ = [
    "CallFailed",
    "Catalog",
    "CatalogFirst",
    "FolderJob",
    "LocalSearch",
    "Lookup",
    "MalformedHistoryError",
    "RunReport",
    "Service",
    "Study",
    "build_session",
    "clear_scratch",
    "enrich_tracks",
    "hydrate",
    "load_output_folder",
    "read_histories",
    "read_outputs",
    "reconcile_folders",
    "repair_failed_searches",
    "track_details",
    "tune_session",
]
