"""Intermediate results written to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from listening_enrich.session import is_single_machine
from listening_enrich.storage.paths import ManagedFolder, StoragePath

logger = logging.getLogger(__name__)

_scratch_by_application: dict[str, ManagedFolder] = {}
_folder_by_table: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_scope: ContextVar[ManagedFolder | None] = ContextVar("scratch_scope", default=None)


def new_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Name a new folder under ``spark.checkpoint.dir`` that lasts until `clear_scratch`."""
    if scope := _scope.get():
        return scope.new_subfolder(prefix)
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_by_application:
        folder = get_checkpoint_folder(spark).new_subfolder("listening-enrich")
        _scratch_by_application.setdefault(app_id, folder)
        if str(folder).startswith("file:") and not is_single_machine(spark):
            logger.warning("%s must be a mount that all executors share", folder)
    return _scratch_by_application[app_id].new_subfolder(prefix)


def folder_or_scratch(spark: SparkSession, folder: str | None, prefix: str) -> str:
    """Return the output `folder` if given, otherwise a path from `new_scratch_folder`."""
    return folder or str(new_scratch_folder(spark, prefix))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders allocated inside the block when it exits."""
    with new_scratch_folder(spark, "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's intermediate results. Dependent DataFrames become unreadable."""
    folder = _scratch_by_application.pop(spark.sparkContext.applicationId, None)
    if folder is not None:
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage, prevents repeated side effects, and gives the planner the accurate
    size statistics it needs to choose between broadcast and shuffle joins.
    """
    spark = df.sparkSession
    folder = new_scratch_folder(spark, "table")
    df.write.parquet(str(folder))
    materialized_df = spark.read.schema(df.schema).parquet(str(folder))
    _folder_by_table[materialized_df] = folder
    return materialized_df


def drop_materialized(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result. Call only after its last read."""
    _folder_by_table.pop(df).remove()


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and compute the named aggregates in `metrics` in the same pass."""
    observation = Observation()
    return materialize(df.observe(observation, *metrics)), observation.get


def get_checkpoint_folder(spark: SparkSession) -> StoragePath:
    """The folder that ``spark.checkpoint.dir`` names. Only a single machine may do without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return StoragePath(spark, checkpoint_dir)
    if not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="listening-enrich-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return StoragePath(spark, f"file:{temp_dir}")
