"""Spark session configuration for the jobs."""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Performance settings that can be applied to a running session.
RUNTIME_SETTINGS = {
    # Popular tracks skew the join key. AQE splits skewed partitions across tasks, but by default
    # skips the optimization if it would add a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Plays compress so well that a partition is slow long before it hits the default thresholds.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Use a shuffled hash join to avoid sorting plays when every track-side partition is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A Python task holds several copies of a batch, and a row may contain an entire file or text.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # Outputs are many small files, so the default 4 MB open cost gives each task too little data.
    "spark.sql.files.openCostInBytes": "256k",
    # Streaming runs one listing task per file in a micro-batch, up to this limit.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # ICU case mappings take many seconds to load in each new JVM, unlike the built-in ones. Case
    # folding is identical except for characters newer than the JVM's Unicode version.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Settings that only take effect at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Beyond 2,000 shuffle partitions Spark reports average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Reuse generated code: jobs share most of their steps, and iterations share all of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def compute_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the task count for at most `rows_per_task` each, as a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(row_count / rows_per_task / num_cores), 1)


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings without overriding any that are already set."""
    settings = dict(RUNTIME_SETTINGS)
    if is_single_machine(spark):
        # Stored tables have one bucket per shuffle partition, and 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            2 * spark.sparkContext.defaultParallelism
        )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("listening-enrich")
    if master:
        builder = builder.master(master)
    return tune_session(
        builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
