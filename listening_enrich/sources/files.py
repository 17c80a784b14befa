"""List, read and write files by name in a flat folder, using Spark tasks.

Spark's built-in file sources skip empty files and names starting with ``_`` or ``.``, and its
writers generate their own file names. This pipeline must detect empty uploads and uses output file
names to mark persons as processed. Files are therefore represented as rows: a listing is a
DataFrame that can be filtered with joins, and only the selected files are opened.
"""

from __future__ import annotations

import math
import os
import re
import shutil
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listening_enrich.functions.times import to_utc_ntz
from listening_enrich.session import register_pickle_by_value
from listening_enrich.storage.paths import StoragePath
from listening_enrich.storage.scratch import materialize

register_pickle_by_value(__name__)

_MEGABYTE = 1024 * 1024
_BYTES_PER_TASK = 128 * _MEGABYTE
_BYTES_PER_BATCH = 8 * _MEGABYTE
_NAMES_PER_BATCH = 50_000
_MAX_LISTING_TASKS = 64
_LISTING_SCHEMA = "file_name string, size_bytes bigint, modified_at timestamp"
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

Batches = Iterator[pa.RecordBatch]


def list_files(
    spark: SparkSession,
    folder: str,
    *,
    prefix: str = "",
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Return a non-recursive snapshot of `folder` with file_name, size_bytes and modified_at.

    A mounted folder is scanned in parallel: each task stats its own shard of the file names and
    holds one batch in memory at a time. Other storage can only be listed in a single call, so pass
    a `manifest` for large folders.

    Args:
        prefix: Only look up file names that start with this prefix.
        manifest: A DataFrame with a file_name column, such as a bucket inventory, to use instead
            of listing the folder. If size_bytes or modified_at is missing, tasks stat each file
            and drop those that do not exist.
    """
    location = StoragePath(spark, folder)
    if not location.is_folder():
        raise FileNotFoundError(f"{location} is not a folder")
    if manifest is None:
        is_mounted = str(location).startswith("file:")
        num_shards = (
            min(spark.sparkContext.defaultParallelism, _MAX_LISTING_TASKS)
            if is_mounted
            else 1
        )
        listing_df = spark.range(num_shards, numPartitions=num_shards).mapInArrow(
            partial(_scan_folder, str(location), prefix, num_shards), _LISTING_SCHEMA
        )
    else:
        matching_df = manifest.filter(
            F.col("file_name").startswith(prefix)
        ).dropDuplicates(["file_name"])
        if {"size_bytes", "modified_at"} <= set(manifest.columns):
            listing_df = matching_df.select("file_name", "size_bytes", "modified_at")
        else:
            listing_df = matching_df.mapInArrow(
                partial(_stat_files, str(location)), _LISTING_SCHEMA
            )
    if dict(listing_df.dtypes)["modified_at"] == "timestamp":
        listing_df = listing_df.withColumn("modified_at", to_utc_ntz("modified_at"))
    return materialize(listing_df)


def read_texts(files_df: DataFrame, folder: str) -> DataFrame:
    """Read each listed file in `folder` into one row of file_name and file_text."""
    spark = files_df.sparkSession
    total_bytes = files_df.agg(F.sum("size_bytes")).first()[0] or 1
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(total_bytes / _BYTES_PER_TASK),
        min(num_cores, math.ceil(total_bytes / _MEGABYTE)),
    )
    # Balance bytes across tasks: rank files by size in parallel buckets, then assign round-robin.
    num_buckets = math.isqrt(num_tasks)
    size_rank_sql = (
        "row_number() OVER (PARTITION BY pile ORDER BY size_bytes DESC, file_name)"
    )
    return (
        files_df.selectExpr(
            "file_name",
            "size_bytes",
            f"pmod(xxhash64(file_name), {num_buckets}) AS pile",
        )
        .selectExpr(
            "file_name",
            f"int((pile * {num_buckets} + {size_rank_sql}) % {num_tasks}) AS task",
        )
        .repartitionById(num_tasks, "task")
        .mapInArrow(
            partial(_read_file_batches, str(StoragePath(spark, folder))),
            "file_name string, raw binary",
        )
        .selectExpr("file_name", "string(raw) AS file_text")
    )


def write_files(
    lines_df: DataFrame, folder: str, header_of: Callable[[str], str]
) -> DataFrame:
    """Write each `line` to the file named by `file_name`, and return the file names.

    A file's lines must be contiguous within a partition. A file may span partitions, so large
    files are written in parallel. Part files go to a hidden staging folder, and each finished file
    is published with a single rename. If the job is interrupted, every file is either unchanged or
    complete.
    """
    target = StoragePath(lines_df.sparkSession, folder)
    tagged_df = lines_df.selectExpr(
        "file_name", "line", "spark_partition_id() AS part_no"
    )
    with target.new_subfolder("_writing") as staging:
        parts_df = tagged_df.mapInArrow(
            partial(_write_parts, str(staging), header_of),
            "file_name string, part_no int, part string",
        )
        files_df = parts_df.groupBy("file_name").agg(
            F.expr("sort_array(collect_list(struct(part_no, part))).part AS parts")
        )
        publish = partial(_publish_files, str(staging), str(target), header_of)
        return materialize(files_df.mapInArrow(publish, "file_name string"))


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for the string form of a `StoragePath`."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", location
    ).groups("")
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def _scan_folder(location: str, prefix: str, shares: int, numbers: Batches) -> Batches:
    filesystem, folder = resolve_filesystem(location)
    if not isinstance(filesystem, fs.LocalFileSystem):
        entries = filesystem.get_file_info(fs.FileSelector(folder))
        yield from _to_listing_batches(
            entry for entry in entries if entry.base_name.startswith(prefix)
        )
        return
    (shard_id,) = (row_id for batch in numbers for row_id in batch["id"].to_pylist())
    with os.scandir(folder) as entries:
        names = (entry.name for entry in entries if entry.name.startswith(prefix))
        names_in_shard = (
            name for name in names if zlib.crc32(os.fsencode(name)) % shares == shard_id
        )
        yield from _to_listing_batches(
            filesystem.get_file_info(f"{folder}/{name}") for name in names_in_shard
        )


def _stat_files(location: str, batches: Batches) -> Batches:
    filesystem, folder = resolve_filesystem(location)
    for batch in batches:
        paths = [f"{folder}/{name}" for name in batch["file_name"].to_pylist()]
        yield from _to_listing_batches(filesystem.get_file_info(paths))


def _to_listing_batches(entries: Iterable[fs.FileInfo]) -> Batches:
    files = (entry for entry in entries if entry.is_file)
    while batch := list(islice(files, _NAMES_PER_BATCH)):
        mtimes_us = [entry.mtime_ns // 1000 for entry in batch]
        yield pa.record_batch(
            {
                "file_name": [entry.base_name for entry in batch],
                "size_bytes": [entry.size for entry in batch],
                "modified_at": pa.array(mtimes_us, pa.timestamp("us", "UTC")),
            }
        )


def _read_file_batches(location: str, batches: Batches) -> Batches:
    filesystem, folder = resolve_filesystem(location)
    files, buffered_bytes = [], 0
    for batch in batches:
        for name in batch["file_name"].to_pylist():
            with filesystem.open_input_stream(
                f"{folder}/{name}", compression=None
            ) as stream:
                files.append({"file_name": name, "raw": stream.read()})
            buffered_bytes += len(files[-1]["raw"])
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(files)
                files, buffered_bytes = [], 0
    if files:
        yield pa.RecordBatch.from_pylist(files)


def _write_parts(
    staging: str, header_of: Callable[[str], str], batches: Batches
) -> Batches:
    """Write one part file, including the header, for each output file in this partition.

    Part names are random, so a retried task never overwrites another attempt's output.
    """
    filesystem, folder = resolve_filesystem(staging)
    schema = pa.schema(
        {"file_name": pa.string(), "part_no": pa.int32(), "part": pa.string()}
    )
    parts: list[dict] = []
    with ExitStack() as stack:
        for batch in batches:
            runs = pc.run_end_encode(batch["file_name"])
            lines_per_file = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["line"]
            )
            texts = pc.binary_join(lines_per_file, pa.scalar("", batch["line"].type))
            for name, text in zip(runs.values.to_pylist(), texts):
                if not parts or parts[-1]["file_name"] != name:
                    stack.close()
                    part_path = f"{folder}/{uuid.uuid4().hex}"
                    stream = stack.enter_context(
                        filesystem.open_output_stream(part_path)
                    )
                    stream.write(header_of(name).encode())
                    part_no = batch["part_no"][0].as_py()
                    parts.append(
                        {"file_name": name, "part_no": part_no, "part": part_path}
                    )
                stream.write(text.as_buffer())
    yield pa.RecordBatch.from_pylist(parts, schema)


def _publish_files(
    staging: str, target: str, header_of: Callable[[str], str], batches: Batches
) -> Batches:
    """Move each staged file to its final path, first concatenating its parts if it has several."""
    filesystem, staging_folder = resolve_filesystem(staging)
    _, target_folder = resolve_filesystem(target)
    for batch in batches:
        for name, part_paths in zip(
            batch["file_name"].to_pylist(), batch["parts"].to_pylist()
        ):
            staged_path = part_paths[0]
            target_path = f"{target_folder}/{name}"
            if len(part_paths) > 1:
                staged_path = f"{staging_folder}/{uuid.uuid4().hex}"
                _concatenate_parts(
                    filesystem, part_paths, header_of(name).encode(), staged_path
                )
            try:
                filesystem.move(staged_path, target_path)
            except OSError:
                staged_info, target_info = filesystem.get_file_info(
                    [staged_path, target_path]
                )
                moved_by_earlier_attempt = (
                    target_info.is_file and not staged_info.is_file
                )
                if not moved_by_earlier_attempt:
                    raise
        yield batch.select(["file_name"])


def _concatenate_parts(
    filesystem: fs.FileSystem, part_paths: list[str], header: bytes, output_path: str
) -> None:
    with filesystem.open_output_stream(output_path) as out:
        out.write(header)
        for part_path in part_paths:
            with filesystem.open_input_stream(part_path) as stream:
                stream.read(len(header))
                shutil.copyfileobj(stream, out, _BYTES_PER_BATCH)
