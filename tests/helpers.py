"""Helpers for building test data and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listening_enrich import Catalog
from listening_enrich.schemas import PLAY_FIELDS
from listening_enrich.study import TABLE_SCHEMAS

PAIR_SCHEMA = "artistName string, trackName string"
PLAY_SCHEMA = f"{PLAY_FIELDS}, personID string"
CALL_LOG_SCHEMA = (
    "request_id bigint, fetched_at timestamp_ntz, response_body string, http_status int"
)


def get_study_dir(scale_factor: str) -> str:
    """Return the study data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the study tables registered as views."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict] = ()
) -> DataFrame:
    """Build a DataFrame from rows in the formats accepted by `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def play(artist, title, *, at="2024-01-01 10:00", ms=1000, person="P1") -> tuple:
    return at, artist, title, ms, person


def history(spark: SparkSession, *plays: tuple) -> DataFrame:
    return make_df(spark, PLAY_SCHEMA, plays)


def track(track_id, title, *artists, rank=1) -> tuple:
    """Build a catalog row, deriving artist IDs from names (Ada becomes ``id-Ada``)."""
    credits = [
        {"artist_id": name and f"id-{name}", "artist_name": name} for name in artists
    ]
    return track_id, title, credits, rank


def make_catalog(spark: SparkSession, tracks, features=(), artists=()) -> Catalog:
    return Catalog(
        make_df(spark, TABLE_SCHEMAS["catalog_tracks"], tracks),
        make_df(spark, TABLE_SCHEMAS["audio_features"], features),
        make_df(spark, TABLE_SCHEMAS["catalog_artists"], artists),
    )


def make_call_log(spark: SparkSession, *calls: tuple) -> DataFrame:
    """Build a log of successful API calls from (request_id, fetched_at, response_body) tuples."""
    return make_df(spark, CALL_LOG_SCHEMA, [(*call, 200) for call in calls])


def export(*pairs: tuple) -> str:
    """Return the JSON for a history file with one play per (artist, title) pair."""
    defaults = {"endTime": "2024-01-01 10:00", "msPlayed": 1000}
    return json.dumps(
        [{"artistName": a, "trackName": t, **defaults} for a, t in pairs], indent=2
    )


def write_folder(folder: Path, file_contents: dict[str, str]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in file_contents.items():
        (folder / name).write_bytes(text.encode())


def contents(folder: Path) -> dict[str, str]:
    """Map each file name in `folder` to its text. The folder must contain only files."""
    return {path.name: path.read_bytes().decode() for path in folder.iterdir()}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df`, or only `columns`, as tuples in a deterministic order with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return _to_sorted_rows(selected_df.toArrow())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def shuffle_count(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Count the shuffle records written (`rows`) and input records read (`read`) in the block.

    The counts are populated on exit from an event log written to `folder`, which must not exist yet.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    counts = Counter()
    folder.mkdir()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield counts
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as event_log:
        for line in event_log:
            if line.startswith('{"Event":"SparkListenerTaskEnd"'):
                metrics = json.loads(line).get("Task Metrics", {})
                shuffle_metrics = metrics.get("Shuffle Write Metrics", {})
                counts["rows"] += shuffle_metrics.get("Shuffle Records Written", 0)
                counts["read"] += metrics.get("Input Metrics", {}).get(
                    "Records Read", 0
                )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have equal columns and rows, ignoring row order, with float tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        _to_sorted_rows(actual),
        _to_sorted_rows(expected.cast(_make_nullable(actual.schema))),
    ):
        assert got == wanted or all(map(_close, got, wanted)), f"{got} != {wanted}"


def _make_nullable(schema: pa.Schema) -> pa.Schema:
    return pa.schema([field.with_nullable(True) for field in schema])


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    dtypes = table.schema.types
    sort_indices = sorted(
        range(len(dtypes)), key=lambda i: pa.types.is_floating(dtypes[i])
    )
    is_nested = [pa.types.is_nested(dtype) for dtype in dtypes]

    def sort_key(row: tuple) -> list:
        return [
            (row[i] is not None, repr(row[i]) if is_nested[i] else row[i])
            for i in sort_indices
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
