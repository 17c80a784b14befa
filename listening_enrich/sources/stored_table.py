"""A Parquet table with atomic commits."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listening_enrich.operators.joins import join_on
from listening_enrich.operators.windows import first_per_group
from listening_enrich.storage.paths import StoragePath, literal_path

# Each pending merge slows down reads, so the table is compacted after this many.
MERGES_PER_REWRITE = 32


class _Commit(NamedTuple):
    number: int
    kind: str
    folder: str
    label: str


class StoredTable:
    """A merge-on-read table made of Parquet folders tracked by a commit log.

    Each commit writes only its own rows to a new folder, then adds an empty marker file to the log.
    If a job fails before that, the table is unchanged. Commits with a `label` are idempotent, so a
    delivery or micro-batch can be replayed safely. Old folders are never deleted, so DataFrames
    read before a commit remain valid. Concurrent writers are not supported.

    If `schema` is omitted, it is inferred from the first write. `bucket_by` lists SQL expressions
    that are hashed to assign rows to buckets, which lets readers prune buckets. Their values must
    never change for a given key. The bucket count is the number of shuffle partitions in the
    session that first opens the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._root = StoragePath(spark, folder)
        self._log = self._root / "_log"
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._known = sorted(map(_parse_commit, self._log.names()))
        self._bucket = None
        if bucket_by:
            self._bucket = f"pmod(xxhash64({', '.join(bucket_by)}), {self._buckets()})"

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def labels(self) -> list[str]:
        """Return the labels recorded in the commit log."""
        return [commit.label for commit in self._commits() if commit.label]

    def bucket_list(self) -> Column:
        """Return an aggregate expression that collects the distinct bucket IDs of its input."""
        return F.collect_set(F.expr(self._bucket))

    def read(
        self, near: DataFrame | None = None, *, buckets: list[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to the buckets that rows in `near` hash to.

        Callers that already scan those rows can pass their `bucket_list` result as `buckets`.
        """
        if near is not None and self._bucket and self.exists():
            buckets = [
                bucket
                for (bucket,) in near.selectExpr(self._bucket).distinct().collect()
            ]
        commits = self._current_commits()
        snapshot_df = self._scan(
            [commit for commit in commits if commit.kind != "merge"], buckets
        )
        merges = [commit for commit in commits if commit.kind == "merge"]
        if merges:
            changes_df = self._scan(merges, buckets)
            latest_df = (
                first_per_group(changes_df, self._keys, "_commit DESC")
                if merges[1:]
                else changes_df
            )
            unchanged_df = join_on(
                snapshot_df, changes_df.select(*self._keys), self._keys, "anti"
            )
            snapshot_df = unchanged_df.union(latest_df.filter("NOT _deleted"))
        return snapshot_df.drop("_commit", "_deleted")

    def appended(self, label: str) -> DataFrame:
        """Return the rows added by the latest `append` with this label."""
        commits = [
            c for c in self._commits() if c.kind == "append" and c.label == label
        ]
        return self._scan(commits[-1:], None).drop("_commit", "_deleted")

    def stored_rows(self) -> int:
        """Count the rows a full read scans, including those superseded by pending merges."""
        return self._scan(self._current_commits(), None).count()

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with `df`."""
        self._commit(df, "replace", label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows. If the table is keyed, their keys must never have appeared in it."""
        self._commit(df, "append", label)

    def merge(
        self,
        df: DataFrame,
        label: str = "",
        delete_if: str = "false",
        overwrite: bool = False,
    ) -> None:
        """Upsert one row per key, or delete the key where the SQL predicate `delete_if` is true.

        Set `overwrite` when `df` covers every stored key, to rewrite the table from it.
        """
        if not self._keys:
            raise ValueError("Merging needs a table with keys")
        if overwrite or not self.exists():
            self.replace(df.filter(f"NOT ({delete_if})"), label)
            return
        self._commit(df, "merge", label, delete_if)
        if (
            sum(commit.kind == "merge" for commit in self._current_commits())
            >= MERGES_PER_REWRITE
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite the table into a single folder to speed up reads after many commits."""
        self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the folders needed only by DataFrames read before the last rewrite."""
        superseded_commits = self._commits()[: -len(self._current_commits())]
        return [f"{self._root}/{commit.folder}" for commit in superseded_commits]

    def _buckets(self) -> int:
        metadata_path = self._root / "_buckets"
        if not metadata_path.names():
            (
                metadata_path / self._spark.conf.get("spark.sql.shuffle.partitions")
            ).make_empty_file()
        return int(metadata_path.names()[0])

    def _commits(self) -> list[_Commit]:
        commits = list(self._known)
        while new_entries := self._log.names(f"{len(commits):09d}.*"):
            if len(new_entries) > 1:
                raise RuntimeError(
                    f"Two jobs wrote to {self._root} at the same time: {new_entries}"
                )
            commits.append(_parse_commit(new_entries[0]))
        self._known = commits
        return commits

    def _current_commits(self) -> list[_Commit]:
        commits = self._commits()
        return commits[
            max((c.number for c in commits if c.kind == "replace"), default=0) :
        ]

    def _scan(self, commits: list[_Commit], buckets: list[int] | None) -> DataFrame:
        folders = [self._root / commit.folder for commit in commits]
        if buckets is not None:
            bucket_glob = "_bucket={" + ",".join(map(str, buckets)) + "}"
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in folder.names(bucket_glob)
            ]
        folders = list(map(literal_path, folders))
        if self._schema is None:
            if not folders:
                raise FileNotFoundError(f"Nothing has been written to {self._root} yet")
            sample_df = self._spark.read.parquet(folders[0], recursiveFileLookup=True)
            self._schema = sample_df.drop("_commit", "_deleted").schema
        schema = (
            StructType(list(self._schema))
            .add("_commit", "integer")
            .add("_deleted", "boolean")
        )
        if not folders:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _commit(
        self, df: DataFrame, kind: str, label: str, delete_if: str = "false"
    ) -> None:
        if label in self.labels():
            return
        if self._schema is None:
            self._schema = (self.read() if self.exists() else df).schema
        commit_number = len(self._commits())
        folder = self._root.new_subfolder("rows")
        columns = [f"`{name}`" for name in self._schema.names]
        commit_df = df.selectExpr(
            *columns, f"{commit_number} AS _commit", f"{delete_if} AS _deleted"
        )
        if self._bucket:
            bucketed_df = commit_df.selectExpr("*", f"{self._bucket} AS _bucket")
            bucketed_df.hint("rebalance", "_bucket").write.partitionBy(
                "_bucket"
            ).parquet(str(folder))
        else:
            commit_df.write.parquet(str(folder))
        entry = f"{commit_number:09d}.{kind}.{folder.name}.{quote(label, safe='')}"
        (self._log / entry).make_empty_file()


def _parse_commit(entry: str) -> _Commit:
    commit_number, kind, folder, label = entry.split(".", 3)
    return _Commit(int(commit_number), kind, folder, unquote(label))
