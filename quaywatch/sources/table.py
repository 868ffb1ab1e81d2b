"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder in place destroys it if the job fails, and a job cannot overwrite its
own input. Each change is therefore written to a new folder, then committed with a small numbered
JSON file listing the table's current folders. The commit also stores the job's progress (a streaming
batch ID, the last upstream version read), so data and progress are updated atomically.

This is a minimal substitute for a table format with transactions and MERGE.
A table supports one writer at a time. This module never deletes data: see `Table.superseded_folders`.
"""

from __future__ import annotations

import dataclasses
import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywatch.operators.joins import (
    BLOOM_FILTER_SCHEMA,
    fingerprints,
    narrow_to,
    split_by,
)
from quaywatch.operators.merge import DELETED, REPLACED, upsert
from quaywatch.schemas import Columns, conform_to_schema, to_ddl, create_empty_df
from quaywatch.session import release_memory
from quaywatch.sources.folders import StorageFolder

_ROW_PRESERVING_OPERATIONS = ("compact", "progress")

# Below this average number of rows per file, a shuffle to merge small files is worth its cost.
MIN_FILE_ROWS = 10_000

# For tables of at least this size, reads split off rows unaffected by upserts to avoid shuffling them.
MIN_SPLIT_BYTES = 2 << 20

# For writes of at least this size, releasing memory afterwards is cheap relative to the write itself.
MIN_RELEASE_BYTES = 8 << 20

# Flags an upserted row whose key was not already in the table. Null or false when unknown.
_INSERTED = "_inserted"

# Subfolder of an upsert. The leading underscore hides it from scans of the upsert's data.
_REPLACED_KEYS_PATH = "_replaced/keys"

# Hexadecimal IDs make up most of a stored row. Zstandard halves their size; Snappy does not compress them.
COMPRESSION = "zstd"

_FORMAT_OPTIONS = {
    # The default JSON timestamp format truncates to milliseconds.
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"},
    "parquet": {"compression": COMPRESSION},
}


@dataclass(frozen=True)
class _Commit:
    """Metadata for one table version, including the operation that produced it."""

    version: int = 0
    operation: str | None = None
    seed: str | None = None
    folders: Sequence[str] = ()
    upserts: Sequence[str] = ()
    progress: dict[str, int] = field(default_factory=dict)


def _format_commit_filename(version: int) -> str:
    return f"_commit.{version:010d}.json"


def estimate_direct_write_tasks(
    spark: SparkSession, row_count: int, num_partitions: float, max_rows_per_task: int
) -> int | None:
    """Return the task count for writing without a shuffle, or None if the rows should be rebalanced first.

    Each task handles at most `max_rows_per_task` rows and writes one file per partition, so too many partitions
    would produce small files. The task count is scaled up by as much as four times to use otherwise idle cores.
    """
    if (
        row_count < max_rows_per_task
        or max_rows_per_task < num_partitions * MIN_FILE_ROWS
    ):
        return None
    min_tasks = math.ceil(row_count / max_rows_per_task)
    return max(min_tasks, min(spark.sparkContext.defaultParallelism, 4 * min_tasks))


class Table:
    """A versioned table with a declared schema, an optional unique key and an optional partition column.

    Write methods accept progress markers as keyword arguments and commit them with the data.
    Upserts retain the previous values of the `remembered` columns for downstream tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: Sequence[str] = (),
        partition: str | None = None,
        remembered: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path)
        self.columns = columns
        self.key = key
        self.partition = partition
        self.remembered = remembered
        self.options = {"format": file_format, **_FORMAT_OPTIONS.get(file_format, {})}
        self._known = _Commit()

    @property
    def version(self) -> int:
        """The latest commit version, or 0 if the table has never been written."""
        return self._latest().version

    @property
    def progress(self) -> dict[str, int]:
        """The progress markers committed since the table was last replaced."""
        return dict(self._latest().progress)

    @property
    def folders(self) -> Sequence[str]:
        """The base data subfolders, excluding upserts."""
        return self._latest().folders

    def read(self, version: int | None = None) -> DataFrame:
        """Return a snapshot of the latest or given version. Later writes do not affect the result."""
        commit = self._state(version)
        if not commit.upserts:
            return self._base(commit)
        return self._merged(
            commit, self._base(commit), self._scan(commit.upserts, self._upsert_columns)
        )

    def unmerged(self) -> DataFrame:
        """Return all stored rows, including replaced ones, as a cheap alternative to `read` for size estimates."""
        commit = self._latest()
        return self._base(commit).union(self._scan(commit.upserts, self.columns))

    def lookup(
        self, wanted: DataFrame | None, key: Sequence[str], version: int | None = None
    ) -> DataFrame:
        """Read the table, applying the Bloom filter `wanted` to `key` if given. Excluded rows are only scanned."""
        if wanted is None:
            return self.read(version)
        commit = self._state(version)
        filter_by_key = partial(narrow_to, wanted=wanted, key=key)
        if not commit.upserts:
            return filter_by_key(self._base(commit))
        base_df = filter_by_key(self._base(commit))
        changes_df = self._scan(commit.upserts, self._upsert_columns)
        if set(key) <= set(self.key):
            return self._merged(commit, base_df, filter_by_key(changes_df))
        # An upsert may have changed a row so that it no longer matches, so apply all upserts before filtering.
        return filter_by_key(self._merged(commit, base_df, changes_df))

    def appended_since(self, version: int) -> DataFrame | None:
        """Return the rows appended after `version`, or None if another operation also changed the data."""
        folders = self._written_since(version, "append")
        return (
            None
            if folders is None
            else self._scan(folders, self.columns, bool(self.partition))
        )

    def upserted_since(self, version: int) -> DataFrame | None:
        """Return upserts after `version` with their previous values, or None if another operation changed the data."""
        folders = self._written_since(version, "upsert")
        return None if folders is None else self._scan(folders, self._upsert_columns)

    def seed(self, path: str) -> None:
        """Initialize a new table from existing Parquet data without copying or ever modifying it."""
        if not self.version:
            self._commit(
                "seed", _Commit(), {}, seed=StorageFolder(self.spark, path).path
            )

    def replace(self, df: DataFrame, *, gather: bool = True, **progress: int) -> None:
        """Overwrite the table with `df` and reset its progress. Set `gather` to False to skip rebalancing."""
        self._commit(
            "replace",
            _Commit(self.version),
            progress,
            folders=[self._write(df, gather)],
        )

    def is_scattered(self, df: DataFrame) -> bool:
        """Return whether writing `df` without rebalancing by partition would produce small files. Scans `df` once."""
        file_groups = df.select(
            F.spark_partition_id().alias("_task"), self.partition
        ).groupBy("_task", self.partition)
        return (
            file_groups.count().selectExpr("avg(count)").first()[0] or 0
        ) < MIN_FILE_ROWS

    def append(self, df: DataFrame, **progress: int) -> None:
        """Append rows. If the table has a key, `df` must contain only keys that have never been in the table."""
        previous_commit = self._latest()
        folder = self._write(df)
        if self._holds_rows(folder):
            self._commit(
                "append",
                previous_commit,
                progress,
                folders=[*previous_commit.folders, folder],
            )
        else:
            self.record(**progress)

    def upsert(self, df: DataFrame, **progress: int) -> None:
        """Insert or replace one row per key, or delete the key if its row is flagged as `DELETED`.

        Only the changes are written; they are merged on read until `compact` is called. Late events affect
        almost every date, so rewriting the affected partitions would rewrite the table on every run.

        If `df` has a `REPLACED` column, it may be null only for keys that are not in the table.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        previous_commit = self._latest()
        folder = f"upsert-{uuid.uuid4().hex}"
        is_deleted = F.col(DELETED) if DELETED in df.columns else F.lit(False)
        metadata_columns = {
            DELETED: is_deleted,
            "_version": F.lit(previous_commit.version + 1),
        }
        is_new_sql = " AND ".join(
            [f"{REPLACED} IS NULL", *(f"{name} IS NOT NULL" for name in self.key)]
        )
        metadata_columns[_INSERTED] = (
            F.expr(is_new_sql) & ~is_deleted if REPLACED in df.columns else F.lit(False)
        )
        if self.remembered:
            metadata_columns[REPLACED] = F.expr(
                f"struct({', '.join(f'{REPLACED}.{name}' for name in self.remembered)})"
            )
        changes_df = df.withColumns(metadata_columns)
        self._save(conform_to_schema(changes_df, self._upsert_columns), folder)
        if self._holds_rows(folder):
            upserts = [*previous_commit.upserts, folder]
            self._note_replaced_keys(previous_commit.folders, upserts)
            self._commit("upsert", previous_commit, progress, upserts=upserts)
        else:
            self.record(**progress)

    def record(self, **progress: int) -> None:
        """Commit progress markers without changing any data."""
        self._commit("progress", self._latest(), progress)

    def compact(self) -> None:
        """Rewrite the data into one folder if there are pending upserts or multiple data folders."""
        previous_commit = self._latest()
        if previous_commit.upserts:
            self._commit(
                "compact",
                previous_commit,
                {},
                seed=None,
                folders=[self._write(self.read())],
                upserts=[],
            )
        elif len(previous_commit.folders) > 1:
            appended_df = self._scan(
                previous_commit.folders, self.columns, bool(self.partition)
            )
            self._commit(
                "compact", previous_commit, {}, folders=[self._write(appended_df)]
            )

    def superseded_folders(self) -> list[str]:
        """List the folders that the latest commit does not reference.

        A retention job may delete them while no job is running, once downstream tables have caught up.
        """
        commit = self._latest()
        active_folders = {*commit.folders, *commit.upserts}
        return [
            f"{self.path}/{name}"
            for name in self._folder.names("{write=,upsert-}*")
            if name not in active_folders
        ]

    @cached_property
    def _folder(self) -> StorageFolder:
        return StorageFolder(self.spark, self.path)

    @cached_property
    def _upsert_columns(self) -> Columns:
        columns = {
            **self.columns,
            DELETED: "boolean",
            _INSERTED: "boolean",
            "_version": "bigint",
        }
        if self.remembered:
            columns[REPLACED] = (
                f"struct<{to_ddl({name: self.columns[name] for name in self.remembered})}>"
            )
        return columns

    def _load(self, filename: str) -> _Commit:
        return _Commit(**json.loads(self._folder.read_text(filename)))

    def _latest(self) -> _Commit:
        if self._folder.exists(_format_commit_filename(self._known.version + 1)):
            self._known = self._load(self._folder.last_name("_commit.*.json"))
        return self._known

    def _state(self, version: int | None) -> _Commit:
        """Return the latest commit with the same data as `version`, whose folders compaction may have superseded."""
        if version is None:
            return self._latest()
        commits = (
            self._load(_format_commit_filename(number))
            for number in range(version + 1, self.version + 1)
        )
        if equivalent_commits := list(
            takewhile(
                lambda commit: commit.operation in _ROW_PRESERVING_OPERATIONS, commits
            )
        ):
            return equivalent_commits[-1]
        return self._load(_format_commit_filename(version)) if version else _Commit()

    def _base(self, commit: _Commit) -> DataFrame:
        df = self._scan(commit.folders, self.columns, partitioned=bool(self.partition))
        if not commit.seed:
            return df
        return (
            self.spark.read.schema(to_ddl(self.columns))
            .parquet(commit.seed)
            .select(*self.columns)
            .union(df)
        )

    def _merged(
        self, commit: _Commit, base_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        replaced_keys_path = f"{commit.upserts[-1]}/{_REPLACED_KEYS_PATH}"
        if not self._folder.exists(replaced_keys_path):
            return self._applied(commit, base_df, changes_df)
        split = partial(
            split_by,
            wanted=self._scan([replaced_keys_path], BLOOM_FILTER_SCHEMA),
            key=self.key,
        )
        (base_df, unchanged_df), (changes_df, inserted_df) = split(base_df), split(
            changes_df
        )
        # Force a sort-merge join: keys can compress so well that Spark would broadcast millions based on file size.
        merged_df = self._applied(commit, base_df.hint("merge"), changes_df)
        return merged_df.union(unchanged_df).union(
            inserted_df.selectExpr(*self.columns)
        )

    def _note_replaced_keys(
        self, folders: Sequence[str], upserts: Sequence[str]
    ) -> None:
        """For large tables, save a Bloom filter of all keys replaced by pending upserts with the latest upsert."""
        if any(
            size >= MIN_SPLIT_BYTES
            for size in accumulate(map(self._folder.size, (*upserts, *folders)))
        ):
            replacements_df = self._scan(upserts, self._upsert_columns).filter(
                f"{_INSERTED} IS NOT TRUE"
            )
            fingerprints(replacements_df, self.key).write.save(
                f"{self.path}/{upserts[-1]}/{_REPLACED_KEYS_PATH}", **self.options
            )

    def _applied(
        self, commit: _Commit, base_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        merged_df = upsert(
            base_df,
            changes_df,
            self.key,
            order="_version DESC" if len(commit.upserts) > 1 else None,
        )
        return merged_df.filter(f"{DELETED} IS NOT TRUE").selectExpr(*self.columns)

    def _written_since(self, version: int, operation: str) -> list[str] | None:
        commits = (
            self._load(_format_commit_filename(number))
            for number in range(version + 1, self.version + 1)
        )
        data_commits = [
            commit
            for commit in commits
            if commit.operation not in _ROW_PRESERVING_OPERATIONS
        ]
        if any(commit.operation != operation for commit in data_commits):
            return None
        return [
            (commit.upserts if operation == "upsert" else commit.folders)[-1]
            for commit in data_commits
        ]

    def _commit(
        self, operation: str, previous: _Commit, progress: dict[str, int], **changes
    ) -> None:
        commit = dataclasses.replace(
            previous,
            version=previous.version + 1,
            operation=operation,
            progress=previous.progress | progress,
            **changes,
        )
        self._folder.publish_text(
            _format_commit_filename(commit.version),
            json.dumps(dataclasses.asdict(commit)),
        )
        self._known = commit

    def _write(self, df: DataFrame, gather: bool = True) -> str:
        folder = f"write={uuid.uuid4()}"
        df = conform_to_schema(df, self.columns)
        if self.partition and gather:
            # Rebalance to write few files per partition and to split partitions too large for one task.
            df = df.hint("rebalance", self.partition)
        self._save(df, folder, self.partition)
        return folder

    def _save(self, df: DataFrame, folder: str, partition: str | None = None) -> None:
        df.write.save(f"{self.path}/{folder}", partitionBy=partition, **self.options)
        if self._folder.size(folder) >= MIN_RELEASE_BYTES:
            release_memory(self.spark)

    def _holds_rows(self, folder: str) -> bool:
        """Return whether the folder has rows. An empty write produces at most one file, so more files need no scan."""
        return (
            len(self._folder.names(f"{folder}/[^_.]*")) > 1
            or not self._scan([folder], self.columns).isEmpty()
        )

    def _scan(
        self, folders: Sequence[str], columns: Columns, partitioned: bool = False
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(to_ddl(columns))
        paths = [f"{self.path}/{folder}" for folder in folders]
        if partitioned:
            return reader.load(paths, basePath=self.path, **self.options).selectExpr(
                *columns
            )
        return reader.load(paths, **self.options)
