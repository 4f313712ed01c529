"""A folder of Parquet tables with atomic multi-table commits.

Spark writes each load to its own folder, ``<table>/load=<id>/month=<YYYY-MM>``. A small
numbered commit file in ``_commits`` then records which folders are current. As a result:

* a correction applies to all tables and the ledger atomically, or to none if the job fails before committing;
* a month partition can be replaced or cleared without affecting the others;
* a running query reads a consistent snapshot, because files are never overwritten or deleted.

``unused_folders`` and ``old_commits`` list obsolete paths for external retention tooling to clean up.
"""

import json
import uuid
from collections.abc import Container, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.session import (
    empty_dataframe,
    new_scratch_path,
    enable_concurrent_partition_writers,
)
from farelake.store.folder import Folder

_COMMITS_DIR = "_commits"
_UNPARTITIONED_KEY = ""

# Compact a month once streaming appends take it past this many loads, to keep reads fast.
MAX_LOADS_PER_MONTH = 100

# A task buffers one Parquet row group for each open file.
_ROW_GROUP_BYTES = 32 * 2**20


class ConcurrentUpdateError(RuntimeError):
    """Raised when another writer commits first. The transaction has no visible effect and can be retried."""


@dataclass(frozen=True)
class Table:
    """The name, schema and file layout of a stored table.

    A ``monthly`` table is partitioned by its ``month`` column. ``sorted_by`` orders the rows
    in each file so that filters skip row groups. A ``compact`` table, whose size depends on the number
    of zones rather than trips, is written as one file per month to keep reads fast. ``split_by`` names a
    string column that subpartitions each month, so that readers can prune partitions by its value.
    """

    name: str
    columns: str
    monthly: bool = True
    sorted_by: tuple[str, ...] = ()
    compact: bool = False
    split_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


def _commit_file(commit_no: int) -> str:
    return f"{_COMMITS_DIR}/{commit_no:012d}.json"


def _parse_partition_value(path: str, column: str) -> str:
    """Extract a partition column's value from a Hive-style path."""
    return path.partition(f"/{column}=")[2].partition("/")[0]


class Snapshot:
    """A view of the tables as of one commit, isolated from later commits."""

    def __init__(self, spark: SparkSession, folder: Folder, commit_no: int):
        self.spark = spark
        self._folder = folder
        self.commit_no = commit_no
        commit = (
            json.loads(folder.read_text(_commit_file(commit_no))) if commit_no else {}
        )
        self._loads: dict[str, dict[str, list[str]]] = commit.get("tables", {})
        self.stream_batches: dict[str, int] = commit.get("stream_batches", {})
        # Row count of the largest group by table, month and subpartition, for tables whose writer records it.
        self.largest_groups: dict[str, dict[str, dict[str, int]]] = commit.get(
            "largest_groups", {}
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._loads

    def months(self, table: Table) -> list[str]:
        """Return the non-empty months of a monthly table, oldest first, without running a Spark job."""
        return sorted(
            month for month, paths in self._loads.get(table.name, {}).items() if paths
        )

    def was_written(self, table: Table, month: str) -> bool:
        """Return whether the month was written with the table's current partitioning, even if it is empty."""
        paths = self._loads.get(table.name, {}).get(month)
        return paths is not None and all(
            _parse_partition_value(path, table.split_by or "month") for path in paths
        )

    def read(
        self,
        table: Table,
        months: Iterable[str] | None = None,
        splits: Container[str] | None = None,
    ) -> DataFrame:
        """Read the table, optionally pruned to the given ``months`` and subpartitions (``splits``).

        If no matching data was written, return an empty DataFrame with the table's schema.
        """
        loads = self._loads.get(table.name, {})
        selected_months = loads if months is None else set(months)
        paths = [
            self._folder.address(path)
            for month in selected_months
            for path in loads.get(month, ())
            if splits is None or _parse_partition_value(path, table.split_by) in splits
        ]
        if not paths:
            return empty_dataframe(self.spark, table.columns)
        reader = self.spark.read.schema(f"{table.columns}, load string")
        df = reader.option("basePath", self._folder.address(table.name)).parquet(*paths)
        return df.select(*table.schema.names)

    def folders(self) -> set[str]:
        """Return all folders referenced by this snapshot, relative to the warehouse root."""
        return {
            path
            for loads in self._loads.values()
            for paths in loads.values()
            for path in paths
        }


class Transaction(Snapshot):
    """Changes staged on top of a snapshot. It reads its own writes; other readers see them after commit.

    Different tables may be written from different threads.
    """

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._loads.setdefault(table.name, {})

    def replace_table(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._loads[table.name] = self._write(table, df)

    def replace_months(
        self, table: Table, df: DataFrame, months: Iterable[str] = ()
    ) -> None:
        """Overwrite the month partitions present in ``df``, and clear any others listed in ``months``."""
        paths_by_month = self._write(table, df)
        self._loads.setdefault(table.name, {}).update(
            {month: [] for month in months} | paths_by_month
        )

    def append(self, table: Table, df: DataFrame) -> list[str]:
        """Append ``df`` to the table and return the affected months, compacting any that become fragmented."""
        paths_by_month = self._write(table, df)
        loads = self._loads.setdefault(table.name, {})
        for month, paths in paths_by_month.items():
            loads.setdefault(month, []).extend(paths)
        if fragmented_months := [
            month for month in paths_by_month if len(loads[month]) > MAX_LOADS_PER_MONTH
        ]:
            self.replace_months(table, self.read(table, fragmented_months))
        return sorted(paths_by_month)

    def _write(self, table: Table, df: DataFrame) -> dict[str, list[str]]:
        """Write a new load and return its partition paths, keyed by month."""
        load_path = f"{table.name}/load={uuid.uuid4().hex}"
        df = df.to(table.schema)
        if not table.monthly:
            df.write.parquet(self._folder.address(load_path))
            return {_UNPARTITIONED_KEY: [load_path]}
        partition_cols = ["month", table.split_by] if table.split_by else ["month"]
        if table.compact:
            df = df.hint("rebalance", *partition_cols)
        if table.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sorted_by)
        enable_concurrent_partition_writers(df.sparkSession)
        writer = df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy(*partition_cols).parquet(self._folder.address(load_path))
        paths_by_month = {}
        for path in self._folder.matches(
            "/".join([load_path, *(f"{column}=*" for column in partition_cols)])
        ):
            paths_by_month.setdefault(_parse_partition_value(path, "month"), []).append(
                path
            )
        return paths_by_month

    def publish(self) -> None:
        """Commit all staged changes atomically."""
        commit_no = self.commit_no + 1
        commit = {
            "commit_no": commit_no,
            "tables": self._loads,
            "stream_batches": self.stream_batches,
            "largest_groups": self.largest_groups,
        }
        if not self._folder.create_text(
            _commit_file(commit_no), json.dumps(commit, indent=1)
        ):
            raise ConcurrentUpdateError(
                f"Another writer made commit {commit_no} in {self._folder.root}"
            )
        self.commit_no = commit_no


class Warehouse:
    """The tables stored under one folder or bucket prefix. Intended for multiple readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.root
        self._known_commit = 0

    @classmethod
    def in_scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space for a one-off run."""
        return cls(spark, new_scratch_path(spark, label))

    def newest_commit(self) -> int:
        """Return the latest commit number, or 0 if there is none, searching forward from the last known commit."""
        commit_no = self._known_commit
        if not self._folder.exists(_commit_file(commit_no)):
            latest_path = self._folder.last_match(f"{_COMMITS_DIR}/*.json")
            commit_no = int(PurePosixPath(latest_path).stem) if latest_path else 0
        while self._folder.exists(_commit_file(commit_no + 1)):
            commit_no += 1
        self._known_commit = commit_no
        return commit_no

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables at the latest commit."""
        return Snapshot(self.spark, self._folder, self.newest_commit())

    def read(self, table: Table, months: Iterable[str] | None = None) -> DataFrame:
        """Read a table at the latest commit. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(table, months)

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Open a transaction and commit it when the block exits. Nothing is committed if the block raises."""
        txn = Transaction(self.spark, self._folder, self.newest_commit())
        yield txn
        txn.publish()
        self._known_commit = txn.commit_no

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored result."""
        with self.update() as txn:
            txn.replace_table(table, df)
        return txn.read(table)

    def unused_folders(self) -> list[str]:
        """Return the full paths of superseded and orphaned loads.

        They can be expired once no writer is running and no query still reads an older snapshot.
        """
        active_paths = {
            "/".join(path.split("/")[:3]) for path in self.snapshot().folders()
        }
        active_loads = {path.rpartition("/month=")[0] for path in active_paths}
        unused_paths = []
        for load_path in self._folder.matches("*/load=*"):
            folders = (
                self._folder.matches(f"{load_path}/month=*")
                if load_path in active_loads
                else [load_path]
            )
            unused_paths += [
                self._folder.address(folder)
                for folder in folders
                if folder not in active_paths
            ]
        return unused_paths

    def old_commits(self) -> list[str]:
        """Return the full paths of all commit files except the latest. They can be expired, oldest first."""
        return [
            self._folder.address(path)
            for path in self._folder.matches(f"{_COMMITS_DIR}/*.json")[:-1]
        ]
