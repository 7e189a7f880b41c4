"""A directory of Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory. A small versioned JSON manifest lists the directories
that make up each table, and publishing creates the next manifest. Nothing is overwritten or
deleted, so readers see a consistent snapshot while a load runs, and an interrupted load leaves no
visible changes.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Sequence
from copy import copy
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from playmart.schemas import Table
from playmart.session import run_concurrently
from playmart.sources import files, layout
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.scratch import new_scratch_path

PUBLISHED = "published"

_log = logging.getLogger(__name__)


class WriteConflict(RuntimeError):
    """Raised when a concurrent writer has published a change to the same table."""


@dataclass(frozen=True)
class StoredTable:
    """A table definition and the directories that hold all or some of its rows."""

    table: Table
    folders: tuple[str, ...] = ()

    @property
    def partitions(self) -> list[str]:
        """The sorted labels of the non-empty partitions."""
        return sorted({layout.parse_partition_label(path) for path in self.folders})

    def folders_of(self, partitions: Collection[str]) -> tuple[str, ...]:
        """Return the directories for the given partition labels."""
        labels = set(partitions)
        return tuple(
            path
            for path in self.folders
            if layout.parse_partition_label(path) in labels
        )

    def read(self, spark: SparkSession, hidden: bool = False) -> DataFrame:
        """Read the stored rows, including internal metadata columns if ``hidden`` is set."""
        if self.folders:
            df = spark.read.schema(self.table.ddl).parquet(*self.folders)
        else:
            df = create_arrow_dataframe(spark, [], self.table.ddl)
        return df if hidden else df.drop(*(field.name for field in self.table.hidden))

    def split_off_hits(self) -> tuple[StoredTable, StoredTable]:
        """Split into regular data (read by bucket) and hot-key data (read in even splits)."""
        hot_key_table = replace(layout.get_hot_key_table(self.table), distribution=None)
        hot_paths = {
            path for path in self.folders if hot_key_table.name in path.split("/")[-3:]
        }
        regular_paths = tuple(path for path in self.folders if path not in hot_paths)
        return StoredTable(self.table, regular_paths), StoredTable(
            hot_key_table, tuple(sorted(hot_paths))
        )

    def read_laid_out(self, spark: SparkSession) -> DataFrame:
        """Read the rows with bucketing metadata, exposing the partition label as ``part``.

        Hot keys skew their buckets. To avoid that, read each side of ``split_off_hits`` separately.
        """
        if self.folders:
            return layout.read_registered(spark, self.table, self.folders)
        partition_cols = {layout.PARTITION: lit("")} if self.table.partition else {}
        return self.read(spark).withColumns(partition_cols)


class Warehouse:
    """The latest version of a warehouse, plus this instance's unpublished changes.

    Multiple threads may share an instance as long as they write to different tables.

    Args:
        root: The warehouse directory. Defaults to a new one in the shared checkpoint directory.
        branch: The version history to track. Readers use the default branch; a long-running load
            checkpoints its progress in another.

    Attributes:
        tables: The stored tables by name.
        notes: Small JSON metadata values published with the tables, such as the next surrogate key.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, branch: str = PUBLISHED
    ):
        self.spark = spark
        self.root = files.qualify_path(
            spark, root or new_scratch_path(spark, "warehouse")
        )
        self.branch = branch
        self.version = 0
        self.refresh()

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open the warehouse at ``root``, which must have at least one published table."""
        warehouse = cls(spark, root)
        if not warehouse.tables:
            raise FileNotFoundError(f"{root} holds no published table")
        return warehouse

    def __contains__(self, table: Table) -> bool:
        return table.name in self.tables

    def stored(self, table: Table) -> StoredTable:
        """Return the ``StoredTable`` for ``table``, or an empty one if it does not exist yet."""
        return self.tables.get(table.name, StoredTable(table))

    def is_filled(self, table: Table) -> bool:
        """Return whether a load has written to ``table``."""
        return bool(self.stored(table).folders)

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        hidden: bool = False,
    ) -> DataFrame:
        """Read all or selected partitions of ``table``. A missing table reads as empty."""
        stored = self.stored(table)
        paths = stored.folders if partitions is None else stored.folders_of(partitions)
        return StoredTable(table, paths).read(self.spark, hidden)

    def snapshot(self) -> Warehouse:
        """Return an independent copy; later changes to either instance do not affect the other."""
        snapshot = copy(self)
        snapshot.tables, snapshot.notes = dict(self.tables), dict(self.notes)
        return snapshot

    def create(self, table: Table, existing_files: Sequence[str] = ()) -> None:
        """Create or replace ``table``, either empty or referencing Parquet files in place."""
        paths = tuple(files.qualify_path(self.spark, path) for path in existing_files)
        self.tables[table.name] = StoredTable(table, paths)

    def drop(self, table: Table) -> None:
        """Drop ``table`` if it exists, without deleting its files."""
        self.tables.pop(table.name, None)

    def replace(self, table: Table, df: DataFrame) -> StoredTable:
        """Overwrite ``table`` with ``df``. Like every write, this returns the data it wrote."""
        return self._write(table, df, kept=())

    def append(self, table: Table, df: DataFrame) -> StoredTable:
        """Append ``df`` to ``table`` using the table's existing layout."""
        return self.replace_folders(table, (), df)

    def replace_partitions(
        self, table: Table, partitions: Collection[str], df: DataFrame
    ) -> StoredTable:
        """Overwrite the given partitions with ``df``."""
        if self.stored(table).table.partition != table.partition:
            raise ValueError(
                f"{table.name} is not stored in partitions of {table.partition}"
            )
        return self.replace_folders(
            table, self.stored(table).folders_of(partitions), df
        )

    def replace_folders(
        self, table: Table, paths: Collection[str], df: DataFrame
    ) -> StoredTable:
        """Replace the rows stored in the given directories with ``df``."""
        stored = self.stored(table)
        replaced_paths = set(paths)
        retained_paths = [path for path in stored.folders if path not in replaced_paths]
        return self._write(stored.table, df, retained_paths)

    def append_where(
        self, table: Table, df: DataFrame, condition: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Write all of ``df`` in one pass, appending only rows matching ``condition`` to ``table``.

        Assumes the table has no layout. Returns the appended and remaining rows, with all columns.
        """
        output_dir = self._new_folder(table)
        routed_df = df.withColumn(
            layout.PARTITION, when(condition, "in").otherwise("out")
        )
        routed_df.write.parquet(output_dir, partitionBy=layout.PARTITION)
        written_paths = layout.list_partition_folders(self.spark, output_dir)
        appended_paths = [
            path for path in written_paths if layout.parse_partition_label(path) == "in"
        ]
        self.tables[table.name] = StoredTable(
            table, (*self.stored(table).folders, *appended_paths)
        )

        written_df = self.spark.read.schema(routed_df.schema).parquet(output_dir)
        is_appended = col(layout.PARTITION) == "in"
        return tuple(
            written_df.where(predicate).drop(layout.PARTITION)
            for predicate in (is_appended, ~is_appended)
        )

    def refresh(self) -> None:
        """Load the latest version and discard unpublished changes."""
        # Version numbers are contiguous, so exponential search finds the latest in a few probes.
        stride = 1
        while stride:
            if files.exists(self.spark, self._version_file(self.version + stride)):
                self.version, stride = self.version + stride, 2 * stride
            else:
                stride //= 2
        manifest = {"tables": {}, "notes": {}}
        if self.version:
            manifest = json.loads(
                files.read_text(self.spark, self._version_file(self.version))
            )
        self.tables = {
            name: self._decode(entry) for name, entry in manifest["tables"].items()
        }
        self.notes = manifest["notes"]
        self._base = (dict(self.tables), dict(self.notes))

    def publish(self) -> None:
        """Commit all changes atomically. Concurrent writes to different tables are allowed."""
        while (self.tables, self.notes) != self._base:
            tables = {
                name: self._encode(stored) for name, stored in self.tables.items()
            }
            manifest = json.dumps({"tables": tables, "notes": self.notes})
            if files.create_text(
                self.spark, self._version_file(self.version + 1), manifest
            ):
                self.version += 1
                self._base = (dict(self.tables), dict(self.notes))
                _log.info(
                    "recorded version %d of '%s' in %s",
                    self.version,
                    self.branch,
                    self.root,
                )
            else:
                (base_tables, base_notes), tables, notes = (
                    self._base,
                    self.tables,
                    self.notes,
                )
                self.refresh()
                self.tables, self.notes = (
                    _three_way_merge(base_tables, tables, self.tables),
                    _three_way_merge(base_notes, notes, self.notes),
                )

    def _write(self, table: Table, df: DataFrame, kept: Sequence[str]) -> StoredTable:
        def write(target_table: Table, subset_df: DataFrame) -> list[str]:
            return layout.write_rows(
                target_table, subset_df, self._new_folder(target_table)
            )

        if table.hits:
            regular_paths, hot_paths = run_concurrently(
                self.spark,
                lambda: write(table, df.where(~layout.is_hot_key(table))),
                lambda: write(
                    layout.get_hot_key_table(table), df.where(layout.is_hot_key(table))
                ),
            )
            written_paths = regular_paths + hot_paths
        else:
            written_paths = write(table, df)
        self.tables[table.name] = StoredTable(table, (*kept, *written_paths))
        _log.info("wrote %d folder(s) of %s", len(written_paths), table.name)
        return StoredTable(table, tuple(written_paths))

    def _new_folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}/{uuid4().hex}"

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{self.branch}/{version:012d}.json"

    def _encode(self, stored: StoredTable) -> dict:
        """Build a manifest entry. Paths under the root are relative so the warehouse can be moved."""
        prefix = f"{self.root}/"
        return {
            "declaration": asdict(stored.table),
            "outside": [path for path in stored.folders if not path.startswith(prefix)],
            "inside": [
                path[len(prefix) :]
                for path in stored.folders
                if path.startswith(prefix)
            ],
        }

    def _decode(self, entry: dict) -> StoredTable:
        internal_paths = (f"{self.root}/{path}" for path in entry["inside"])
        return StoredTable(
            Table.from_dict(entry["declaration"]), (*entry["outside"], *internal_paths)
        )


def _three_way_merge(base: dict, ours: dict, theirs: dict) -> dict:
    """Merge two writers' changes to ``base``, raising if both changed the same entry."""
    changed_keys = {
        name for name in base.keys() | ours.keys() if ours.get(name) != base.get(name)
    }
    for name in changed_keys:
        if theirs.get(name) != base.get(name):
            raise WriteConflict(f"{name} was changed by another writer")
    their_entries = {
        name: value for name, value in theirs.items() if name not in changed_keys
    }
    return their_entries | {
        name: value for name, value in ours.items() if name in changed_keys
    }
