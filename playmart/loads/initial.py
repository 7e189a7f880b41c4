"""Resumable full load from raw JSON to the star schema.

Completed tables are checkpointed on a warehouse branch named after the delivery. They become
visible to readers only when all are complete and the delivery is within its error limits. Partial
output from an interrupted run is never committed, so it is never read.
"""

from __future__ import annotations

import json
import logging
import warnings
from collections.abc import Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from playmart.loads import staging, star
from playmart.loads.upkeep import LAST_LOAD, count_rows, compute_table_counts
from playmart.schemas import (
    ARTISTS,
    ERASED_USERS,
    REJECT_TABLES,
    LOADED_SONG_FILES,
    SONGPLAYS,
    SONGS,
    STAGING,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR,
    TIME,
    USERS,
    Table,
)
from playmart.session import iter_concurrent_results, run_concurrently
from playmart.sources.delivery import Delivery
from playmart.sources.lineage import reset_lineage
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.warehouse import Warehouse

BAD_LINE_LIMIT = 250
BAD_FILE_LIMIT = 1

# Tables within a phase are built concurrently and depend only on earlier phases.
PHASES = (STAGING, (SONGPLAYS, USERS, SONGS, ARTISTS), (TIME,))

_LOAD_COUNT_KEY = "n_published_loads"

_log = logging.getLogger(__name__)


class LoadRejectedError(UserWarning):
    """A delivery has too many bad records, so nothing was published."""


class LoadRun:
    """A single run of a load. Resumes an interrupted run of the same, unchanged delivery.

    Args:
        tables: The tables to load. They replace the published versions.
        bad_line_limit: The number of bad log lines at which the load is rejected.
        bad_file_limit: The number of bad song files at which the load is rejected.

    Attributes:
        progress: The completed tables and rejected records, kept even if the load is rejected.
    """

    def __init__(
        self,
        delivery: Delivery,
        warehouse_dir: str | None = None,
        tables: Sequence[Table] = (*STAGING, *STAR),
        bad_line_limit: int = BAD_LINE_LIMIT,
        bad_file_limit: int = BAD_FILE_LIMIT,
    ):
        self.delivery = delivery
        self.tables = tables
        self.limits = {STAGING_EVENTS: bad_line_limit, STAGING_SONGS: bad_file_limit}
        self.warehouse = Warehouse(delivery.spark, warehouse_dir)
        self.progress = Warehouse(delivery.spark, self.warehouse.root, self._branch())
        if self.progress.notes.get("refused"):
            # Restart: the error limit may have been raised, or a file fixed with the same mtime.
            self.progress.tables.clear()
            self.progress.notes.clear()
        self.run_no = max(self.finished.values(), default=0) + 1

    @property
    def finished(self) -> dict[str, int]:
        """Completed table names, in order, mapped to the number of the run that completed them."""
        return self.progress.notes.get("finished", {})

    @property
    def published(self) -> bool:
        """Whether this load's tables are visible to readers."""
        return self.warehouse.notes.get(LAST_LOAD) == self.progress.branch

    def run(self) -> LoadRun:
        """Build the remaining tables and publish the load, or warn with ``LoadRejectedError``."""
        for phase in PHASES:
            self.finish(*(table for table in phase if table in self.tables))
        if not self.published:
            violations = self._complaints()
            if violations:
                self._refuse(violations)
            else:
                self._publish()
        return self

    def finish(self, *tables: Table) -> None:
        """Build independent ``tables``, skipping completed ones, and checkpoint each in order."""
        pending = [table for table in tables if table.name not in self.finished]
        build_tasks = [
            partial(self._build, table, self.progress.snapshot()) for table in pending
        ]
        for table, written in zip(
            pending, iter_concurrent_results(self.progress.spark, *build_tasks)
        ):
            self.progress.tables.update(written)
            self.progress.notes["finished"] = {**self.finished, table.name: self.run_no}
            self.progress.publish()
            _log.info("run %d finished %s", self.run_no, table.name)

    def counts(self) -> DataFrame:
        """Return each table's row, distinct key and rejected record counts, and publish status."""
        counts = compute_table_counts(
            self.progress, self.tables, kept_out_as="n_rejected"
        )
        return counts.withColumn("published", lit(self.published))

    def steps(self) -> DataFrame:
        """Return each table's step number, the run that completed it, and its row count."""
        steps = create_arrow_dataframe(
            self.progress.spark,
            [
                (name, step_no, run_no)
                for step_no, (name, run_no) in enumerate(self.finished.items(), 1)
            ],
            "table_name string, step_no int, finished_in_run int",
        )
        return steps.join(count_rows(self.progress, self.tables), "table_name")

    def _branch(self) -> str:
        """Return a branch name that is stable until a source file or a loaded table changes."""
        sources = []
        if STAGING_EVENTS in self.tables:
            sources += [self.delivery.logs, self.delivery.path_list]
        if STAGING_SONGS in self.tables:
            sources += [self.delivery.songs]
        load_spec = json.dumps(
            [[t.name for t in self.tables], self.delivery.fingerprint(*sources)]
        )
        fingerprint = sha256(load_spec.encode()).hexdigest()[:16]

        last_load = self.warehouse.notes.get(LAST_LOAD, "")
        if last_load.endswith(fingerprint):
            loaded = Warehouse(self.warehouse.spark, self.warehouse.root, last_load)
            if all(loaded.stored(t) == self.warehouse.stored(t) for t in self.tables):
                return last_load
        return f"load-{self.warehouse.notes.get(_LOAD_COUNT_KEY, 0) + 1}-{fingerprint}"

    def _build(self, table: Table, snapshot: Warehouse) -> dict:
        """Write ``table`` and its bookkeeping tables, and return the stored tables by name."""
        snapshot.tables[ERASED_USERS.name] = self.warehouse.stored(ERASED_USERS)
        existing_names = set(snapshot.tables)
        if table == STAGING_EVENTS:
            staging.append_events(
                snapshot, self.delivery.log_lines, self.delivery.log_keys
            )
        elif table == STAGING_SONGS:
            staging.append_songs(snapshot, self.delivery.song_files)
        else:
            star.rebuild_tables(snapshot, table)
        return {
            name: stored
            for name, stored in snapshot.tables.items()
            if name not in existing_names
        }

    def _complaints(self) -> list[str]:
        def check_error_limit(table: Table) -> str | None:
            rejected = self.progress.read(REJECT_TABLES[table])
            n_bad, first_file = rejected.selectExpr(
                "count(*)", "min(file_path)"
            ).collect()[0]
            if n_bad < self.limits[table]:
                return None
            return f"{n_bad} bad records for {table.name}, first in {first_file}"

        checks = (
            partial(check_error_limit, table)
            for table in self.limits
            if table in self.tables
        )
        return list(filter(None, run_concurrently(self.progress.spark, *checks)))

    def _refuse(self, violations: list[str]) -> None:
        self.progress.notes["refused"] = True
        self.progress.publish()
        location_hint = f"see branch '{self.progress.branch}' of {self.warehouse.root}"
        warnings.warn(
            f"nothing published: {'; '.join(violations)}; {location_hint}",
            LoadRejectedError,
            3,
        )

    def _publish(self) -> None:
        warehouse = self.warehouse
        notes = self.warehouse.notes
        for table in self.tables:
            reset_lineage(warehouse, table)
        if SONGPLAYS in self.tables:
            warehouse.tables.update(self.progress.tables)
            star.reset_fact_metadata(
                warehouse, next_key=self.progress.read(SONGPLAYS).count()
            )
        else:
            # This delivery is not in the star schema yet, so a later load must not skip it.
            with staging.leaving_pending(warehouse):
                warehouse.tables.update(self.progress.tables)
            if STAGING_SONGS in self.tables:
                warehouse.drop(LOADED_SONG_FILES)
        notes.update(
            {
                LAST_LOAD: self.progress.branch,
                _LOAD_COUNT_KEY: notes.get(_LOAD_COUNT_KEY, 0) + 1,
            }
        )
        warehouse.publish()
