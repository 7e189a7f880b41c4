"""Retract one day's files from a warehouse. The caller must publish.

Staged rows record their source file, so raw files are not reread. One copy of a fact row is deleted
for each copy that the retracted records produced, and only the affected months are rewritten.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, struct, to_date

from playmart.loads.star import (
    FIRST_STREAMED_KEY,
    HAS_MERGED,
    get_dependent_dimensions,
    rebuild_tables,
)
from playmart.operators.bags import compare_rows, union_all
from playmart.operators.joins import lookup_join, prefilter_by_keys
from playmart.plans import star
from playmart.schemas import (
    REJECT_TABLES,
    LOADED_LOGS,
    LOADED_SONG_FILES,
    MATCHED_COLUMNS,
    PENDING_EVENTS,
    PLAY_COLUMNS,
    QUARANTINED_SONGPLAYS,
    SONGPLAYS,
    SONGPLAYS_BY_DAY,
    STAGING,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR,
    TIME,
    Table,
)
from playmart.session import run_concurrently
from playmart.sources.layout import collect_partition_labels
from playmart.sources.scratch import materialize, temporary_intermediates
from playmart.sources.warehouse import Warehouse

# Duplicates of a fact row are ranked in blocks of this many keys, so no task has to hold them all.
KEYS_PER_BLOCK = 2**20

_SONGPLAY_KEY = SONGPLAYS.primary_key
_FILE_MANIFESTS = {STAGING_EVENTS: LOADED_LOGS, STAGING_SONGS: LOADED_SONG_FILES}


@temporary_intermediates()
def retract(warehouse: Warehouse, day: date) -> DataFrame:
    """Update the seven tables to match an initial load without the files delivered on ``day``.

    The remaining fact rows keep their keys. Returns ``rows_before``, ``rows_after``,
    ``rows_removed`` and ``rows_restored`` per table. Raises ``ValueError`` if upserts or streams
    have modified the warehouse since its initial load, because they do not retain overwritten rows.
    """
    _require_sources(warehouse)
    before = warehouse.snapshot()
    retraction_tasks = (
        partial(_retract_staged_records, warehouse, table, day) for table in STAGING
    )
    events, songs = run_concurrently(warehouse.spark, *retraction_tasks)
    if changed := [
        table for table in STAGING if warehouse.stored(table) != before.stored(table)
    ]:
        event_matches = star.fact_candidates(
            events, before.read(STAGING_SONGS), *MATCHED_COLUMNS
        )
        song_matches = star.fact_candidates(
            warehouse.read(STAGING_EVENTS), songs, *MATCHED_COLUMNS
        )
        retracted = materialize(event_matches.union(song_matches))
        warehouse.drop(SONGPLAYS_BY_DAY)
        run_concurrently(
            warehouse.spark,
            lambda: _remove_plays(warehouse, retracted.where(SONGPLAYS.is_complete())),
            lambda: _remove_quarantined_plays(
                warehouse, retracted.where(~SONGPLAYS.is_complete())
            ),
            lambda: rebuild_tables(warehouse, *get_dependent_dimensions(changed)),
        )
    return union_all(
        compare_rows(before.read(table), warehouse.read(table)).selectExpr(
            f"'{table.name}' AS table_name",
            "rows_before",
            "rows_after",
            "rows_removed",
            "rows_added AS rows_restored",
        )
        for table in (*STAGING, *STAR)
    )


def _require_sources(warehouse: Warehouse) -> None:
    sources = union_all(
        warehouse.read(table, hidden=True).select("file_path") for table in STAGING
    )
    if (
        warehouse.notes.keys() & {HAS_MERGED, FIRST_STREAMED_KEY}
        or warehouse.is_filled(PENDING_EVENTS)
        or not all(manifest in warehouse for manifest in _FILE_MANIFESTS.values())
        or not sources.where("file_path IS NULL").isEmpty()
    ):
        raise ValueError(
            f"{warehouse.root} is not as an initial load left it; load it anew"
        )


def _retract_staged_records(
    warehouse: Warehouse, staged: Table, day: date
) -> DataFrame:
    """Delete the valid and rejected records of the day's files, and return the valid ones.

    The files remain in the load manifest, so a later delivery cannot reload them.
    """
    manifest = warehouse.read(_FILE_MANIFESTS[staged])
    files = manifest.where(to_date("delivered_at") == day).select("file_path")

    def delete_records(table: Table) -> DataFrame:
        rows = warehouse.read(table, hidden=True)
        retracted = materialize(lookup_join(rows, files, ["file_path"], "left_semi"))
        if not retracted.isEmpty():
            warehouse.replace(
                table, lookup_join(rows, files, ["file_path"], "left_anti")
            )
        return retracted

    delete_tasks = (
        partial(delete_records, table) for table in (staged, REJECT_TABLES[staged])
    )
    return run_concurrently(warehouse.spark, *delete_tasks)[0]


def _remove_plays(warehouse: Warehouse, retracted: DataFrame) -> None:
    """Delete one fact row per ``retracted`` row, along with any time rows this orphans."""
    if not (months := collect_partition_labels(SONGPLAYS, retracted)):
        return
    existing = warehouse.read(SONGPLAYS, months, hidden=True)
    keys = materialize(
        _find_keys_to_delete(
            prefilter_by_keys(existing, retracted, "start_time"), retracted
        )
    )
    warehouse.replace_partitions(
        SONGPLAYS, months, lookup_join(existing, keys, [_SONGPLAY_KEY], "left_anti")
    )

    referenced = prefilter_by_keys(
        warehouse.read(SONGPLAYS, months), retracted, "start_time"
    ).select("start_time")
    orphaned = (
        retracted.select("start_time")
        .distinct()
        .join(referenced.distinct(), "start_time", "left_anti")
    )
    times = lookup_join(
        warehouse.read(TIME), materialize(orphaned), ["start_time"], "left_anti"
    )
    warehouse.replace(TIME, times)


def _find_keys_to_delete(existing: DataFrame, retracted: DataFrame) -> DataFrame:
    """For each row that occurs n times in ``retracted``, return its n highest ``existing`` keys."""
    play = struct(*PLAY_COLUMNS, *MATCHED_COLUMNS).alias("play")
    delete_counts = materialize(retracted.groupBy(play).agg(count("*").alias("n_lost")))
    block = expr(f"{_SONGPLAY_KEY} div {KEYS_PER_BLOCK} AS block")
    candidates = materialize(
        lookup_join(
            existing.select(play, _SONGPLAY_KEY, block), delete_counts, ["play"]
        )
    )

    block_counts = candidates.groupBy("play", "block").count()
    running_total = F.sum("count").over(
        Window.partitionBy("play").orderBy(desc("block"))
    )
    offsets = block_counts.select(
        "play", "block", (running_total - col("count")).alias("n_greater")
    )
    rank_in_block = row_number().over(
        Window.partitionBy("play", "block").orderBy(desc(_SONGPLAY_KEY))
    )
    ranked = candidates.withColumn("place", rank_in_block).join(
        offsets.hint("merge"), ["play", "block"]
    )
    return ranked.where("n_greater + place <= n_lost").select(_SONGPLAY_KEY)


def _remove_quarantined_plays(warehouse: Warehouse, retracted: DataFrame) -> None:
    if months := collect_partition_labels(QUARANTINED_SONGPLAYS, retracted):
        remaining = warehouse.read(QUARANTINED_SONGPLAYS, months).exceptAll(
            retracted.select(*PLAY_COLUMNS)
        )
        warehouse.replace_partitions(QUARANTINED_SONGPLAYS, months, remaining)
