"""Apply streaming micro-batches to warehouse tables with exactly-once semantics.

Events can arrive arbitrarily late, so state cannot be evicted by a watermark. It is stored in
tables instead, and each batch reads and rewrites only the affected partitions. A batch's table
changes and batch ID are committed atomically: if Spark replays a batch after a restart, it was
either never committed or is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.loads.compaction import compact
from playmart.schemas import Table
from playmart.sources import files
from playmart.sources.erased import exclude_erased
from playmart.sources.lineage import get_generation
from playmart.sources.scratch import temporary_intermediates
from playmart.sources.warehouse import Warehouse, WriteConflict

BatchHandler = Callable[[Warehouse, DataFrame], None]

# Every batch adds directories, so small ones in the modified tables are compacted at this interval.
BATCHES_PER_COMPACTION = 64


def start(
    name: str,
    source: DataFrame,
    warehouse: Warehouse,
    handle_batch: BatchHandler,
    every: str | None = None,
    target_table: Table | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, which takes exclusive use of the ``warehouse`` instance.

    It stops once caught up, unless given a trigger interval such as '5 minutes'.

    Args:
        target_table: The output table, if a reset or batch load can reinitialize it. The stream
            then starts from a new checkpoint; a query that is running at the time fails.
    """

    def get_stream_id() -> str:
        generation = get_generation(warehouse, target_table) if target_table else 0
        return f"{name}-{generation}" if generation else name

    stream_id = get_stream_id()
    last_batch_key = f"last_batch_of_{stream_id}"
    checkpoint = f"{warehouse.root}/_streams/{stream_id}"
    if last_batch_key in warehouse.notes and not files.exists(
        warehouse.spark, checkpoint
    ):
        raise FileNotFoundError(
            f"without {checkpoint} it is unknown which files were applied"
        )

    @temporary_intermediates()
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        if get_stream_id() != stream_id:
            raise WriteConflict(
                f"{target_table.name} has started over; start the stream again"
            )
        if batch_id > warehouse.notes.get(last_batch_key, -1):
            tables_before = set(warehouse.tables.values())
            handle_batch(warehouse, exclude_erased(warehouse, batch_df))
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                for changed in set(warehouse.tables.values()) - tables_before:
                    compact(warehouse, changed.table)
            warehouse.notes[last_batch_key] = batch_id
            warehouse.publish()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = source.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()


def run(
    name: str,
    source: DataFrame,
    warehouse_dir: str | None,
    handle_batch: BatchHandler,
    every: str | None = None,
    target_table: Table | None = None,
) -> Warehouse:
    """Start the stream, await termination and return the warehouse. See ``start``."""
    warehouse = Warehouse(source.sparkSession, warehouse_dir)
    start(name, source, warehouse, handle_batch, every, target_table).awaitTermination()
    return warehouse
