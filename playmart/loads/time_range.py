"""Read the fact rows in a time range without a full table scan."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from playmart.schemas import PLAY_COLUMNS, SONGPLAYS, Table
from playmart.sources.warehouse import Warehouse


def read_plays_between(
    warehouse: Warehouse, table: Table, start: datetime, end: datetime
) -> DataFrame:
    """Return the plays from ``start`` (inclusive) to ``end`` (exclusive), both naive UTC times.

    ``table`` is ``SONGPLAYS`` or ``SONGPLAYS_BY_DAY``. Partitions outside the range are pruned
    before file listing, and each file is sorted by time so Parquet can skip most other rows.
    """
    if start.tzinfo or end.tzinfo:
        raise ValueError("give the range in UTC, without a time zone")
    first_day = start.date().replace(day=1) if table == SONGPLAYS else start.date()
    last_day = (end - timedelta.resolution).date()
    partitions = [
        day
        for day in warehouse.stored(table).partitions
        if str(first_day) <= day <= str(last_day)
    ]
    time = col("start_time")
    plays = warehouse.read(table, partitions).where(
        (time >= _timestamp_literal(start)) & (time < _timestamp_literal(end))
    )
    return plays.select(*PLAY_COLUMNS)


def _timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
