"""Test data builders and assertion helpers."""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cache
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from playmart.definitions import read_definitions
from playmart.schemas import (
    LOG_LINES,
    LOG_PATHS,
    SONG_FILES,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
)
from playmart.sources import layout
from playmart.sources.literals import create_arrow_dataframe
from playmart.sources.warehouse import Warehouse

INPUTS = (STAGING_EVENTS, STAGING_SONGS, LOG_LINES, SONG_FILES, LOG_PATHS)

_CAMEL_CASE = {
    "firstname": "firstName",
    "iteminsession": "itemInSession",
    "lastname": "lastName",
    "session_id": "sessionId",
    "useragent": "userAgent",
    "userid": "userId",
}
LOG_KEYS = [_CAMEL_CASE.get(name, name) for name in STAGING_EVENTS.columns]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
DELIVERED_AT = datetime(2025, 4, 2)


def ms(moment: str) -> int:
    """Convert an ISO date or datetime in UTC to epoch milliseconds."""
    return (
        int(datetime.fromisoformat(moment).replace(tzinfo=timezone.utc).timestamp())
        * 1000
    )


def event(**values) -> dict:
    """Build an event for user 1 playing the default song, with ``values`` as overrides."""
    defaults = {"artist": "Ann", "song": "Tune", "page": "NextSong", "level": "free"}
    defaults |= {"userid": 1, "session_id": 1, "ts": ms("2025-01-06"), "length": 100.0}
    return dict.fromkeys(STAGING_EVENTS.columns) | defaults | values


def song(**values) -> dict:
    """Build the default song's catalog row, with ``values`` as overrides."""
    defaults = {
        "artist_id": "A1",
        "artist_name": "Ann",
        "song_id": "S1",
        "title": "Tune",
    }
    return dict.fromkeys(STAGING_SONGS.columns) | defaults | {"year": 2000} | values


def as_line(record: dict | str) -> str:
    """Serialize an event as a JSON log line. Strings are returned unchanged."""
    if isinstance(record, str):
        return record
    return json.dumps(
        {_CAMEL_CASE.get(name, name): value for name, value in record.items()}
    )


def log_file(
    records, name: str = "logs/2025/04/a.json", at: datetime = DELIVERED_AT
) -> list[dict]:
    """Build the ``log_lines`` rows for one file."""
    return [
        {
            "file_path": name,
            "line_no": line_no,
            "delivered_at": at,
            "line_text": as_line(record),
        }
        for line_no, record in enumerate(records, 1)
    ]


def song_file(
    record: dict | str, name: str = "songs/a.json", at: datetime = DELIVERED_AT
) -> dict:
    """Build the ``song_files`` row for one file."""
    text = record if isinstance(record, str) else json.dumps(record, indent=1)
    return {"file_path": name, "delivered_at": at, "file_text": text}


def add_rows(folder: Path, table: Table, rows) -> None:
    """Append rows to a table in a data directory as a new Parquet file."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.fields]
    )
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), table_dir / f"{uuid4().hex}.parquet"
    )


def data_folder(folder: Path, events=(), songs=(), lines=(), files=()) -> str:
    """Write all five input tables to ``folder`` and return its path."""
    paths = [
        {"path_no": i, "json_path": f"$['{key}']"} for i, key in enumerate(LOG_KEYS, 1)
    ]
    for table, rows in zip(INPUTS, (events, songs, lines, files, reversed(paths))):
        add_rows(folder, table, rows)
    return str(folder)


def raw_folder(folder: Path, lines=(), files=()) -> str:
    """Write a delivery as raw JSON files in nested directories and return the root path."""
    for subdir in ("logs", "songs"):
        (folder / subdir).mkdir(parents=True, exist_ok=True)
    paths = {"jsonpaths": [f"$['{key}']" for key in LOG_KEYS]}
    (folder / "log_paths.json").write_text(json.dumps(paths))
    contents = {file["file_path"]: file["file_text"] for file in files}
    for line in lines:
        contents[line["file_path"]] = (
            contents.get(line["file_path"], "") + line["line_text"] + "\n"
        )
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")
    return str(folder)


def published(spark, warehouse_dir: str) -> dict[str, list[tuple]]:
    """Return the rows of every currently published table, keyed by table name."""
    tables = Warehouse(spark, warehouse_dir).tables
    return {
        name: rows_of(stored_table.read(spark)) for name, stored_table in tables.items()
    }


def create_dataframe(spark, table: Table, rows) -> DataFrame:
    """Create a DataFrame with the columns of ``table`` from dictionaries."""
    values = [[row.get(field.name) for field in table.stored_fields] for row in rows]
    return create_arrow_dataframe(spark, values, table.ddl).select(*table.columns)


def staged(spark, events=(), songs=(song(),)) -> tuple[DataFrame, DataFrame]:
    """Create the staging events and staging songs DataFrames from dictionaries."""
    return create_dataframe(spark, STAGING_EVENTS, events), create_dataframe(
        spark, STAGING_SONGS, songs
    )


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in INPUTS:
            path = Path(folder) / f"{table.name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM '{source}'")
        return pa.table(connection.sql(sql))


@cache
def defined(folder: Path | str, name: str) -> pa.Table:
    """Run a named SQL definition. Results are cached, so the data in ``folder`` must not change."""
    return run_sql(folder, read_definitions()[name])


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return str(non_floats), [value for value in row if isinstance(value, float)]


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(list(columns)) if columns else table
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted in the same order as ``rows_of``."""
    return sorted(map(tuple, rows), key=_sort_key)


def assert_rows(actual: DataFrame | list, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual = rows_of(actual) if isinstance(actual, DataFrame) else sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert all(
            _is_close(a, b) for a, b in zip(left, right, strict=True)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the column names, types and rows match."""
    table = actual.toArrow()
    assert [(f.name, f.type) for f in table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(rows_of(table), rows_of(expected))


def get_executed_plan(result: DataFrame) -> str:
    """Execute ``result`` and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # When the status store is full, Spark evicts skipped stages first, regardless of their age.
    stages += map(store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids))


def count_shuffled_rows(stages) -> list[int]:
    """Return the shuffle write record count for each stage captured by ``stages_run``."""
    return [stage.shuffleWriteRecords() for stage in stages]


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopping_at(table_name: str):
    """Inject a failure after about half of a table's rows are written to its new directory."""
    write_rows = layout.write_rows

    def write_or_fail(table: Table, df: DataFrame, folder: str) -> list[str]:
        if table.name != table_name:
            return write_rows(table, df, folder)
        write_rows(table, df.sample(0.5, seed=1), folder)
        raise Stopped(table_name)

    with patch.object(layout, "write_rows", write_or_fail):
        yield


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_cases_concurrently(request, spark, test, check):
    """Run ``check`` in a thread pool for each selected case of ``test``. For use in fixtures.

    A single small job would leave most cores idle. Yields the futures keyed by case ID.
    """
    cases = [item.callspec for item in request.session.items if item.function is test]
    with ThreadPoolExecutor(5) as pool:
        target = inheritable_thread_target(spark)(check)
        yield {case.id: pool.submit(target, **case.params) for case in cases}
        pool.shutdown(cancel_futures=True)
