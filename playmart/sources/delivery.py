"""A raw data delivery: event logs, their JSONPaths file and song files."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.operators.bags import union_all
from playmart.schemas import LOG_LINES, LOG_PATHS, SONG_FILES, STAGING_EVENTS, Table
from playmart.sources import feeds, files, json_files
from playmart.sources.staging import (
    read_parquet_stream,
    create_stream_reader,
    table_path,
)

_PATH_STEP_PATTERN = re.compile(r"""\['(.*?)'\]|\["(.*?)"\]|\.(\w+)|\[(\d+)\]""")


@dataclass(frozen=True)
class Delivery:
    """The locations of a delivery's three inputs, each of which is read lazily.

    A location ending in ``.parquet`` is a table into which the raw files have been compacted.

    Attributes:
        logs: Nested directories of JSON Lines files, one event per line.
        path_list: A file ``{"jsonpaths": [...]}`` whose i-th path maps to the i-th event column.
        songs: Nested directories of files that each contain one JSON object.
    """

    spark: SparkSession
    logs: str
    path_list: str
    songs: str
    _listings: dict[str, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        data_dir: str,
        logs: str | None = None,
        path_list: str | None = None,
        songs: str | None = None,
    ) -> Delivery:
        """The delivery in a folder: packed tables, or ``logs``, ``log_paths.json``, ``songs``.

        Parts that lie elsewhere can be named.
        """

        def resolve_input_path(table: Table, raw_name: str) -> str:
            path = table_path(data_dir, table)
            return path if files.exists(spark, path) else f"{data_dir}/{raw_name}"

        return cls(
            spark,
            logs=logs or resolve_input_path(LOG_LINES, "logs"),
            path_list=path_list or resolve_input_path(LOG_PATHS, "log_paths.json"),
            songs=songs or resolve_input_path(SONG_FILES, "songs"),
        )

    @cached_property
    def log_keys(self) -> list[feeds.Key]:
        """The JSON key or nested path of each event column, in column order."""
        if _is_parquet(self.path_list):
            rows = (
                self.spark.read.schema(LOG_PATHS.ddl).parquet(self.path_list).collect()
            )
            paths = [path for _, path in sorted(rows)]
        else:
            paths = json.loads(files.read_text(self.spark, self.path_list))["jsonpaths"]
        if len(paths) != len(STAGING_EVENTS.fields):
            raise ValueError(
                f"need {len(STAGING_EVENTS.fields)} paths, found {len(paths)}"
            )
        return [parse_json_path(path) for path in paths]

    @cached_property
    def log_lines(self) -> DataFrame:
        """One row per log line: ``file_path``, ``delivered_at``, ``line_text`` and its position."""
        return self.log_lines_of(lit(True))

    def log_lines_of(self, file_filter: Column) -> DataFrame:
        """Return ``log_lines`` filtered by a predicate on file path and delivery time."""
        if _is_parquet(self.logs):
            return (
                self.spark.read.schema(LOG_LINES.ddl)
                .parquet(self.logs)
                .where(file_filter)
            )
        lines_df = json_files.read_log_files(self.spark.read, self.logs)
        return json_files.with_positions(lines_df.where(file_filter))

    def log_files(self) -> DataFrame:
        """Return the logs' ``file_path`` and ``delivered_at`` without reading their content."""
        if _is_parquet(self.logs):
            return self.log_lines.drop("line_no", "line_text")
        return json_files.read_whole_files(self._listing(self.logs)).drop("file_text")

    @cached_property
    def song_files(self) -> DataFrame:
        """One row per song file: ``file_path``, ``delivered_at``, ``file_text``."""
        if _is_parquet(self.songs):
            return self.spark.read.schema(SONG_FILES.ddl).parquet(self.songs)
        # Tiny input files produce tiny scan tasks. Rebalance to avoid one small file per task.
        return json_files.read_whole_files(self._listing(self.songs)).hint("rebalance")

    def fingerprint(self, *locations: str) -> str:
        """Return a checksum of the path, size and modification time of all files in the inputs."""
        metadata_df = union_all(
            self._listing(path).select("_metadata.*") for path in locations
        )
        checksum = "bit_xor(xxhash64(file_path, file_size, file_modification_time))"
        coalesced_df = metadata_df.coalesce(self.spark.sparkContext.defaultParallelism)
        return str(tuple(coalesced_df.selectExpr("count(*)", checksum).collect()[0]))

    def _listing(self, location: str) -> DataFrame:
        if location not in self._listings:
            if not files.exists(self.spark, location):
                raise FileNotFoundError(f"the delivery lacks {location}")
            self._listings[location] = json_files.list_files(self.spark.read, location)
        return self._listings[location]

    def follow_logs(self) -> DataFrame:
        """Read the log lines as a stream that picks up new files."""
        if _is_parquet(self.logs):
            return read_parquet_stream(self.spark, self.logs, LOG_LINES)
        return json_files.read_log_files(create_stream_reader(self.spark), self.logs)

    def follow_songs(self) -> DataFrame:
        """Read the song files as a stream that picks up new files."""
        if _is_parquet(self.songs):
            return read_parquet_stream(self.spark, self.songs, SONG_FILES)
        return json_files.read_whole_files(
            json_files.list_files(create_stream_reader(self.spark), self.songs)
        )

    def parsed_lines(self) -> DataFrame:
        """Return every parsed log line with its validation result."""
        return feeds.parse_log_lines(self.log_lines, self.log_keys)

    def good_events(self) -> DataFrame:
        """Return the valid events with their source metadata."""
        return self.parsed_lines().where(feeds.is_good())

    def good_songs(self) -> DataFrame:
        """Return the valid song records with their source metadata."""
        return feeds.parse_song_files(self.song_files).where(feeds.is_good())


def _is_parquet(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def parse_json_path(json_path: str) -> feeds.Key:
    """Parse a JSONPath such as ``$.album['tags'][0]`` into keys and array indices."""
    matches = list(_PATH_STEP_PATTERN.finditer(json_path))
    if not matches or "$" + "".join(match[0] for match in matches) != json_path:
        raise ValueError(f"not a path of keys and array positions: {json_path}")
    steps = tuple(
        int(match[4]) if match[4] else match[match.lastindex] for match in matches
    )
    if isinstance(steps[0], int):
        raise ValueError(f"a path must begin with a key: {json_path}")
    return steps if len(steps) > 1 else steps[0]
