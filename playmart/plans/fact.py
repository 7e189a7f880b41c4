"""A common interface to fact rows for reports and models, whether stored or derived from staging.

Callers select the columns they need: ``event_cols`` from ``userid``, ``session_id``, ``ts``,
``level``, ``location`` and ``useragent``, and ``song_cols`` from ``song_id``, ``artist_id``,
``title``, ``artist_latitude`` and ``artist_longitude``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from playmart.functions.calendar import to_epoch_ms
from playmart.operators.joins import long_tail_join, lookup_join
from playmart.operators.sizing import is_broadcastable
from playmart.plans.plays import TRACK_KEY, key_by_track, filter_not_null, user_plays
from playmart.schemas import SONGPLAYS, SONGS, STAGING_SONGS
from playmart.sources.scratch import materialize
from playmart.sources.staging import read_staging
from playmart.sources.warehouse import Warehouse

Columns = Sequence[Column | str]


def read_fact(spark: SparkSession, data_dir: str) -> Fact:
    """Read the published fact table in ``data_dir``, falling back to the staging data."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.is_filled(SONGPLAYS):
        plays = warehouse.read(SONGPLAYS, hidden=True)
        return StoredFact.of(plays, warehouse.read(STAGING_SONGS))
    return StagedFact.of(*read_staging(spark, data_dir))


@dataclass(frozen=True)
class Fact(ABC):
    """Plays that match a catalog song, along with the staged catalog ``songs``."""

    plays: DataFrame
    songs: DataFrame

    def where(self, condition: Column | str) -> Fact:
        """Filter the fact rows by a ``condition`` on event columns."""
        return replace(self, plays=self.plays.where(condition))

    @abstractmethod
    def only(self, ids: DataFrame) -> Fact:
        """Filter the fact rows to the ``song_id`` or ``artist_id`` values in ``ids``."""

    @abstractmethod
    def rows(self, event_cols: Columns, song_cols: Columns) -> DataFrame:
        """Select the given columns. Each output row represents ``n`` fact rows and may repeat."""

    def totals(self, event_cols: Columns, song_cols: Columns) -> DataFrame:
        """Count fact rows as ``n_plays``, grouped by the given columns."""
        return _sum_plays(self.rows(event_cols, song_cols))

    def coarse_totals(self, event_cols: Columns, song_cols: Columns) -> DataFrame:
        """Compute ``totals`` for low-cardinality event columns, such as a period or location."""
        return self.totals(event_cols, song_cols)


@dataclass(frozen=True)
class StagedFact(Fact):
    """Staged plays that are joined to the catalog at query time.

    Duplicate catalog rows are aggregated into a weight to avoid join fan-out.

    Attributes:
        all_songs: The catalog before filtering by ``only``; an upper bound on any subset's size.
    """

    all_songs: DataFrame

    @classmethod
    def of(cls, events: DataFrame, songs: DataFrame) -> StagedFact:
        """Create a fact from the two staging tables."""
        return cls(filter_not_null(user_plays(events), *TRACK_KEY), songs, songs)

    def only(self, ids: DataFrame) -> Fact:
        return replace(
            self, songs=lookup_join(self.songs, ids, ids.columns, "left_semi")
        )

    def rows(self, event_cols: Columns, song_cols: Columns) -> DataFrame:
        return self._matched(event_cols, self._catalog(song_cols))

    def coarse_totals(self, event_cols: Columns, song_cols: Columns) -> DataFrame:
        """Compute totals, pre-aggregating before a shuffle join to reduce skew from popular songs."""
        catalog = self._catalog(song_cols)
        if is_broadcastable(self.all_songs) or is_broadcastable(catalog):
            return _sum_plays(self._matched(event_cols, catalog))
        play_counts = self.plays.groupBy(*TRACK_KEY, *event_cols).agg(
            count("*").alias("_plays")
        )
        matched = play_counts.join(catalog, TRACK_KEY).withColumn(
            "n", expr("n * _plays")
        )
        return _sum_plays(matched.drop(*TRACK_KEY, "_plays"))

    def _catalog(self, song_cols: Columns) -> DataFrame:
        """Aggregate the catalog. Materialize it unless clearly small: its true size may allow a broadcast."""
        tracks = key_by_track(self.songs.where(SONGS.is_complete()), *song_cols)
        catalog = tracks.groupBy(*tracks.columns).agg(count("*").alias("n"))
        return catalog if is_broadcastable(self.all_songs) else materialize(catalog)

    def _matched(self, event_cols: Columns, catalog: DataFrame) -> DataFrame:
        # The timestamp keeps plays of a popular song distinct, so salting can distribute them.
        plays = self.plays.select(*TRACK_KEY, *event_cols, expr("ts AS _time"))
        size_proxy = self.all_songs if is_broadcastable(self.all_songs) else catalog
        return long_tail_join(plays, catalog, TRACK_KEY, like=size_proxy).drop(
            *TRACK_KEY, "_time"
        )


class StoredFact(Fact):
    """The warehouse's fact table, including all changes from merges and backfills.

    Timestamps have second precision. Song columns are denormalized, so no catalog join is needed.
    """

    @classmethod
    def of(cls, songplays: DataFrame, songs: DataFrame) -> StoredFact:
        """Create a fact from a ``songplays`` table."""
        plays = songplays.withColumnsRenamed(
            {"user_id": "userid", "user_agent": "useragent"}
        )
        return cls(plays.withColumn("ts", to_epoch_ms("start_time")), songs)

    def only(self, ids: DataFrame) -> Fact:
        return replace(
            self, plays=lookup_join(self.plays, ids, ids.columns, "left_semi")
        )

    def rows(self, event_cols: Columns, song_cols: Columns) -> DataFrame:
        return self.plays.select(*event_cols, *song_cols, expr("1L AS n"))


def _sum_plays(df: DataFrame) -> DataFrame:
    group_cols = [name for name in df.columns if name != "n"]
    return df.groupBy(*group_cols).agg(F.sum("n").alias("n_plays"))
