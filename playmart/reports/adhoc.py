"""Warehouse views for ad hoc Spark SQL, with bucketed joins and monthly partition pruning."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.schemas import SONGPLAYS, SONGS
from playmart.sources.layout import PARTITION, get_catalog_table_name
from playmart.sources.pruning import months_needed
from playmart.sources.warehouse import StoredTable, Warehouse

LISTENING_BY_DECADE_SQL = """
WITH releases AS (
    SELECT song_id, max(year) AS year, max(duration) AS duration FROM songs GROUP BY song_id
),
played AS (
    SELECT play_month, year, duration FROM ordinary_songplays JOIN releases USING (song_id)
    UNION ALL
    SELECT play_month, year, duration FROM hit_songplays JOIN releases USING (song_id)
)
SELECT play_month, IF(year > 0, year - year % 10, 0) AS decade, count(*) AS n_plays,
       sum(duration) / 3600 AS play_hours
FROM played
WHERE play_month >= CAST(:since AS DATE)
GROUP BY ALL
"""

ARTIST_AUDIENCES_SQL = """
SELECT a.name AS artist_name, s.year AS release_year, u.gender, t.weekday, count(*) AS n_joined,
       count(DISTINCT p.songplay_id) AS n_plays, count(DISTINCT p.user_id) AS n_listeners
FROM songplays p
JOIN songs s ON p.song_id = s.song_id
JOIN artists a ON p.artist_id = a.artist_id
JOIN users u ON p.user_id = u.user_id
JOIN time t ON p.start_time = t.start_time
WHERE p.start_time >= CAST(:since AS TIMESTAMP_NTZ) AND p.start_time < CAST(:until AS TIMESTAMP_NTZ)
GROUP BY ALL
"""

# Temp views are session-scoped, and another thread may be querying a different warehouse.
_TEMP_VIEW_LOCK = Lock()


def run_query(warehouse: Warehouse, sql: str, **parameters: object) -> DataFrame:
    """Run ``sql`` with each table in this warehouse version registered as a temp view of the same name.

    ``songplays`` joins to ``songs`` on ``song_id`` without a shuffle, and its monthly partitions are
    pruned by the query's bounds on ``start_time``. It is also split into two views, each with a
    ``play_month``: ``hit_songplays`` (plays of the few songs too popular for one bucket, read in
    even splits) and ``ordinary_songplays``. Statements other than queries fail to parse.
    """
    spark = warehouse.spark
    fact = warehouse.stored(SONGPLAYS)
    # Only queries are valid inside parentheses, which rules out DML and DDL statements.
    query = f"(\n{sql.strip().rstrip(';')}\n)"

    def read_with_month(stored: StoredTable) -> DataFrame:
        month = col(PARTITION).try_cast("date").alias("play_month")
        return stored.read_laid_out(spark).select(*SONGPLAYS.columns, month)

    def run_pruned_query(folders: tuple[str, ...]) -> DataFrame:
        plays = StoredTable(fact.table, folders).read_laid_out(spark)
        plays.drop(PARTITION).createOrReplaceTempView(SONGPLAYS.name)
        return spark.sql(query, parameters)

    views = {name: stored.read(spark) for name, stored in warehouse.tables.items()}
    if SONGS in warehouse:
        views[SONGS.name] = warehouse.stored(SONGS).read_laid_out(spark)
    if SONGPLAYS in warehouse:
        ordinary_plays, hit_plays = map(read_with_month, fact.split_off_hits())
        views |= {"ordinary_songplays": ordinary_plays, "hit_songplays": hit_plays}
        views[SONGPLAYS.name] = fact.read_laid_out(spark).drop(PARTITION)
    with _TEMP_VIEW_LOCK:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        result = spark.sql(query, parameters)
        table_name = get_catalog_table_name(fact.table, fact.folders)
        required_folders = fact.folders_of(
            months_needed(result, table_name, SONGPLAYS.sort_key, fact.partitions)
        )
        if required_folders != fact.folders:
            result = run_pruned_query(required_folders)
            views[SONGPLAYS.name].createOrReplaceTempView(SONGPLAYS.name)
        return result
