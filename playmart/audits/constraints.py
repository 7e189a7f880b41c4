"""NOT NULL, primary key, foreign key and column width checks for the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from playmart.functions.calendar import start_time
from playmart.operators.bags import stack_tables, union_all
from playmart.plans.plays import TRACK_KEY, all_plays, key_by_track
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, USERS, Table

# Exceptions allowed by design. Any other duplicate or missing key indicates a faulty load.
TABLES_ALLOWING_DUPLICATE_KEYS = (USERS.name, SONGS.name, ARTISTS.name)
TABLES_ALLOWING_MISSING_KEYS = (USERS.name, ARTISTS.name)


def count_nulls(table: Table, candidates: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and the null count per required column, weighting each row by ``n``."""
    exprs = ["n", *(f"IF({name} IS NULL, n, 0)" for name in table.required)]
    n_rows, *n_nulls = candidates.selectExpr(
        *(f"coalesce(sum({e}), 0)" for e in exprs)
    ).first()
    return n_rows, dict(zip(table.required, n_nulls))


def build_weighted_fact_candidates(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the required fact columns, one row per ``n`` play-song pairs sharing a null pattern.

    Plays and catalog rows are pre-aggregated by title and artist before the join.
    """

    def pre_aggregate(rows: DataFrame, weight: str) -> DataFrame:
        columns = [name for name in rows.columns if name not in TRACK_KEY]
        grouped = rows.groupBy(*TRACK_KEY, *map(isnull, columns))
        return grouped.agg(
            count("*").alias(weight), *(F.max(name).alias(name) for name in columns)
        )

    time_col = start_time("ts").alias("start_time")
    user_col = expr("userid AS user_id")
    plays = pre_aggregate(
        all_plays(events).select(*TRACK_KEY, time_col, user_col), "n_plays"
    )
    catalog = pre_aggregate(key_by_track(songs, "song_id", "artist_id"), "n_entries")
    return plays.join(catalog, TRACK_KEY).withColumn("n", expr("n_plays * n_entries"))


def find_duplicate_keys(table: Table, rows: DataFrame) -> DataFrame:
    """Return duplicate primary key values with their total and distinct row counts."""
    distinct_rows = rows.groupBy(*table.columns).agg(count("*").alias("_copies"))
    key_counts = distinct_rows.groupBy(table.primary_key).agg(
        F.sum("_copies").alias("n_rows"), count("*").alias("n_variants")
    )
    return key_counts.where("n_rows > 1").select(
        lit(table.name).alias("table_name"),
        col(table.primary_key).cast("string").alias("key_value"),
        "n_rows",
        "n_variants",
    )


def find_orphan_keys(plays: DataFrame, dimensions: dict[Table, DataFrame]) -> DataFrame:
    """Return foreign keys with no matching dimension row, with the number of plays affected.

    Each row of ``plays`` represents ``n`` fact rows. All dimensions are checked in a single pass.
    """
    join_keys = ["dimension", "key_value"]
    keys = [table.primary_key for table in dimensions]
    dimension = coalesce(*(when(isnotnull(t.primary_key), t.name) for t in dimensions))
    foreign_keys = plays.groupingSets([[key] for key in keys], *keys).agg(
        dimension.alias("dimension"),
        coalesce(*(col(key).cast("string") for key in keys)).alias("key_value"),
        F.sum("n").alias("n_plays"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
    dimension_keys = union_all(
        rows.selectExpr(f"'{table.name}'", f"string({table.primary_key})").toDF(
            *join_keys
        )
        for table, rows in dimensions.items()
    )
    return foreign_keys.drop(*keys).join(dimension_keys, join_keys, "left_anti")


def check_integrity(star: dict[Table, DataFrame]) -> DataFrame:
    """Check key uniqueness and referential integrity per table; ``is_sound`` marks a pass."""
    primary_keys = [
        (table.name, rows.selectExpr(f"string({table.primary_key})", "true"))
        for table, rows in star.items()
    ]
    fk_exprs = [
        f"'{table.name}', string({table.primary_key})"
        for table in star
        if table != SONGPLAYS
    ]
    foreign_keys = star[SONGPLAYS].selectExpr(
        f"stack({len(fk_exprs)}, {', '.join(fk_exprs)})", "false"
    )
    all_keys = stack_tables(primary_keys, "key string, is_own boolean").union(
        foreign_keys
    )
    key_counts = all_keys.groupBy("table_name", "key").agg(
        expr("count_if(is_own) AS n_rows"), expr("count_if(NOT is_own) AS n_plays")
    )
    table_counts = key_counts.groupBy("table_name").agg(
        expr("count_if(n_rows > 1) AS n_repeated_keys"),
        expr("count_if(n_rows = 0 AND n_plays > 0) AS n_missing_keys"),
        expr("sum(IF(n_rows = 0, n_plays, 0)) AS n_orphan_plays"),
    )
    name = col("table_name")
    is_pk_valid = (col("n_repeated_keys") == 0) | name.isin(
        *TABLES_ALLOWING_DUPLICATE_KEYS
    )
    is_fk_valid = (col("n_missing_keys") == 0) | name.isin(
        *TABLES_ALLOWING_MISSING_KEYS
    )
    return table_counts.withColumn("is_sound", is_pk_valid & is_fk_valid)


def width_overruns(table: Table, rows: DataFrame) -> DataFrame:
    """Count each string column's values and how many exceed its ``width`` in bytes and characters.

    ``table_fits`` is true if no value in any column is too long. The table is scanned once.
    """
    stat_exprs = ", ".join(
        f"struct('{table.name}' AS table_name, '{name}' AS column_name, {width} AS width,"
        f" count({name}) AS n_values,"
        f" count_if(octet_length({name}) > {width}) AS n_too_long,"
        f" count_if(length({name}) > {width}) AS n_over_chars,"
        f" max(octet_length({name})) AS max_bytes)"
        for name, width in table.widths.items()
    )
    stats = rows.selectExpr(f"array({stat_exprs}) AS columns")
    return stats.selectExpr(
        "inline(columns)", "array_max(columns.n_too_long) = 0 AS table_fits"
    )


def values_beyond_width(table: Table, rows: DataFrame) -> DataFrame:
    """Return strings that exceed their column width in UTF-8 bytes, with their row's primary key.

    The row's ``user_id``, if any, is included so that user erasure also covers these values.
    """
    widths = table.widths.items()
    stack_args = ", ".join(f"'{name}', {width}, {name}" for name, width in widths)
    oversized = rows.where(
        " OR ".join(f"octet_length({name}) > {width}" for name, width in widths)
    )
    return oversized.selectExpr(
        f"'{table.name}' AS table_name",
        f"string({table.primary_key}) AS key_value",
        "user_id" if "user_id" in table.columns else "bigint(NULL) AS user_id",
        f"stack({len(widths)}, {stack_args}) AS (column_name, width, value)",
    ).where("octet_length(value) > width")


def find_not_null_violations(table: Table, candidates: DataFrame) -> DataFrame:
    """Return rows that violate a NOT NULL constraint, listing the null columns in ``missing``."""
    missing = concat_ws(",", *(when(isnull(name), name) for name in table.required))
    return candidates.where(~table.is_complete()).withColumn("missing", missing)
