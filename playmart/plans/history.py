"""A Type 2 slowly changing dimension (SCD) of user subscription levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from playmart.functions.calendar import HOUR_MS, slot
from playmart.operators.joins import lookup_join
from playmart.operators.sequences import (
    with_next_greater,
    with_previous,
    with_running_total,
)
from playmart.plans.plays import filter_not_null
from playmart.sources.scratch import materialize


def find_level_changes(events: DataFrame) -> DataFrame:
    """Return each ``ts`` where a user's ``level`` differs from ``previous_level`` (initially null).

    Ties within a millisecond resolve to the maximum level. Hours in which a user has a single level
    are reduced to their first event before any shuffle; only mixed-level hours keep all events.
    """
    user_hour_key = ["userid", "hour"]
    valid_events = filter_not_null(events, "userid", "ts", "level").withColumn(
        "hour", slot("ts", HOUR_MS)
    )
    first_events = materialize(
        valid_events.groupBy(*user_hour_key, "level").agg(F.min("ts").alias("ts"))
    )
    mixed_hours = materialize(
        first_events.groupBy(*user_hour_key).count().where("count > 1").drop("count")
    )
    mixed_events = lookup_join(
        valid_events.select(*first_events.columns),
        mixed_hours,
        user_hour_key,
        "left_semi",
    )

    levels = (
        first_events.unionByName(mixed_events)
        .groupBy("userid", "ts")
        .agg(F.max("level").alias("level"))
    )
    lagged = with_previous(levels, ["userid"], slot("ts", HOUR_MS), ["ts", "level"])
    changes = lagged.where("NOT previous.level <=> level")
    return changes.selectExpr(
        "userid", "ts", "level", "previous.level AS previous_level"
    )


def build_level_history(events: DataFrame) -> DataFrame:
    """Build one row per continuous period at a level, valid until the user's next level change."""
    user_key, hour = ["userid"], slot("ts", HOUR_MS)
    changes = materialize(find_level_changes(events).drop("previous_level"))
    versioned = with_running_total(changes, user_key, hour, "ts", lit(1), "version_no")
    return with_next_greater(versioned, user_key, hour, "ts", "valid_to_ts").select(
        col("userid").alias("user_id"),
        col("version_no").cast("int"),
        "level",
        col("ts").alias("valid_from_ts"),
        "valid_to_ts",
        isnull("valid_to_ts").alias("is_current"),
    )
