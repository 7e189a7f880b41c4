"""Segment listeners by their time-of-day and weekend listening patterns."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, lit

from playmart.functions.calendar import utc_date, utc_hour, weekday_flag
from playmart.plans.plays import user_plays
from playmart.sources.scratch import materialize

# First and last UTC hour of each part of the day.
DAY_PARTS = {
    "night": (0, 5),
    "morning": (6, 11),
    "afternoon": (12, 17),
    "evening": (18, 23),
}
HABITS = [*DAY_PARTS, "weekend"]


def compute_listening_habits(events: DataFrame) -> DataFrame:
    """Compute each user's share of plays in each part of the day and on weekends."""
    conditions = {
        name: utc_hour("ts").between(*hours) for name, hours in DAY_PARTS.items()
    }
    conditions["weekend"] = weekday_flag(utc_date("ts")) == 0
    shares = (
        avg(condition.cast("int")).alias(name) for name, condition in conditions.items()
    )
    return user_plays(events).groupBy(expr("userid AS user_id")).agg(*shares)


def segment_listeners(
    events: DataFrame, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each user's habits and zero-based ``segment``, using k-means on unscaled shares."""
    habits = materialize(compute_listening_habits(events))
    # Spark's k-means fails with fewer than two distinct points.
    if habits.select(*HABITS).distinct().limit(2).count() < 2:
        return habits.withColumn("segment", lit(0))
    assembled = VectorAssembler(inputCols=HABITS, outputCol="features").transform(
        habits
    )
    k_means = KMeans(
        k=n_segments, seed=seed, tol=1e-3, maxIter=100, predictionCol="segment"
    )
    return k_means.fit(assembled).transform(assembled).drop("features")
