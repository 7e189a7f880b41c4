"""Forecast each artist's plays for the coming week.

The forecast is an exponentially weighted mean of the artist's weekly plays, minus a small offset:
for rare events the median, which minimises absolute error, is below the mean. The decay and
offset are selected by grid search, backtesting on the last few weeks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, lit, try_divide

from playmart.functions.calendar import DAY_MS, epoch_ms, slot
from playmart.plans.fact import Fact

VALIDATION_WEEKS = 4
DECAYS = (0.7, 0.8, 0.6, 0.9, 0.45, 0.3, 0.0)
OFFSETS = (0.0, 0.2, 0.4, 0.6)


@dataclass(frozen=True)
class Smoothing:
    """Exponential smoothing parameters. Each week has ``decay`` times the weight of the next."""

    decay: float
    offset: float


def count_weekly_plays(fact: Fact, cutoff: date) -> DataFrame:
    """Return ``n_plays`` per artist and ``weeks_ago``. Forecast week 0 starts at ``cutoff``."""
    weeks_ago = (-slot(f"(ts - {epoch_ms(cutoff)})", 7 * DAY_MS)).alias("weeks_ago")
    return fact.coarse_totals([weeks_ago], ["artist_id"])


def fit(weekly_plays: DataFrame) -> Smoothing:
    """Select the parameters with the lowest absolute error on the last weeks before the cutoff."""
    backtests = _compute_weighted_means(
        weekly_plays, DECAYS, range(1, VALIDATION_WEEKS + 1)
    ).groupBy("decay")
    error_exprs = (
        expr(f"sum(abs(greatest(mean - {offset}, 0) - actual))") for offset in OFFSETS
    )
    errors = {
        decay: dict(zip(OFFSETS, totals))
        for decay, *totals in backtests.agg(*error_exprs).collect()
    }
    if not errors:
        return Smoothing(DECAYS[0], OFFSETS[0])
    param_grid = (Smoothing(*values) for values in product(DECAYS, OFFSETS))
    return min(
        param_grid,
        key=lambda params: float(f"{errors[params.decay][params.offset]:.9g}"),
    )


def forecast(weekly_plays: DataFrame, smoothing: Smoothing) -> DataFrame:
    """Return last week's, forecast and actual plays for each artist with plays before week 0."""
    means = _compute_weighted_means(weekly_plays, [smoothing.decay], [0])
    return means.where("has_history").selectExpr(
        "artist_id",
        "previous AS last_week_plays",
        f"greatest(mean - {smoothing.offset}, 0) AS forecast_plays",
        "actual AS actual_plays",
    )


def relative_error(forecasts: DataFrame) -> float | None:
    """Return the absolute forecast error relative to a naive baseline that repeats last week."""
    return forecasts.selectExpr(
        "try_divide(sum(abs(forecast_plays - actual_plays)),"
        " sum(abs(last_week_plays - actual_plays)))"
    ).first()[0]


def _compute_weighted_means(
    weekly_plays: DataFrame, decays: Sequence[float], weeks: Sequence[int]
) -> DataFrame:
    """Compute ``actual`` plays and the weighted ``mean`` of prior weeks per artist, decay and week.

    The mean covers every week that has any plays; artists missing from a week count as zero.
    """
    grid_cols = ["decay", "week"]
    grid_sql = ", ".join(
        f"({decay}D, {week})" for decay, week in product(decays, weeks)
    )

    def with_decay_weights(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr("*", f"inline(array({grid_sql})) AS (decay, week)")
        with_age = exploded.withColumn("age", expr("weeks_ago - week")).where(
            "age >= 0"
        )
        return with_age.withColumn(
            "weight", expr("IF(age = 0, 0, pow(decay, age - 1))")
        )

    grouped_weeks = with_decay_weights(
        weekly_plays.select("weeks_ago").distinct()
    ).groupBy(*grid_cols)
    total_weights = broadcast(grouped_weeks.agg(F.sum("weight").alias("all_weights")))
    grouped_plays = with_decay_weights(weekly_plays).groupBy("artist_id", *grid_cols)
    artist_totals = grouped_plays.agg(
        expr("sum(weight * n_plays) AS weighted"),
        expr("sum(IF(age = 0, n_plays, 0)) AS actual"),
        expr("sum(IF(age = 1, n_plays, 0)) AS previous"),
        expr("max(age) > 0 AS has_history"),
    )
    mean = coalesce(try_divide("weighted", "all_weights"), lit(0.0))
    return artist_totals.join(total_weights, grid_cols).withColumn("mean", mean)
