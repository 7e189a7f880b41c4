"""Propensity models that predict whether a listener will churn or upgrade next month.

Features summarise each user's behaviour up to the end of a month. A logistic regression is
trained on earlier months and their outcomes, then scores the last month before the cutoff.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    last_day,
    lit,
    when,
)

from playmart.functions.calendar import epoch_ms, month_start, utc_date
from playmart.plans.plays import filter_not_null, is_play
from playmart.sources.scratch import materialize

REGULARISATION = 0.02
MAX_ITERATIONS = 30
DECIMALS = 5

# SQL expressions over user-month aggregates. Names ending in _ever are cumulative to that month.
FEATURES = {
    "plays": "log1p(n_plays)",
    "active_days": "log1p(bit_count(day_bits))",
    "active_days_ever": "log1p(n_days_ever)",
    "active_in_last_week": "log1p(bit_count(day_bits & 127))",
    "days_since_play": "bit_count((day_bits & -day_bits) - 1)",
    "paid_share": "n_paid / n_plays",
    "plan_views": "log1p(n_plans)",
    "plan_share_ever": "n_plans_ever / (n_events_ever + 20)",
    "like_share_ever": "n_likes_ever / (n_events_ever + 20)",
}


@dataclass(frozen=True)
class Outcome:
    """A prediction target defined by two SQL predicates.

    ``eligible`` selects the user-months to model; ``happens`` labels them using the next month.
    """

    name: str
    eligible: str
    happens: str


LAPSE = Outcome("lapsed", eligible="n_plays > 0", happens="n_plays = 0")
UPGRADE = Outcome(
    "upgraded", eligible="n_free > 0 AND n_paid = 0", happens="n_paid > 0"
)


def aggregate_user_months(events: DataFrame) -> DataFrame:
    """Aggregate event counts per user and UTC month.

    Bit i of ``day_bits`` is set if the user had a play i days before the last day of the month.
    """
    day = utc_date("ts")
    day_bit = call_function("shiftleft", lit(1), datediff(last_day(day), day))
    by_user_month = filter_not_null(events, "userid", "ts").groupBy(
        expr("userid AS user_id"), month_start("ts").alias("month")
    )
    return by_user_month.agg(
        count("*").alias("n_events"),
        count_if(is_play()).alias("n_plays"),
        count_if(is_play() & (col("level") == "free")).alias("n_free"),
        count_if(is_play() & (col("level") == "paid")).alias("n_paid"),
        count_if(col("page") == "Plans").alias("n_plans"),
        count_if(col("page") == "Like").alias("n_likes"),
        bit_or(when(is_play(), day_bit).otherwise(0)).alias("day_bits"),
    )


def predict(events: DataFrame, outcome: Outcome, cutoff: date) -> DataFrame:
    """Return the ``probability`` and label for each user eligible in the month before ``cutoff``.

    ``cutoff`` must be the first day of a month. Events on or after it are used only for the
    returned labels, never for training or features.
    """
    if cutoff.day != 1:
        raise ValueError(f"the cut-off must be the first day of a month, not {cutoff}")
    is_before_cutoff = col("ts") < epoch_ms(cutoff)
    history = materialize(aggregate_user_months(events.where(is_before_cutoff)))
    samples = materialize(
        _with_outcome(_build_features(history, outcome), history, outcome)
    )

    is_scoring_month = add_months("month", 1) == lit(cutoff)
    probability = F.round(
        _fit(samples.where(~is_scoring_month), outcome), DECIMALS
    ).alias("probability")
    scored = samples.where(is_scoring_month).select("user_id", "month", probability)
    labelled = _with_outcome(
        scored, aggregate_user_months(events.where(~is_before_cutoff)), outcome
    )
    return labelled.select("user_id", "probability", outcome.name)


def compute_roc_auc(predictions: DataFrame, outcome: Outcome) -> float | None:
    """Return the area under the ROC curve, or None if either class is missing.

    Probabilities are rounded, which bounds the number of distinct values to collect and rank.
    """
    label = col(outcome.name)
    class_counts = predictions.groupBy("probability").agg(
        count_if(label), count_if(~label)
    )
    concordant_pairs = positives = negatives = 0
    for _, n_positive, n_negative in sorted(class_counts.collect()):
        concordant_pairs += n_positive * (negatives + n_negative / 2)
        positives += n_positive
        negatives += n_negative
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def _build_features(user_months: DataFrame, outcome: Outcome) -> DataFrame:
    cumulative_window = Window.partitionBy("user_id").orderBy("month")
    counts = user_months.withColumn("n_days", bit_count("day_bits"))
    count_cols = ("n_days", "n_events", "n_plans", "n_likes")
    counts = counts.withColumns(
        {f"{name}_ever": F.sum(name).over(cumulative_window) for name in count_cols}
    )
    feature_exprs = (
        f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in FEATURES.items()
    )
    return counts.where(outcome.eligible).selectExpr("user_id", "month", *feature_exprs)


def _with_outcome(
    samples: DataFrame, user_months: DataFrame, outcome: Outcome
) -> DataFrame:
    next_month_counts = user_months.withColumn("month", add_months("month", -1))
    joined = samples.join(next_month_counts, ["user_id", "month"], "left").fillna(0)
    return joined.select(*samples.columns, expr(outcome.happens).alias(outcome.name))


def _fit(samples: DataFrame, outcome: Outcome) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to a smoothed base rate if either class is missing.
    """
    n_samples, n_positive = samples.agg(count("*"), count_if(outcome.name)).first()
    if n_positive in (0, n_samples):
        return lit((n_positive + 1) / (n_samples + 2))

    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(samples)
    training = assembled.select(
        "features", col(outcome.name).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=REGULARISATION, maxIter=MAX_ITERATIONS).fit(
        training
    )
    terms = (
        float(weight) * col(name) for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
