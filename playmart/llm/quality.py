"""Hierarchical empirical Bayes quality scoring at the document, path, host and corpus levels.

Classifier probabilities are aggregated by path and host. Each host mean is shrunk toward the
corpus mean, and each path mean toward its host's estimate, with more shrinkage for smaller groups.
Prior strength is also estimated from the data, as the ratio of document variance to between-site
variance at that level. The path posterior then replaces the corpus-wide prior in each document's
odds.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log,
    lower,
    nvl,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
)

from playmart.llm.texts import unpack_row
from playmart.llm.training import probability
from playmart.operators.joins import lookup_join
from playmart.sources.scratch import materialize

# Bounds on prior strength, in pseudo-counts. The maximum represents zero between-site variance.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6


class Priors(NamedTuple):
    """Corpus mean quality and the prior strength (pseudo-count) at each level."""

    mean: float
    host_strength: float
    path_strength: float


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host (without ``www.``) and top-level directory, or nulls if malformed."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]*)/", 1
    )


def score_quality(
    docs: DataFrame, log_odds: Column, host: Column, path: Column
) -> DataFrame:
    """Add a ``quality`` score between 0 and 1 to each row, along with its component estimates.

    The components are ``text_quality`` (from ``log_odds`` alone), ``host_quality`` and
    ``path_quality``. All four overwrite existing columns of the same name. Site estimates are
    leave-one-out: they exclude the document itself, but not its duplicates. A document with a null
    host has no site and scores its ``text_quality``. A null path is treated as the host's root,
    and null log-odds as 0. No rows are dropped.

    Args:
        log_odds: Document classifier output, such as ``QualityModel.log_odds()``, which rejects
            null and empty texts. It is evaluated twice to avoid materializing the text.
    """
    site_cols = [
        host.cast("string").alias("host"),
        nvl(path.cast("string"), lit("")).alias("path"),
    ]
    text_log_odds = coalesce(log_odds, lit(0.0)).alias("log_odds")
    scored = docs.select(struct("*").alias("row"), *site_cols, text_log_odds)
    text_quality = probability(col("log_odds"))

    path_stats = materialize(
        scored.groupBy("host", "path").agg(
            count("*").cast("double").alias("path_n"),
            F.sum(text_quality).alias("path_sum"),
            F.sum(text_quality**2).alias("squares"),
        )
    )
    host_stats = materialize(_aggregate_by_host(path_stats))
    priors = _fit_priors(host_stats)
    site_stats = lookup_join(
        path_stats.drop("squares"),
        host_stats.select("host", "host_n", "host_sum"),
        ["host"],
    )
    enriched = lookup_join(
        scored,
        materialize(site_stats),
        ["host", "path"],
        "left",
        docs.select(*site_cols),
    )

    def posterior_mean(level: str, prior: Column, strength: float) -> Column:
        sum_others = col(f"{level}_sum") - text_quality
        n_others = col(f"{level}_n") - 1
        return coalesce((sum_others + strength * prior) / (n_others + strength), prior)

    host_quality = posterior_mean("host", lit(priors.mean), priors.host_strength)
    path_quality = posterior_mean("path", host_quality, priors.path_strength)
    adjusted_log_odds = (
        col("log_odds") + _logit(path_quality) - _logit(lit(priors.mean))
    )
    estimates = {
        "text_quality": text_quality,
        "host_quality": host_quality,
        "path_quality": path_quality,
    }
    return unpack_row(
        enriched, {**estimates, "quality": probability(adjusted_log_odds)}
    )


def _aggregate_by_host(path_stats: DataFrame) -> DataFrame:
    return path_stats.groupBy("host").agg(
        count("*").alias("n_paths"),
        F.sum("path_n").alias("host_n"),
        F.sum("path_sum").alias("host_sum"),
        F.sum("squares").alias("squares"),
        F.sum(F.expr("path_sum * path_sum / path_n")).alias("path_squares"),
        F.sum(F.expr("path_n * path_n")).alias("path_n_squared"),
    )


def _fit_priors(host_stats: DataFrame) -> Priors:
    """Fit priors from nested ANOVA variance components, estimated by the method of moments."""
    moment_exprs = {
        "n_hosts": "1",
        "n_paths": "n_paths",
        "n": "host_n",
        "total": "host_sum",
        "squares": "squares",
        "path_squares": "path_squares",
        "host_squares": "host_sum * host_sum / host_n",
        "path_weight": "path_n_squared / host_n",
        "path_n_squared": "path_n_squared",
        "host_n_squared": "host_n * host_n",
    }
    sum_exprs = (
        f"sum({expr}) FILTER (WHERE host IS NOT NULL) AS {name}"
        for name, expr in moment_exprs.items()
    )
    stats = host_stats.selectExpr(
        "coalesce(sum(host_sum) / sum(host_n), 0.5D) AS mean", *sum_exprs
    ).first()
    if not stats.n:
        return Priors(stats.mean, MAX_STRENGTH, MAX_STRENGTH)

    def estimate_variance(sum_squares: float, weight: float) -> float:
        return max(sum_squares, 0.0) / weight if weight > 1e-6 else 0.0

    within_var = estimate_variance(
        stats.squares - stats.path_squares, stats.n - stats.n_paths
    )
    path_excess_ss = (
        stats.path_squares
        - stats.host_squares
        - (stats.n_paths - stats.n_hosts) * within_var
    )
    path_var = estimate_variance(path_excess_ss, stats.n - stats.path_weight)
    host_excess_ss = (
        stats.host_squares - stats.total**2 / stats.n - (stats.n_hosts - 1) * within_var
    )
    host_excess_ss -= path_var * (stats.path_weight - stats.path_n_squared / stats.n)
    host_var = estimate_variance(
        host_excess_ss, stats.n - stats.host_n_squared / stats.n
    )
    strengths = (
        within_var / between_var if between_var else MAX_STRENGTH
        for between_var in (host_var, path_var)
    )
    return Priors(
        stats.mean, *(min(max(s, MIN_STRENGTH), MAX_STRENGTH) for s in strengths)
    )


def _logit(prob: Column) -> Column:
    return log((prob + 1e-6) / (1 - prob + 1e-6))
