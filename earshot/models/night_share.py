"""Empirical Bayes smoothing of night shares, so that users with few plays are not misclassified as night owls."""

import math
from collections.abc import Callable

import numpy as np
from numpy.polynomial import chebyshev
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOWEST, _HIGHEST = 1e-3, 1e3
_PLAY_CATEGORIES = ("night", "day", "all")

# The sums below are smooth in ln(a), so interpolating at this many Chebyshev nodes is accurate to rounding error.
_GRID_POINTS = 80


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma to about 13 decimals using Stirling's series at ``x + 12`` and the gamma recurrence."""
    shifted = x + 12
    inverse_square = F.pow(shifted, -2)
    series = (
        1 / 12
        - inverse_square
        * (1 / 360 - inverse_square * (1 / 1260 - inverse_square / 1680))
    ) / shifted
    stirling = (
        (shifted - 0.5) * F.log(shifted) - shifted + math.log(2 * math.pi) / 2 + series
    )
    return stirling - F.log(math.prod(x + step for step in range(12)))


def _log_rising_factorial_sums(
    profile: DataFrame,
) -> dict[str, Callable[[float], float]]:
    """Return the function ``a -> sum over users of ln(a (a + 1) ... (a + plays - 1))`` for night, day and all plays.

    These three sums make up the log-likelihood. Spark evaluates them over the exact histogram of counts at fixed
    values of ``a``, and only those aggregates are collected to the driver for interpolation.
    """
    low = math.log(_LOWEST)
    high = math.log(2 * _HIGHEST)
    nodes = low + (high - low) * (chebyshev.chebpts1(_GRID_POINTS) + 1) / 2
    counts_expr = (
        "array(night_play_count, total_play_count - night_play_count, total_play_count)"
    )
    sums = (
        profile.selectExpr(f"posexplode({counts_expr}) AS (kind, plays)")
        .groupBy("kind", "plays")
        .count()
        .select("*", F.posexplode(F.lit(np.exp(nodes).tolist())).alias("point", "a"))
        .groupBy("kind", "point")
        .agg(
            F.sum(
                F.col("count")
                * (_log_gamma(F.col("plays") + F.col("a")) - _log_gamma(F.col("a")))
            )
        )
    )
    values = np.zeros((len(_PLAY_CATEGORIES), _GRID_POINTS))
    for category_idx, node_idx, value in sums.collect():
        values[category_idx, node_idx] = value

    def fit_interpolant(node_values: np.ndarray) -> Callable[[float], float]:
        polynomial = chebyshev.Chebyshev.fit(
            nodes, node_values, _GRID_POINTS - 1, [low, high]
        )
        return lambda a: float(polynomial(math.log(a)))

    return dict(zip(_PLAY_CATEGORIES, map(fit_interpolant, values)))


def _maximize_by_grid_search(objective: Callable[[float], float]) -> float:
    """Find the argmax of ``objective`` in the allowed range by refining a log-spaced grid around the best point."""
    low, high, num_points = _LOWEST, _HIGHEST, 25
    while True:
        candidates = np.geomspace(low, high, num_points)
        best_idx = int(np.argmax([objective(value) for value in candidates]))
        if high / low < 1 + 1e-4:
            return float(candidates[best_idx])
        low = candidates[max(best_idx - 1, 0)]
        high = candidates[min(best_idx + 1, num_points - 1)]
        num_points = 7


def fit_night_prior(profile: DataFrame) -> tuple[float, float]:
    """Fit a beta-binomial distribution to users' night play counts and return the maximum-likelihood ``alpha, beta``."""
    sums = _log_rising_factorial_sums(profile)

    def log_likelihood(alpha: float, beta: float) -> float:
        return sums["night"](alpha) + sums["day"](beta) - sums["all"](alpha + beta)

    def fit_beta(alpha: float) -> float:
        return _maximize_by_grid_search(
            lambda beta: sums["day"](beta) - sums["all"](alpha + beta)
        )

    alpha = _maximize_by_grid_search(
        lambda alpha: log_likelihood(alpha, fit_beta(alpha))
    )
    return alpha, fit_beta(alpha)


def smooth_night_shares(profile: DataFrame) -> DataFrame:
    """Add the fitted prior and each user's posterior mean night share to a materialized ``night_profile``."""
    alpha, beta = fit_night_prior(profile)
    with_prior = profile.drop("night_play_proportion").withColumns(
        {"alpha": F.lit(alpha), "beta": F.lit(beta)}
    )
    posterior_mean = "(night_play_count + alpha) / (total_play_count + alpha + beta)"
    return with_prior.withColumn("smoothed_share", F.expr(posterior_mean))
