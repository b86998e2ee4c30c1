"""Forecasting for many daily count series that share weekly and yearly seasonality.

Most series are too sparse to estimate their own seasonality. One global curve is fitted to their
sum, and each series gets a level, weekday factors and a recency factor relative to that curve.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    get,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import in_period
from tillhouse.sources.scratch import materialize

DAYS_PER_YEAR = 365.25
YEARLY_FOURIER_ORDER = 2
RECENT_DAYS = 91
# Shrinkage prior: a series' own data outweighs the global curve beyond this many events.
PRIOR_EVENTS = 500
OUTLIER_TOLERANCE = 2.0


def _compute_cauchy_weights(
    history: np.ndarray, expected: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return Cauchy weights that downweight outlier days, such as those with a bulk delivery."""
    return 1 / (1 + ((history - expected) / (tolerance * (expected + 3))) ** 2)


def fit_global_curve(
    history: np.ndarray, num_days: int, tolerance: float = OUTLIER_TOLERANCE
) -> np.ndarray:
    """Fit daily totals by Poisson regression on trend, weekday and season; extend to ``num_days``."""
    day = np.arange(num_days)
    angles = np.outer(
        2 * np.pi * day / DAYS_PER_YEAR, np.arange(1, YEARLY_FOURIER_ORDER + 1)
    )
    features = np.column_stack(
        [np.eye(7)[day % 7], day / DAYS_PER_YEAR, np.sin(angles), np.cos(angles)]
    )
    train_features = features[: len(history)]
    base_level = np.expm1(np.log1p(history).mean()) + 0.1
    curve = np.full(num_days, base_level)
    for _ in range(25):
        fitted = curve[: len(history)]
        response = np.log(fitted / base_level) + (history - fitted) / fitted
        weighted = (
            train_features.T
            * fitted
            * _compute_cauchy_weights(history, fitted, tolerance)
        )
        coefs = np.linalg.solve(
            weighted @ train_features + np.eye(features.shape[1]), weighted @ response
        )
        curve = base_level * np.exp(np.clip(features @ coefs, -30, 30))
    return curve


def forecast_counts(
    counts: DataFrame,
    first_day: date,
    cutoff: date,
    end: date,
    tolerance: float = OUTLIER_TOLERANCE,
) -> DataFrame:
    """Forecast each series over ``[cutoff, end)`` from its history before the cutoff.

    ``counts`` has one row per ``series`` and ``day`` with a ``count``; missing days count as zero.
    For each series with any history, returns each day's ``actual`` count, the ``baseline``
    (historical daily mean) and the ``predicted`` count.
    """
    if not first_day < cutoff < end:
        raise ValueError(
            "A forecast needs at least one day of history and one day to predict"
        )
    history_days = (cutoff - first_day).days
    total_days = (end - first_day).days
    counts = materialize(counts.where(in_period(col("day"), first_day, end)))
    day_no = datediff("day", lit(first_day))
    history = counts.withColumn("day_no", day_no).where(day_no < history_days)

    totals = np.zeros(history_days)
    for day, event_count in history.groupBy("day_no").agg(F.sum("count")).collect():
        totals[day] = event_count
    curve = fit_global_curve(totals, total_days, tolerance)
    future_curve = lit(curve[history_days:])
    weights = _compute_cauchy_weights(totals, curve[:history_days], tolerance)
    predicted = get("scale", day_no % 7) * get(future_curve, day_no - history_days)

    horizon = sequence(lit(cutoff), lit(end - timedelta(days=1)))
    series_days = _fit_series(history, totals, weights).withColumn(
        "day", explode(horizon)
    )
    actual = zeroifnull("count").alias("actual")
    return series_days.join(counts, ["series", "day"], "left").select(
        "series", "day", actual, "baseline", predicted.alias("predicted")
    )


def _fit_series(
    history: DataFrame, totals: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Compute each series' ``baseline`` and per-weekday ``scale`` relative to the global curve."""
    day_no = col("day_no")
    weighted_totals = totals * weights
    weighted_count = col("count") * get(lit(weights), day_no)
    level = F.sum(weighted_count) / float(max(weighted_totals.sum(), 1))

    def estimate_factor(day_filter: Column, global_events: float) -> Column:
        series_events = F.sum(when(day_filter, weighted_count).otherwise(0))
        return (series_events + PRIOR_EVENTS) / (
            level * float(global_events) + PRIOR_EVENTS
        )

    recency_factor = estimate_factor(
        day_no >= len(totals) - RECENT_DAYS, weighted_totals[-RECENT_DAYS:].sum()
    )
    weekday_factors = (
        estimate_factor(day_no % 7 == weekday, weighted_totals[weekday::7].sum())
        for weekday in range(7)
    )
    return history.groupBy("series").agg(
        (F.sum("count") / len(totals)).alias("baseline"),
        array(*(level * recency_factor * factor for factor in weekday_factors)).alias(
            "scale"
        ),
    )
