"""Forecast error metrics and model selection scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, sqrt, when

from shelfcast.functions.numbers import null_to_zero, percent
from shelfcast.settings import TOLERANCE, ScoreWeights

METRICS = ("mae", "rmse", "mape")


def absolute_percentage_error(actual: Column, prediction: Column) -> Column:
    """Return the absolute error as a percentage of ``actual``, or null if ``actual`` is 0."""
    return percent(F.abs(actual - prediction), F.abs(actual))


def error_metrics(actual: Column, prediction: Column) -> dict[str, Column]:
    """Return aggregate expressions for MAE, RMSE and MAPE over rows with a non-null prediction."""
    error = (actual - prediction).cast("double")
    return {
        "mae": avg(F.abs(error)),
        "rmse": sqrt(avg(error * error)),
        "mape": avg(absolute_percentage_error(actual, prediction)),
    }


def denoised(value: Column | str) -> Column:
    """Round a sort key so floating-point summation error does not break ties between equally good models."""
    return F.round(value, 11)


def difference_with_tolerance(left: Column, right: Column) -> Column:
    """Return ``left - right``, or exactly 0 if they differ by less than ``TOLERANCE``."""
    return when(F.abs(left - right) < TOLERANCE, 0.0).otherwise(left - right)


def consistency_penalty(validation_mae: Column, backtest_mae: Column) -> Column:
    """Return the absolute difference between validation and backtest MAE, or 0 if either is null."""
    return null_to_zero(F.abs(difference_with_tolerance(validation_mae, backtest_mae)))


def selection_score(
    validation_mae: Column, backtest_mae: Column, weights: ScoreWeights
) -> Column:
    """Return a model's weighted error score, or its only MAE if the other is null. Lower is better."""
    weighted_score = (
        weights.validation * validation_mae
        + weights.backtest * backtest_mae
        + weights.consistency * F.abs(validation_mae - backtest_mae)
    )
    return coalesce(weighted_score, validation_mae, backtest_mae)
