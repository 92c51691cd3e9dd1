"""Compute metrics from prediction logs and select the best model for each series.

A prediction log has one row per series, forecast month and model, with ``actual`` and ``prediction``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    expr,
    lit,
    stddev_pop,
)

from shelfcast.functions.accuracy import (
    METRICS,
    consistency_penalty,
    error_metrics,
    selection_score,
)
from shelfcast.settings import (
    BACKTEST,
    TOLERANCE,
    VALIDATION,
    RefitSettings,
    ScoreWeights,
)

MODEL_COLUMNS = ("model_family", "model")
ARIMA_ORDER_COLUMNS = ("p", "d", "q")
SCORE_KEY = ("category", "dataset", *MODEL_COLUMNS)
LOG_COLUMNS = (
    "year_month",
    "dataset",
    *MODEL_COLUMNS,
    "category",
    "actual",
    "prediction",
)


def score(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute MAE, RMSE, MAPE and any ``extra_aggs`` per series, dataset and model."""
    metrics = [
        metric.alias(name)
        for name, metric in error_metrics(col("actual"), col("prediction")).items()
    ]
    return log.groupBy(*SCORE_KEY).agg(
        count("*").alias("n_months"), *metrics, *extra_aggs
    )


def _is_valid_run(refit: RefitSettings, over: WindowSpec | None = None) -> Column:
    """Return an aggregate that checks a refit run is complete and its predictions and MAE are within limits."""
    prediction = col("prediction")
    in_range = bool_and(
        coalesce(F.abs(prediction) <= refit.max_abs_prediction, lit(False))
    )
    mae = error_metrics(col("actual"), prediction)["mae"]
    if over is not None:
        in_range = in_range.over(over)
        mae = mae.over(over)
    return in_range & (mae <= refit.max_mae)


def add_validity_flag(
    log: DataFrame, refit: RefitSettings = RefitSettings()
) -> DataFrame:
    """Add a ``valid`` column that flags the runs accepted by ``score_arima_orders``."""
    return log.withColumn(
        "valid", _is_valid_run(refit, over=Window.partitionBy(*SCORE_KEY))
    )


def score_arima_orders(
    log: DataFrame,
    *extra_aggs: Column,
    refit: RefitSettings = RefitSettings(),
    weights: ScoreWeights = ScoreWeights(),
) -> DataFrame:
    """Compute metrics for the valid runs of each ARIMA order, with an objective that penalises unstable predictions."""
    metrics = {
        **error_metrics(col("actual"), col("prediction")),
        "stability_penalty": stddev_pop("prediction"),
    }
    metrics["objective_value"] = (
        metrics["mae"] + weights.stability * metrics["stability_penalty"]
    )
    scores = log.groupBy(*SCORE_KEY, *ARIMA_ORDER_COLUMNS).agg(
        _is_valid_run(refit).alias("valid"),
        *[metric.alias(name) for name, metric in metrics.items()],
        *extra_aggs,
    )
    return scores.where("valid").drop("valid")


def candidate_metrics(
    model: str, forecast_column: str, stability_weight: float | None = None
) -> Column:
    """Aggregate a series' rows into a struct of error metrics for the forecasts in ``forecast_column``.

    The selection ``objective`` is the validation MAE. Refitted models pass a ``stability_weight``,
    which adds a penalty for unstable predictions and makes a dataset's MAE null if any of its fits failed.
    """

    def mae_sql(dataset: str) -> str:
        mean_error = f"avg(IF(dataset = '{dataset}', abs(demand_next_month - {forecast_column}), NULL))"
        has_failed_fit = f"bool_or(dataset = '{dataset}' AND {forecast_column} IS NULL)"
        return (
            mean_error
            if stability_weight is None
            else f"IF({has_failed_fit}, NULL, {mean_error})"
        )

    objective = mae_sql(VALIDATION)
    if stability_weight is not None:
        objective += f" + {stability_weight}D * stddev_pop(IF(dataset = '{VALIDATION}', {forecast_column}, NULL))"
    return expr(f"""struct(
            '{model}' AS model,
            {mae_sql(VALIDATION)} AS validation_mae,
            {mae_sql(BACKTEST)} AS backtest_mae,
            {objective} AS objective)""")


def best_candidate(candidate_columns: Sequence[str]) -> Column:
    """Select the first candidate whose objective is within the tolerance of the minimum."""
    min_objective = (
        f"least({', '.join(f'{name}.objective' for name in candidate_columns)})"
    )
    when_clauses = [
        f"WHEN {name}.objective <= {min_objective} + {TOLERANCE} THEN {name}"
        for name in candidate_columns
    ]
    return expr(f"CASE {' '.join(when_clauses)} END")


def final_scores(candidate: Column, weights: ScoreWeights) -> dict[str, Column]:
    """Return a candidate's selection score and consistency penalty for final model selection."""
    errors = candidate["validation_mae"], candidate["backtest_mae"]
    return {
        "selection_score": selection_score(*errors, weights),
        "consistency_penalty": consistency_penalty(*errors),
    }


def mean_metrics(
    scores: DataFrame, by: Sequence[str] = ("dataset", *MODEL_COLUMNS)
) -> DataFrame:
    """Average the metrics across series, weighting each series equally regardless of volume."""
    return scores.groupBy(*by).agg(
        count("*").alias("n_categories"), *[avg(name).alias(name) for name in METRICS]
    )
