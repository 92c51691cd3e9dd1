"""Autoregressive and ARIMA forecasting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import arima, autoregression, summaries
from shelfcast.operators.scoring import (
    mean_metrics,
    score_arima_orders,
    add_validity_flag,
)
from shelfcast.operators.series import split
from shelfcast.plans.forecasting import fixed_order_experiment
from shelfcast.queries import demand
from shelfcast.queries.inputs import read_category_series
from shelfcast.settings import BACKTEST, BASE_ORDER, SEARCH_ORDERS, Order, RefitSettings
from shelfcast.sources.scratch import scratch_folder


def ar_rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step forecasts from AR models on first differences, refitted every month.

    There is one row per scored month and lag order ``p``, from 0 to 2. The prediction is null if the fit has no
    unique solution.
    """
    forecasts = autoregression.rolling_forecasts(demand.demand_series(spark, data_dir))
    return forecasts.select(
        "category", "year_month", "p", "dataset", "n_history", "actual", "prediction"
    )


def ar_log_scale_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-step forecasts fitted on log-transformed demand, for series with multiplicative growth."""
    forecasts = autoregression.rolling_forecasts(
        demand.demand_series(spark, data_dir), RefitSettings(log_scale=True)
    )
    return forecasts.where("p = 1").select(
        "category", "year_month", "dataset", "actual", "coefficient", "prediction"
    )


def arima_rolling_forecast(
    spark: SparkSession,
    data_dir: str,
    order: Order = BASE_ORDER,
    log_scale: bool = False,
) -> DataFrame:
    """Return one-step forecasts for one ARIMA order, refitted every month, flagging runs that did not diverge.

    A dataset needs eight months of history. It is ``valid`` for a category if every prediction is non-null and
    at most one million in absolute value, and the MAE is at most 10,000.
    """
    refit = RefitSettings(log_scale=log_scale)
    forecasts = add_validity_flag(
        arima.rolling_forecasts(demand.demand_series(spark, data_dir), [order], refit),
        refit,
    )
    return forecasts.select(
        "category",
        "year_month",
        "dataset",
        "actual",
        "last_demand",
        "ar1",
        "ma1",
        "prediction",
        "valid",
    )


def arima_multi_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multi-step forecasts for the validation and backtest periods, from one ARIMA(1, 1, 1) fit each.

    This simulates a planner who forecasts once and never updates. A category needs six training
    months, and a negative ``raw_forecast`` is clipped to a prediction of 0.
    """
    return (
        arima.multi_step_forecasts(demand.demand_series(spark, data_dir))
        .where("fitted")
        .drop("demand", "fitted")
    )


def fixed_arima_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare multi-step ARIMA(1, 1, 1) forecast errors with the last-value baseline.

    Categories with too little history to fit still report baseline errors. The metrics, their means and the
    parameters are published.
    """
    return fixed_order_experiment(
        read_category_series(spark, data_dir).with_target(),
        scratch_folder(spark, "reports"),
    )


def fixed_arima_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean errors across categories for multi-step ARIMA(1, 1, 1) and the last-value baseline."""
    comparison = arima.compare_to_baseline(
        arima.multi_step_forecasts(demand.demand_series(spark, data_dir))
    )
    return mean_metrics(arima.scores_by_model(comparison), ["dataset", "model"])


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 18 ARIMA orders per category by validation error plus an instability penalty.

    The objective is the MAE of rolling one-step forecasts plus 0.1 times their standard deviation. An
    order that fails or diverges keeps its row, with null metrics.
    """
    return arima.build_search_table(*_search(spark, data_dir), SEARCH_ORDERS)


def arima_best_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's most accurate ARIMA order and its rank in the grid search.

    A ``search_rank`` above 1 means that the instability penalty favoured another order.
    """
    _, ranking = _search(spark, data_dir)
    return summaries.most_accurate_orders(ranking)


def arima_order_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how p, d and q affect each category's validation error.

    Each row averages over the valid orders with that parameter value.
    """
    _, ranking = _search(spark, data_dir)
    return summaries.order_effects(ranking)


def arima_effect_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the effects of p, d and q across all categories, and identify the best value of each."""
    return summaries.effect_curve(arima_order_effects(spark, data_dir))


def arima_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms of each category's top-ranked ARIMA order, fitted on its full history.

    The terms are the mean level, the AR and MA coefficients and the residual variance. Their shares compare
    magnitudes on different scales, so they are only a rough guide.
    """
    series, ranking = _search(spark, data_dir)
    return arima.coefficients(series, ranking.where("rank = 1"))


def arima_term_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ARIMA terms by their mean weight across the categories' final fits."""
    return summaries.term_ranking(arima_coefficients(spark, data_dir))


def _search(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Run the grid search and return the category series and the ranking of their valid ARIMA orders."""
    series = split(read_category_series(spark, data_dir).with_target())
    forecasts = arima.rolling_forecasts(
        series.where(series.dataset != BACKTEST), SEARCH_ORDERS
    )
    return series, arima.rank_orders(score_arima_orders(forecasts))
