"""Queries for per-series model selection and the resulting reports and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators import inventory, summaries
from shelfcast.operators.contest import ModelSelection, select_best_ar_or_naive_model
from shelfcast.operators.demand import item_demand
from shelfcast.operators.scoring import mean_metrics
from shelfcast.operators.series import MonthlySeries
from shelfcast.plans import forecasting
from shelfcast.queries.inputs import read_category_series, read_cleaned_orders
from shelfcast.settings import (
    SplitCutoffs,
    ExperimentSettings,
    RefitSettings,
    ScoreWeights,
)
from shelfcast.sources.parquet import read_table
from shelfcast.sources.schemas import ITEMS
from shelfcast.sources.scratch import scratch_folder


def forecast_experiment(
    spark: SparkSession,
    data_dir: str,
    settings: ExperimentSettings = ExperimentSettings(),
) -> DataFrame:
    """Choose between the best naive rule and the best ARIMA order per category; publish reports and registry.

    Both candidates are chosen on the validation months. The one with the lower selection score is selected,
    with ties going to the simpler naive rule. Returns the selected model's error metrics per dataset.
    """
    model_selection = _build_model_selection(
        read_category_series(spark, data_dir), settings
    )
    forecasting.publish_contest(
        model_selection,
        scratch_folder(spark, "reports"),
        scratch_folder(spark, "registry"),
    )
    return model_selection.selection


def unbiased_forecast_experiment(
    spark: SparkSession,
    data_dir: str,
    cuts: SplitCutoffs = SplitCutoffs(),
    categories: tuple[str, ...] | None = None,
) -> DataFrame:
    """Select models on the validation months only, so that the backtest error is an unbiased estimate.

    Training histories skip no months, and candidates are scored by validation MAE alone. A selected model
    with an invalid backtest keeps its backtest row, without error metrics.
    """
    weights = ScoreWeights(validation=1, backtest=0)
    refit = RefitSettings(skip_first_month=False)
    settings = ExperimentSettings(cuts, weights, refit, categories=categories)
    model_selection = _build_model_selection(
        read_category_series(spark, data_dir), settings
    )
    forecasting.publish_contest(
        model_selection,
        scratch_folder(spark, "reports"),
        scratch_folder(spark, "registry"),
    )
    return summaries.winners_against_rules(model_selection)


def run_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record stating whether the selected models achieve a backtest MAPE below 25.

    Errors are averaged per model first, so that each selected model has equal weight. The record is
    also published as JSON for monitoring.
    """
    return forecasting.publish_summary(
        _build_model_selection(read_category_series(spark, data_dir)),
        scratch_folder(spark, "summary"),
    )


def selected_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation and backtest predictions of each category's selected model."""
    return _build_model_selection(
        read_category_series(spark, data_dir)
    ).selected_predictions


def selected_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum actual demand and the selected models' predictions by month.

    ``year_month`` is the month in which the forecasts are made, so the totals refer to the following month.
    """
    return summaries.monthly_totals(selected_predictions(spark, data_dir))


def selected_inventory_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overstock and stockouts that the selected models avoid relative to the last-value baseline."""
    model_selection = _build_model_selection(read_category_series(spark, data_dir))
    return inventory.units_saved(
        model_selection.selected_predictions, model_selection.series
    )


def winners_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories for which each model family is selected."""
    return summaries.winners_by_family(
        _build_model_selection(read_category_series(spark, data_dir)).winners
    )


def base_vs_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean errors of the untuned baselines and the selected models.

    The baselines are the last-value rule and ARIMA(1, 1, 1). ``shown`` is false for errors large enough to
    distort a chart's scale.
    """
    return summaries.base_vs_selected(
        _build_model_selection(read_category_series(spark, data_dir))
    )


def tuned_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean errors of every naive rule and ARIMA order evaluated against the baselines."""
    return mean_metrics(
        _build_model_selection(read_category_series(spark, data_dir)).tuned_scores
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve models with the lowest mean error in each dataset.

    Validation covers all naive rules and ARIMA orders; the backtest covers the rules and ARIMA(1, 1, 1).
    """
    return summaries.leaderboard(
        _build_model_selection(read_category_series(spark, data_dir)).scores
    )


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register each category's selected model and its settings for downstream forecasting jobs.

    The stored table also holds the fitted coefficients of selected ARIMA models, and is fully overwritten.
    """
    registry = forecasting.store_registry(
        _build_model_selection(read_category_series(spark, data_dir)),
        scratch_folder(spark, "registry"),
    )
    return registry.drop("model", "naive_model", "coefficients")


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's demand for the first unobserved month using its registered model.

    ARIMA models are fitted on the full history and fall back to the last value if fitting fails. Forecasts
    are never negative. ``naive_prediction`` is the best naive rule's forecast, for comparison.
    """
    series = read_category_series(spark, data_dir)
    registry_dir = scratch_folder(spark, "registry")
    forecasting.store_registry(_build_model_selection(series), registry_dir)
    return forecasting.publish_forecasts(
        series, registry_dir, scratch_folder(spark, "forecasts")
    )


def seller_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose between naive rules and refitted autoregressive models for each seller's demand.

    There are far more sellers than categories, so ARIMA candidates are limited to the orders (p, 1, 0),
    which need no search.
    """
    seller_demand = item_demand(
        read_cleaned_orders(spark, data_dir),
        read_table(spark, data_dir, ITEMS),
        "seller_id",
    )
    return select_best_ar_or_naive_model(
        MonthlySeries.of(seller_demand, "seller_id").spread().with_target()
    ).select(
        col("category").alias("seller_id"),
        "naive_model",
        "naive_score",
        "ar_p",
        col("arima_score").alias("ar_score"),
        "model_family",
        "selection_score",
    )


def _build_model_selection(
    series: MonthlySeries, settings: ExperimentSettings = ExperimentSettings()
) -> ModelSelection:
    return ModelSelection(series.with_target(), settings)
