"""Queries that compute and evaluate naive baseline forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import naive
from shelfcast.operators.arrivals import select_new_rows
from shelfcast.operators.demand import (
    compute_demand_deltas,
    item_demand,
    overall_demand,
)
from shelfcast.operators.scoring import mean_metrics, score
from shelfcast.operators.series import MonthlySeries, split
from shelfcast.plans.monthly_drops import admit_drops
from shelfcast.queries import demand
from shelfcast.queries.inputs import (
    read_category_series,
    read_cleaned_orders,
    read_initial_tables,
)
from shelfcast.session import run_in_parallel, map_in_parallel
from shelfcast.sources.parquet import read_drop_tables, read_table
from shelfcast.sources.schemas import ITEMS, ORDERS, PRODUCTS, TABLES
from shelfcast.sources.scratch import stage


def naive_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight naive next-month forecasts for each category and month.

    They use lags, moving averages and the same month of the previous year, and are the baselines for any
    fitted model.
    """
    forecasts = naive.add_naive_forecasts(demand.demand_series(spark, data_dir))
    return forecasts.select(
        "category", "year_month", "dataset", "demand_next_month", *naive.RULES
    )


def naive_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted demand for the five candidate rules in the validation and backtest months."""
    return naive.prediction_log(demand.demand_series(spark, data_dir))


def naive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's MAE, RMSE and MAPE per category and dataset.

    MAPE excludes months with zero demand, and is null if no months remain.
    """
    return score(naive_prediction_log(spark, data_dir))


def naive_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each rule's error metrics across categories."""
    return mean_metrics(naive_metrics(spark, data_dir))


def best_naive_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule with the lowest validation error per category, with its selection score.

    The backtest does not affect which rule is chosen, but contributes to the score used to compare that
    rule with the ARIMA models.
    """
    return naive.select_best_rules(demand.demand_series(spark, data_dir))


def naive_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's improvement over the last-value baseline and its share of the total improvement."""
    return naive.compute_rule_contributions(naive_metrics(spark, data_dir))


def naive_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rules by their mean share of improvement."""
    return naive.rank_rules_by_importance(naive_contribution(spark, data_dir))


def overall_series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's error metrics on the overall demand series."""
    series = MonthlySeries.of(overall_demand(read_cleaned_orders(spark, data_dir)))
    return score(naive.prediction_log(split(series.with_target()))).drop("model_family")


def product_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best rule and forecast next month's demand for each product.

    Most product series are sparse, so only the months that the rules use are zero-filled.
    """
    product_demand = item_demand(
        read_cleaned_orders(spark, data_dir),
        read_table(spark, data_dir, ITEMS),
        "product_id",
    )
    return naive.forecast_with_best_rule(
        MonthlySeries.of(product_demand, "product_id")
    ).withColumnRenamed("category", "product_id")


def forecast_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the accuracy of the rules selected on the initial export over the months added by the drops.

    These months are out of sample, so ``running_mape`` shows whether a selected rule stays accurate.
    Only accepted drops are included.
    """
    initial_tables = read_initial_tables(spark, data_dir)
    drop_tables = read_drop_tables(spark, data_dir)
    initial_series, (_, accepted_rows) = run_in_parallel(
        spark,
        lambda: read_category_series(spark, data_dir),
        lambda: admit_drops(drop_tables, initial_tables),
    )
    new_rows = {
        name: select_new_rows(accepted_rows[name], initial_tables[name], TABLES[name])
        for name in (ORDERS, ITEMS)
    }
    staged_rows = map_in_parallel(spark, lambda name: stage(new_rows[name]), new_rows)
    refreshed_series = initial_series.plus(
        compute_demand_deltas(initial_tables, staged_rows, initial_tables[PRODUCTS])
    )
    return naive.track_forecast_accuracy(
        naive.select_best_rules(split(initial_series.with_target())),
        refreshed_series,
        chosen_at=initial_series.last_month,
    )
