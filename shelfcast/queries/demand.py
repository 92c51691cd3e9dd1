"""Queries for monthly category demand and the features derived from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import demand, features
from shelfcast.operators.series import MonthlySeries, split
from shelfcast.queries.inputs import read_demand_inputs
from shelfcast.settings import SplitCutoffs


def delivered_orders_extract(
    spark: SparkSession, data_dir: str, categories: list[str] | None = None
) -> DataFrame:
    """Return delivered order lines with their purchase timestamp and category."""
    return demand.delivered_order_lines(
        *read_demand_inputs(spark, data_dir), categories
    )


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct delivered orders per category and month, the target of all forecasts.

    An order counts once for each category among its items. Months without orders have no row.
    """
    return demand.category_demand(*read_demand_inputs(spark, data_dir))


def approx_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand per category and month, and each month's order count across all categories.

    Sketches avoid the shuffle that an exact distinct count needs; their standard error is below one
    percent.
    """
    return demand.approx_category_demand(*read_demand_inputs(spark, data_dir))


def demand_series(
    spark: SparkSession,
    data_dir: str,
    cuts: SplitCutoffs = SplitCutoffs(),
    last_month: date | None = None,
) -> DataFrame:
    """Return gap-filled demand series with a next-month target, split into train, validation and backtest.

    All categories share one calendar, and months without sales are zero-filled. Both cutoffs are inclusive. Use
    ``last_month`` to exclude incomplete trailing months.
    """
    return split(
        MonthlySeries.of(
            monthly_demand(spark, data_dir), last_month=last_month
        ).with_target(),
        cuts,
    )


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lagged demand and rolling statistics for every category-month, including those with short histories."""
    return features.add_lag_features(monthly_demand(spark, data_dir))


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tree model's input: complete lag, rolling and calendar features per category and month.

    No feature uses its own month's demand, which prevents target leakage. Lags are row-based within a category,
    so months without sales are skipped.
    """
    return features.build_feature_table(monthly_demand(spark, data_dir))


def category_volume_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's training-period volume and volatility, and whether it qualifies for modelling.

    Percentage errors are unreliable for low-volume or short series, so a category needs a mean demand of 50 and
    ten months of history.
    """
    return features.category_volume_stats(feature_table_build(spark, data_dir))


def included_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all feature rows for the categories that pass the volume filter."""
    feature_df = feature_table_build(spark, data_dir)
    return features.filter_included_categories(
        feature_df, features.category_volume_stats(feature_df)
    )


def correlated_feature_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features are highly correlated with a higher-priority feature.

    A feature is dropped if its absolute correlation with a retained feature exceeds 0.95. A dropped feature
    never causes another to be dropped.
    """
    return features.correlation_filter_report(feature_table_build(spark, data_dir))
