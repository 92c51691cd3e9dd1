"""Inventory impact of forecast errors: over-forecasting causes overstock, under-forecasting causes stockouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from shelfcast.functions.numbers import clip_at_zero, null_to_zero
from shelfcast.sources.schemas import CATEGORY


def impact_detail(monthly_base: DataFrame) -> DataFrame:
    """Compute the revenue impact of each month's last-value forecast error, using that month's revenue per order."""
    error = col("demand") - col("demand_next_month")
    revenue_per_order = try_divide("total_revenue", "total_orders")
    return monthly_base.select(
        "year_month",
        CATEGORY,
        "demand_next_month",
        col("demand").alias("prediction"),
        error.alias("error_units"),
        when(error > 0, "overstock")
        .when(error < 0, "stockout")
        .otherwise("none")
        .alias("impact_type"),
        revenue_per_order.alias("revenue_per_order"),
        (error * revenue_per_order).alias("impact_revenue"),
    )


def impact_summary(detail_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``impact_detail`` into overstock, stockout and revenue impact per category."""
    error = col("error_units")
    return detail_df.groupBy(CATEGORY).agg(
        avg(error).alias("avg_error_units"),
        _sum_positive_error(error).alias("total_overstock_units"),
        _sum_positive_error(-error).alias("total_stockout_units"),
        avg("impact_revenue").alias("avg_impact_revenue"),
        null_to_zero(F.sum("impact_revenue")).alias("total_impact_revenue"),
        count("*").alias("observations"),
    )


def units_saved(predictions: DataFrame, series: DataFrame) -> DataFrame:
    """Compare the predictions' overstock and stockout units with the last-value baseline over the same months."""
    joined_df = predictions.join(
        series.select("category", "year_month", "demand"), ["category", "year_month"]
    )
    error = col("prediction") - col("actual")
    baseline_error = col("demand") - col("actual")
    return joined_df.groupBy("category", "dataset").agg(
        count("*").alias("n_months"),
        _sum_positive_error(error).alias("overstock_units"),
        _sum_positive_error(-error).alias("stockout_units"),
        _sum_positive_error(baseline_error).alias("baseline_overstock_units"),
        _sum_positive_error(-baseline_error).alias("baseline_stockout_units"),
        F.sum(F.abs(baseline_error) - F.abs(error)).alias("units_saved"),
    )


def _sum_positive_error(error: Column) -> Column:
    return F.sum(clip_at_zero(error))
