"""Downstream jobs that read a completed run's output folder and add their results to it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, coalesce, col, count, lit
from pyspark.sql.types import StructType

from shelfcast.operators.demand import demand_from_monthly_base, demand_from_master
from shelfcast.operators.features import FEATURES, build_feature_table
from shelfcast.operators.series import MonthlySeries, standardise_series_key
from shelfcast.operators.trees import overall_metrics
from shelfcast.plans import forecasting, marts, tree_experiments
from shelfcast.plans.demand_refresh import refresh_demand
from shelfcast.plans.end_to_end import (
    MASTER_TABLE,
    MONTHLY_BASE,
    REGISTRY,
    warehouse_in,
)
from shelfcast.settings import TreeSettings
from shelfcast.sources.drops import DropFolder
from shelfcast.sources.outputs import StoredTable
from shelfcast.sources.schemas import ITEMS, PRODUCTS
from shelfcast.streaming.demand import update_demand_from_stream
from shelfcast.streaming.quality import update_missing_value_profile

CLOSED_MONTH_SCHEMA = (
    "category string, open_month date, last_month date, forecast_month date, base_months bigint, model_family string, "
    "model string, naive_model string, naive_score double, selection_score double, last_demand bigint, "
    "open_demand bigint, naive_prediction double, prediction double"
)


def forecast(
    spark: SparkSession, output_dir: str, last_month: date | None = None
) -> DataFrame:
    """Forecast one month past the run's last month, or an earlier ``last_month``, using the registered models."""
    demand = demand_from_monthly_base(
        StoredTable(spark, f"{output_dir}/{MONTHLY_BASE}").read()
    )
    series = MonthlySeries.of(demand, last_month=last_month)
    return forecasting.publish_forecasts(
        series, f"{output_dir}/{REGISTRY}", f"{output_dir}/forecasts"
    )


def closed_month_forecast(spark: SparkSession, output_dir: str) -> DataFrame:
    """Forecast from a run that excluded the latest (open) month, adding model scores and that month's demand."""
    master, base, registry = (
        StoredTable(spark, f"{output_dir}/{name}").read()
        for name in (MASTER_TABLE, MONTHLY_BASE, REGISTRY)
    )
    open_month = marts.newest_stored_month(master)
    open_month_df = (
        marts.purchased_in(master, open_month.year, open_month.month)
        if open_month
        else master.limit(0)
    )
    open_demand = standardise_series_key(demand_from_master(open_month_df))
    month_counts = (
        standardise_series_key(base)
        .groupBy("category")
        .agg(count("*").alias("base_months"))
    )
    scores = registry.select(
        "category", "naive_model", "naive_score", "selection_score"
    )
    forecasts = (
        forecast(spark, output_dir)
        .join(scores, "category")
        .join(month_counts, "category")
    )
    forecasts = forecasts.join(open_demand, "category", "left").withColumns(
        {
            "open_month": lit(open_month).cast("date"),
            "last_month": add_months("forecast_month", -1),
            "open_demand": coalesce("demand", lit(0)),
        }
    )
    return forecasts.select(StructType.fromDDL(CLOSED_MONTH_SCHEMA).names)


def publish_inventory_impact(spark: SparkSession, output_dir: str) -> DataFrame:
    """Publish the inventory cost of last-value forecasting, and return the per-category summary."""
    base = StoredTable(spark, f"{output_dir}/{MONTHLY_BASE}").read()
    return marts.report_inventory_impact(base, f"{output_dir}/inventory_impact")[
        "summary"
    ]


def run_tree_experiments(
    spark: SparkSession,
    output_dir: str,
    settings: TreeSettings = TreeSettings(),
    inputs: Sequence[str] = FEATURES,
    last_month: date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Publish both tree experiments. Return walk-forward metrics for ``inputs`` and feature selection decisions."""
    features = build_feature_table(_current_demand(spark, output_dir, last_month))
    trees_dir = f"{output_dir}/trees"
    output_dirs = f"{trees_dir}/reports", f"{trees_dir}/model"
    predictions = tree_experiments.run_walk_forward_experiment(
        features, *output_dirs, settings, inputs
    )
    selection = tree_experiments.select_features(features, settings=settings)
    return overall_metrics(predictions), selection.publish(f"{trees_dir}/selection")


def run_tree_forecast(
    spark: SparkSession,
    output_dir: str,
    settings: TreeSettings = TreeSettings(),
    last_month: date | None = None,
) -> DataFrame:
    """Train a tree model through ``last_month`` (default: the warehouse's latest) and forecast the next month."""
    output_dirs = f"{output_dir}/trees/forecast_model", f"{output_dir}/trees/forecasts"
    return tree_experiments.forecast_next_month(
        _current_demand(spark, output_dir, last_month), *output_dirs, settings
    )


def monitor_drops(
    spark: SparkSession, drop_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Report preliminary demand and unparseable item values for all incoming drops, accepted or not."""
    drops = DropFolder(spark, drop_dir)
    products = warehouse_in(spark, output_dir).read(PRODUCTS)
    return (
        update_demand_from_stream(drops, products, f"{output_dir}/streams/demand"),
        update_missing_value_profile(
            drops, ITEMS, f"{output_dir}/streams/item_quality"
        ),
    )


def _current_demand(
    spark: SparkSession, output_dir: str, last_month: date | None
) -> DataFrame:
    demand = refresh_demand(warehouse_in(spark, output_dir)).drop("initial_demand")
    return demand.where(col("year_month") <= (last_month or date.max))
