"""Queries that train, evaluate and explain the boosted-tree model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.operators import trees
from shelfcast.operators.trees import TreeModel
from shelfcast.plans import tree_experiments
from shelfcast.queries import demand
from shelfcast.settings import TreeSettings
from shelfcast.sources.scratch import checkpoint, scratch_folder

DEFAULT_TREE_SETTINGS = TreeSettings()


def tree_walk_forward_experiment(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Predict each test month from the months before it, publish the results and save the final model.

    One global boosted-tree model covers all categories, so small categories benefit from the data of large
    ones. It is retrained for every month.
    """
    output_dirs = scratch_folder(spark, "reports"), scratch_folder(spark, "model")
    return tree_experiments.run_walk_forward_experiment(
        demand.feature_table_build(spark, data_dir), *output_dirs, settings
    )


def tree_metrics_by_category(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Compare the walk-forward model with the last-value baseline in each category."""
    return trees.metrics_by_category(
        trees.predict_walk_forward(
            demand.feature_table_build(spark, data_dir), settings
        )
    )


def tree_feature_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Rank features by their split count in the final model.

    ``kept`` flags features with at least three percent of all splits.
    """
    model, train_df = _fit_final_model(spark, data_dir, settings)
    return trees.split_importance(spark, model).withColumn(
        "n_train_rows", lit(train_df.count()).cast("long")
    )


def tree_permutation_importance(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Rank features by the increase in the final model's error when their values are permuted.

    Unlike split counts, this does not favour high-cardinality features. It is measured on the
    training set.
    """
    return trees.permutation_importance(
        *_fit_final_model(spark, data_dir, settings), settings.seed
    )


def feature_selection_run(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Select categories and features, refit the model and report the decision for each feature.

    A feature is 'correlated' if it correlates strongly with a more important one, 'weak' if it has under
    three percent of the remaining importance, and otherwise 'selected'. ``attribution`` is a selected
    feature's mean absolute Shapley value.
    """
    selection = tree_experiments.select_features(
        demand.feature_table_build(spark, data_dir), settings=settings
    )
    return selection.publish(scratch_folder(spark, "reports"))


def tree_shapley_attribution(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Rank the selected features by mean absolute Shapley value in the model refitted on them.

    Values are exact, measured in orders per month, and computed over all training rows of the selected
    categories. If no category is selected, no model is fitted and the result is empty.
    """
    features = demand.feature_table_build(spark, data_dir)
    return tree_experiments.select_features(features, settings=settings).attribution()


def selected_features_experiment(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Run the walk-forward experiment on only the selected categories and features.

    This shows whether the selection improves the model. ``train_mean`` is the mean demand in the training
    set of each month's model, equivalent to an intercept-only forecast.
    """
    selection = tree_experiments.select_features(
        demand.feature_table_build(spark, data_dir), settings=settings
    )
    return selection.evaluate(
        scratch_folder(spark, "reports"), scratch_folder(spark, "model")
    )


def tree_next_month_forecast(
    spark: SparkSession, data_dir: str, settings: TreeSettings = DEFAULT_TREE_SETTINGS
) -> DataFrame:
    """Forecast category demand for the first unobserved month using a saved tree model trained on all months.

    A category needs six months with sales anywhere in its history. Each forecast is returned with its input
    features.
    """
    output_dirs = scratch_folder(spark, "model"), scratch_folder(spark, "forecasts")
    return tree_experiments.forecast_next_month(
        demand.monthly_demand(spark, data_dir), *output_dirs, settings
    )


def _fit_final_model(
    spark: SparkSession, data_dir: str, settings: TreeSettings
) -> tuple[TreeModel | None, DataFrame]:
    train_df = checkpoint(
        trees.filter_through_month(
            demand.feature_table_build(spark, data_dir), settings.train_end
        )
    )
    return TreeModel.fit(train_df, settings=settings), train_df
