"""Boosted-tree experiments: walk-forward evaluation, feature selection and forecasting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from shelfcast.functions.times import shift_month
from shelfcast.operators import trees
from shelfcast.operators.features import (
    FEATURES,
    FIRST_FEATURE_MONTH,
    encode_categories,
    category_volume_stats,
    build_features_with_next_month,
    filter_included_categories,
    find_redundant_features,
)
from shelfcast.operators.trees import TreeModel
from shelfcast.plans.forecasting import parameter_table
from shelfcast.session import create_small_dataframe
from shelfcast.settings import SelectionSettings, TreeSettings
from shelfcast.sources.outputs import VersionedOutput, Reports, StoredTable
from shelfcast.sources.schemas import CATEGORY
from shelfcast.sources.scratch import checkpoint

SELECTED = "selected"
WEAK = "weak"
CORRELATED = "correlated"


def run_walk_forward_experiment(
    features: DataFrame,
    report_dir: str,
    model_dir: str,
    settings: TreeSettings = TreeSettings(),
    inputs: Sequence[str] = FEATURES,
) -> DataFrame:
    """Run a monthly walk-forward evaluation, publish the reports, and save the final model with its ``inputs``.

    Return the predictions.
    """
    spark = features.sparkSession
    features = checkpoint(features)
    cutoffs = trees.get_training_cutoffs(features, settings)
    models = trees.fit_models_by_cutoff(
        features, [*cutoffs.values(), settings.train_end], settings, inputs=inputs
    )
    predictions = checkpoint(
        trees.predict_months(
            features, {month: models[cutoff] for month, cutoff in cutoffs.items()}
        )
    )

    final_model = models[settings.train_end]
    if final_model:
        with VersionedOutput(spark, model_dir).publish() as version:
            final_model.save(f"{version.path}/model")
    n_categories = features.select(CATEGORY).distinct().count()
    run_metadata = {
        "features": ",".join(inputs),
        "n_features": len(inputs),
        "n_categories": n_categories,
    }
    Reports(spark, report_dir).replace(
        {
            "parameters": parameter_table(spark, vars(settings) | run_metadata),
            "metrics": trees.overall_metrics(predictions),
            "metrics_by_category": trees.metrics_by_category(predictions),
            "predictions": predictions,
            "feature_importance": trees.split_importance(spark, final_model),
        }
    )
    return predictions


def load_final_model(spark: SparkSession, model_dir: str) -> TreeModel:
    """Load the latest published model version."""
    return TreeModel.load(
        spark, f"{VersionedOutput(spark, model_dir).latest().path}/model"
    )


def forecast_next_month(
    demand: DataFrame,
    model_dir: str,
    forecast_dir: str,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Train on all months, save the model with its category codes, and forecast using the saved model.

    The forecasts and their features overwrite any for the same month. The result is empty without training rows.
    """
    spark = demand.sparkSession
    demand = checkpoint(demand)
    month = shift_month(
        demand.agg(F.max("year_month")).first()[0] or FIRST_FEATURE_MONTH, 1
    )
    features = checkpoint(build_features_with_next_month(demand, month))
    train_df = features.where(col("year_month") < month)
    inference_df = features.where(col("year_month") == month)
    columns = [CATEGORY, col("year_month").alias("forecast_month"), *FEATURES]
    columns.append(lit(train_df.count()).cast("long").alias("n_train_rows"))
    model = TreeModel.fit(train_df, FEATURES, settings)
    if model is None:
        return inference_df.limit(0).select(*columns, lit(0.0).alias("prediction"))
    with VersionedOutput(spark, model_dir).publish() as version:
        model.save(f"{version.path}/model")
        encode_categories(demand).write.parquet(f"{version.path}/category_codes")
    forecasts = load_final_model(spark, model_dir).predict(inference_df)
    forecasts = forecasts.select(
        *columns, trees.clip_and_round_prediction(col("prediction")).alias("prediction")
    )
    return StoredTable(spark, f"{forecast_dir}/{month}").replace(forecasts)


@dataclass(frozen=True)
class FeatureSelection:
    """The selected categories and features, and the model refitted on them."""

    categories: DataFrame
    rows: DataFrame
    importance: dict[str, int]
    outcomes: dict[str, str]
    settings: TreeSettings

    @property
    def selected(self) -> list[str]:
        return [feature for feature in FEATURES if self.outcomes[feature] == SELECTED]

    @property
    def training_rows(self) -> DataFrame:
        return trees.filter_through_month(self.rows, self.settings.train_end)

    @cached_property
    def model(self) -> TreeModel | None:
        return TreeModel.fit(self.training_rows, self.selected, self.settings)

    def evaluate(self, report_dir: str, model_dir: str) -> DataFrame:
        """Run the walk-forward experiment on the selection, adding each fit's training row count and mean demand."""
        predictions = run_walk_forward_experiment(
            self.rows, report_dir, model_dir, self.settings, self.selected
        )
        monthly = self.rows.groupBy("year_month").agg(
            count("*").alias("n_rows"), F.sum("demand").alias("total")
        )
        train_window = Window.orderBy("year_month").rowsBetween(
            Window.unboundedPreceding, -1
        )
        n_rows, total = (F.sum(name).over(train_window) for name in ("n_rows", "total"))
        stats_df = monthly.select(
            "year_month",
            n_rows.alias("n_train_rows"),
            (total / n_rows).alias("train_mean"),
        )
        return predictions.join(stats_df, "year_month").withColumn(
            "features", lit(",".join(sorted(self.selected)))
        )

    def attribution(self) -> DataFrame:
        """Rank the selected features by Shapley importance in the refitted model."""
        return trees.shapley_importance(self.model, self.training_rows)

    def publish(self, report_dir: str) -> DataFrame:
        """Publish the selected rows, the category lists and the per-feature decisions. Return the decisions."""
        spark = self.rows.sparkSession
        counts = self.rows.agg(count_distinct(CATEGORY), count("*")).collect()[0]
        decisions = create_small_dataframe(
            spark,
            [
                (feature, self.importance[feature], outcome, *counts)
                for feature, outcome in self.outcomes.items()
            ],
            "feature string, importance double, outcome string, n_categories bigint, n_rows bigint",
        )
        attribution = self.attribution().select(
            "feature", col("mean_abs_shapley").alias("attribution")
        )
        columns = [
            "feature",
            "importance",
            "outcome",
            "attribution",
            "n_categories",
            "n_rows",
        ]
        decisions = checkpoint(
            decisions.join(attribution, "feature", "left").select(columns)
        )
        Reports(spark, report_dir).replace(
            {
                "features": decisions,
                "kept_rows": self.rows,
                "included_categories": self.categories.where("included"),
                "excluded_categories": self.categories.where("NOT included"),
            }
        )
        return decisions


def select_features(
    features: DataFrame,
    thresholds: SelectionSettings = SelectionSettings(),
    settings: TreeSettings = TreeSettings(),
) -> FeatureSelection:
    """Select categories by volume and features by correlation and importance. The model is refitted lazily."""
    features = checkpoint(features)
    categories = category_volume_stats(
        features, settings.train_end, thresholds.min_mean_demand, thresholds.min_months
    )
    included_df = checkpoint(filter_included_categories(features, categories))

    initial_model = TreeModel.fit(
        trees.filter_through_month(features, settings.train_end), FEATURES, settings
    )
    importance = (
        initial_model.split_counts() if initial_model else dict.fromkeys(FEATURES, 0)
    )
    ranked_features = sorted(
        FEATURES, key=lambda feature: (-importance[feature], feature)
    )
    correlated = find_redundant_features(
        included_df, ranked_features, thresholds.max_correlation
    )
    total_importance = sum(
        importance[feature] for feature in FEATURES if feature not in correlated
    )

    def classify_feature(feature: str) -> str:
        if feature in correlated:
            return CORRELATED
        importance_pct = (
            100 * importance[feature] / total_importance if total_importance else 0.0
        )
        return WEAK if importance_pct < thresholds.min_importance_pct else SELECTED

    outcomes = {feature: classify_feature(feature) for feature in ranked_features}
    return FeatureSelection(categories, included_df, importance, outcomes, settings)
