"""A global gradient-boosted demand model for all categories: training, evaluation and feature importance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    first,
    get,
    lead,
    lit,
    min_by,
    posexplode,
    shiftright,
    when,
    xxhash64,
)

from shelfcast.functions.accuracy import denoised, error_metrics
from shelfcast.functions.numbers import clip_at_zero, null_to_zero, percent
from shelfcast.functions.shapley import Condition, Leaf, shapley_values
from shelfcast.functions.times import shift_month
from shelfcast.operators.features import FEATURE_KEY, FEATURES
from shelfcast.operators.rows import add_rank, union_by_name
from shelfcast.session import map_in_parallel, create_small_dataframe
from shelfcast.settings import SelectionSettings, SettingsError, TreeSettings
from shelfcast.sources.schemas import CATEGORY
from shelfcast.sources.scratch import checkpoint, scratch_folder

# Permutation importance splits its hash ring into 2**RING_BITS buckets, which are sorted independently.
RING_BITS = 12


def boosted_trees(settings: TreeSettings) -> GBTRegressor:
    """Build a squared-error GBT regressor, which fits each tree to the residuals of the preceding trees."""
    return GBTRegressor(
        maxIter=settings.n_trees,
        # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
        stepSize=settings.learning_rate / 2,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        subsamplingRate=settings.row_fraction,
        featureSubsetStrategy=str(float(settings.feature_fraction)),
        seed=settings.seed,
    )


class TreeModel:
    """A fitted MLlib pipeline that predicts ``demand`` from feature columns."""

    def __init__(self, spark: SparkSession, pipeline: PipelineModel):
        self.spark, self.pipeline = spark, pipeline
        self.features = pipeline.stages[0].getInputCols()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        settings: TreeSettings = TreeSettings(),
        estimator: Estimator | None = None,
    ) -> TreeModel | None:
        """Train on ``df``, or return None if there are no rows or features. ``estimator`` overrides the default GBT."""
        if missing_features := [
            feature for feature in features if feature not in df.columns
        ]:
            raise SettingsError(f"there is no feature {', '.join(missing_features)}")
        if not features or df.isEmpty():
            return None
        # Deterministic partitioning and row order make the fit reproducible.
        sorted_df = df.repartition(
            settings.n_partitions, *FEATURE_KEY
        ).sortWithinPartitions(*FEATURE_KEY)
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        train_df = assembler.transform(sorted_df).select(
            "features", col("demand").cast("double").alias("label")
        )
        fitted_model = (estimator.copy() if estimator else boosted_trees(settings)).fit(
            checkpoint(train_df)
        )
        return cls(df.sparkSession, PipelineModel([assembler, fitted_model]))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        return cls(spark, PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.pipeline.save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unclipped ``prediction`` column. ``df`` must contain the model's feature columns."""
        return self.pipeline.transform(df).drop("features")

    def split_counts(self) -> dict[str, int]:
        """Return the number of splits on each feature across all trees."""
        splits = (
            self._structure("data")
            .where("nodeData.leftChild >= 0")
            .groupBy("nodeData.split.featureIndex")
        )
        counts = dict(splits.count().collect())
        return {
            feature: counts.get(position, 0)
            for position, feature in enumerate(self.features)
        }

    def leaves(self) -> list[Leaf]:
        """Collect all leaves of the ensemble. Their number is bounded by the settings, not by the data size."""
        weights = {
            tree: weight
            for tree, _, weight in self._structure("treesMetadata").collect()
        }
        nodes = {
            (tree, node.id): node
            for tree, node in self._structure("data")
            .select("treeID", "nodeData")
            .collect()
        }

        def iter_leaves(
            tree: int, node_id: int, path: dict[int, Condition]
        ) -> Iterator[Leaf]:
            node = nodes[tree, node_id]
            if node.leftChild < 0:
                yield Leaf(weights[tree] * node.prediction, path)
                return
            feature, (threshold,) = (
                node.split.featureIndex,
                node.split.leftCategoriesOrThreshold,
            )
            low, high, cover_fraction = path.get(feature, Condition())
            child_bounds = {
                node.leftChild: (low, min(high, threshold)),
                node.rightChild: (max(low, threshold), high),
            }
            for child_id, bounds in child_bounds.items():
                condition = Condition(
                    *bounds,
                    cover_fraction * nodes[tree, child_id].rawCount / node.rawCount,
                )
                yield from iter_leaves(tree, child_id, {**path, feature: condition})

        return [leaf for tree in sorted(weights) for leaf in iter_leaves(tree, 0, {})]

    def _structure(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._saved_trees}/{table}")

    @cached_property
    def _saved_trees(self) -> str:
        """Save the trees and return the scratch path. MLlib only exposes tree nodes to Python in its saved tables."""
        path = scratch_folder(self.spark, "trees")
        self.pipeline.stages[-1].save(path)
        return path


def clip_and_round_prediction(prediction: Column) -> Column:
    """Clip a prediction at zero and round it to one decimal place for reporting."""
    return F.round(clip_at_zero(prediction), 1)


def filter_through_month(features: DataFrame, cutoff: date) -> DataFrame:
    return features.where(col("year_month") <= cutoff)


def fit_models_by_cutoff(
    features: DataFrame,
    cutoffs: Iterable[date],
    settings: TreeSettings,
    estimator: Estimator | None = None,
    inputs: Sequence[str] = FEATURES,
) -> dict[date, TreeModel | None]:
    """Fit one model per cutoff month in parallel, each on all rows up to and including that month."""

    def fit_at_cutoff(cutoff: date) -> TreeModel | None:
        return TreeModel.fit(
            filter_through_month(features, cutoff), inputs, settings, estimator
        )

    return map_in_parallel(features.sparkSession, fit_at_cutoff, sorted(set(cutoffs)))


def get_training_cutoffs(
    features: DataFrame, settings: TreeSettings
) -> dict[date, date]:
    """Map each test month that has rows to its training cutoff, the preceding month."""
    test_df = features.where(
        col("year_month").between(settings.test_start, settings.test_end)
    )
    return {
        month: shift_month(month, -1)
        for (month,) in test_df.select("year_month").distinct().collect()
    }


def predict_months(
    features: DataFrame, models: Mapping[date, TreeModel | None]
) -> DataFrame:
    """Predict each month's rows with that month's model, and include the last-value baseline."""
    empty_df = features.limit(0).withColumn("prediction", lit(0.0))
    dfs = [
        model.predict(features.where(col("year_month") == month))
        for month, model in models.items()
        if model
    ]
    return union_by_name([empty_df, *dfs]).select(
        *FEATURE_KEY,
        col("demand").alias("actual"),
        clip_and_round_prediction(col("prediction")).alias("predicted"),
        col("lag_1").alias("predicted_naive"),
    )


def predict_walk_forward(
    features: DataFrame,
    settings: TreeSettings = TreeSettings(),
    estimator: Estimator | None = None,
    inputs: Sequence[str] = FEATURES,
) -> DataFrame:
    """Predict each test month from the ``inputs`` columns, retraining on all preceding months."""
    features = checkpoint(features)
    cutoffs = get_training_cutoffs(features, settings)
    models = fit_models_by_cutoff(
        features, cutoffs.values(), settings, estimator, inputs
    )
    return predict_months(
        features, {month: models[cutoff] for month, cutoff in cutoffs.items()}
    )


def overall_metrics(predictions: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and MAPE for the model and the baseline, pooled over all predictions."""
    long_df = predictions.unpivot(
        "actual", ["predicted", "predicted_naive"], "model", "prediction"
    )
    metrics = error_metrics(col("actual"), col("prediction"))
    long_df = long_df.replace(
        {"predicted": "boosted_trees", "predicted_naive": "naive_lag_1"}, subset="model"
    )
    return long_df.groupBy("model").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )


def metrics_by_category(predictions: DataFrame) -> DataFrame:
    """Compare model and baseline MAPE per category, ranked by ascending model MAPE."""
    mape, naive_mape = (
        error_metrics(col("actual"), col(c))["mape"]
        for c in ("predicted", "predicted_naive")
    )
    category_metrics = predictions.groupBy(col(CATEGORY).alias("category")).agg(
        count("*").alias("n_months"),
        mape.alias("mape_model"),
        naive_mape.alias("mape_naive"),
        (naive_mape - mape).alias("improvement_pp"),
    )
    return add_rank(category_metrics, [denoised("mape_model"), "category"])


def split_importance(
    spark: SparkSession,
    model: TreeModel | None,
    min_share_pct: float = SelectionSettings.min_importance_pct,
) -> DataFrame:
    """Rank features by split count and flag those with at least ``min_share_pct`` percent of all splits."""
    counts = model.split_counts() if model else dict.fromkeys(FEATURES, 0)
    importance = create_small_dataframe(
        spark, counts.items(), "feature string, importance double"
    )
    share = null_to_zero(percent(col("importance"), lit(sum(counts.values()))))
    ranking = add_rank(
        importance.withColumn("share_pct", share), [desc("importance"), "feature"]
    )
    return ranking.withColumn("kept", col("share_pct") >= min_share_pct)


def permutation_importance(
    model: TreeModel | None, df: DataFrame, seed: int = TreeSettings.seed
) -> DataFrame:
    """Rank features by the increase in MAE when each feature's values are permuted across rows.

    For each feature, rows are ordered on a hash ring and each row takes the next row's value. The ring is split into
    buckets (``arc``) so that no task sorts all rows. The last row of a bucket takes the next bucket's first value.
    """
    if model is None:
        schema = "feature string, n_rows bigint, base_mae double, permuted_mae double, mae_increase double, rank int"
        return create_small_dataframe(df.sparkSession, [], schema)
    abs_error = F.abs(col("demand") - col("prediction"))
    trials = model.predict(df).withColumn("base_error", abs_error).drop("prediction")
    trials = trials.select(
        "*", posexplode(array(*model.features)).alias("position", "value")
    )

    row_hash = xxhash64(lit(seed), "position", *FEATURE_KEY)
    trials = trials.withColumn("arc", shiftright(row_hash, 64 - RING_BITS))
    ring_window = Window.partitionBy("position").orderBy("arc")
    bucket_window = Window.partitionBy("position", "arc").orderBy(row_hash)
    buckets = trials.groupBy("position", "arc").agg(
        min_by("value", row_hash).alias("first")
    )
    buckets = buckets.withColumn(
        "following",
        coalesce(lead("first").over(ring_window), first("first").over(ring_window)),
    )
    trials = trials.join(broadcast(buckets), ["position", "arc"])
    trials = trials.withColumn(
        "value", coalesce(lead("value").over(bucket_window), "following")
    )
    permuted_columns = {
        feature: when(col("position") == position, col("value")).otherwise(col(feature))
        for position, feature in enumerate(model.features)
    }
    errors = model.predict(trials.withColumns(permuted_columns)).groupBy(
        _feature_at(model, "position")
    )
    errors = errors.agg(
        count("*").alias("n_rows"),
        _deterministic_mean(col("base_error")).alias("base_mae"),
        _deterministic_mean(abs_error).alias("permuted_mae"),
    )
    errors = errors.withColumn("mae_increase", col("permuted_mae") - col("base_mae"))
    return add_rank(errors, [desc("mae_increase"), "feature"])


def shapley_importance(model: TreeModel | None, df: DataFrame) -> DataFrame:
    """Rank the model's features by mean absolute Shapley value over all rows of ``df``."""
    if model is None:
        schema = "feature string, n_rows bigint, mean_abs_shapley double, share_pct double, rank int"
        return create_small_dataframe(df.sparkSession, [], schema)
    shapley_df = df.select(
        posexplode(shapley_values(model.leaves(), model.features)).alias(
            "position", "value"
        )
    )
    means = shapley_df.groupBy(_feature_at(model, "position"))
    means = means.agg(
        count("*").alias("n_rows"),
        _deterministic_mean(F.abs("value")).alias("mean_abs_shapley"),
    )
    share = percent(
        col("mean_abs_shapley"), F.sum("mean_abs_shapley").over(Window.partitionBy())
    )
    return add_rank(
        means.withColumn("share_pct", null_to_zero(share)),
        [desc("mean_abs_shapley"), "feature"],
    )


def _feature_at(model: TreeModel, position: str) -> Column:
    return get(lit(list(model.features)), position).alias("feature")


def _deterministic_mean(value: Column) -> Column:
    """Compute the mean with decimal arithmetic so that the result does not depend on summation order."""
    return avg(value.cast("decimal(28,12)")).cast("double")
