"""Feature engineering, category filtering and feature selection for the tree model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    quarter,
    stddev_pop,
    stddev_samp,
    year,
)

from shelfcast.functions.accuracy import absolute_percentage_error
from shelfcast.functions.numbers import percent
from shelfcast.operators.correlation import correlation_matrix
from shelfcast.operators.rows import add_rank, union_by_name
from shelfcast.session import create_small_dataframe
from shelfcast.settings import SelectionSettings, TreeSettings
from shelfcast.sources.schemas import CATEGORY
from shelfcast.sources.scratch import checkpoint

# The model's inputs, in order of priority.
FEATURES = (
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_6",
    "rolling_mean_3",
    "rolling_mean_6",
    "rolling_std_3",
    "month_num",
    "quarter",
    "is_november",
    "month_index",
    "category_enc",
)
FEATURE_KEY = ("year_month", CATEGORY)
# Earlier months have too few sales to train on.
FIRST_FEATURE_MONTH = date(2017, 2, 1)
MONTH_INDEX_YEAR = 2017
MIN_MODELLED_MONTHS = 10


def add_lag_features(demand: DataFrame) -> DataFrame:
    """Add lags and rolling statistics over each category's prior rows. Missing months are skipped, not zero-filled."""
    window = Window.partitionBy(CATEGORY).orderBy("year_month")
    return demand.withColumns(
        {
            **{f"lag_{lag}": F.lag("demand", lag).over(window) for lag in (1, 2, 3, 6)},
            **{
                f"rolling_mean_{size}": avg("demand").over(
                    window.rowsBetween(-size, -1)
                )
                for size in (3, 6)
            },
            "rolling_std_3": stddev_samp("demand").over(window.rowsBetween(-3, -1)),
        }
    )


def encode_categories(demand: DataFrame) -> DataFrame:
    """Label-encode categories as ``category_enc``, a zero-based index ordered by name."""
    return add_rank(demand.select(CATEGORY).distinct(), [CATEGORY]).selectExpr(
        CATEGORY, "rank - 1 AS category_enc"
    )


def build_feature_table(
    demand: DataFrame, first_month: date = FIRST_FEATURE_MONTH
) -> DataFrame:
    """Build features per category and month from ``first_month`` on, keeping rows that have all twelve."""
    demand = checkpoint(demand)
    month = F.month("year_month")
    df = add_lag_features(demand).where(
        col("lag_6").isNotNull() & (col("year_month") >= first_month)
    )
    df = df.join(encode_categories(demand), CATEGORY).withColumns(
        {
            "month_num": month,
            "quarter": quarter("year_month"),
            "is_november": (month == 11).cast("int"),
            "month_index": (year("year_month") - MONTH_INDEX_YEAR) * 12 + month,
        }
    )
    return df.select(*FEATURE_KEY, "demand", *FEATURES)


def build_features_with_next_month(
    demand: DataFrame, forecast_month: date
) -> DataFrame:
    """Build the feature table, adding a null-demand ``forecast_month`` row for each category with all features."""
    forecast_df = (
        demand.select(CATEGORY).distinct().withColumn("year_month", lit(forecast_month))
    )
    return build_feature_table(union_by_name([demand, forecast_df]))


def category_volume_stats(
    features: DataFrame,
    train_end: date = TreeSettings.train_end,
    min_mean_demand: float = SelectionSettings.min_mean_demand,
    min_months: int = MIN_MODELLED_MONTHS,
) -> DataFrame:
    """Compute training-set volume and volatility per category, flagging those that meet the modelling thresholds."""
    train_df = features.where(col("year_month") <= train_end)
    return train_df.groupBy(col(CATEGORY).alias("category")).agg(
        count("*").alias("n_months"),
        avg("demand").alias("mean_demand"),
        percent(stddev_pop("demand"), avg("demand")).alias("cv_pct"),
        avg(absolute_percentage_error(col("demand"), col("lag_1"))).alias("mape_naive"),
        ((avg("demand") >= min_mean_demand) & (count("*") >= min_months)).alias(
            "included"
        ),
    )


def filter_included_categories(
    features: DataFrame, volume_stats: DataFrame
) -> DataFrame:
    """Filter feature rows to the categories flagged as ``included``, across all months."""
    included_categories = volume_stats.where("included").select(
        col("category").alias(CATEGORY)
    )
    return features.join(included_categories, CATEGORY, "left_semi").select(
        features.columns
    )


class Redundancy(NamedTuple):
    """The retained feature that makes another redundant, and their absolute correlation."""

    dropped_by: str | None = None
    abs_correlation: float | None = None


def find_redundant_features(
    df: DataFrame, ranked_features: Sequence[str], max_correlation: float
) -> dict[str, Redundancy]:
    """Find features that are too highly correlated with a retained feature of higher priority.

    Correlations are computed in Spark; only the matrix is collected to the driver for greedy selection.
    """
    correlated_pairs = (
        correlation_matrix(df, ranked_features)
        .where(F.abs("correlation") > max_correlation)
        .collect()
    )
    high_correlations = {
        (row.column_a, row.column_b): abs(row.correlation) for row in correlated_pairs
    }
    dropped = {}
    for position, feature in enumerate(ranked_features):
        if feature not in dropped:
            for other in ranked_features[position + 1 :]:
                if (feature, other) in high_correlations:
                    dropped.setdefault(
                        other, Redundancy(feature, high_correlations[feature, other])
                    )
    return dropped


def correlation_filter_report(
    df: DataFrame,
    ranked_features: Sequence[str] = FEATURES,
    max_correlation: float = SelectionSettings.max_correlation,
) -> DataFrame:
    """Report whether each feature is kept and, if not, which feature makes it redundant."""
    dropped = find_redundant_features(df, ranked_features, max_correlation)
    report_rows = [
        (feature, priority, feature not in dropped, *dropped.get(feature, Redundancy()))
        for priority, feature in enumerate(ranked_features, start=1)
    ]
    schema = "feature string, priority int, kept boolean, dropped_by string, abs_correlation double"
    return create_small_dataframe(df.sparkSession, report_rows, schema)
