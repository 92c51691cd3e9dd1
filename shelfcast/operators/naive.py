"""Naive forecasts: fixed weighted means of a series' recent months."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    when,
)

from shelfcast.functions.accuracy import (
    difference_with_tolerance,
    absolute_percentage_error,
)
from shelfcast.functions.numbers import sum_columns, clip_at_zero, null_to_zero, percent
from shelfcast.functions.times import shift_month
from shelfcast.operators.rows import add_rank
from shelfcast.operators.scoring import (
    LOG_COLUMNS,
    candidate_metrics,
    best_candidate,
    final_scores,
)
from shelfcast.operators.series import (
    MonthlySeries,
    is_scored,
    series_window,
    aggregate_validated_series,
    expanding_window,
    split,
)
from shelfcast.settings import NAIVE, TOLERANCE, SplitCutoffs, ScoreWeights

# Demand weights for each rule as {lag: weight}, with lags in months before the forecast origin.
RULES = {
    "naive_lag_1": {0: 1},
    "naive_lag_2": {1: 1},
    "naive_lag_3": {2: 1},
    "naive_ma_2": {0: 1, 1: 1},
    "naive_ma_3": {0: 1, 1: 1, 2: 1},
    "naive_ma_6": {0: 1, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1},
    "naive_wma_3": {0: 3, 1: 2, 2: 1},
    "naive_seasonal_12": {11: 1},
}
CANDIDATE_RULES = (
    "naive_lag_1",
    "naive_lag_2",
    "naive_ma_2",
    "naive_ma_3",
    "naive_wma_3",
)
BASELINE = "naive_lag_1"


def add_naive_forecasts(
    series: DataFrame, rules: Sequence[str] = tuple(RULES)
) -> DataFrame:
    """Add one column per rule to gap-free series. A rule is null where it would reach before the start."""
    window = series_window()
    lagged = {
        lag: F.lag("demand", lag).over(window)
        for lag in {lag for rule in rules for lag in RULES[rule]}
    }

    def forecast(weights: dict[int, int]) -> Column:
        return sum_columns(
            weight * lagged[lag] for lag, weight in weights.items()
        ) / sum(weights.values())

    return series.withColumns({rule: forecast(RULES[rule]) for rule in rules})


def forecast_for_rule(rule: Column) -> Column:
    """Return the forecast of the candidate rule named by ``rule``."""
    return coalesce(*[when(rule == name, col(name)) for name in CANDIDATE_RULES])


def prediction_log(series: DataFrame) -> DataFrame:
    """Build the candidate rules' prediction log for the validation and backtest rows."""
    forecasts = add_naive_forecasts(series, CANDIDATE_RULES).where(is_scored())
    ids = [
        "category",
        "year_month",
        "dataset",
        col("demand_next_month").cast("double").alias("actual"),
    ]
    log = forecasts.unpivot(ids, list(CANDIDATE_RULES), "model", "prediction").where(
        col("prediction").isNotNull()
    )
    return log.withColumn("model_family", lit(NAIVE)).select(*LOG_COLUMNS)


def rule_candidates() -> list[Column]:
    """Return aggregate expressions for each candidate rule's errors over a series, as input to ``best_rule``."""
    return [
        candidate_metrics(rule, rule).alias(f"{rule}_errors")
        for rule in CANDIDATE_RULES
    ]


def best_rule() -> Column:
    """Select the candidate with the lowest validation MAE, breaking ties by name."""
    return best_candidate([f"{rule}_errors" for rule in sorted(CANDIDATE_RULES)])


def select_best_rules(
    series: DataFrame, weights: ScoreWeights = ScoreWeights()
) -> DataFrame:
    """Return the best rule, with its errors and scores, for each series that has validation months."""
    errors = aggregate_validated_series(
        add_naive_forecasts(series, CANDIDATE_RULES).where(is_scored()),
        *rule_candidates(),
    )
    best_rules = errors.select("category", best_rule().alias("best"))
    scores = [
        column.alias(name)
        for name, column in final_scores(col("best"), weights).items()
    ]
    return best_rules.select("category", "best.*", *scores).drop("objective")


def compute_rule_contributions(metrics: DataFrame) -> DataFrame:
    """Compute each rule's MAE improvement over the baseline and its share of the total per series and dataset."""
    window = Window.partitionBy("category", "dataset")
    baseline_mae = F.max(when(col("model") == BASELINE, col("mae"))).over(window)
    with_baseline = metrics.select(
        "category", "dataset", "model", "mae", baseline_mae.alias("base_mae")
    )
    delta = when(
        col("base_mae") != 0, difference_with_tolerance(col("base_mae"), col("mae"))
    )
    improvement = clip_at_zero(delta)
    return with_baseline.withColumns(
        {
            "delta_mae_vs_baseline": delta,
            "improvement_pct_vs_baseline": percent(delta, col("base_mae")),
            "positive_improvement": improvement,
            "proxy_importance_share_pct": null_to_zero(
                percent(improvement, F.sum(improvement).over(window))
            ),
        }
    )


def rank_rules_by_importance(contributions: DataFrame) -> DataFrame:
    """Rank rules by mean share of improvement. Shares within the tolerance are tied and ordered by name."""
    means = contributions.groupBy("model").agg(
        avg("proxy_importance_share_pct").alias("mean_share_pct"),
        avg("improvement_pct_vs_baseline").alias("mean_improvement_pct"),
    )
    window = Window.orderBy(desc("mean_share_pct"))
    means = means.withColumn(
        "gap", F.lag("mean_share_pct").over(window) - col("mean_share_pct")
    )
    means = means.withColumn("tier", count_if(col("gap") > TOLERANCE).over(window))
    return add_rank(means, ["tier", "model"]).drop("gap", "tier")


def forecast_with_best_rule(
    series: MonthlySeries, cutoffs: SplitCutoffs = SplitCutoffs()
) -> DataFrame:
    """Select each series' best rule and forecast the month after the calendar ends.

    Only the months that the rules need are gap-filled, so sparse series with a long history stay cheap.
    """
    max_lag = max(lag for rule in CANDIDATE_RULES for lag in RULES[rule])
    df = split(
        series.since(shift_month(cutoffs.train_end, 1 - max_lag)).with_target(
            keep_last=True
        ),
        cutoffs,
    )
    is_last_month = col("demand_next_month").isNull()
    errors = aggregate_validated_series(
        add_naive_forecasts(df, CANDIDATE_RULES),
        *rule_candidates(),
        add_months(F.max("year_month"), 1).alias("forecast_month"),
        *[
            F.max(when(is_last_month, col(rule))).alias(rule)
            for rule in CANDIDATE_RULES
        ],
    )
    best_rules = errors.withColumn("best", best_rule()).withColumn(
        "prediction", forecast_for_rule(col("best.model"))
    )
    return best_rules.select("category", "best.*", "forecast_month", "prediction").drop(
        "objective"
    )


def track_forecast_accuracy(
    selected_rules: DataFrame, series: MonthlySeries, chosen_at: date | None
) -> DataFrame:
    """Return actuals, predictions and running MAPE for each series' selected rule in the months after ``chosen_at``."""
    df = add_naive_forecasts(series.with_target(), CANDIDATE_RULES).where(
        col("year_month") >= lit(chosen_at)
    )
    df = df.join(selected_rules.select("category", "model"), "category")
    actual = col("demand_next_month")
    prediction = forecast_for_rule(col("model"))
    return df.select(
        "category",
        add_months("year_month", 1).alias("target_month"),
        "model",
        actual.alias("actual"),
        prediction.alias("prediction"),
        avg(absolute_percentage_error(actual, prediction))
        .over(expanding_window())
        .alias("running_mape"),
    )
