"""Tests for the boosted-tree model: holdout accuracy, Shapley values against brute force, and feature selection."""

import math
from collections import Counter
from dataclasses import replace
from datetime import date
from itertools import permutations
from statistics import fmean, stdev

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, lit, udf, when
from pytest import approx

from shelfcast.functions.shapley import shapley_values
from shelfcast.operators import trees
from shelfcast.operators.features import FEATURES, correlation_filter_report
from shelfcast.operators.trees import TreeModel
from shelfcast.queries.catalogue import QUERIES
from shelfcast.settings import TreeSettings
from shelfcast.sources.scratch import checkpoint
from tests.support import (
    assert_same_rows,
    index_by_key,
    group_rows_by_key,
    collect_query_rows,
)

# Used for invariants that hold for any ensemble size. Accuracy is tested with the default settings.
SMALL_TREE_SETTINGS = TreeSettings(
    n_trees=8, learning_rate=0.2, test_end=date(2018, 4, 1)
)
TOY_FEATURES = ["strong", "weak", "noise", "constant"]


@pytest.fixture(scope="module")
def features(spark, data_root):
    return checkpoint(QUERIES["feature_table_build"](spark, f"{data_root}/sf0.01"))


@pytest.fixture(scope="module")
def table(features):
    return pd.DataFrame(features.collect(), columns=features.columns)


@pytest.fixture(scope="module")
def results(spark, data_root):
    query_names = [
        name for name, query in QUERIES.items() if query.__module__.endswith(".trees")
    ]
    return collect_query_rows(
        spark, f"{data_root}/sf0.01", query_names, settings=SMALL_TREE_SETTINGS
    )


@pytest.fixture(scope="module")
def toy_rows(spark):
    return spark.range(300).selectExpr(
        "date '2018-01-01' AS year_month",
        "string(id) AS product_category_name",
        "id % 10 AS strong",
        "pmod(hash(id), 3) AS weak",
        "pmod(hash(-id), 7) AS noise",
        "1 AS constant",
        "10 * strong + strong * weak + pmod(hash(id, 1), 3) AS demand",
    )


@pytest.fixture(scope="module")
def toy_model(toy_rows):
    return TreeModel.fit(toy_rows, TOY_FEATURES, SMALL_TREE_SETTINGS)


def find_correlated_features(pdf, ranked_features):
    """Map each dropped feature to the first retained feature it is highly correlated with and their absolute correlation."""
    abs_corr = pdf[list(ranked_features)].corr().abs()
    dropped = {}
    for i, feature in enumerate(ranked_features):
        correlated = [
            other
            for other in ranked_features[:i]
            if other not in dropped and abs_corr[other][feature] > 0.95
        ]
        if correlated:
            dropped[feature] = correlated[0], float(abs_corr[correlated[0]][feature])
    return dropped


def test_holdout_error_with_default_settings(spark, data_root, table):
    rows = QUERIES["tree_walk_forward_experiment"](
        spark, f"{data_root}/sf0.01"
    ).collect()
    assert len(rows) == (table.year_month >= date(2018, 3, 1)).sum() > 100
    assert all(0 <= row.predicted == round(row.predicted, 1) for row in rows)
    model_error, naive_error = (
        sum(abs(row.actual - row[name]) for row in rows)
        for name in ("predicted", "predicted_naive")
    )
    assert model_error <= 1.5 * naive_error


def test_training_error_decreases_over_iterations_at_high_learning_rate(
    features, table
):
    model = TreeModel.fit(
        features, settings=TreeSettings(n_trees=32, learning_rate=0.15)
    )
    assembler, ensemble = model.pipeline.stages
    labelled_df = assembler.transform(features.withColumn("label", col("demand")))
    errors = ensemble.evaluateEachIteration(labelled_df, "squared")
    assert len(errors) == 32 and errors[::8] == sorted(errors[::8], reverse=True)
    assert errors[-1] < errors[0] / 2 < table.demand.var() / 10


def test_predictions_have_no_target_leakage_and_are_independent_of_partitioning(
    features, results
):
    march = date(2018, 3, 1)
    perturbed_df = features.withColumn(
        "demand", when(col("year_month") >= march, 10**6).otherwise(col("demand"))
    )
    actual = trees.predict_walk_forward(
        perturbed_df.repartition(5), replace(SMALL_TREE_SETTINGS, test_end=march)
    ).collect()
    expected = [
        row
        for row in results["tree_walk_forward_experiment"]
        if row.year_month == march
    ]
    assert expected and {row[:2]: row.predicted for row in actual} == {
        row[:2]: row.predicted for row in expected
    }


def test_walk_forward_skips_month_without_history_and_accepts_custom_estimator(
    features,
):
    recent_df = features.where("year_month >= date '2018-03-01'")
    predictions = trees.predict_walk_forward(
        recent_df, SMALL_TREE_SETTINGS, LinearRegression(regParam=0.1)
    ).collect()
    assert {row.year_month for row in predictions} == {date(2018, 4, 1)}


def test_walk_forward_computes_each_feature_row_once(spark, features, table):
    call_count = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_calls(value):
        call_count.add(1)
        return value

    instrumented_df = features.withColumn("lag_1", count_calls("lag_1"))
    assert trees.predict_walk_forward(
        instrumented_df, replace(SMALL_TREE_SETTINGS, n_trees=1)
    ).collect()
    assert call_count.value == len(table)


def test_metrics_by_category(results):
    scores = []
    for category, rows in group_rows_by_key(
        results["tree_walk_forward_experiment"], "product_category_name"
    ).items():
        model_mape, naive_mape = (
            fmean(100 * abs(row.actual - row[column]) / row.actual for row in rows)
            for column in (3, 4)
        )
        scores.append(
            (category, len(rows), model_mape, naive_mape, naive_mape - model_mape)
        )
    scores.sort(key=lambda score: (round(score[2], 9), score[0]))
    assert_same_rows(
        results["tree_metrics_by_category"],
        [(*score, rank) for rank, score in enumerate(scores, 1)],
    )


def test_split_counts_match_model_debug_string(toy_model):
    debug_string = toy_model.pipeline.stages[-1].toDebugString
    counts = {
        feature: debug_string.count(f"If (feature {i} ")
        for i, feature in enumerate(TOY_FEATURES)
    }
    assert toy_model.split_counts() == counts
    assert counts["strong"] > counts["constant"] == 0


def test_feature_importance_is_ranked_and_normalized(results, table):
    counts = Counter(
        {row.feature: row.importance for row in results["tree_feature_importance"]}
    )
    shares = {feature: 100 * counts[feature] / counts.total() for feature in FEATURES}
    n_rows = int((table.year_month <= SMALL_TREE_SETTINGS.train_end).sum())
    ranking = enumerate(
        sorted(FEATURES, key=lambda feature: (-counts[feature], feature)), 1
    )
    expected = [
        (name, counts[name], shares[name], rank, shares[name] >= 3, n_rows)
        for rank, name in ranking
    ]
    assert_same_rows(results["tree_feature_importance"], expected)


def test_save_and_load_preserves_predictions(spark, toy_model, toy_rows, tmp_path):
    toy_model.save(f"{tmp_path}/model")
    loaded_model = TreeModel.load(spark, f"{tmp_path}/model")
    assert (
        loaded_model.predict(toy_rows).collect()
        == toy_model.predict(toy_rows).collect()
    )


def test_shapley_values_equal_mean_contribution_over_all_permutations(
    toy_model, toy_rows
):
    leaves = toy_model.leaves()
    orderings = list(permutations(range(len(TOY_FEATURES))))

    def compute_expectation(values, coalition):
        def get_branch_weight(feature, low, high, cover_fraction):
            return (
                low < values[feature] <= high
                if feature in coalition
                else cover_fraction
            )

        return sum(
            leaf.value
            * math.prod(
                get_branch_weight(i, *condition)
                for i, condition in leaf.conditions.items()
            )
            for leaf in leaves
        )

    for row in (
        toy_model.predict(toy_rows)
        .withColumn("shapley", shapley_values(leaves, TOY_FEATURES))
        .take(12)
    ):
        values, contributions = [row[feature] for feature in TOY_FEATURES], np.zeros(
            len(TOY_FEATURES)
        )
        for ordering in orderings:
            contributions[list(ordering)] += np.diff(
                [
                    compute_expectation(values, ordering[:size])
                    for size in range(len(ordering) + 1)
                ]
            )
        assert compute_expectation(values, orderings[0]) == approx(row.prediction)
        assert row.shapley == approx(contributions / len(orderings), abs=1e-9)


def test_permutation_importance_ranks_features_independently_of_partitioning(
    toy_model, toy_rows, monkeypatch
):
    baseline = index_by_key(
        trees.permutation_importance(toy_model, toy_rows).collect(), "feature"
    )
    monkeypatch.setattr(trees, "RING_BITS", 1)
    repartitioned = index_by_key(
        trees.permutation_importance(toy_model, toy_rows.repartition(3)).collect(),
        "feature",
    )
    assert baseline == repartitioned
    assert (
        baseline["strong"].mae_increase
        > baseline["weak"].mae_increase
        > baseline["constant"].mae_increase
        == 0
    )
    errors = [
        abs(row.demand - row.prediction)
        for row in toy_model.predict(toy_rows).collect()
    ]
    assert all(
        (row.n_rows, row.base_mae) == (300, approx(fmean(errors)))
        for row in baseline.values()
    )


def test_final_model_outperforms_mean_baseline(results, table):
    demand = table.demand[table.year_month <= SMALL_TREE_SETTINGS.train_end]
    rows = results["tree_permutation_importance"]
    assert sorted(row.rank for row in rows) == list(range(1, 13))
    assert all(
        row.n_rows == len(demand)
        and row.base_mae < (demand - demand.mean()).abs().mean()
        for row in rows
    )


def test_correlated_features_are_dropped_in_order_of_priority(spark, data_root, table):
    dropped = find_correlated_features(table, FEATURES)
    expected = [
        (name, i, name not in dropped, *dropped.get(name, (None, None)))
        for i, name in enumerate(FEATURES, 1)
    ]
    assert dropped
    assert_same_rows(
        QUERIES["correlated_feature_filter"](spark, f"{data_root}/sf0.01").collect(),
        expected,
    )


def test_correlation_filter_compares_only_against_retained_features(spark):
    df = spark.range(500).selectExpr(
        "sin(id) AS a", "sin(id + 0.25) AS b", "sin(id + 0.5) AS c", "1 AS d"
    )
    assert [
        row.dropped_by for row in correlation_filter_report(df, "abcd").collect()
    ] == [None, "a", None, None]


def test_feature_selection_filters_by_volume_correlation_and_importance(results, table):
    volumes = (
        table[table.year_month <= SMALL_TREE_SETTINGS.train_end]
        .groupby("product_category_name")
        .demand
    )
    eligible_pdf = table[
        table.product_category_name.map(
            (volumes.size() >= 9) & (volumes.mean() >= 50)
        ).eq(True)
    ]
    importance = {
        row.feature: row.importance for row in results["tree_feature_importance"]
    }
    dropped = find_correlated_features(
        eligible_pdf,
        sorted(FEATURES, key=lambda feature: (-importance[feature], feature)),
    )
    total = sum(
        count for feature, count in importance.items() if feature not in dropped
    )
    attribution = {
        row.feature: row.mean_abs_shapley for row in results["tree_shapley_attribution"]
    }

    expected = []
    for feature, count in importance.items():
        outcome = (
            "correlated"
            if feature in dropped
            else "weak" if count < 0.03 * total else "selected"
        )
        assert (feature in attribution) == (outcome == "selected")
        sizes = eligible_pdf.product_category_name.nunique(), len(eligible_pdf)
        expected.append((feature, count, outcome, attribution.get(feature), *sizes))
    assert max(attribution.values()) > 0
    assert_same_rows(results["feature_selection_run"], expected)


def test_selection_experiment_uses_only_selected_categories_and_features(
    results, features, table
):
    selected = [
        row.feature
        for row in results["feature_selection_run"]
        if row.outcome == "selected"
    ]
    rows = results["selected_features_experiment"]
    categories = {row.product_category_name for row in rows}
    assert len(categories) == results["feature_selection_run"][0].n_categories
    for row in rows:
        train_demand = table.demand[
            table.product_category_name.isin(categories)
            & (table.year_month < row.year_month)
        ]
        assert row[5:] == (
            len(train_demand),
            approx(train_demand.mean()),
            ",".join(sorted(selected)),
        )
    eligible_df = features.where(col("product_category_name").isin(categories))
    masked_df = eligible_df.withColumns(
        {feature: lit(0) for feature in FEATURES if feature not in selected}
    )
    predictions_df = trees.predict_walk_forward(
        masked_df,
        SMALL_TREE_SETTINGS,
        inputs=[feature for feature in FEATURES if feature in selected],
    )
    assert {row[:2]: row.predicted for row in predictions_df.collect()} == {
        row[:2]: row.predicted for row in rows
    }


def test_next_month_forecast_uses_latest_rows_per_category(
    spark, data_root, results, table
):
    demand = sorted(QUERIES["monthly_demand"](spark, f"{data_root}/sf0.01").collect())
    histories = {
        name: [row.demand for row in rows]
        for name, rows in group_rows_by_key(demand, "product_category_name").items()
    }
    assert demand[-1].year_month == date(2018, 8, 1)
    september = date(2018, 9, 1)
    calendar_features = (9, 3, 0, 21)
    expected = [
        (
            name,
            september,
            *history[:-4:-1],
            history[-6],
            fmean(history[-3:]),
            fmean(history[-6:]),
            stdev(history[-3:]),
            *calendar_features,
            code,
        )
        for code, (name, history) in enumerate(sorted(histories.items()))
        if len(history) >= 6
    ]
    rows = results["tree_next_month_forecast"]
    assert_same_rows([row[:-2] for row in rows], expected)
    assert all(
        row.n_train_rows == len(table)
        and 0 <= row.prediction == round(row.prediction, 1)
        for row in rows
    )
    assert (
        sum(
            abs(row.prediction - row.rolling_mean_3) - 0.4 * row.rolling_mean_3
            for row in rows
        )
        <= 0
    )
