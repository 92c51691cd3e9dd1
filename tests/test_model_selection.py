"""Test the ARIMA order search, model selection and reports by recomputing each in Python from its upstream results."""

from collections import Counter
from datetime import date
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql import Row
from pytest import approx

from shelfcast.functions.arima_fit import fit_order
from shelfcast.operators.naive import RULES
from shelfcast.queries import arima, selection
from shelfcast.queries.catalogue import QUERIES
from shelfcast.settings import BASE_ORDER, SEARCH_ORDERS, Order
from tests.support import (
    assert_same_rows,
    index_by_key,
    group_rows_by_key,
    collect_query_rows,
)

METRICS = ("mae", "rmse", "mape")


@pytest.fixture(scope="module")
def results(spark, data_root):
    query_names = [
        name
        for name, query in QUERIES.items()
        if query.__module__ in (arima.__name__, selection.__name__)
    ]
    query_names += [
        "demand_series",
        "naive_metrics",
        "naive_prediction_log",
        "best_naive_rule",
    ]
    return collect_query_rows(spark, f"{data_root}/sf0.01", query_names)


@pytest.fixture(scope="module")
def demand(results):
    """Return each category's full monthly demand history, including the final month."""
    series = group_rows_by_key(sorted(results["demand_series"]), "category")
    return {
        category: [row.demand for row in rows] + [rows[-1].demand_next_month]
        for category, rows in series.items()
    }


@pytest.fixture(scope="module")
def runs(results, demand):
    """Return the (actual, prediction) pairs keyed by category, dataset and ARIMA order."""
    datasets = [
        dataset
        for _, dataset in sorted(
            {(row.year_month, row.dataset) for row in results["demand_series"]}
        )
    ]
    demand_matrix = np.array(list(demand.values()), dtype=float).T
    pairs = {}
    for month in range(datasets.index("validation"), len(datasets)):
        histories = np.delete(
            demand_matrix[: month + 1], datasets.index(datasets[month]), axis=0
        )
        for order in SEARCH_ORDERS:
            forecasts = fit_order(histories, *order, steps=1)[-1]
            for category, actual, (forecast,) in zip(
                demand, demand_matrix[month + 1].tolist(), forecasts.tolist()
            ):
                pairs.setdefault((category, datasets[month], order), []).append(
                    (actual, forecast)
                )
    return pairs


@pytest.fixture(scope="module")
def valid_orders(results):
    return [row for row in results["arima_order_search"] if row.valid_model]


@pytest.fixture(scope="module")
def best_orders(valid_orders):
    return {
        row.category: arima_order_from_row(row) for row in valid_orders if row.rank == 1
    }


def arima_order_from_row(row):
    return Order(row.p, row.d, row.q)


def mean(values):
    non_null_values = [value for value in values if value is not None]
    return fmean(non_null_values) if non_null_values else None


def column_means(rows, columns=METRICS):
    return [mean(row[column] for row in rows) for column in columns]


def compute_error_metrics(pairs):
    return (
        mean(abs(actual - forecast) for actual, forecast in pairs),
        mean((actual - forecast) ** 2 for actual, forecast in pairs) ** 0.5,
        mean(
            100 * abs(actual - forecast) / actual
            for actual, forecast in pairs
            if actual
        ),
    )


def error_metrics_from_rows(rows):
    return compute_error_metrics([(row.actual, row.prediction) for row in rows])


@pytest.mark.parametrize(
    "name", ["arima_rolling_forecast", "arima_multi_step_forecast"]
)
def test_holdout_error_is_close_to_naive_baseline(results, name):
    rows = results[name]
    assert len(rows) == sum(row.dataset != "train" for row in results["demand_series"])
    assert all(abs(row.ar1) < 1 and abs(row.ma1) < 1 for row in rows)
    assert error_metrics_from_rows(rows)[0] <= 1.5 * mean(
        abs(row.actual - row.last_demand) for row in rows
    )


def test_fixed_order_experiment_scores_multi_step_forecasts(results):
    forecasts = group_rows_by_key(
        results["arima_multi_step_forecast"], "category", "dataset"
    )
    baseline = [row for row in results["naive_metrics"] if row.model == "naive_lag_1"]
    expected = [
        (
            *row[:2],
            row.n_months,
            *row[-3:],
            *error_metrics_from_rows(forecasts[row[:2]]),
        )
        for row in baseline
    ]
    assert_same_rows(results["fixed_arima_experiment"], expected)
    summary = [
        (
            dataset,
            model,
            len(rows),
            *column_means(rows, [f"{family}_{metric}" for metric in METRICS]),
        )
        for dataset, rows in group_rows_by_key(
            results["fixed_arima_experiment"], "dataset"
        ).items()
        for family, model in (("naive", "naive_lag_1"), ("arima", BASE_ORDER.label))
    ]
    assert_same_rows(results["fixed_arima_summary"], summary)


def test_search_scores_and_ranks_every_order(valid_orders, demand, runs):
    assert len(index_by_key(valid_orders, "category", "p", "d", "q")) == 18 * len(
        demand
    )
    for row in valid_orders:
        pairs = runs[row.category, "validation", arima_order_from_row(row)]
        forecast_std = pstdev(forecast for _, forecast in pairs)
        assert row[5:10] == approx(
            (*compute_error_metrics(pairs), forecast_std, row.mae + 0.1 * forecast_std),
            abs=1e-9,
        )
    for rows in group_rows_by_key(valid_orders, "category").values():
        sorted_rows = sorted(
            rows,
            key=lambda row: (
                row.objective_value,
                row.mae,
                row.rmse,
                arima_order_from_row(row),
            ),
        )
        assert [row.rank for row in sorted_rows] == list(range(1, 19))


def test_searched_autoregressions_are_least_squares_fits(results, runs):
    for (category, dataset, p), rows in group_rows_by_key(
        results["ar_rolling_forecast"], "category", "dataset", "p"
    ).items():
        for row, (_, forecast) in zip(
            sorted(rows), runs[category, dataset, Order(p, 1, 0)], strict=True
        ):
            assert row.prediction is None or forecast == approx(
                row.prediction, abs=1e-9
            )


def test_best_order_has_lowest_mae(results, valid_orders):
    best_rows = [
        min(rows, key=lambda row: (row.mae, arima_order_from_row(row)))
        for rows in group_rows_by_key(valid_orders, "category").values()
    ]
    assert_same_rows(
        results["arima_best_order"],
        [(*row[:4], row.mae, row.mape, row.rank) for row in best_rows],
    )


def test_hyperparameter_effects(results, valid_orders):
    effects = [
        (
            category,
            param,
            value,
            len(rows),
            *column_means(rows, [*METRICS, "objective_value"]),
        )
        for param in "pdq"
        for (category, value), rows in group_rows_by_key(
            valid_orders, "category", param
        ).items()
    ]
    assert_same_rows(results["arima_order_effects"], effects)
    points = group_rows_by_key(
        results["arima_order_effects"], "hyperparameter", "value"
    )
    curve = [
        (*point, len(rows), *column_means(rows, ["mae"]))
        for point, rows in points.items()
    ]
    best_values = {
        param: min(
            (mae, value) for curve_param, value, _, mae in curve if curve_param == param
        )[1]
        for param in "pdq"
    }
    assert_same_rows(
        results["arima_effect_curve"],
        [(*point, best_values[point[0]] == point[1]) for point in curve],
    )


def test_coefficients_match_best_order_fitted_on_all_rows(results, best_orders, demand):
    fits = group_rows_by_key(results["arima_coefficients"], "category")
    assert fits.keys() == best_orders.keys()
    for category, rows in fits.items():
        order = best_orders[category]
        history = np.array(demand[category][:-1], dtype=float)[:, None]
        (level,), (ar,), (ma,), (sigma2,), _ = fit_order(history, *order, steps=1)
        terms = {"sigma2": sigma2, **({} if order.d else {"const": level})}
        terms |= {
            f"{component}.L{lag}": value
            for component, coefs in (("ar", ar), ("ma", ma))
            for lag, value in enumerate(coefs, 1)
        }
        assert {row.term: row.coefficient for row in rows} == approx(terms)
        total = sum(map(abs, terms.values()))
        for row in rows:
            assert row.proxy_importance_share_pct == (
                approx(100 * abs(row.coefficient) / total) if total else None
            )


def test_term_ranking(results):
    terms = group_rows_by_key(results["arima_coefficients"], "term", "component_type")
    importance_cols = ["proxy_importance_share_pct", "abs_coefficient"]
    ranking = sorted(
        (
            (*term, len(rows), *column_means(rows, importance_cols))
            for term, rows in terms.items()
        ),
        key=lambda t: -t[3],
    )
    assert_same_rows(
        results["arima_term_ranking"],
        [(*term, rank) for rank, term in enumerate(ranking, 1)],
    )


def test_selects_model_with_lowest_score(results, best_orders, runs):
    naive_metrics = index_by_key(
        results["naive_metrics"], "category", "dataset", "model"
    )
    expected = []
    for rule in results["best_naive_rule"]:
        order = best_orders[rule.category]
        arima_metrics = {
            dataset: compute_error_metrics(runs[rule.category, dataset, order])
            for dataset in ("validation", "backtest")
        }
        validation_mae, backtest_mae = (mae for mae, *_ in arima_metrics.values())
        scores = rule.selection_score, 0.6 * validation_mae + 0.3 * backtest_mae
        for dataset in arima_metrics:
            if scores[1] < scores[0] - 1e-9:
                best_model = (
                    "arima",
                    order.label,
                    *arima_metrics[dataset],
                    *scores,
                    scores[1],
                    abs(validation_mae - backtest_mae),
                )
            else:
                metrics = naive_metrics[rule.category, dataset, rule.model][-3:]
                best_model = (
                    "naive",
                    rule.model,
                    *metrics,
                    *scores,
                    scores[0],
                    rule.consistency_penalty,
                )
            expected.append((rule.category, dataset, *best_model))
    assert_same_rows(results["forecast_experiment"], expected)


def test_selected_predictions_reproduce_reported_metrics(results):
    predictions = group_rows_by_key(
        results["selected_predictions"], "category", "dataset", "model_family", "model"
    )
    metrics = [
        (*key, *error_metrics_from_rows(rows)) for key, rows in predictions.items()
    ]
    assert_same_rows(metrics, [row[:7] for row in results["forecast_experiment"]])


def test_monthly_totals(results):
    totals = [
        (
            *key,
            len(rows),
            sum(row.actual for row in rows),
            sum(row.prediction for row in rows),
        )
        for key, rows in group_rows_by_key(
            results["selected_predictions"], "dataset", "year_month"
        ).items()
    ]
    assert_same_rows(results["selected_monthly_totals"], totals)


def test_inventory_impact(results):
    series = index_by_key(results["demand_series"], "category", "year_month")
    expected = []
    for key, rows in group_rows_by_key(
        results["selected_predictions"], "category", "dataset"
    ).items():
        model_errors = [row.prediction - row.actual for row in rows], [
            series[row[:2]].demand - row.actual for row in rows
        ]
        units = [
            sum(max(sign * error, 0.0) for error in errors)
            for errors in model_errors
            for sign in (1, -1)
        ]
        expected.append((*key, len(rows), *units, sum(units[2:]) - sum(units[:2])))
    assert_same_rows(results["selected_inventory_impact"], expected)


def test_selected_model_counts_by_family(results):
    family_counts = Counter(
        row.model_family
        for row in results["forecast_experiment"]
        if row.dataset == "validation"
    )
    assert family_counts.keys() == {"naive", "arima"}
    expected = [
        (family, count, family_counts.total(), 100 * count / family_counts.total())
        for family, count in family_counts.items()
    ]
    assert_same_rows(results["winners_by_family"], expected)


@pytest.fixture(scope="module")
def mean_errors(results, runs):
    """Return the category count and mean error metrics keyed by dataset, model family and model."""
    MetricsRow = Row("dataset", "model_family", "model", *METRICS)
    arima_metrics = [
        MetricsRow(dataset, "arima", order.label, *compute_error_metrics(pairs))
        for (_, dataset, order), pairs in runs.items()
    ]
    rows_by_model = group_rows_by_key(
        results["naive_metrics"] + arima_metrics, "dataset", "model_family", "model"
    )
    return {
        key: (len(rows), *column_means(rows)) for key, rows in rows_by_model.items()
    }


def test_base_vs_selected_model_comparison(results, mean_errors):
    best_models = group_rows_by_key(
        results["forecast_experiment"], "dataset", "model", "model_family"
    )
    expected = [
        ("selected", *key, len(rows), *column_means(rows), True)
        for key, rows in best_models.items()
    ]
    for (dataset, family, model), values in mean_errors.items():
        if model in ("naive_lag_1", BASE_ORDER.label):
            expected.append(("base", dataset, model, family, *values, True))
    assert_same_rows(results["base_vs_selected"], expected)


def test_tuned_summary_covers_non_baseline_rules_and_searched_orders(
    results, mean_errors
):
    tuned_keys = [
        key
        for key in mean_errors
        if key[2] != "naive_lag_1" and key[:2] != ("backtest", "arima")
    ]
    assert_same_rows(
        results["tuned_model_summary"],
        [(*key, *mean_errors[key]) for key in tuned_keys],
    )


def test_leaderboard(results, mean_errors):
    candidates = [
        key
        for key in mean_errors
        if key[:2] != ("backtest", "arima") or key[2] == BASE_ORDER.label
    ]
    candidates.sort(key=lambda key: (round(mean_errors[key][1], 9), key[2]))
    expected = [
        (dataset, rank, *key[1:], *mean_errors[key][:2])
        for dataset in ("validation", "backtest")
        for rank, key in enumerate(
            [key for key in candidates if key[0] == dataset][:12], 1
        )
    ]
    assert_same_rows(results["model_leaderboard"], expected)


def test_summary_weights_selected_models_equally(results, mean_errors, demand):
    def macro_average(dataset, metric):
        rows_by_model = group_rows_by_key(
            [row for row in results["forecast_experiment"] if row.dataset == dataset],
            "model",
        )
        return mean(column_means(rows, [metric])[0] for rows in rows_by_model.values())

    naive_mapes = [
        mean_errors[dataset, "naive", "naive_lag_1"][-1]
        for dataset in ("validation", "backtest")
    ]
    metrics = (
        macro_average("validation", "mape"),
        macro_average("backtest", "mape"),
        macro_average("backtest", "rmse"),
    )
    summary = (
        len(demand),
        date(2017, 12, 1),
        date(2018, 5, 1),
        *naive_mapes,
        *metrics,
        naive_mapes[1] - metrics[1],
        metrics[1] < 25,
    )
    assert_same_rows(results["run_summary_report"], [summary])


def test_registry_contains_selected_models(results, best_orders):
    expected = [
        (row.category, row.model_family)
        + (
            (row.model, None, None, None)
            if row.model_family == "naive"
            else (None, *best_orders[row.category])
        )
        + (
            row.selection_score,
            row.naive_score,
            date(2017, 12, 1),
            date(2018, 5, 1),
            False,
        )
        for row in results["forecast_experiment"]
        if row.dataset == "validation"
    ]
    assert_same_rows(results["model_registry"], expected)


def test_next_month_forecast_uses_full_history(results, best_orders, demand):
    best_models = index_by_key(results["forecast_experiment"], "category", "dataset")
    expected = []
    for category, rule, *_ in results["best_naive_rule"]:
        history, weights, best_model = (
            demand[category],
            RULES[rule],
            best_models[category, "validation"],
        )
        naive_forecast = sum(
            weight * history[-1 - lag] for lag, weight in weights.items()
        ) / sum(weights.values())
        arima_forecast = fit_order(
            np.array(history, dtype=float)[:, None], *best_orders[category], steps=1
        )[-1].item()
        forecast = (
            naive_forecast
            if best_model.model_family == "naive"
            else max(arima_forecast, 0.0)
        )
        expected.append(
            (
                category,
                date(2018, 9, 1),
                best_model.model_family,
                best_model.model,
                history[-1],
                naive_forecast,
                forecast,
            )
        )
    assert_same_rows(results["next_month_forecast"], expected)
