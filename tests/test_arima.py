"""Tests for the ARIMA estimator and the training histories passed to it."""

from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfcast.functions.arima_fit import fit_arima, fit_order
from shelfcast.operators import arima, autoregression
from shelfcast.operators.scoring import score_arima_orders, add_validity_flag
from shelfcast.operators.series import split
from shelfcast.session import create_small_dataframe
from shelfcast.settings import (
    BASE_ORDER,
    SEARCH_ORDERS,
    SplitCutoffs,
    Order,
    RefitSettings,
)
from tests.support import index_by_key, group_rows_by_key, make_monthly_series

GROWING_SERIES = [
    12,
    30,
    41,
    38,
    60,
    55,
    71,
    90,
    84,
    103,
    160,
    121,
    140,
    133,
    171,
    166,
    190,
    181,
    214,
    200,
]


def fit_single_series(values, order, steps=1):
    return [
        output[0]
        for output in fit_order(
            np.array(values, dtype=float)[:, None], *order, steps=steps
        )
    ]


def simulate_series(ar, ma, length=10_000):
    innovations = np.random.default_rng(5).normal(0, 2, length)
    values = np.zeros(length)
    for t in range(2, length):
        values[t] = innovations[t] + np.dot(ar, values[t - 1 :: -1][: len(ar)])
        values[t] += np.dot(ma, innovations[t - 1 :: -1][: len(ma)])
    return values


@pytest.mark.parametrize(
    "ar, d, ma",
    [
        ([0.6], 0, []),
        ([0.5, -0.3], 1, []),
        ([], 0, [0.5, 0.3]),
        ([0.7], 1, [-0.3]),
        ([0.5, -0.4], 0, [0.4]),
    ],
)
def test_fit_recovers_simulated_parameters(ar, d, ma):
    values = np.cumsum(simulate_series(ar, ma)) if d else simulate_series(ar, ma) + 50
    level, fitted_ar, fitted_ma, sigma2, _ = fit_single_series(
        values, Order(len(ar), d, len(ma))
    )
    assert [*fitted_ar, *fitted_ma] == pytest.approx(ar + ma, abs=0.06)
    assert sigma2 == pytest.approx(4, rel=0.1)
    assert d or level == pytest.approx(50, abs=0.5)


def test_fit_is_at_least_as_good_as_grid_search():
    diffs = simulate_series([0.4], [0.4], 40)

    def mean_squared_residual(ar, ma):
        residual, squared_residuals = 0.0, []
        for prev_diff, diff in zip(diffs, diffs[1:]):
            residual = diff - ar * prev_diff - ma * residual
            squared_residuals.append(residual**2)
        return np.mean(squared_residuals)

    _, (ar,), (ma,), sigma2, _ = fit_single_series(np.cumsum([0, *diffs]), BASE_ORDER)
    assert sigma2 == pytest.approx(mean_squared_residual(ar, ma))
    assert sigma2 <= min(
        mean_squared_residual(*params)
        for params in product(np.linspace(-0.98, 0.98, 50), repeat=2)
    )


def test_fit_is_independent_of_other_rows_in_batch(spark):
    histories = [
        GROWING_SERIES,
        GROWING_SERIES[:9],
        [0] * 12,
        [7] * 12,
        [1, 10**9] * 6,
        [3],
        [],
        None,
        [1, None, 3, 4, 5, 6],
    ]
    rows = [
        (series_id, history, *order)
        for series_id, history in enumerate(histories)
        for order in SEARCH_ORDERS
    ]
    df = create_small_dataframe(
        spark, rows, "number int, history array<bigint>, p int, d int, q int"
    )
    fit_col = fit_arima(*map(col, ["history", "p", "d", "q"]), steps=lit(2))
    single_partition_fits, multi_partition_fits = (
        index_by_key(
            partitioned_df.withColumn("fit", fit_col).collect(), "number", "p", "d", "q"
        )
        for partitioned_df in (
            df.coalesce(1),
            df.repartitionByRange(len(histories), "number"),
        )
    )
    assert single_partition_fits == multi_partition_fits
    for (series_id, p, d, _), row in single_partition_fits.items():
        assert (row.fit is not None) == (
            series_id < 5 or (series_id == 5 and p + d == 0)
        )
        assert series_id not in (2, 3) or row.fit.forecast == row.history[:2]


@pytest.mark.parametrize("skip_first_month", [True, False])
def test_histories_do_not_leak_future_data(spark, skip_first_month):
    series = split(make_monthly_series(spark, {"a": GROWING_SERIES}).with_target())
    mean_forecasts_df = arima.rolling_forecasts(
        series, [Order(0, 0, 0)], RefitSettings(skip_first_month=skip_first_month)
    )
    for month_index, row in zip(
        range(12, 19), mean_forecasts_df.orderBy("year_month").collect(), strict=True
    ):
        skipped_index = (
            {"validation": 12, "backtest": 17}[row.dataset]
            if skip_first_month
            else None
        )
        history = [
            value
            for i, value in enumerate(GROWING_SERIES[: month_index + 1])
            if i != skipped_index
        ]
        assert (row.actual, row.last_demand) == (
            GROWING_SERIES[month_index + 1],
            history[-1],
        )
        assert row.prediction == pytest.approx(np.mean(history))


@pytest.mark.parametrize(
    "refit",
    [
        RefitSettings(),
        RefitSettings(log_scale=True),
        RefitSettings(skip_first_month=False),
    ],
)
def test_window_autoregression_matches_arima_estimator(spark, refit):
    series = split(
        make_monthly_series(
            spark, {"a": GROWING_SERIES, "b": GROWING_SERIES[::-1]}
        ).with_target()
    )
    window_predictions, arima_predictions = (
        {
            row[:3]: row.prediction
            for row in forecasts_df.select(
                "category", "year_month", "p", "prediction"
            ).collect()
        }
        for forecasts_df in (
            autoregression.rolling_forecasts(series, refit),
            arima.rolling_forecasts(series, autoregression.ORDERS, refit),
        )
    )
    assert len(window_predictions) == 2 * 7 * 3
    assert arima_predictions == pytest.approx(window_predictions)


def test_split_requires_eight_months_of_history(spark):
    series = split(
        make_monthly_series(spark, {"a": GROWING_SERIES}).with_target(),
        SplitCutoffs(date(2017, 7, 1), date(2017, 8, 1)),
    )
    assert {
        row.dataset for row in arima.rolling_forecasts(series, [BASE_ORDER]).collect()
    } == {"backtest"}


def test_divergent_run_invalidates_only_its_own_series_and_split(spark):
    demand = {
        "calm": GROWING_SERIES,
        "huge": [value * 10**5 for value in GROWING_SERIES],
        "late jump": GROWING_SERIES[:-1] + [10**5],
    }
    forecasts_df = arima.rolling_forecasts(
        split(make_monthly_series(spark, demand).with_target()), [BASE_ORDER]
    )
    valid_keys = {
        ("calm", "validation"),
        ("calm", "backtest"),
        ("late jump", "validation"),
    }
    assert {
        (row.category, row.dataset)
        for row in add_validity_flag(forecasts_df).where("valid").collect()
    } == valid_keys
    assert (
        index_by_key(
            score_arima_orders(forecasts_df).collect(), "category", "dataset"
        ).keys()
        == valid_keys
    )


def test_multi_step_forecasts_use_single_fit_and_are_clipped_at_zero(spark):
    falling = [400, 390, 372, 350, 321, 290, 252, 211, 170, 122, 75, 20] + [1] * 8
    demand = {"growing": GROWING_SERIES, "falling": falling}
    series = split(make_monthly_series(spark, demand).with_target())
    forecasts = arima.multi_step_forecasts(series).orderBy("year_month").collect()
    assert any(row.raw_forecast < 0 for row in forecasts)
    for (category, dataset), rows in group_rows_by_key(
        forecasts, "category", "dataset"
    ).items():
        history = demand[category][: {"validation": 12, "backtest": 17}[dataset]]
        assert [row.step for row in rows] == list(range(1, len(rows) + 1))
        assert [row.raw_forecast for row in rows] == pytest.approx(
            fit_single_series(history, BASE_ORDER, len(rows))[-1]
        )
        assert [row.prediction for row in rows] == [
            max(row.raw_forecast, 0) for row in rows
        ]
        diffs = np.diff([rows[0].last_demand] + [row.raw_forecast for row in rows])
        assert diffs[1:] == pytest.approx(rows[0].ar1 * diffs[:-1])


def test_short_series_have_baseline_metrics_only(spark):
    series = split(
        make_monthly_series(
            spark, {"a": GROWING_SERIES[:13]}, date(2017, 8, 1)
        ).with_target()
    )
    comparison = index_by_key(
        arima.compare_to_baseline(arima.multi_step_forecasts(series)).collect(),
        "dataset",
    )
    assert (
        comparison["validation"].naive_mae
        == np.abs(np.diff(GROWING_SERIES[5:11])).mean()
    )
    assert [row.arima_mae for row in comparison.values()] == [None, None]
