"""Tests for forecast experiment settings and published outputs."""

import json
from datetime import date

import pytest

from shelfcast.operators.contest import ModelSelection
from shelfcast.settings import (
    SplitCutoffs,
    ExperimentSettings,
    Order,
    RefitSettings,
    ScoreWeights,
)
from tests.support import index_by_key, make_monthly_series

# Naive rules lag behind a steady trend but have zero error on a constant series.
DEMAND = {
    "trend": [100 + 10 * month + month % 2 for month in range(20)],
    "flat": [5] * 20,
}


@pytest.fixture(scope="module")
def series(spark):
    return make_monthly_series(spark, DEMAND)


@pytest.fixture(scope="module")
def contest(series):
    return ModelSelection(series.with_target())


def test_tie_selects_first_naive_rule(contest):
    best_models = index_by_key(contest.winners.collect(), "category")
    assert (best_models["flat"].model, best_models["flat"].arima_score) == (
        "naive_lag_1",
        0,
    )
    assert best_models["trend"].model_family == "arima"


def test_settings_control_cutoffs_weights_orders_and_categories(series):
    cutoffs = SplitCutoffs(date(2017, 10, 1), date(2018, 1, 1))
    weights = ScoreWeights(validation=1.0, backtest=0.0)
    settings = ExperimentSettings(
        cutoffs,
        weights,
        RefitSettings(skip_first_month=False),
        (Order(2, 1, 0),),
        ("trend",),
    )
    model_selection = ModelSelection(series.with_target(), settings)
    validation = index_by_key(model_selection.selection.collect(), "dataset")[
        "validation"
    ]
    assert (validation.category, validation.model) == ("trend", "ARIMA(2, 1, 0)")
    assert validation.selection_score == validation.mae == pytest.approx(0, abs=1e-6)
    assert (
        model_selection.selected_predictions.where("dataset = 'validation'").count()
        == 3
    )
