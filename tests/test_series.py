"""Tests for gap filling, date filtering and train/validation/backtest splits of monthly series."""

from datetime import date

import pytest

from shelfcast.operators.series import MonthlySeries, split
from shelfcast.settings import SplitCutoffs
from tests.support import group_rows_by_key, make_monthly_series

SPARSE_SERIES = {"early": [3, None, 4], "late": [None, None, None, 5, None, 6]}


def columns(df, column):
    groups = group_rows_by_key(df.orderBy("year_month").collect(), "category")
    return {
        category: [row[column] for row in rows] for category, rows in groups.items()
    }


def test_series_are_zero_filled_over_common_date_range(spark):
    df = make_monthly_series(spark, SPARSE_SERIES).with_target()
    assert columns(df, "demand") == {"early": [3, 0, 4, 0, 0], "late": [0, 0, 0, 5, 0]}
    assert columns(df, "demand_next_month") == {
        "early": [0, 4, 0, 0, 0],
        "late": [0, 0, 5, 0, 6],
    }


def test_since_keeps_series_with_sales_only_before_start_month(spark):
    df = (
        make_monthly_series(spark, SPARSE_SERIES)
        .since(date(2017, 5, 1))
        .with_target(keep_last=True)
    )
    assert columns(df, "demand") == {"early": [0, 0], "late": [0, 6]}
    assert columns(df, "demand_next_month") == {"early": [0, None], "late": [6, None]}


def test_months_after_last_month_are_ignored(spark):
    bounded = MonthlySeries.of(
        make_monthly_series(spark, SPARSE_SERIES).observed,
        "category",
        last_month=date(2017, 4, 1),
    )
    assert columns(bounded.with_target(), "demand_next_month") == {
        "early": [0, 4, 0],
        "late": [0, 0, 5],
    }


def test_increments_apply_to_past_months_new_months_and_new_series(spark):
    increments_df = make_monthly_series(
        spark, {"early": [1, 2], "new": [None] * 6 + [9]}
    ).observed
    df = (
        make_monthly_series(spark, SPARSE_SERIES)
        .plus(increments_df, "category")
        .with_target(keep_last=True)
    )
    expected = {
        "early": [4, 2, 4, 0, 0, 0, 0],
        "late": [0, 0, 0, 5, 0, 6, 0],
        "new": [0, 0, 0, 0, 0, 0, 9],
    }
    assert columns(df, "demand") == expected


def test_split_cutoffs_are_inclusive(spark):
    df = split(
        make_monthly_series(spark, SPARSE_SERIES).with_target(),
        SplitCutoffs(date(2017, 2, 1), date(2017, 3, 1)),
        ["late"],
    )
    assert columns(df, "dataset") == {
        "late": ["train", "train", "validation", "backtest", "backtest"]
    }


def test_split_cutoffs_must_be_chronological():
    with pytest.raises(ValueError, match="before train_end"):
        SplitCutoffs(date(2018, 2, 1), date(2018, 1, 1))
