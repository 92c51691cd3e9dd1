"""Tests that every query returns its documented columns and matches its reference SQL, where available."""

import re

import pytest

from shelfcast.queries.catalogue import QUERIES, load_reference_sql, has_sql
from tests import odd_shop
from tests.support import assert_same_rows, run_queries, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


def selected(request, *tests):
    """Return the query names pytest selected for these tests, so queries deselected by ``-k`` are not run."""
    names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function in tests
    }
    return [name for name in QUERIES if name in names]


def assert_matches_sql(query_name, future, data_dir):
    dtypes, rows = future.result()
    expected_columns, expected_rows = run_sql(data_dir, load_reference_sql(query_name))
    assert [column for column, _ in dtypes] == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize(
    "first_month, last_month",
    [
        pytest.param("2018-05", "2018-08", id="rules reach before the start"),
        pytest.param("2017-08", "2018-08", id="history only for the backtest"),
        pytest.param("2017-03", "2018-03", id="no backtest"),
        pytest.param("2018-06", "2018-08", id="no validation"),
    ],
)
def test_queries_handle_short_date_ranges(spark, tmp_path, first_month, last_month):
    data_dir = odd_shop.write(
        odd_shop.with_purchases_between(odd_shop.tables(), first_month, last_month),
        tmp_path,
    )
    query_names = [
        "naive_contribution",
        "best_naive_rule",
        "product_naive_forecast",
        "ar_rolling_forecast",
    ]
    futures = run_queries(
        spark, data_dir, [*query_names, "seller_model_selection", "model_registry"]
    )
    _, registry = futures.pop("model_registry").result()
    for name, future in futures.items():
        assert_matches_sql(name, future, data_dir)
    _, rules = futures["best_naive_rule"].result()
    expected = {rule.category: rule.selection_score for rule in rules}
    assert {model.category: model.naive_score for model in registry} == pytest.approx(
        expected
    )


def test_extract_filters_by_category(spark, shop):
    _, reference_rows = run_sql(shop, load_reference_sql("delivered_orders_extract"))
    extract_df = QUERIES["delivered_orders_extract"](
        spark, shop, categories=["outros", "toys"]
    )
    assert_same_rows(
        extract_df.collect(),
        [row for row in reference_rows if row[-1] in ("outros", "toys")],
    )


# Queries without reference SQL that return one row per column, feature or run even when there are no sales.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_column_cardinality": 52,
    "correlated_feature_filter": 12,
    "tree_feature_importance": 12,
    "feature_selection_run": 12,
    "run_summary_report": 1,
}
