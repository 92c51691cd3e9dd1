"""Tests for exact quantiles against NumPy and for the error bounds of approximate distinct counts."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import broadcast
from shelfcast.operators.quantiles import QUARTILES, exact_quantiles
from shelfcast.queries.catalogue import QUERIES, load_reference_sql
from shelfcast.session import create_small_dataframe
from shelfcast.sources.schemas import TABLES
from tests.support import index_by_key, run_sql


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 3)


@pytest.mark.parametrize("passes", [1, 2, 3])
def test_quantiles_are_exact_in_any_number_of_passes(spark, passes):
    random_ints = np.random.default_rng(3).integers
    samples = {
        "wide": random_ints(-(2**50), 2**50, 1000),
        "narrow": random_ints(-3, 4, 1001),
        "mostly one value": np.append(np.full(700, 2**20), random_ints(0, 2**21, 302)),
        "across blocks": np.array([-1, 0, 2**20 - 1, 2**20, 2**40 - 1, 2**40]),
        "single": np.array([5]),
    }
    rows = [
        (name, int(value), int(count))
        for name, values in samples.items()
        for value, count in zip(*np.unique(values, return_counts=True))
    ]
    value_counts_df = create_small_dataframe(
        spark, rows, "name string, units bigint, copies bigint"
    )
    actual = index_by_key(
        exact_quantiles(
            value_counts_df, ["name"], QUARTILES, passes, broadcast
        ).collect(),
        "name",
    )
    for name, sample in samples.items():
        assert tuple(actual[name]) == (
            name,
            len(sample),
            *np.quantile(sample, [0.25, 0.5, 0.75]),
        )


def test_approx_cardinality_is_within_tolerance_for_all_raw_columns(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    estimates = index_by_key(
        QUERIES["approx_column_cardinality"](spark, data_dir).collect(),
        "table_name",
        "column_name",
    )
    for name, table in TABLES.items():
        _, (counts,) = run_sql(
            data_dir,
            f"SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM {name}",
        )
        for column, (n_values, n_distinct) in zip(table.columns, counts, strict=True):
            row = estimates.pop((name, column))
            assert row.n_values == n_values >= row.distinct_estimate
            assert is_close_count(row.distinct_estimate, n_distinct)
    assert not estimates


def test_approx_demand_is_within_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    _, exact = run_sql(
        data_dir,
        f"""SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, product_category_name,
            count(*), count(DISTINCT order_id)
        FROM ({load_reference_sql("delivered_orders_extract")}) WHERE month IS NOT NULL
        GROUP BY month, ROLLUP (product_category_name)""",
    )
    exact = {(month, category): counts for month, category, *counts in exact}
    estimates = QUERIES["approx_monthly_demand"](spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        key for key in exact if key[1] is not None
    )
    for month, category, n_items, demand, month_orders in estimates:
        assert n_items == exact[month, category][0]
        assert demand >= 1 and is_close_count(demand, exact[month, category][1])
        assert is_close_count(month_orders, exact[month, None][1])
