"""Tests for business rules against hand-calculated results. All rows are synthetic."""

from datetime import date, datetime

import numpy as np
from pytest import approx

from shelfcast.operators import cleaning
from shelfcast.operators.inventory import impact_detail, impact_summary
from shelfcast.operators.master import deduplicate_reviews_by_order
from shelfcast.session import create_small_dataframe
from shelfcast.sources.schemas import PRODUCTS, REVIEWS, TABLES, TRANSLATION

EARLY = datetime(2018, 1, 1)
LATE = datetime(2018, 1, 2)


def test_median_imputation_rounds_counts_half_to_even_and_leaves_measurements_unrounded(
    spark,
):
    observed = [("a", 2), ("a", 3), ("b", 3), ("b", 4), ("x", 9)]
    rows = [
        (f"{category}{value}", category, value, None, None, value, None, None, None)
        for category, value in observed
    ]
    rows += [(category, category, *[None] * 7) for category in ("a", "b", "c", "A")]
    translation_df = create_small_dataframe(
        spark, zip("abc", "abc"), TABLES[TRANSLATION].schema
    )
    products_df = cleaning.clean_products(
        create_small_dataframe(spark, rows, TABLES[PRODUCTS].schema), translation_df
    )
    assert {row[0]: row[1:7] for row in products_df.collect() if len(row[0]) == 1} == {
        "a": ("a", 2, 0, 0, 2.5, 0.0),
        "b": ("b", 4, 0, 0, 3.5, 0.0),
        "c": ("c", 3, 0, 0, 3.0, 0.0),
        "A": ("outros", 9, 0, 0, 9.0, 0.0),
    }


def test_review_deduplication_keeps_latest_answer_and_breaks_ties_by_lowest_values(
    spark,
):
    dropped_retained_pairs = [
        (("o1", 1, None, None, None, EARLY), ("o2", 5, None, None, None, LATE)),
        (("o1", 1, None, None, None, None), ("o2", 5, None, None, None, EARLY)),
        (("o2", 1, None, None, None, LATE), ("o1", 5, None, None, None, LATE)),
        (("o1", None, "a", None, None, LATE), ("o1", 5, "b", None, None, LATE)),
        (("o1", 3, "b", "a", None, None), ("o1", 3, "B", "z", None, None)),
        (("removed", 1, None, None, None, LATE), ("o1", 5, None, None, None, EARLY)),
    ]
    rows = [
        (f"r{i}", *row) for i, pair in enumerate(dropped_retained_pairs) for row in pair
    ]
    removed_orders_df = create_small_dataframe(spark, [["removed"]], "order_id string")
    reviews_df = create_small_dataframe(spark, rows, TABLES[REVIEWS].schema)
    assert (
        sorted(cleaning.clean_reviews(reviews_df, removed_orders_df).collect())
        == rows[1::2]
    )


def test_keeps_lexicographically_last_review_id_per_order(spark):
    rows = [
        ("r10", "o1", 1, LATE),
        ("r9", "o1", 2, EARLY),
        ("R99", "o1", 3, LATE),
        ("r1", "o2", 4, None),
    ]
    reviews_df = create_small_dataframe(
        spark,
        rows,
        "review_id string, order_id string, review_score int, answered timestamp_ntz",
    )
    assert sorted(deduplicate_reviews_by_order(reviews_df).collect()) == [
        ("o1", "r9", 2, EARLY),
        ("o2", "r1", 4, None),
    ]


def test_overstock_and_stockouts_are_priced_at_monthly_revenue_per_order(spark):
    monthly_metrics = [
        (10, 250.0, 4),
        (4, 40.0, 4),
        (4, 100.0, 0),
        (0, 0.0, 3),
        (3, 30.0, 8),
    ]
    rows = [
        (date(2018, month, 1), "toys", metrics[0], *metrics)
        for month, metrics in enumerate(monthly_metrics, start=1)
    ]
    schema = "year_month date, product_category_name string, total_orders bigint, demand bigint, total_revenue double"
    detail_df = impact_detail(
        create_small_dataframe(spark, rows, f"{schema}, demand_next_month bigint")
    )
    assert [row[3:] for row in detail_df.collect()] == [
        (10, 6, "overstock", 25.0, 150.0),
        (4, 0, "none", 10.0, 0.0),
        (4, 4, "overstock", 25.0, 100.0),
        (0, -3, "stockout", None, None),
        (3, -5, "stockout", 10.0, -50.0),
    ]
    assert impact_summary(detail_df).collect() == [("toys", 0.4, 10, 8, 50.0, 200.0, 5)]
