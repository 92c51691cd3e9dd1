"""Demand: the number of distinct delivered orders per purchase month. All operators expect cleaned orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    hll_union_agg,
    lit,
    row_number,
    try_divide,
)

from shelfcast.functions.numbers import null_to_zero
from shelfcast.functions.sketches import distinct_estimate, distinct_sketch
from shelfcast.functions.times import month_start
from shelfcast.operators.cleaning import DELIVERED
from shelfcast.operators.joins import HotKeys, prefilter_lookup
from shelfcast.operators.rows import union_by_name
from shelfcast.operators.series import MonthlySeries
from shelfcast.sources.schemas import CATEGORY, ITEM_KEY, ITEMS, ORDERS, Tables
from shelfcast.sources.scratch import stage
from shelfcast.sources.sizes import is_small

# Maps each amount column of the master table to the names of its monthly total and mean columns.
_SALES_MEASURES = {
    "price": ("total_revenue", "avg_price"),
    "freight_value": ("total_freight", "avg_freight"),
    "payment_value": ("total_payment", "avg_payment"),
}


def is_delivered() -> Column:
    return col("order_status") == DELIVERED


def counted(df: DataFrame) -> DataFrame:
    """Filter to delivered orders with a purchase timestamp and add ``year_month``."""
    purchase_ts = col("order_purchase_timestamp")
    return df.where(is_delivered() & purchase_ts.isNotNull()).withColumn(
        "year_month", month_start(purchase_ts)
    )


def _item_hot_keys(items: DataFrame) -> HotKeys:
    return HotKeys(items, ["order_id", "product_id"], ITEM_KEY)


def _join_order_lines(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join items to their category and order. Orders are joined last so grouping by order needs no extra shuffle."""
    hot_keys = hot_keys or _item_hot_keys(items)
    return hot_keys.join(
        hot_keys.join(items, products.select("product_id", CATEGORY), "product_id"),
        orders,
        "order_id",
    )


def delivered_order_lines(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    categories: list[str] | None = None,
) -> DataFrame:
    """Return one row per delivered item with its purchase time and category, optionally filtered by category."""
    if categories is not None:
        products = products.where(col(CATEGORY).isin(list(categories)))
    delivered_orders = orders.where(is_delivered()).select(
        "order_id", "order_purchase_timestamp"
    )
    order_lines = _join_order_lines(delivered_orders, items, products)
    return order_lines.select(
        *delivered_orders.columns, lit(DELIVERED).alias("order_status"), CATEGORY
    )


def category_demand(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute demand per month and category; an order counts once in each of its categories."""
    return _count_distinct_orders(
        _join_order_lines(
            counted(orders).select("order_id", "year_month"), items, products
        ),
        CATEGORY,
    )


def item_demand(orders: DataFrame, items: DataFrame, group_column: str) -> DataFrame:
    """Compute demand per month and non-null value of an item column, such as ``product_id`` or ``seller_id``."""
    order_months = counted(orders).select("order_id", "year_month")
    order_lines = HotKeys(items, ["order_id"], ITEM_KEY).join(
        items.where(col(group_column).isNotNull()), order_months, "order_id"
    )
    return _count_distinct_orders(order_lines, group_column)


def overall_demand(orders: DataFrame) -> DataFrame:
    """Compute total demand per month, including orders without items."""
    return counted(orders).groupBy("year_month").agg(count("*").alias("demand"))


def _count_distinct_orders(order_lines: DataFrame, group_column: str) -> DataFrame:
    # Spark deduplicates while rows are still partitioned by order, so a large category does not cause skew.
    return order_lines.groupBy("year_month", group_column).agg(
        count_distinct("order_id").alias("demand")
    )


def approx_category_demand(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate demand per month and category with HLL sketches, and merge them for distinct orders per month."""
    order_lines = _join_order_lines(
        counted(orders).select("order_id", "year_month"), items, products
    )
    sketches = order_lines.groupBy("year_month", CATEGORY).agg(
        count("*").alias("n_items"), distinct_sketch(col("order_id")).alias("sketch")
    )
    month_window = Window.partitionBy("year_month")
    sketches = sketches.withColumns(
        {
            "month_sketch": hll_union_agg("sketch").over(month_window),
            "month_items": F.sum("n_items").over(month_window),
        }
    )
    return sketches.select(
        "year_month",
        CATEGORY,
        "n_items",
        distinct_estimate(col("sketch"), at_most=col("n_items")).alias(
            "demand_estimate"
        ),
        distinct_estimate(col("month_sketch"), at_most=col("month_items")).alias(
            "month_orders_estimate"
        ),
    )


def compute_demand_deltas(
    existing: Tables, inserted: Tables, products: DataFrame
) -> DataFrame:
    """Compute the demand added by newly inserted orders and items, per drop, purchase month and category.

    An item is attributed to the later of its own drop and its order's drop. It always increments ``n_items``,
    but increments ``demand`` only if its order was not already counted in that category.
    Existing rows are scanned once and prefiltered, so few rows beyond those of affected orders are shuffled.
    """
    affected_ids = (
        inserted[ORDERS]
        .select("order_id")
        .union(inserted[ITEMS].select("order_id"))
        .distinct()
    )
    candidate_items = prefilter_lookup(
        existing[ITEMS].select(*ITEM_KEY, "product_id"), affected_ids, ["order_id"]
    )
    candidate_items = (
        candidate_items if is_small(candidate_items) else stage(candidate_items)
    )
    hot_keys = _item_hot_keys(union_by_name([candidate_items, inserted[ITEMS]]))

    def union_with_arrival(
        existing_df: DataFrame, new_df: DataFrame, *columns: str, arrival_column: str
    ) -> DataFrame:
        new_df = new_df.select(*columns, col("drop_month").alias(arrival_column))
        return existing_df.select(*columns).unionByName(
            new_df, allowMissingColumns=True
        )

    existing_orders = prefilter_lookup(
        counted(existing[ORDERS]), affected_ids, ["order_id"]
    ).join(affected_ids, "order_id", "left_semi")
    existing_items = hot_keys.join(
        candidate_items, affected_ids, "order_id", "left_semi"
    )
    orders = union_with_arrival(
        existing_orders,
        counted(inserted[ORDERS]),
        "order_id",
        "year_month",
        arrival_column="order_drop",
    )
    items = union_with_arrival(
        existing_items,
        inserted[ITEMS],
        *ITEM_KEY,
        "product_id",
        arrival_column="item_drop",
    )

    order_lines = _join_order_lines(orders, items, products, hot_keys).withColumn(
        "drop_month", greatest("order_drop", "item_drop")
    )
    item_counts = order_lines.groupBy(
        "order_id", CATEGORY, "year_month", "drop_month"
    ).agg(count("*").alias("n_items"))
    arrival_window = Window.partitionBy("order_id", CATEGORY).orderBy(
        asc_nulls_first("drop_month")
    )
    item_counts = item_counts.withColumn(
        "is_first", row_number().over(arrival_window) == 1
    ).where("drop_month IS NOT NULL")
    return item_counts.groupBy("drop_month", "year_month", CATEGORY).agg(
        count_if("is_first").alias("demand"), F.sum("n_items").alias("n_items")
    )


def build_monthly_base(master: DataFrame, last_month: date | None = None) -> DataFrame:
    """Aggregate monthly sales per category, zero-fill missing months and add next month's demand as the target.

    Amounts are aggregated over item rows, so an order's payment counts once per item. Months after
    ``last_month`` are excluded from both the rows and the target.
    """
    measures = {"total_orders": count_distinct("order_id")}
    for amount_column, (total_column, mean_column) in _SALES_MEASURES.items():
        measures[total_column] = null_to_zero(F.sum(amount_column).cast("double"))
        measures[mean_column] = null_to_zero(
            try_divide(measures[total_column], count(amount_column))
        )
    sales = (
        counted(master).where(col(CATEGORY).isNotNull()).groupBy("year_month", CATEGORY)
    )
    sales = sales.agg(*[measure.alias(name) for name, measure in measures.items()])
    monthly_base = MonthlySeries.of(
        sales.withColumn("demand", col("total_orders")), last_month=last_month
    ).with_target()
    return monthly_base.select(
        "year_month",
        col("category").alias(CATEGORY),
        *measures,
        "demand",
        "demand_next_month",
    )


def demand_from_monthly_base(monthly_base: DataFrame) -> DataFrame:
    """Reconstruct demand from the monthly base table, including the last month, which appears only as a target."""
    next_month_demand = monthly_base.select(
        add_months("year_month", 1), CATEGORY, "demand_next_month"
    )
    return (
        monthly_base.select("year_month", CATEGORY, "demand")
        .union(next_month_demand)
        .distinct()
    )


def demand_from_master(master: DataFrame) -> DataFrame:
    """Compute demand per month and category from the master table, with the same filters as the monthly base."""
    return _count_distinct_orders(
        counted(master).where(col(CATEGORY).isNotNull()), CATEGORY
    )


def get_latest_demand_month(master: DataFrame) -> date | None:
    """Return the latest month with demand, which is incomplete while orders are still in transit."""
    return (
        counted(master)
        .where(col(CATEGORY).isNotNull())
        .agg(F.max("year_month"))
        .first()[0]
    )
