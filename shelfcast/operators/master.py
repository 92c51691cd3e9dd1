"""Build the denormalised master table, with one row per order item."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from shelfcast.functions.derived import (
    item_value_columns,
    order_time_columns,
    review_columns,
)
from shelfcast.functions.text import strip_to_null
from shelfcast.operators import cleaning
from shelfcast.operators.joins import HotKeys
from shelfcast.session import shuffle_partitions
from shelfcast.sources.schemas import (
    CUSTOMERS,
    ITEM_KEY,
    ITEMS,
    MASTER,
    ORDERS,
    PAYMENTS,
    PRODUCT_SIZES,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TABLES,
    TEXT,
    TRANSLATION,
    Tables,
)
from shelfcast.sources.sizes import is_small, repartition_if_small

COPIES = "copies"
# Maximum number of duplicates of one row that a task generates at a time.
COPIES_PER_BLOCK = 100_000

TEXT_COLUMNS = tuple(name for name, dtype in MASTER.types.items() if dtype == TEXT)
_LOOKUP_IDS = ("customer_id", "product_id", "seller_id", "review_id")


def prepare_master_inputs(raw: Tables) -> dict[str, DataFrame]:
    """Apply the minimal cleaning that ``join_master`` requires; sellers and reviews are optional.

    The join drops the items and payments of removed orders, so they need no separate filtering pass.
    """
    tables = {
        ORDERS: cleaning.clean_orders(raw[ORDERS]),
        ITEMS: raw[ITEMS],
        PAYMENTS: cleaning.standardise_payments(raw[PAYMENTS]),
        PRODUCTS: cleaning.clean_products(raw[PRODUCTS], raw[TRANSLATION]),
        CUSTOMERS: cleaning.clean_addresses(raw[CUSTOMERS], "customer"),
    }
    if SELLERS in raw:
        tables[SELLERS] = cleaning.clean_addresses(raw[SELLERS], "seller")
    if REVIEWS in raw:
        tables[REVIEWS] = cleaning.clean_reviews(
            raw[REVIEWS], cleaning.removed_order_ids(raw[ORDERS])
        )
    return tables


def first_payments(payments: DataFrame) -> DataFrame:
    """Return each order's first payment, deduplicated, with its occurrence count in ``copies``."""
    initial_payments = payments.where(col("payment_sequential") == 1)
    return initial_payments.groupBy(TABLES[PAYMENTS].columns).agg(
        count("*").alias(COPIES)
    )


def deduplicate_reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Keep the review with the highest ``review_id`` for each order."""
    review = max_by(struct(reviews.drop("order_id").columns), "review_id")
    return (
        reviews.groupBy("order_id")
        .agg(review.alias("review"))
        .select("order_id", "review.*")
    )


def join_master(
    tables: Tables, finish_side: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Join cleaned tables into distinct item rows. Omit sellers or reviews to exclude their columns.

    Orders and items are joined to their own lookups first, so that only the final join produces
    wide rows. ``finish_side`` is applied to both sides just before that join.

    Keys are unique in every table except payments, so only duplicate payments could duplicate an item
    row. Deduplicating them before the join avoids shuffling the wide result; ``copies`` records
    how many times the row would have appeared.
    """
    orders, items = tables[ORDERS], tables[ITEMS]
    orders = HotKeys(orders, ["customer_id"], ["order_id"]).join(
        orders, tables[CUSTOMERS], "customer_id"
    )
    orders = orders.join(first_payments(tables[PAYMENTS]), "order_id", "left").fillna(
        1, COPIES
    )
    if REVIEWS in tables:
        orders = orders.join(
            deduplicate_reviews_by_order(tables[REVIEWS]), "order_id", "left"
        )

    hot_keys = HotKeys(items, ["order_id", "product_id", "seller_id"], ITEM_KEY)
    items = repartition_if_small(items, *ITEM_KEY)
    if SELLERS in tables:
        items = hot_keys.join(items, tables[SELLERS], "seller_id", "left")
    products = tables[PRODUCTS].withColumns(
        {name: col(name).cast("int") for name in PRODUCT_SIZES}
    )
    items = hot_keys.join(items, products, "product_id")

    if finish_side:
        orders = finish_side(orders)
        items = finish_side(items)
    return hot_keys.join(items, orders, "order_id")


def join_master_with_duplicates(tables: Tables) -> DataFrame:
    """Return the master join with each order's rows repeated for every duplicate payment.

    If any payment is heavily duplicated, the counts are split into blocks and repartitioned before exploding.
    """
    master = join_master(tables)
    skewed_payments = first_payments(tables[PAYMENTS]).where(
        col(COPIES) > COPIES_PER_BLOCK
    )
    if not is_small(tables[PAYMENTS]) and not skewed_payments.isEmpty():
        remaining_copies = explode(
            sequence(col(COPIES), lit(1), lit(-COPIES_PER_BLOCK))
        )
        blocks = master.withColumn(COPIES, remaining_copies)
        blocks = blocks.repartition(
            shuffle_partitions(master.sparkSession), *ITEM_KEY, COPIES
        )
        master = blocks.withColumn(COPIES, least(COPIES, lit(COPIES_PER_BLOCK)))
    return master.withColumn(COPIES, explode(sequence(lit(1), COPIES))).select(
        MASTER.columns
    )


def standardise_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim the given columns, where present, and convert missing-value placeholders to null."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {name: strip_to_null(name) for name in columns if name in existing_columns}
    )


def build_master_table(tables: Tables) -> DataFrame:
    """Build the master table with derived columns, standardised text and ``copies``.

    Single-table expressions are computed before the join: once per order, customer or review, not per item.
    """
    order_cols = order_time_columns()
    item_cols = item_value_columns()
    review_cols = review_columns()
    tables = {
        **tables,
        ORDERS: tables[ORDERS].withColumns(order_cols),
        REVIEWS: tables[REVIEWS].withColumns(review_cols),
    }
    non_id_columns = [
        name for name in TEXT_COLUMNS if name not in ("order_id", *_LOOKUP_IDS)
    ]
    tables = {
        name: standardise_text(table, non_id_columns) for name, table in tables.items()
    }
    # Joins match on raw ID values, so each ID is standardised only after its use as a join key.
    master = join_master(
        tables, finish_side=lambda df: standardise_text(df, _LOOKUP_IDS)
    )
    master = standardise_text(master.withColumns(item_cols), ["order_id"])
    return master.select(*MASTER.columns, *order_cols, *item_cols, *review_cols, COPIES)


def item_values(
    items: DataFrame, products: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute the value columns for every item, including items with no matching product or payment."""
    hot_keys = HotKeys(items, ["order_id", "product_id"], ITEM_KEY)
    df = hot_keys.join(
        hot_keys.join(items, products, "product_id", "left"),
        first_payments(payments),
        "order_id",
        "left",
    )
    item_cols = item_value_columns()
    return df.withColumns(item_cols).select(*ITEM_KEY, *item_cols)
