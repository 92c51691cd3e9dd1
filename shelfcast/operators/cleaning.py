"""Cleaning rules for the raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    rint,
    upper,
    when,
)

from shelfcast.functions import text
from shelfcast.functions.times import interval_since_epoch
from shelfcast.operators.joins import HotKeys, broadcast_if_small, materialise_lookup
from shelfcast.operators.quantiles import exact_quantiles, num_passes_required
from shelfcast.operators.rows import first_per_key, nulls_last
from shelfcast.sources.schemas import (
    CATEGORY,
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCT_COUNTS,
    PRODUCT_MEASURES,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TABLES,
    TRANSLATION,
    Tables,
)

DELIVERED, CANCELED = "delivered", "canceled"
# Fallback for missing or unknown product categories, and its English translation.
DEFAULT_CATEGORY = "outros"
DEFAULT_CATEGORY_ENGLISH = "others"
POSTAL_PREFIX_LENGTH = 5

_REVIEW_TIE_BREAKS = (
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
)


def clean_tables(raw: Tables) -> dict[str, DataFrame]:
    """Clean all nine raw tables."""
    removed_ids = removed_order_ids(raw[ORDERS])
    return {
        TRANSLATION: clean_translation(raw[TRANSLATION]),
        GEOLOCATION: clean_geolocation(raw[GEOLOCATION]),
        CUSTOMERS: clean_addresses(raw[CUSTOMERS], "customer"),
        SELLERS: clean_addresses(raw[SELLERS], "seller"),
        PRODUCTS: clean_products(raw[PRODUCTS], raw[TRANSLATION]),
        ORDERS: clean_orders(raw[ORDERS]),
        ITEMS: clean_items(raw[ITEMS], removed_ids),
        PAYMENTS: clean_payments(raw[PAYMENTS], removed_ids),
        REVIEWS: clean_reviews(raw[REVIEWS], removed_ids),
    }


def is_inconsistent_order() -> Column:
    """Check whether an order has no delivery timestamp while its raw status is exactly 'delivered' or null."""
    is_delivered_or_null = coalesce(col("order_status") == DELIVERED, lit(True))
    return col("order_delivered_customer_date").isNull() & is_delivered_or_null


def removed_order_ids(orders: DataFrame) -> DataFrame:
    """Return the ids of raw orders that cleaning removes, used to cascade the removal to child tables."""
    return materialise_lookup(orders.where(is_inconsistent_order()).select("order_id"))


def standardise_orders(orders: DataFrame) -> DataFrame:
    """Fill null approval times with the purchase time unless the raw status is 'canceled'; normalise the status."""
    fallback_approved_at = when(
        col("order_status") != CANCELED, col("order_purchase_timestamp")
    )
    return orders.withColumns(
        {
            "order_approved_at": coalesce("order_approved_at", fallback_approved_at),
            "order_status": text.label("order_status"),
        }
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Filter out inconsistent orders before standardising, since the check depends on the raw status."""
    return standardise_orders(orders.where(~is_inconsistent_order()))


def _exclude_removed_orders(child_df: DataFrame, removed_ids: DataFrame) -> DataFrame:
    """Drop child rows of removed orders. Rows with unknown order ids are kept for orphan detection."""
    return (
        HotKeys(child_df, ["order_id"])
        .join(child_df, removed_ids, "order_id", "left_anti")
        .select(child_df.columns)
    )


def clean_items(items: DataFrame, removed_ids: DataFrame) -> DataFrame:
    return _exclude_removed_orders(items, removed_ids)


def standardise_payments(payments: DataFrame) -> DataFrame:
    return payments.withColumn("payment_type", text.label("payment_type"))


def clean_payments(payments: DataFrame, removed_ids: DataFrame) -> DataFrame:
    return standardise_payments(_exclude_removed_orders(payments, removed_ids))


def review_dedup_order() -> list[Column]:
    """Return the sort keys for deduplicating reviews: latest answer first, then the tie-breaker columns."""
    return nulls_last(
        -interval_since_epoch(col("review_answer_timestamp")),
        *map(col, _REVIEW_TIE_BREAKS),
    )


def clean_reviews(reviews: DataFrame, removed_ids: DataFrame) -> DataFrame:
    """Drop reviews of removed orders, then deduplicate by review id."""
    return first_per_key(
        _exclude_removed_orders(reviews, removed_ids),
        ["review_id"],
        review_dedup_order(),
    )


def clean_geolocation(geolocation: DataFrame) -> DataFrame:
    return geolocation.distinct()


def clean_addresses(df: DataFrame, entity: str) -> DataFrame:
    """Standardise city, state and postal prefix; ``entity`` is 'customer' or 'seller'."""
    return df.withColumns(
        {
            f"{entity}_zip_code_prefix": text.zero_fill(
                f"{entity}_zip_code_prefix", POSTAL_PREFIX_LENGTH
            ),
            f"{entity}_city": text.title_case(text.strip(f"{entity}_city")),
            f"{entity}_state": upper(text.strip(f"{entity}_state")),
        }
    )


def clean_translation(translation: DataFrame) -> DataFrame:
    """Add the default category if it is missing."""
    row_if_missing = translation.agg(
        count_if(col(CATEGORY) == DEFAULT_CATEGORY).alias("found")
    ).where("found = 0")
    default_row = row_if_missing.select(
        lit(DEFAULT_CATEGORY), lit(DEFAULT_CATEGORY_ENGLISH)
    )
    return translation.unionByName(default_row.toDF(*TABLES[TRANSLATION].columns))


def repair_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Use the default category for products with no exact match in ``translation``, whose names must be distinct."""
    known_categories = broadcast_if_small(
        translation.select(col(CATEGORY).alias("known_category"))
    )
    joined_df = products.join(
        known_categories, col(CATEGORY) == col("known_category"), "left"
    )
    return joined_df.withColumn(
        CATEGORY, coalesce("known_category", lit(DEFAULT_CATEGORY))
    ).drop("known_category")


def clean_products(
    products: DataFrame, translation: DataFrame, apart: Sequence[str] = ()
) -> DataFrame:
    """Repair categories, then impute missing measures with the category median, the overall median, or 0.

    Medians are computed separately for each combination of the low-cardinality columns in ``apart``.
    """
    repaired_df = repair_categories(products, translation.select(CATEGORY).distinct())
    medians = broadcast_if_small(
        _category_medians(repaired_df, translation, apart), bounded_by=translation
    )

    def impute(measure: str) -> Column:
        median = col(f"median_{measure}")
        return coalesce(
            measure, rint(median).cast("int") if measure in PRODUCT_COUNTS else median
        )

    joined_df = repaired_df.join(medians, [*apart, CATEGORY], "left")
    return joined_df.withColumns(
        {measure: impute(measure) for measure in PRODUCT_MEASURES}
    ).select(products.columns)


def _category_medians(
    products: DataFrame, translation: DataFrame, apart: Sequence[str]
) -> DataFrame:
    """Compute the imputation value of each measure per repaired category and ``apart`` group."""
    values = products.select(
        *apart, CATEGORY, posexplode(array(*PRODUCT_MEASURES)).alias("measure", "value")
    )
    # Keep nulls as the value 0 with zero weight, so that an all-null category still gets a row.
    counts = values.groupBy(
        *apart,
        CATEGORY,
        "measure",
        coalesce("value", lit(0)).cast("long").alias("units"),
    )
    counts = counts.agg(count("value").alias("copies"))
    # Emit each count twice: once for the category median and once for the overall median.
    counts = counts.withColumn("overall", explode(lit([False, True])))
    counts = counts.withColumn(
        CATEGORY, when(col("overall"), "").otherwise(col(CATEGORY))
    )

    broadcast_hint = partial(broadcast_if_small, bounded_by=translation)
    group_keys = [*apart, "measure", "overall", CATEGORY]
    medians = exact_quantiles(
        counts,
        group_keys,
        {"own": 0.5},
        num_passes_required(32, products),
        broadcast_hint,
    )
    overall_median = F.max(when(col("overall"), col("own"))).over(
        Window.partitionBy(*apart, "measure")
    )
    medians = medians.withColumn(
        "median", coalesce("own", overall_median, lit(0.0))
    ).where(~col("overall"))
    return medians.groupBy(*apart, CATEGORY).agg(
        *[
            F.max(when(col("measure") == position, col("median"))).alias(
                f"median_{measure}"
            )
            for position, measure in enumerate(PRODUCT_MEASURES)
        ]
    )
