"""Queries that return the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning
from shelfcast.plans import first_export
from shelfcast.queries.inputs import (
    read_cleaned_orders,
    create_landing_folder,
    read_removed_order_ids,
)
from shelfcast.sources.parquet import read_table
from shelfcast.sources.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATION,
)
from shelfcast.sources.scratch import scratch_folder


def clean_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a landing folder, export it if referential integrity holds, and log row counts before and after.

    Any orphan row in the cleaned tables blocks the whole export, so that no warehouse is built on it.
    The log is returned either way.
    """
    landing = first_export.read_landing(spark, create_landing_folder(spark, data_dir))
    return first_export.clean(
        spark, landing.tables, scratch_folder(spark, "cleaned"), landing.rows
    ).log


def clean_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known categories, including the default for uncategorised products."""
    return cleaning.clean_translation(read_table(spark, data_dir, TRANSLATION))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with valid categories and median-imputed missing measurements.

    Unknown and null categories become 'outros'. A missing measurement takes the category median, falling back to
    the global median, then 0. Medians of counts are rounded half to even.
    """
    return cleaning.clean_products(
        read_table(spark, data_dir, PRODUCTS), read_table(spark, data_dir, TRANSLATION)
    )


def clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geolocation rows with exact duplicates removed."""
    return cleaning.clean_geolocation(read_table(spark, data_dir, GEOLOCATION))


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with standardised city, state and postal prefix."""
    return cleaning.clean_addresses(read_table(spark, data_dir, CUSTOMERS), "customer")


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with standardised city, state and postal prefix."""
    return cleaning.clean_addresses(read_table(spark, data_dir, SELLERS), "seller")


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove inconsistent orders, fill missing approval timestamps and standardise the status.

    An order is inconsistent if it has no delivery timestamp but its raw status is 'delivered' or null. The
    removal cascades to its items, payments and reviews.
    """
    return read_cleaned_orders(spark, data_dir)


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items, excluding those of removed orders."""
    return cleaning.clean_items(
        read_table(spark, data_dir, ITEMS), read_removed_order_ids(spark, data_dir)
    )


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with a standardised payment type, excluding those of removed orders."""
    return cleaning.clean_payments(
        read_table(spark, data_dir, PAYMENTS), read_removed_order_ids(spark, data_dir)
    )


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews by review id, keeping the latest answer and excluding reviews of removed orders."""
    return cleaning.clean_reviews(
        read_table(spark, data_dir, REVIEWS), read_removed_order_ids(spark, data_dir)
    )
