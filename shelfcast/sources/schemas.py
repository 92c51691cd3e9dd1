"""Schemas, primary keys and foreign keys of the nine marketplace tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Tables = Mapping[str, DataFrame]

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
REAL = DoubleType()
TIME = TimestampNTZType()
MONEY = DecimalType(10, 2)

TRANSLATION = "category_translation"
GEOLOCATION = "geolocation"
CUSTOMERS = "customers"
SELLERS = "sellers"
PRODUCTS = "products"
ORDERS = "shop_orders"
ITEMS = "order_items"
PAYMENTS = "order_payments"
REVIEWS = "order_reviews"

CATEGORY = "product_category_name"
ITEM_KEY = ("order_id", "order_item_id")
# The misspelling "lenght" matches the marketplace's export.
PRODUCT_COUNTS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
)
PRODUCT_SIZES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
PRODUCT_MEASURES = PRODUCT_COUNTS + PRODUCT_SIZES
ORDER_TIMESTAMP_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Every row in a monthly drop has these two columns, which define its arrival order.
ARRIVAL_COLUMNS = ("drop_month", "line_id")
_ARRIVAL_FIELDS = [StructField("line_id", LONG), StructField("drop_month", DateType())]


@dataclass(frozen=True)
class Table:
    """The definition of a marketplace table.

    ``keeps_copies`` allows duplicate rows in the warehouse table. ``sent_as_text`` lists the
    columns that monthly drops deliver as unparsed strings.
    """

    types: Mapping[str, DataType]
    key: tuple[str, ...]
    keeps_copies: bool = False
    sent_as_text: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def identity(self) -> list[str]:
        """The deduplication columns: the primary key, or all columns if there is none."""
        return list(self.key or self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.types.items()]
        )

    @property
    def stored_schema(self) -> StructType:
        """The warehouse schema: arrival columns (null for full-load rows) followed by the typed columns."""
        return StructType(_ARRIVAL_FIELDS + self.schema.fields)

    @property
    def drop_schema(self) -> StructType:
        """The monthly drop schema: arrival columns followed by the table's columns with their raw types."""
        raw_fields = [
            StructField(name, TEXT if name in self.sent_as_text else dtype)
            for name, dtype in self.types.items()
        ]
        return StructType(_ARRIVAL_FIELDS + raw_fields)


# Listed in load order: each table follows the tables it references.
TABLES = {
    TRANSLATION: Table(
        {CATEGORY: TEXT, "product_category_name_english": TEXT}, key=(CATEGORY,)
    ),
    GEOLOCATION: Table(
        {
            "geolocation_zip_code_prefix": TEXT,
            "geolocation_lat": DecimalType(10, 8),
            "geolocation_lng": DecimalType(11, 8),
            "geolocation_city": TEXT,
            "geolocation_state": TEXT,
        },
        key=(),
    ),
    CUSTOMERS: Table(
        {
            "customer_id": TEXT,
            "customer_unique_id": TEXT,
            "customer_zip_code_prefix": TEXT,
            "customer_city": TEXT,
            "customer_state": TEXT,
        },
        key=("customer_id",),
    ),
    SELLERS: Table(
        {
            "seller_id": TEXT,
            "seller_zip_code_prefix": TEXT,
            "seller_city": TEXT,
            "seller_state": TEXT,
        },
        key=("seller_id",),
    ),
    PRODUCTS: Table(
        {"product_id": TEXT, CATEGORY: TEXT, **dict.fromkeys(PRODUCT_MEASURES, INT)},
        key=("product_id",),
    ),
    ORDERS: Table(
        {
            "order_id": TEXT,
            "customer_id": TEXT,
            "order_status": TEXT,
            **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, TIME),
        },
        key=("order_id",),
        sent_as_text=ORDER_TIMESTAMP_COLUMNS,
    ),
    ITEMS: Table(
        {
            "order_id": TEXT,
            "order_item_id": LONG,
            "product_id": TEXT,
            "seller_id": TEXT,
            "shipping_limit_date": TIME,
            "price": MONEY,
            "freight_value": MONEY,
        },
        key=ITEM_KEY,
        sent_as_text=("shipping_limit_date", "price", "freight_value"),
    ),
    PAYMENTS: Table(
        {
            "order_id": TEXT,
            "payment_sequential": INT,
            "payment_type": TEXT,
            "payment_installments": INT,
            "payment_value": MONEY,
        },
        key=("order_id", "payment_sequential"),
        keeps_copies=True,
        sent_as_text=("payment_installments", "payment_value"),
    ),
    REVIEWS: Table(
        {
            "review_id": TEXT,
            "order_id": TEXT,
            "review_score": INT,
            "review_comment_title": TEXT,
            "review_comment_message": TEXT,
            "review_creation_date": TIME,
            "review_answer_timestamp": TIME,
        },
        key=("review_id",),
        sent_as_text=("review_creation_date", "review_answer_timestamp"),
    ),
}

# Cleaning imputes missing product sizes with medians, which stay fractional until written to the warehouse.
_CLEANED_PRODUCT_TYPES = {
    **TABLES[PRODUCTS].types,
    **dict.fromkeys(PRODUCT_SIZES, REAL),
}
CLEANED_TABLES = {
    **TABLES,
    PRODUCTS: replace(TABLES[PRODUCTS], types=_CLEANED_PRODUCT_TYPES),
}


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``child.column`` to the same-named column in ``parent``, nullable only if ``optional``."""

    child: str
    column: str
    parent: str
    optional: bool = False


FOREIGN_KEYS = (
    ForeignKey(PRODUCTS, CATEGORY, TRANSLATION, optional=True),
    ForeignKey(ORDERS, "customer_id", CUSTOMERS),
    ForeignKey(ITEMS, "order_id", ORDERS),
    ForeignKey(ITEMS, "product_id", PRODUCTS),
    ForeignKey(ITEMS, "seller_id", SELLERS),
    ForeignKey(PAYMENTS, "order_id", ORDERS),
    ForeignKey(REVIEWS, "order_id", ORDERS),
)

# Denormalised join of seven tables at order item grain. Each join key appears once.
MASTER = Table(
    {
        column: dtype
        for name in (ORDERS, CUSTOMERS, PRODUCTS, ITEMS, SELLERS, PAYMENTS, REVIEWS)
        for column, dtype in TABLES[name].types.items()
    },
    key=ITEM_KEY,
)


def get_foreign_keys(child: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child == child]


def group_by_dependency_level(names: Iterable[str]) -> list[list[str]]:
    """Group tables into dependency levels so that each table only references tables in earlier levels."""
    levels, remaining = [], list(names)
    while remaining:
        level = [
            name
            for name in remaining
            if all(fk.parent not in remaining for fk in get_foreign_keys(name))
        ]
        levels.append(level)
        remaining = [name for name in remaining if name not in level]
    return levels
