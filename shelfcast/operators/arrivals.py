"""Incremental ingestion of monthly drops: casting, cleaning, foreign key checks and new-row detection.

Every operator accepts rows from multiple drops and evaluates each drop as of its own month.
Processing a backlog therefore scans the stored history once rather than once per drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
)

from shelfcast.functions.numbers import sum_columns, any_of
from shelfcast.functions.parsing import parse_amount, parse_count, parse_time
from shelfcast.operators import cleaning
from shelfcast.operators.joins import (
    HotKeys,
    broadcast_if_small,
    materialise_lookup,
    prefilter_lookup,
)
from shelfcast.operators.rows import first_per_key, has_non_null_key, union_by_name
from shelfcast.sources.schemas import (
    ARRIVAL_COLUMNS,
    CUSTOMERS,
    INT,
    ITEMS,
    MONEY,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TABLES,
    TIME,
    TRANSLATION,
    ForeignKey,
    Table,
    Tables,
    get_foreign_keys,
)
from shelfcast.sources.scratch import stage

_PARSERS = {TIME: parse_time, MONEY: parse_amount, INT: parse_count}
_ORDER_CHILD_TABLES = (ITEMS, PAYMENTS, REVIEWS)


def strict_parse_exprs(table: Table) -> dict[str, Column]:
    """Return a parse expression for each column that drops deliver as a string."""
    return {
        column: _PARSERS[table.types[column]](column) for column in table.sent_as_text
    }


def cast_to_schema(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Cast string columns to their declared types, counting each row's parse failures in ``bad_values``."""
    parse_exprs = strict_parse_exprs(TABLES[table_name])
    non_null_count = sum_columns(
        col(column).isNotNull().cast("int") for column in parse_exprs
    )
    parsed_df = raw_df.withColumn("bad_values", non_null_count).withColumns(parse_exprs)
    return parsed_df.withColumn("bad_values", col("bad_values") - non_null_count)


def clean_drops(incoming: Tables, stored: Tables) -> dict[str, DataFrame]:
    """Cast and clean the incoming tables with the same rules as the stored ones, without dropping rows.

    Each drop is cleaned independently, but categories are shared across all incoming drops. ``removed`` flags
    inconsistent orders, their child rows, and superseded reviews.
    """
    cleaned = {
        name: df.withColumns(strict_parse_exprs(TABLES[name]))
        for name, df in incoming.items()
    }
    cleaned = {
        name: df.withColumn("removed", lit(False)) for name, df in cleaned.items()
    }
    cleaned[ORDERS] = cleaning.standardise_orders(
        cleaned[ORDERS].withColumn("removed", cleaning.is_inconsistent_order())
    )

    if child_tables := [name for name in _ORDER_CHILD_TABLES if name in cleaned]:
        removed_ids = (
            cleaned[ORDERS]
            .where("removed")
            .select("order_id", col("drop_month").alias("removed_in"))
        )
        # Materialise the ids so that each child table does not rescan the orders.
        removed_ids = (
            broadcast_if_small(stage(removed_ids.distinct()))
            if len(child_tables) > 1
            else materialise_lookup(removed_ids.distinct())
        )
        same_drop = col("removed_in") == col("drop_month").outer()
        for name in child_tables:
            hot_keys = HotKeys(incoming[name], ["order_id"], ARRIVAL_COLUMNS)
            cleaned[name] = hot_keys.flag(
                cleaned[name], removed_ids, "order_id", "removed", where=same_drop
            )

    if REVIEWS in cleaned:
        cleaned[REVIEWS] = _mark_superseded_reviews(cleaned[REVIEWS])
    if PAYMENTS in cleaned:
        cleaned[PAYMENTS] = cleaning.standardise_payments(cleaned[PAYMENTS])
    for name, entity in ((CUSTOMERS, "customer"), (SELLERS, "seller")):
        if name in cleaned:
            cleaned[name] = cleaning.clean_addresses(cleaned[name], entity)
    if PRODUCTS in cleaned:
        translation = union_by_name(
            tables[TRANSLATION] for tables in (stored, cleaned) if TRANSLATION in tables
        )
        cleaned[PRODUCTS] = cleaning.clean_products(
            cleaned[PRODUCTS], translation, apart=["drop_month"]
        )
    return cleaned


def _mark_superseded_reviews(reviews: DataFrame) -> DataFrame:
    join_keys = [*ARRIVAL_COLUMNS, "review_id"]
    sort_keys = [*cleaning.review_dedup_order(), "line_id"]
    latest_df = first_per_key(
        reviews.where("NOT removed"), ["drop_month", "review_id"], sort_keys
    )
    flagged_df = reviews.join(
        latest_df.select(*join_keys, lit(True).alias("is_latest")), join_keys, "left"
    )
    is_superseded = col("is_latest").isNull() & has_non_null_key(join_keys)
    return flagged_df.withColumn("removed", col("removed") | is_superseded).select(
        reviews.columns
    )


def look_up_stored_references(
    table_name: str, incoming: Tables, cleaned: Tables, stored: Tables
) -> DataFrame:
    """Flag whether the parent row exists for each foreign key from a cleaned table to a ``stored`` table.

    A parent row matches only if it came from the initial export or a drop no later than the child row's.
    Revalidating a drop after later drops have been loaded therefore gives the same result.
    """
    # The raw rows are cheaper to scan, and product category is the only foreign key that cleaning changes.
    df = cleaned[table_name]
    hot_keys = _hot_foreign_keys(
        table_name,
        cleaned[table_name] if table_name == PRODUCTS else incoming[table_name],
    )
    for fk in get_foreign_keys(table_name):
        if fk.parent in stored:
            parent_keys = _stored_keys(stored[fk.parent], fk.column)
            df = hot_keys.flag(
                df,
                parent_keys,
                fk.column,
                _stored_flag_name(fk),
                where=_is_known_at_arrival(),
            )
    return df


def find_orders_for_late_rows(cleaned: Tables, stored_orders: DataFrame) -> DataFrame:
    """Find stored orders that a drop references but does not contain, scanning the history once.

    Orders are returned with their original ``drop_month`` and ``removed`` set to false. Those from the initial
    export get a sentinel date that precedes every drop.
    """
    order_refs = union_by_name(
        cleaned[name]
        .where("NOT removed")
        .select("order_id", "drop_month", lit(name == ORDERS).alias("is_order"))
        for name in (ORDERS, *_ORDER_CHILD_TABLES)
        if name in cleaned
    )
    refs_by_drop = order_refs.groupBy("order_id", "drop_month").agg(
        bool_or("is_order").alias("brought")
    )
    missing_ids = stage(refs_by_drop.where("NOT brought").select("order_id"))
    candidates = prefilter_lookup(
        _stored_keys(stored_orders, "order_id"), missing_ids, ["order_id"]
    )
    matched_df = stage(
        candidates.join(broadcast_if_small(missing_ids), "order_id", "left_semi")
    )
    return matched_df.selectExpr(
        "order_id",
        "coalesce(known_since, DATE '0001-01-01') AS drop_month",
        "false AS removed",
    )


def _stored_keys(parent_df: DataFrame, key_column: str) -> DataFrame:
    arrival_month = (
        col("drop_month")
        if "drop_month" in parent_df.columns
        else lit(None).cast("date")
    )
    return parent_df.select(key_column, arrival_month.alias("known_since"))


def mark_orphans(table_name: str, tables: Tables) -> DataFrame:
    """Flag non-removed rows with a null primary key or an unmatched foreign key as ``orphan``.

    Expects the output of ``look_up_stored_references``. A foreign key matches either a stored parent row or a
    non-removed incoming parent row from the same or an earlier drop.
    """
    df = tables[table_name]
    hot_keys = _hot_foreign_keys(table_name, tables[table_name])
    violations = [~has_non_null_key(TABLES[table_name].key)]
    for fk in get_foreign_keys(table_name):
        has_parent = (
            col(_stored_flag_name(fk))
            if _stored_flag_name(fk) in df.columns
            else lit(False)
        )
        if fk.parent in tables:
            parent_df = tables[fk.parent].where("NOT removed")
            parent_keys = parent_df.groupBy(fk.column).agg(
                F.min("drop_month").alias("known_since")
            )
            df = hot_keys.flag(
                df,
                parent_keys,
                fk.column,
                f"sent_{fk.column}",
                where=_is_known_at_arrival(),
            )
            has_parent |= col(f"sent_{fk.column}")
        violations.append(
            ~has_parent & col(fk.column).isNotNull() if fk.optional else ~has_parent
        )
    return df.select(
        *tables[table_name].columns,
        (~col("removed") & any_of(violations)).alias("orphan"),
    )


def _hot_foreign_keys(table_name: str, df: DataFrame) -> HotKeys:
    return HotKeys(
        df, [fk.column for fk in get_foreign_keys(table_name)], ARRIVAL_COLUMNS
    )


def _stored_flag_name(fk: ForeignKey) -> str:
    return f"stored_{fk.column}"


def _is_known_at_arrival() -> Column:
    return coalesce(col("known_since") <= col("drop_month").outer(), lit(True))


def select_new_rows(
    incoming_df: DataFrame, stored_df: DataFrame, table: Table
) -> DataFrame:
    """Return the earliest-arriving row for each new, fully non-null key. Reads only the keys of ``stored_df``."""
    stored_keys = (
        prefilter_lookup(stored_df, incoming_df, table.key) if table.key else stored_df
    ).select(table.identity)
    sort_keys = [
        "drop_month",
        *(cleaning.review_dedup_order() if table is TABLES[REVIEWS] else []),
        "line_id",
    ]
    deduped_df = first_per_key(
        incoming_df.where(has_non_null_key(table.key)).select(
            *ARRIVAL_COLUMNS, *table.columns
        ),
        table.identity,
        sort_keys,
    )
    known_keys = (stored_keys.distinct() if table.keeps_copies else stored_keys).toDF(
        *[f"known_{key}" for key in table.identity]
    )
    equals = Column.__eq__ if table.key else Column.eqNullSafe
    join_conditions = [equals(col(key), col(f"known_{key}")) for key in table.identity]
    return deduped_df.join(broadcast_if_small(known_keys), join_conditions, "left_anti")


def count_missing_values(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Count null and unparseable values per drop and non-key column."""
    parse_exprs = strict_parse_exprs(TABLES[table_name])

    def profile_column(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("n_rows"),
            (count("*") - count(column)).alias("null_count"),
            (count(column) - count(parse_exprs.get(column, column))).alias(
                "unreadable_count"
            ),
        )

    column_stats = [
        profile_column(column)
        for column in TABLES[table_name].columns
        if column not in TABLES[table_name].key
    ]
    profile = raw_df.groupBy("drop_month").agg(array(*column_stats).alias("columns"))
    return profile.select("drop_month", inline("columns"))
