"""Performance tests for large, skewed tables: salted joins, broadcast size checks and column pruning."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from shelfcast.operators import arrivals, master
from shelfcast.operators.cleaning import clean_translation
from shelfcast.operators.demand import counted
from shelfcast.operators.joins import HotKeys, prefilter_lookup
from shelfcast.queries.catalogue import QUERIES, load_reference_sql
from shelfcast.queries.inputs import read_sold_items
from shelfcast.session import create_small_dataframe
from shelfcast.sources.parquet import read_drop_table, read_table
from shelfcast.sources.schemas import (
    ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TABLES,
    TRANSLATION,
)
from shelfcast.sources.scratch import stage
from shelfcast.sources.sizes import (
    SMALL_INPUT_SETTING,
    estimate_input_bytes,
    is_small,
    sample_keys,
)
from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    configured,
    physical_plan,
    collect_tuples,
    run_sql,
)

N_ROWS = 24_000


@pytest.fixture
def skewed(spark, nothing_is_small):
    """Yield a skewed DataFrame (1/3 one hot key, 1/6 null keys) and a lookup table that is missing some keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN '1' WHEN id % 6 = 1 THEN NULL ELSE string(id % 2000) END AS key"
    lookup_df = spark.range(1500).selectExpr("string(id) AS key", "id * 2 AS found")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield spark.range(N_ROWS, numPartitions=64).selectExpr(
            "id", key_expr
        ), lookup_df


def get_max_partition_size(df):
    return max(
        count
        for _, count in df.groupBy(spark_partition_id()).agg(F.count("*")).collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    df, lookup_df = skewed
    salted_df = HotKeys(df, ["key"], ["id"]).join(df, lookup_df, "key", how)
    assert_same_rows(
        collect_tuples(salted_df), collect_tuples(df.join(lookup_df, "key", how))
    )


def test_salting_balances_hot_and_null_keys_across_partitions(skewed):
    df, lookup_df = skewed
    hot_keys = HotKeys(df, ["key"], ["id"])
    assert hot_keys.shares["key"] == pytest.approx({"1": 1 / 3, None: 1 / 6}, abs=0.01)
    assert get_max_partition_size(df.join(lookup_df, "key", "left")) > N_ROWS / 3
    assert (
        get_max_partition_size(hot_keys.join(df, lookup_df, "key", "left"))
        < 1.5 * N_ROWS / 8
    )


def test_rare_key_is_hot_at_high_partition_count(spark, nothing_is_small):
    df = spark.range(100_000).selectExpr(
        "id", "string(if(id % 2000 = 0, 0, id)) AS key"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "20000"}):
        hot_keys = HotKeys(df, ["key"], ["id"])
    assert hot_keys.shares == {"key": {"0": pytest.approx(1 / 2000)}}


def test_salting_balances_exact_duplicates(skewed):
    df, lookup_df = skewed
    duplicates_df = df.drop("id")
    joined_df = HotKeys(duplicates_df, ["key"]).join(
        duplicates_df, lookup_df, "key", "left"
    )
    assert get_max_partition_size(joined_df) < 1.5 * N_ROWS / 8
    assert_same_rows(
        collect_tuples(joined_df),
        collect_tuples(duplicates_df.join(lookup_df, "key", "left")),
    )


def test_hot_key_detection_samples_files_of_large_table(
    spark, skewed, tmp_path, monkeypatch
):
    df, _ = skewed
    df.write.parquet(f"{tmp_path}/rows")
    stored_df = (
        spark.read.parquet(f"{tmp_path}/rows")
        .where("id >= 0")
        .withColumn("more", lit(1))
    )
    monkeypatch.setattr(
        "shelfcast.sources.sizes.SAMPLED_FILES_BYTES",
        estimate_input_bytes(stored_df) // 4,
    )
    assert 0 < sample_keys(stored_df, ["key"]).count() < 0.6 * N_ROWS
    for input_df in (stored_df, stored_df.union(stored_df)):
        assert HotKeys(input_df, ["key"]).shares["key"] == pytest.approx(
            {"1": 1 / 3, None: 1 / 6}, abs=0.01
        )


def test_master_join_preserves_heavily_duplicated_payments(
    spark, nothing_is_small, shop, monkeypatch
):
    monkeypatch.setattr(master, "COPIES_PER_BLOCK", 7)
    joined_df = QUERIES["master_join"](spark, shop)
    assert re.search(
        r"hashpartitioning\(order_id#\d+, order_item_id#\d+L, copies",
        physical_plan(joined_df),
    )
    assert_same_rows(
        collect_tuples(joined_df), run_sql(shop, load_reference_sql("master_join"))[1]
    )


def test_small_batch_does_not_shuffle_stored_table(spark, shop):
    stored_df = read_table(spark, shop, ORDERS)
    batch_df = arrivals.cast_to_schema(read_drop_table(spark, shop, ORDERS), ORDERS)
    expected = collect_tuples(
        arrivals.select_new_rows(batch_df, stored_df, TABLES[ORDERS])
    )
    with configured(
        spark,
        {**LARGE_TABLE_CONF, SMALL_INPUT_SETTING: str(estimate_input_bytes(batch_df))},
    ):
        new_df = arrivals.select_new_rows(batch_df, stored_df, TABLES[ORDERS])
        assert re.search(r"BroadcastHashJoin.*LeftSemi", physical_plan(new_df))
        assert_same_rows(collect_tuples(new_df), expected)


def test_large_batch_prefilters_stored_keys_before_shuffle(spark, nothing_is_small):
    stored_df = stage(spark.range(200_000).selectExpr("md5(string(id)) AS seller_id"))
    filler_exprs = [f"'' AS {column}" for column in TABLES[SELLERS].columns[1:]]
    line_exprs = (
        "id AS line_id",
        "date '2018-09-01' AS drop_month",
        "md5(string(id)) AS seller_id",
    )
    batch_df = stage(
        spark.range(199_000, 202_000).selectExpr(*line_exprs, *filler_exprs)
    )
    new_df = arrivals.select_new_rows(batch_df, stored_df, TABLES[SELLERS])
    assert re.search(
        r"hashpartitioning\(known_seller_id.*\n.*\n.*BroadcastHashJoin.*LeftSemi",
        physical_plan(new_df),
    )
    assert sorted(row.line_id for row in new_df.collect()) == list(
        range(200_000, 202_000)
    )
    assert 1000 <= prefilter_lookup(stored_df, batch_df, ["seller_id"]).count() < 1010


def test_small_batch_resolves_cleaned_foreign_key_in_large_parent_table(spark, shop):
    stored = {TRANSLATION: clean_translation(read_table(spark, shop, TRANSLATION))}
    product = (1, date(2018, 9, 1), "new", "not translated", *[None] * 7)
    incoming = {
        ORDERS: create_small_dataframe(spark, [], TABLES[ORDERS].drop_schema),
        PRODUCTS: create_small_dataframe(
            spark, [product], TABLES[PRODUCTS].drop_schema
        ),
    }
    with configured(
        spark, {SMALL_INPUT_SETTING: str(estimate_input_bytes(incoming[PRODUCTS]))}
    ):
        resolved_df = arrivals.look_up_stored_references(
            PRODUCTS, incoming, arrivals.clean_drops(incoming, stored), stored
        )
        (row,) = arrivals.mark_orphans(PRODUCTS, {PRODUCTS: resolved_df}).collect()
    assert (row.product_category_name, row.orphan) == ("outros", False)


def test_salting_duplicates_preserves_column_pruning(spark, nothing_is_small, shop):
    plan = physical_plan(QUERIES["clean_payments"](spark, shop).select("order_id"))
    assert "SPARK_PARTITION_ID" in plan and "payment_value" not in plan


def test_is_small_uses_input_size_not_filter_estimates(spark, shop):
    items_df = read_table(spark, shop, ITEMS)
    assert is_small(items_df)
    with configured(spark, {SMALL_INPUT_SETTING: "1000"}):
        assert not is_small(items_df.where("price = 0").select("order_item_id"))


@pytest.mark.parametrize(
    "name",
    [
        "monthly_demand",
        "master_join",
        "clean_products",
        "clean_reviews",
        "item_value_features",
        "orphan_counts",
    ],
)
def test_large_tables_avoid_broadcasts_cross_joins_and_global_windows(
    spark, nothing_is_small, shop, name
):
    plan = physical_plan(QUERIES[name](spark, shop))
    assert not re.search(r"Broadcast|Cartesian|EvalPython", plan)
    assert not re.search(r"Window.*\n(.*Sort.*\n)?.*Exchange SinglePartition", plan)


def test_filters_on_cleaned_columns_do_not_repeat_joins(spark, nothing_is_small, shop):
    plan = physical_plan(
        counted(read_sold_items(spark, shop)).where("product_category_name IS NOT NULL")
    )
    assert plan.count("FileScan") == 6


def test_demand_prunes_columns_and_pushes_down_filters(spark, shop):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(QUERIES["monthly_demand"](spark, shop))
    assert "ReadSchema: struct<order_id:string,product_id:string>" in plan
    assert "ReadSchema: struct<product_id:string,product_category_name:string>" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(order_purchase_timestamp\)", plan)


@pytest.mark.parametrize(
    "name", ["best_naive_rule", "product_naive_forecast", "seller_model_selection"]
)
def test_series_queries_use_one_shuffle_and_no_python_udfs(spark, shop, name):
    plan = physical_plan(QUERIES[name](spark, shop))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
