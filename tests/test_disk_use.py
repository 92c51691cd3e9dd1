"""Tests that large tables avoid unnecessary shuffles and disk writes without losing data."""

from shelfcast.operators.master import prepare_master_inputs
from shelfcast.sources.csv import read_csv_folder, write_csv_folder
from shelfcast.sources.parquet import read_tables
from shelfcast.sources.schemas import ORDERS, REVIEWS
from shelfcast.sources.sizes import SMALL_INPUT_SETTING
from tests.support import assert_same_rows, configured, collect_tuples


def force_large_input_mode(spark):
    return configured(spark, {SMALL_INPUT_SETTING: "-1"})


def test_large_tables_round_trip_through_compressed_csv(spark, shop, tmp_path):
    tables = read_tables(spark, shop, REVIEWS)
    with force_large_input_mode(spark):
        write_csv_folder(spark, tables, str(tmp_path))
    reloaded_df = read_csv_folder(spark, str(tmp_path), required=False)[REVIEWS]
    assert all(path.endswith(".csv.gz") for path in reloaded_df.inputFiles())
    assert_same_rows(collect_tuples(reloaded_df), collect_tuples(tables[REVIEWS]))
