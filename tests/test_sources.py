"""Tests for CSV I/O, versioned outputs and the shared folder. The edge-case strings are synthetic."""

from datetime import datetime
from decimal import Decimal
from itertools import product
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfcast.functions.parsing import parse_as
from shelfcast.plans.imports import IMPORTED_TABLES, import_folder
from shelfcast.session import create_small_dataframe
from shelfcast.sources.csv import (
    MissingFilesError,
    read_csv,
    read_csv_folder,
    write_csv,
)
from shelfcast.sources.outputs import CountTable, VersionedOutput, StoredTable
from shelfcast.sources.schemas import INT, ORDERS, SELLERS, TABLES
from shelfcast.sources.scratch import SHARED_FOLDER_SETTING, shared_folder
from tests.support import assert_same_rows, configured, physical_plan, collect_tuples


def test_csv_round_trip_preserves_strings_and_timestamps(spark, tmp_path):
    fragments = ["", ",", '"', "\\", "\n", "\r", " ", "\t", "#", "a", "👍"]
    texts = [
        None,
        "NULL",
        "nan",
        "\ufeffa",
        "a\0b",
        "x" * 200_000,
        *map("".join, product(fragments, repeat=3)),
    ]
    timestamps = [None, datetime(2017, 10, 15, 0, 30, 0, 1), datetime.min, datetime.max]
    rows = [(text, timestamps[i % 4], text) for i, text in enumerate(texts)]
    df = create_small_dataframe(
        spark, rows, "first string, time timestamp_ntz, last string"
    )
    assert write_csv(df, f"{tmp_path}/texts") == len(rows)
    assert_same_rows(
        collect_tuples(read_csv(spark, f"{tmp_path}/texts", df.schema)), rows
    )


def test_reads_plain_csv_and_parses_invalid_timestamps_as_null(spark, tmp_path):
    record = "007,c1,delivered,2018-01-02 03:04:05,soon,,2018-02-30 00:00:00,2018-01-09"
    (tmp_path / "shop_orders.csv").write_text(
        ",".join(TABLES[ORDERS].columns) + "\r\n" + record
    )
    tables = read_csv_folder(spark, str(tmp_path), required=False)
    timestamps = datetime(2018, 1, 2, 3, 4, 5), None, None, None, datetime(2018, 1, 9)
    assert collect_tuples(tables[ORDERS]) == [("007", "c1", "delivered", *timestamps)]
    assert tables[SELLERS].isEmpty()


@pytest.mark.parametrize(
    "last_text, single_line",
    [("one line", True), ("one line", False), ("two\nlines", False)],
)
def test_large_csv_is_splittable_only_in_single_line_mode(
    spark, tmp_path, last_text, single_line
):
    rows = list(enumerate(['say "a, b"', "", None, " x\\"] * 200 + [last_text]))
    df = create_small_dataframe(spark, rows, "number int, text string").coalesce(1)
    write_csv(df, f"{tmp_path}/texts")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        loaded_df = read_csv(spark, f"{tmp_path}/texts", df.schema, single_line)
        assert (loaded_df.rdd.getNumPartitions() > 1) == single_line
        assert_same_rows(collect_tuples(loaded_df), rows)


def test_integer_parsing_casts_only_once(spark):
    parsed_df = (
        spark.range(3)
        .selectExpr("concat(id, '.0') AS text")
        .select(parse_as("text", INT).alias("number"))
    )
    assert physical_plan(parsed_df).count("try_cast") == 1
    assert collect_tuples(parsed_df) == [(0,), (1,), (2,)]


def test_integer_parsing_strips_only_zero_fraction_after_digit(spark):
    valid = {
        "7": 7,
        "7.": 7,
        " +07.00 ": 7,
        "7.0\n": 7,
        "-0.0": 0,
        "100.0": 100,
        "-2147483648.0": -(2**31),
    }
    invalid = [
        None,
        "",
        ".",
        ".0",
        "-.0",
        "7 .0",
        "7. 0",
        "7.0\t",
        "7.01",
        "7.0.0",
        "7..0",
        "7e0",
        "2147483648.0",
    ]
    expected = valid | dict.fromkeys(invalid)
    df = create_small_dataframe(spark, zip(expected), "text string")
    assert dict(df.select("text", parse_as("text", INT)).collect()) == expected


def test_import_reconciles_all_values_and_rejects_rows_without_key(spark, tmp_path):
    name = "monthly_order_payments"
    rows = ["a,1.0, nan\\,3.0,1.005", 'a,2.0,"",3x,', 'b,one,"x\n""y""",1,2']
    lines = [f"{2**60 + i}.0,2018-09-01,{row}" for i, row in enumerate(rows)]
    (tmp_path / f"{name}.csv").write_text(
        "\n".join([",".join(IMPORTED_TABLES[name].columns), *lines])
    )
    report_df = import_folder(
        spark, str(tmp_path), f"{tmp_path}/stored", {name: IMPORTED_TABLES[name]}
    )
    assert {row.column_name: row[2:] for row in report_df.collect()} == {
        "line_id": (3, 0, 1, 2, 2**61 + 1, None),
        "drop_month": (3, 0, 1, 2, None, None),
        "order_id": (3, 0, 1, 2, None, 2),
        "payment_sequential": (3, 0, 1, 2, 3, None),
        "payment_type": (3, 1, 1, 1, None, 5),
        "payment_installments": (3, 0, 2, 1, 3, None),
        "payment_value": (3, 1, 1, 1, Decimal("1.01"), None),
    }
    (rejected_row,) = spark.read.parquet(
        f"{VersionedOutput(spark, tmp_path / 'stored').latest().path}/rejected_{name}"
    ).collect()
    assert rejected_row.payment_type == 'x\n"y"'


def test_missing_files_error_lists_file_names(spark, tmp_path):
    for name in TABLES.keys() - {SELLERS, ORDERS}:
        (tmp_path / f"{name}.csv").touch()
    with pytest.raises(MissingFilesError, match="lacks sellers.csv, shop_orders.csv$"):
        read_csv_folder(spark, str(tmp_path))


def test_csv_with_reordered_columns_is_rejected(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text(
        ",".join(reversed(TABLES[SELLERS].columns)) + "\na,b,c,d\n"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="sellers.csv"):
        read_csv(spark, f"{tmp_path}/sellers.csv", TABLES[SELLERS].schema).collect()


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).where("assert_true(id < 99) IS NULL"))
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == table.read().count() == 5
    assert [
        version.number for version in VersionedOutput(spark, tmp_path).versions()
    ] == [1, 3]


def test_counts_are_upserted_once_per_label(spark, tmp_path):
    table = CountTable(spark, tmp_path, "key string", ["n"])
    for label, increments in [
        ("first", {"a": 1, "b": 2}),
        ("second", {"b": 5, "c": 1}),
        ("second", {"b": 5, "c": 1}),
    ]:
        table.add(
            create_small_dataframe(spark, increments.items(), "key string, n bigint"),
            label,
        )
    assert dict(table.read().collect()) == {"a": 1, "b": 7, "c": 1}
    assert dict(table.read(table.versions()[1:]).collect()) == {"b": 7, "c": 1}


def test_cluster_requires_shared_folder_setting():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={SHARED_FOLDER_SETTING: "/shared"}
            )
        )
        == "/shared"
    )
    assert checkpoint_dirs == ["/shared"]
