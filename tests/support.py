"""Test helpers for running Spark queries and DuckDB reference SQL and comparing their results."""

import csv
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb

from shelfcast.functions.times import shift_month
from shelfcast.operators.series import MonthlySeries
from shelfcast.queries.catalogue import QUERIES
from shelfcast.session import create_small_dataframe
from shelfcast.sources.files import Folder
from shelfcast.sources.sizes import SMALL_INPUT_SETTING

# Force the large-table code paths: no broadcasts, salted joins, multi-pass quantiles.
LARGE_TABLE_CONF = {
    SMALL_INPUT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class SimulatedCrash(Exception):
    """Raised to simulate a job's process terminating."""


@contextmanager
def stop_before_sealing(monkeypatch, part_of_path):
    """Simulate a crash between writing and committing an output whose path contains ``part_of_path``."""
    original_touch = Folder.touch

    def touch_or_crash(folder, name):
        if part_of_path in folder / name:
            raise SimulatedCrash(folder / name)
        original_touch(folder, name)

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "touch", touch_or_crash)
        yield


def run_queries(spark, data_dir, names, **query_kwargs):
    """Run queries concurrently. Return futures by name, each giving ``(dtypes, rows)`` or raising the query's error."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir, **query_kwargs)
        return result_df.dtypes, result_df.collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in reversed(list(names))}


def collect_query_rows(spark, data_dir, names, **query_kwargs):
    return {
        name: future.result()[1]
        for name, future in run_queries(spark, data_dir, names, **query_kwargs).items()
    }


def make_monthly_series(spark, demand, first_month=date(2017, 1, 1)):
    """Build a MonthlySeries from per-category demand lists; None omits the row for that month."""
    rows = [
        (category, shift_month(first_month, offset), value)
        for category, values in demand.items()
        for offset, value in enumerate(values)
        if value is not None
    ]
    return MonthlySeries.of(
        create_small_dataframe(
            spark, rows, "category string, year_month date, demand bigint"
        ),
        "category",
    )


def group_rows_by_key(rows, *key_cols):
    groups = {}
    for row in rows:
        groups.setdefault(
            (
                row[key_cols[0]]
                if len(key_cols) == 1
                else tuple(row[name] for name in key_cols)
            ),
            [],
        ).append(row)
    return groups


def read_report(folder, name):
    """Read the records of a published CSV table without Spark."""
    records = []
    for part_path in sorted(Path(folder, f"{name}.csv").glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def with_read_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def index_by_key(rows, *key_cols):
    """Index rows by the given key columns, asserting that the key is unique."""
    groups = group_rows_by_key(rows, *key_cols)
    assert len(groups) == len(rows), f"{key_cols} is not unique"
    return {key: row for key, (row,) in groups.items()}


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, with a tolerance of 1e-9 for floats."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return type(ours) is type(theirs) and ours == theirs
