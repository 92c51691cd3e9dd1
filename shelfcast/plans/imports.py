"""Import externally produced CSV files into typed tables, with a per-column reconciliation summary."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StructField

from shelfcast.operators.arrivals import strict_parse_exprs
from shelfcast.session import map_in_parallel, create_small_dataframe
from shelfcast.sources.csv import build_parse_expressions, read_csv_folder_as_strings
from shelfcast.sources.files import Folder
from shelfcast.sources.outputs import VersionedOutput
from shelfcast.sources.parquet import DROP_TABLES
from shelfcast.sources.schemas import ARRIVAL_COLUMNS, TABLES, TEXT, Table
from shelfcast.sources.warehouse import LoadMismatchError, rejected_from, write_keyed

IMPORT_SUMMARY_SCHEMA = (
    "table_name string, column_name string, n_rows bigint, n_empty bigint, n_unreadable bigint, n_values bigint, "
    "value_sum decimal(38,8), n_characters bigint"
)


def _with_arrival_columns(table: Table) -> Table:
    types = {field.name: field.dataType for field in table.stored_schema}
    return replace(table, types=types, key=(*ARRIVAL_COLUMNS, *table.key))


# Tables from the first export and from all drops. Strict timestamp and amount parsing applies only to the drops.
IMPORTED_TABLES = {
    **{name: replace(table, sent_as_text=()) for name, table in TABLES.items()},
    **{
        name: _with_arrival_columns(TABLES[table])
        for table, name in DROP_TABLES.items()
    },
}


def import_folder(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    tables: Mapping[str, Table] = IMPORTED_TABLES,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Overwrite the stored tables from ``csv_dir``. Return stored, empty and unparseable value counts per column.

    Empty fields become null, integers may end in ``.0``, and strings are preserved verbatim. Rows without a
    parseable key are rejected, and their other values count as unparseable. All tables are published atomically,
    and only if their stored and rejected row counts add up to the source row counts.
    """
    raw_dfs = read_csv_folder_as_strings(
        spark, csv_dir, tables, single_line=single_line
    )
    with VersionedOutput(spark, output_dir).publish() as version:
        summaries = map_in_parallel(
            spark,
            lambda name: _import_table(raw_dfs[name], tables[name], version.path, name),
            tables,
        )
    return create_small_dataframe(
        spark,
        [row for summary in summaries.values() for row in summary],
        IMPORT_SUMMARY_SCHEMA,
    )


def _import_table(
    raw_df: DataFrame, table: Table, folder: str, name: str
) -> list[tuple]:
    spark = raw_df.sparkSession
    observation = Observation()
    source_df = raw_df.selectExpr(
        *[f"nullif({column}, '') AS {column}" for column in table.columns]
    )
    source_df = source_df.observe(
        observation, *[expr(f"count({column}) AS {column}") for column in table.columns]
    )
    typed_df = source_df.withColumns(
        build_parse_expressions(table.schema) | strict_parse_exprs(table)
    )
    n_rows = write_keyed(typed_df, table.key, folder, name)
    n_non_null = observation.get

    reader = spark.read.schema(table.schema)
    rejected_dir = rejected_from(name)
    totals = _compute_column_totals(reader.parquet(f"{folder}/{name}"))
    n_rejected = (
        reader.parquet(f"{folder}/{rejected_dir}").count()
        if Folder(spark, folder).has(rejected_dir)
        else 0
    )
    if totals.n_rows + n_rejected != n_rows:
        raise LoadMismatchError(
            f"{name}: received {n_rows} rows, but stored {totals.n_rows} and set aside {n_rejected}"
        )
    return [
        (
            name,
            column,
            n_rows,
            n_rows - n_non_null[column],
            n_non_null[column] - totals[column].n_values,
            *totals[column],
        )
        for column in table.columns
    ]


def _compute_column_totals(df: DataFrame) -> Row:
    """Return ``n_rows`` and one struct per column with its non-null count, numeric sum and total string length."""

    def build_totals_expr(field: StructField) -> str:
        name = field.name
        is_numeric = isinstance(field.dataType, NumericType)
        value_sum = (
            f"coalesce(sum(CAST({name} AS decimal(28, 8))), 0)"
            if is_numeric
            else "NULL"
        )
        n_characters = (
            f"coalesce(sum(length({name})), 0)" if field.dataType == TEXT else "NULL"
        )
        return (
            f"struct(count({name}) AS n_values, {value_sum}, {n_characters}) AS {name}"
        )

    return df.selectExpr(
        "count(*) AS n_rows", *map(build_totals_expr, df.schema)
    ).first()
