"""Lossless CSV I/O that preserves line breaks, quotes and whitespace, and distinguishes nulls from empty strings."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructField, StructType

from shelfcast.functions.parsing import parse_as
from shelfcast.session import map_in_parallel, create_small_dataframe
from shelfcast.sources.files import Folder
from shelfcast.sources.schemas import TABLES, TEXT, Table, Tables
from shelfcast.sources.sizes import is_small

# A multiline CSV file is not splittable and is read by a single task, so large tables are written as many part files.
ROWS_PER_FILE = 1_000_000

_DIALECT_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": ROWS_PER_FILE,
}
# Null is an unquoted empty field and an empty string is "". Spark reads both as null unless nullValue
# is non-empty, so set it to a random sentinel that no file contains.
READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": uuid4().hex,
}


class MissingFilesError(FileNotFoundError):
    """Raised when required files are missing from a folder."""

    def __init__(self, folder: str, table_names: Iterable[str]):
        super().__init__(f"{folder} lacks {', '.join(map(file_name, table_names))}")


def file_name(table: str) -> str:
    """Return the name of a table's CSV file, which may also be a folder of part files."""
    return f"{table}.csv"


def text_schema(columns: Iterable[str]) -> StructType:
    return StructType([StructField(name, TEXT) for name in columns])


def read_csv_as_strings(
    spark: SparkSession,
    paths: str | list[str],
    columns: Iterable[str],
    single_line: bool = False,
) -> DataFrame:
    """Read every column as a string; a header that does not match ``columns`` is an error.

    Records may span lines, so each file is read by one task. Set ``single_line`` only if the source guarantees
    one line per record. It makes large files splittable across tasks and causes blank lines to be skipped.
    """
    return (
        spark.read.schema(text_schema(columns))
        .options(**READ_OPTIONS)
        .option("multiLine", not single_line)
        .csv(paths)
    )


def build_parse_expressions(schema: StructType) -> dict[str, Column]:
    """Build expressions that parse string columns into the schema's non-string types."""
    return {
        field.name: parse_as(field.name, field.dataType)
        for field in schema
        if field.dataType != TEXT
    }


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    single_line: bool = False,
) -> DataFrame:
    """Read with ``read_csv_as_strings`` and parse to the schema's types. Unparseable values become null."""
    return read_csv_as_strings(spark, paths, schema.names, single_line).withColumns(
        build_parse_expressions(schema)
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_DIALECT_OPTIONS).csv(path).columns


def get_compression_options(df: DataFrame) -> dict[str, str]:
    """Return writer options that compress large outputs to save space, assuming output size scales with input size."""
    return (
        {}
        if is_small(df)
        else {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    )


def write_csv(df: DataFrame, path: str, **options: str) -> int:
    """Write CSV to a new path with any extra Spark writer options, and return the row count."""
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.options(
        **WRITE_OPTIONS | options
    ).csv(path)
    return observation.get["rows"]


def list_available_tables(spark: SparkSession, folder: str) -> list[str]:
    """List which of the nine tables have a CSV file in the folder."""
    file_names = Folder(spark, folder).names()
    return [table for table in TABLES if file_name(table) in file_names]


def read_csv_folder_as_strings(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, Table] = TABLES,
    required: bool = True,
    single_line: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Read a folder's tables as strings. A missing file raises if ``required``, and otherwise yields an empty DataFrame.

    ``single_line`` names the tables that have no multiline records.
    """
    file_names = Folder(spark, folder).names()
    if required and (
        missing := [name for name in tables if file_name(name) not in file_names]
    ):
        raise MissingFilesError(folder, missing)
    return {
        name: (
            read_csv_as_strings(
                spark, f"{folder}/{file_name(name)}", table.columns, name in single_line
            )
            if file_name(name) in file_names
            else create_small_dataframe(spark, [], text_schema(table.columns))
        )
        for name, table in tables.items()
    }


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, Table] = TABLES,
    required: bool = True,
) -> dict[str, DataFrame]:
    """Read with ``read_csv_folder_as_strings`` and parse each table to its declared types."""
    raw_tables = read_csv_folder_as_strings(spark, folder, tables, required)
    return {
        name: df.withColumns(build_parse_expressions(tables[name].schema))
        for name, df in raw_tables.items()
    }


def write_csv_folder(
    spark: SparkSession, tables: Tables, folder: str
) -> dict[str, int]:
    """Write one CSV file per table, compressing large tables, and return their row counts."""

    def write_table(name: str) -> int:
        return write_csv(
            tables[name],
            f"{folder}/{file_name(name)}",
            **get_compression_options(tables[name]),
        )

    return map_in_parallel(spark, write_table, tables)
