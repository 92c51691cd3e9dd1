"""Versioned outputs with atomic commits.

A job writes to a new version directory and commits it by creating a marker file. Readers only see
committed versions. An interrupted job therefore leaves the previous version readable, and a rerun
supersedes it with a newer one. This avoids renames and deletes, which are not atomic on object stores.
Each output supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit, max_by
from pyspark.sql.types import StructType

from shelfcast.session import map_in_parallel, create_small_dataframe
from shelfcast.sources.csv import get_compression_options, file_name, write_csv
from shelfcast.sources.files import Folder
from shelfcast.sources.schemas import Tables
from shelfcast.sources.scratch import HIGH_COMPRESSION_CODEC

COMMIT_MARKER = "_SEALED"
# The schema is stored separately: partitioned data files omit the partition columns, and an empty
# partitioned table has no data files at all.
_SCHEMA_FILE = "_SCHEMA"
_VERSION_NAME_PATTERN = re.compile(r"v(?P<number>\d+)-?(?P<label>.*)")


class Version(NamedTuple):
    number: int
    label: str
    path: str


class VersionedOutput:
    """An output stored as a sequence of numbered version directories."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return sorted(
            Version(int(match["number"]), match["label"], self.folder / match.string)
            for match in self._started()
            if self.folder.has(f"{match.string}/{COMMIT_MARKER}")
        )

    def labels(self) -> set[str]:
        """Return the labels of committed versions, which jobs can use to identify completed work."""
        return {version.label for version in self.versions()}

    def latest(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return versions[-1]

    @contextmanager
    def publish(self, label: str = "") -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        number = 1 + max((int(match["number"]) for match in self._started()), default=0)
        name = f"v{number:06d}-{label}" if label else f"v{number:06d}"
        yield Version(number, label, self.folder.make(name))
        self.folder.touch(f"{name}/{COMMIT_MARKER}")

    def _started(self) -> list[re.Match]:
        return [
            match
            for match in map(_VERSION_NAME_PATTERN.fullmatch, self.folder.names())
            if match
        ]


class StoredTable(VersionedOutput):
    """A Parquet table where each version is a full snapshot."""

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as a new version and return a DataFrame that reads from it."""
        with self.publish() as version:
            df.write.mode("append").partitionBy(*partition_by).parquet(
                version.path, compression=HIGH_COMPRESSION_CODEC
            )
            Folder(self.spark, version.path).write_text(_SCHEMA_FILE, df.schema.json())
        return self._read(version.path, df.schema)

    def read(self) -> DataFrame:
        folder = Folder(self.spark, self.latest().path)
        if not folder.has(_SCHEMA_FILE):
            return self.spark.read.parquet(folder.path)
        return self._read(
            folder.path, StructType.fromJson(json.loads(folder.read_text(_SCHEMA_FILE)))
        )

    def _read(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).select(schema.names)


class CountTable(VersionedOutput):
    """A merge-on-read Parquet table of counts by key. Each version stores only the upserted rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_schema: str,
        count_columns: Sequence[str],
    ):
        super().__init__(spark, path)
        self._counts = count_columns
        self._schema = ", ".join(
            [
                key_schema,
                *(f"{column} bigint" for column in count_columns),
                "revision int",
            ]
        )

    def read(self, versions: Sequence[Version] | None = None) -> DataFrame:
        """Return the latest row for each key across ``versions`` (all committed versions by default)."""
        paths = [
            version.path
            for version in (self.versions() if versions is None else versions)
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], self._schema).drop("revision")
        df = self.spark.read.schema(self._schema).parquet(*paths)
        latest_counts = [
            max_by(column, "revision").alias(column) for column in self._counts
        ]
        return df.groupBy(self._keys(df)).agg(*latest_counts)

    def add(self, delta_df: DataFrame, label: str) -> None:
        """Increment counts by ``delta_df`` and insert new keys. Do nothing if ``label`` is already committed."""
        if label in self.labels():
            return
        keys = self._keys(delta_df)
        combined_df = delta_df.withColumn("changed", lit(True)).unionByName(
            self.read(), allowMissingColumns=True
        )
        totals = [F.sum(column).alias(column) for column in self._counts]
        changed_df = (
            combined_df.groupBy(keys)
            .agg(*totals, bool_or("changed").alias("changed"))
            .where("changed")
        )
        with self.publish(label) as version:
            upsert_df = changed_df.select(
                *keys, *self._counts, lit(version.number).alias("revision")
            )
            upsert_df.write.mode("append").parquet(version.path)

    def _keys(self, df: DataFrame) -> list[str]:
        return [
            column for column in df.columns if column not in (*self._counts, "revision")
        ]


class Reports(VersionedOutput):
    """A set of CSV reports that is replaced atomically."""

    def replace(
        self,
        reports: Tables,
        skip_empty: bool = False,
        compressible: Collection[str] = (),
    ) -> str:
        """Write the reports and return their directory. Compress those in ``compressible`` if their inputs are large."""
        with self.publish() as version:

            def write_report(name: str) -> None:
                if not (skip_empty and reports[name].isEmpty()):
                    options = (
                        get_compression_options(reports[name])
                        if name in compressible
                        else {}
                    )
                    write_csv(
                        reports[name], f"{version.path}/{file_name(name)}", **options
                    )

            map_in_parallel(self.spark, write_report, reports)
        return version.path
