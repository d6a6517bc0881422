"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode clears a directory before writing, so an interrupted job loses the table.
Here every write goes to a new directory, and a small version file then lists the directories that
make up the table. The same file records the job's progress, so data and progress are committed
together and a restart can neither skip nor repeat a step. A table supports one writer at a time.

    <table>/data/write=<id>/[<partition column>=<date>/]part-*.parquet
    <table>/versions/<number>.json
    <table>/views/<catalog name>.view
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import StructType

from unspent.sources.catalog import create_or_replace_view
from unspent.sources.files import NO_SUCCESS_FILE, Folder
from unspent.sources.scratch import new_scratch_path

# The directory name Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Compaction interval, in versions. Partitions spread over several directories are rewritten.
MERGE_EVERY = 8

# Options for large tables. A table partitioned by month has so few partitions that each task can
# write its rows directly, which avoids a full shuffle on every write.
LARGE_TABLE_OPTIONS = {"compression": "zstd"}
LARGE_MONTHLY_TABLE_OPTIONS = {**LARGE_TABLE_OPTIONS, "gather": False}

Progress = Mapping[str, Any]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. It remains a draft, invisible to readers, until it is published."""

    number: int
    schema: dict
    description: str
    partition_by: str | None
    folders: list[str]
    progress: dict[str, Any]

    @property
    def constants(self) -> dict[str, str]:
        """Constant columns stored in `progress`, so they can change without rewriting files."""
        return self.progress.get("constants") or {}


class Table:
    """A versioned table, optionally partitioned by one date column.

    A table with an `<event>_date` column may use a derived `<event>_month` as a hidden partition
    column.

    Rows are rebalanced by partition before a write, so a small partition gets one file and a large
    one is spread over many tasks. Use `gather=False` to skip the shuffle when writes touch few
    partitions. `compression` overrides the session's Parquet codec for new files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        description: str = "",
        gather: bool = True,
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._description = description
        self._gather = gather
        self._file_options = NO_SUCCESS_FILE | (
            {"compression": compression} if compression else {}
        )
        self._folder = Folder(spark, path)
        self._latest: TableVersion | None = None

    def latest(self) -> TableVersion | None:
        """Return the latest published version, or None before the first write."""
        if self._latest and not self._folder.has(
            _version_file_path(self._latest.number + 1)
        ):
            return self._latest
        version_files = [
            name for name in self._folder.names("versions") if name.endswith(".json")
        ]
        if version_files:
            self._latest = TableVersion(
                **json.loads(self._folder.read_text(f"versions/{max(version_files)}"))
            )
        return self._latest

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.latest() is not None

    def progress(self) -> dict[str, Any]:
        """Return the job progress recorded with the latest published version."""
        version = self.latest()
        return version.progress if version else {}

    def read(
        self, version: TableVersion | None = None, where: str = "true"
    ) -> DataFrame:
        """Read `version`, or the latest published version. Later writes do not affect the result.

        `where` is a SQL predicate on the stored columns, including the partition column.
        """
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"table {self.path} has not been built")
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return create_empty_df(self.spark, schema)
        data_path = f"{self.path}/data"
        reader = self.spark.read.schema(schema).option("basePath", data_path)
        df = reader.parquet(*(f"{data_path}/{name}" for name in version.folders)).where(
            where
        )
        virtual_columns = {
            name: lit(value) for name, value in version.constants.items()
        }
        if version.partition_by in schema.names:
            virtual_columns[version.partition_by] = col(version.partition_by)
        typed_columns = {
            name: value.cast(schema[name].dataType).alias(
                name, metadata=schema[name].metadata
            )
            for name, value in virtual_columns.items()
        }
        return df.select(*(typed_columns.get(name, name) for name in schema.names))

    def read_partitions(self, partition_values: Collection[date | None]) -> DataFrame:
        """Read the given partitions of the latest published version. Spark prunes the rest."""
        date_literals = ", ".join(
            f"DATE'{value}'" for value in partition_values if value
        )
        date_filter = (
            f"{self._partition_by} IN ({date_literals})" if date_literals else "false"
        )
        null_filter = (
            f"{self._partition_by} IS NULL" if None in partition_values else "false"
        )
        return self.read(self._latest_in_layout(), f"{date_filter} OR {null_filter}")

    def partitions(self) -> list[date | None]:
        """Return the partition values in the latest published version."""
        return list(set(map(_parse_partition_value, self.latest().folders)))

    def partitions_of(self, df: DataFrame) -> list[date | None]:
        """Collect the distinct partition values in `df` (at most one per calendar day)."""
        return [row[0] for row in df.select(self._partition_by).distinct().collect()]

    def draft(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        retained_folders: Sequence[str] = (),
    ) -> TableVersion:
        """Write the next version, `df` plus `retained_folders`, without publishing it."""
        previous = self.latest()
        number = previous.number + 1 if previous else 1
        return TableVersion(
            number=number,
            schema=df.schema.toNullable().jsonValue(),
            description=self._description,
            partition_by=self._partition_by,
            folders=[*retained_folders, *self._write(df, number)],
            progress={**(previous.progress if previous else {}), **(progress or {})},
        )

    def publish(self, version: TableVersion) -> None:
        """Commit a draft so readers can see it. Fails if another run published in the meantime."""
        self._folder.create_text(
            _version_file_path(version.number), json.dumps(asdict(version))
        )
        self._latest = version
        self.point_views()

    def register(self, view_name: str) -> None:
        """Register a catalog view `<namespace>.<name>` that tracks the latest published version."""
        if not self._folder.has(f"views/{view_name}.view"):
            self._folder.create_text(f"views/{view_name}.view", "")
        self.point_views()

    def point_views(self) -> None:
        """Update the registered views to the latest published version, if there is one."""
        for name in self._folder.names("views"):
            if name.endswith(".view") and (version := self.latest()):
                schema_args = (StructType.fromJson(version.schema), version.description)
                data_args = (f"{self.path}/data", version.folders, version.constants)
                create_or_replace_view(
                    self.spark, name.removesuffix(".view"), *schema_args, *data_args
                )

    def replace(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the table with `df`."""
        self.publish(self.draft(df, progress))

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append `df`, periodically compacting the files from earlier writes."""
        self._change(df, (), progress)

    def replace_partitions(
        self,
        df: DataFrame,
        partition_values: Collection[date | None],
        progress: Progress | None = None,
    ) -> None:
        """Drop the given partitions and append `df`, leaving all other files unchanged."""
        self.publish(self.draft(df, progress, self._folders_besides(partition_values)))

    def upsert(
        self,
        df: DataFrame,
        keys: DataFrame,
        progress: Progress | None = None,
        partition_values: Collection[date | None] | None = None,
    ) -> None:
        """Delete the existing rows that match `keys` on all of its columns, and insert `df`.

        Only partitions with matching rows are rewritten. If `partition_values` is omitted, they are
        found by scanning all stored keys, and `keys` is read twice.

        The keys are never broadcast: Spark underestimates the size of a projection of wide rows.
        """
        keys = keys.hint("merge")
        if not self.exists():
            self.replace(df, progress)
        elif self._partition_by is None:
            self.replace(
                df.unionByName(self.read().join(keys, keys.columns, "anti")), progress
            )
        else:
            if partition_values is None:
                partition_values = self.partitions_of(
                    self.read().join(keys, keys.columns, "semi")
                )
            unmatched_df = self.read_partitions(partition_values).join(
                keys, keys.columns, "anti"
            )
            self._change(df.unionByName(unmatched_df), partition_values, progress)

    def compact(self) -> None:
        """Compact the small files left by appends, preserving rows, partitioning and progress."""
        df, version = self.read(), self.latest()
        target_table = Table(
            self.spark, self.path, version.partition_by, version.description
        )
        target_table.replace(df if version.partition_by else df.hint("rebalance"))

    def unused_folders(self) -> list[str]:
        """List directories the latest version does not reference, for a retention job to delete."""
        version = self.latest()
        referenced_folders = set(version.folders) if version else set()
        write_folders = self._folder.names("data")
        leaf_folders = (
            leaf for name in write_folders for leaf in self._leaves(name) or [name]
        )
        return sorted(
            f"{self.path}/data/{name}"
            for name in leaf_folders
            if name not in referenced_folders
        )

    def _change(
        self,
        df: DataFrame,
        dropped_partitions: Collection[date | None],
        progress: Progress | None,
    ) -> None:
        retained_folders = self._folders_besides(dropped_partitions)
        previous = self.latest()
        number = previous.number + 1 if previous else 1
        if number % MERGE_EVERY == 0 and (
            fragmented_folders := _find_fragmented_folders(retained_folders)
        ):
            compacted_folders = self._write(
                self.read(replace(previous, folders=fragmented_folders)), number
            )
            retained_folders = sorted(
                {*retained_folders, *compacted_folders} - set(fragmented_folders)
            )
        self.publish(self.draft(df, progress, retained_folders))

    def _latest_in_layout(self) -> TableVersion | None:
        version = self.latest()
        if version and version.partition_by != self._partition_by:
            raise ValueError(
                f"{self.path} is not stored by {self._partition_by}; build it again"
            )
        return version

    def _folders_besides(self, partition_values: Collection[date | None]) -> list[str]:
        version = self._latest_in_layout()
        excluded = set(partition_values)
        folders = sorted(version.folders) if version else []
        return [
            name
            for name in folders
            if not excluded or _parse_partition_value(name) not in excluded
        ]

    def _write(self, df: DataFrame, number: int) -> list[str]:
        """Write Parquet files for version `number` and return the new directories."""
        name = f"write=v{number}-{uuid.uuid4().hex}"
        path = f"{self.path}/data/{name}"
        partition_column = self._partition_by
        if partition_column is None:
            df.write.options(**self._file_options).parquet(path)
            return [name]
        if partition_column not in df.columns:
            df = df.withColumn(
                partition_column,
                trunc(partition_column.replace("_month", "_date"), "month"),
            )
        if self._gather:
            df = df.hint("rebalance", partition_column)
        df.write.options(**self._file_options).partitionBy(partition_column).parquet(
            path
        )
        return self._leaves(name)

    def _leaves(self, name: str) -> list[str]:
        """List the partition directories created by one write."""
        entries = self._folder.names(f"data/{name}")
        return sorted(f"{name}/{entry}" for entry in entries if "=" in entry)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame backed by a Parquet scan of zero files."""
    return spark.read.schema(schema).parquet()


def _parse_partition_value(folder: str) -> date | None:
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else date.fromisoformat(value)


def _find_fragmented_folders(folders: Sequence[str]) -> list[str]:
    """Return directories that share a partition. An unpartitioned table counts as one partition."""
    counts = Counter(name.partition("/")[2] for name in folders)
    return [name for name in folders if counts[name.partition("/")[2]] > 1]


def _version_file_path(number: int) -> str:
    return f"versions/{number:010d}.json"


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables, laid out as `<root>/<layer>/<table>`."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Return the warehouse at `root`, defaulting to a new scratch path for one-off runs."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def table(
        self, layer: str, name: str, partition_by: str | None = None, **options: Any
    ) -> Table:
        """Return table `name` in `layer`, even if not yet built. `options` are passed to `Table`."""
        return Table(self.spark, f"{self.root}/{layer}/{name}", partition_by, **options)
