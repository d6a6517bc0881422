"""Shared base for streaming jobs: file sources, exactly-once micro-batches and historical replay.

Rows can arrive months late and still change a result, so they must not be dropped by a watermark.
The jobs therefore persist their state in tables rather than in executor memory.
"""

import json
from abc import ABC, abstractmethod
from calendar import monthrange
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from unspent.functions.times import truncate_to_day
from unspent.sources.files import Folder
from unspent.sources.raw import SCHEMAS, Load
from unspent.sources.scratch import self_contained_step
from unspent.sources.warehouse import Progress, Table, Warehouse

SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. After a restart, Spark may replay the last one with the same rows and ID.

    Each table commits the batch ID together with its rows, which makes writes idempotent.
    """

    rows: DataFrame
    number: int

    @property
    def progress(self) -> Progress:
        """The progress metadata that a table commits with this batch."""
        return {"batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to the table."""
        last_batch_id = table.progress().get("batch", -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of its stream's checkpoint; was that lost?"
            )
        return last_batch_id < self.number

    def append_to(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table unless this batch has already been committed to it."""
        if self.is_new_to(table):
            table.append(df, self.progress)

    def of(self, name: str) -> DataFrame:
        """Return this batch's rows from the input table `name`."""
        return self.rows.where(col(name).isNotNull()).select(f"{name}.*")


def get_monthly_partitions_in_window(
    table: Table,
    df: DataFrame,
    timestamp_col: str,
    days_before: float,
    days_after: float = 0,
) -> list[date]:
    """Return the monthly partitions that overlap the window around any row's `timestamp_col`.

    Each distinct date has its own window, so a late row does not select all the months after it.
    """
    days = [
        day
        for (day,) in df.select(truncate_to_day(timestamp_col))
        .dropna()
        .distinct()
        .collect()
    ]

    def overlaps_window(month: date) -> bool:
        days_in_month = monthrange(month.year, month.month)[1]
        return any(
            -days_after <= (day - month).days < days_in_month + days_before
            for day in days
        )

    return [month for month in table.partitions() if month and overlaps_window(month)]


class StreamJob(ABC):
    """A job that streams from a landing folder and maintains tables in its own warehouse layer."""

    layer: str
    # Raw input tables, read as Parquet files from `<landing>/<name>`.
    inputs: tuple[str, ...] = ()

    def __init__(self, warehouse: Warehouse, landing: str):
        self.warehouse = warehouse
        self.landing = landing

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result."""

    def source(self, reader: DataStreamReader) -> DataFrame:
        """Union the inputs into one stream, with a struct column each for `MicroBatch.of` to unpack."""
        streams = (
            reader.schema(SCHEMAS[name])
            .parquet(f"{self.landing}/{name}")
            .select(struct("*").alias(name))
            for name in self.inputs
        )
        return reduce(lambda left, right: left.unionByName(right, True), streams)

    def start(
        self, trigger_interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query with a `trigger_interval` such as '1 minute'.

        Without an interval, the query processes all available data and stops.
        `max_files` limits the number of files per input in each micro-batch.
        """
        # By default Spark ignores files modified more than a week before the newest one.
        reader = self.warehouse.spark.readStream.option("maxFileAge", "36500d")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.source(reader)
            .writeStream.foreachBatch(self._take)
            .option(
                "checkpointLocation", f"{self.warehouse.root}/{self.layer}/checkpoint"
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, max_files: int | None = None) -> None:
        """Process all files that have landed since the last run."""
        self.start(max_files=max_files).awaitTermination()

    def replay(
        self, tables: Mapping[str, DataFrame], loads: Iterable[Load]
    ) -> DataFrame:
        """Replay raw tables one load at a time, in arrival order, and return the result.

        This backfills a new job; the landing folder should not contain any of the data yet.
        """
        for load in loads:
            for name, df in tables.items():
                load.of(df).write.parquet(
                    f"{self.landing}/{name}", "append", compression="zstd"
                )
            self.catch_up()
        return self.result()

    def table(
        self, name: str, partition_by: str | None = None, **options: object
    ) -> Table:
        """Return a table in the job's layer. `options` are passed to `Table`."""
        return self.warehouse.table(self.layer, name, partition_by, **options)

    @classmethod
    def stored_settings(cls, warehouse: Warehouse) -> dict[str, str | None]:
        """Return the job's initial settings as strings, or an empty dict if none are stored."""
        folder = cls._folder(warehouse)
        return (
            json.loads(folder.read_text(SETTINGS_FILE))
            if folder.has(SETTINGS_FILE)
            else {}
        )

    def keep_settings(self, **settings: object) -> None:
        """Persist the settings that the job's state depends on, and raise if they have changed."""
        requested = {
            name: None if value is None else str(value)
            for name, value in settings.items()
        }
        stored = self.stored_settings(self.warehouse)
        if not stored:
            self._folder(self.warehouse).create_text(
                SETTINGS_FILE, json.dumps(requested)
            )
        elif stored != requested:
            raise ValueError(
                f"{self.layer} was started with {stored}; {requested} needs a new target"
            )

    @classmethod
    def _folder(cls, warehouse: Warehouse) -> Folder:
        return Folder(warehouse.spark, f"{warehouse.root}/{cls.layer}")

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with self_contained_step():
            self.apply(MicroBatch(batch_df, batch_id))
