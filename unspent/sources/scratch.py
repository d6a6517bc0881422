"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from unspent.sources.files import NO_SUCCESS_FILE, Folder

# Broadcast threshold for `materialize_lookup`: a few megabytes with fixed-width columns.
MAX_BROADCAST_ROWS = 100_000

_stage_intermediates: ContextVar[list["_Intermediate"]] = ContextVar("made_in_step")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="unspent-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


class _Intermediate(Folder):
    """A DataFrame written to its own scratch directory. Only these directories are ever deleted."""

    def __init__(self, df: DataFrame):
        self.path = new_scratch_path(df.sparkSession, "intermediate")
        df.write.mode("errorifexists").options(**NO_SUCCESS_FILE).parquet(self.path)
        super().__init__(df.sparkSession, self.path)
        self._fs.deleteOnExit(self._root)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to Parquet and reading it back.

    Use this before reusing an expensive result. It truncates the lineage, lets each consumer
    prune columns, and gives the planner an accurate size for broadcast decisions.
    The files are deleted when the application or an enclosing `self_contained_step` exits.
    """
    intermediate = _Intermediate(df)
    _stage_intermediates.get([]).append(intermediate)
    return intermediate.rows


@contextmanager
def self_contained_step() -> Iterator[None]:
    """Delete results materialized in the block on exit, so long-running jobs don't fill the disk.

    DataFrames created inside the block must not be used after it exits.
    """
    intermediates: list[Folder] = []
    token = _stage_intermediates.set(intermediates)
    try:
        yield
    finally:
        _stage_intermediates.reset(token)
        for intermediate in intermediates:
            intermediate.remove()


def run_materialized_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply each stage to the materialized output of the previous stage.

    Once a stage is written, its input and its own intermediates are deleted, so at most two stage
    outputs are on disk at a time. The original input is never deleted.
    """
    last_output: list[_Intermediate] = []
    for stage in stages:
        with self_contained_step():
            _stage_intermediates.get().extend(last_output)
            last_output = [_Intermediate(stage(df))]
        df = last_output[0].rows
    _stage_intermediates.get([]).extend(last_output)
    return df


def materialize_lookup(df: DataFrame) -> DataFrame | None:
    """Compute a typically small lookup once. Return None if empty, so the join can be skipped.

    The result gets a broadcast hint only if it has at most `MAX_BROADCAST_ROWS` rows. A larger
    result is written to disk and joined like any other table.
    """
    head = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows == 0:
        return None
    if head.num_rows > MAX_BROADCAST_ROWS:
        return materialize(df)
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def is_broadcast(lookup: DataFrame) -> bool:
    """Return whether a `materialize_lookup` result, or a subset of one, is held in memory."""
    return not lookup.inputFiles()
