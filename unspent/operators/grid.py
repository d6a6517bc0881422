"""An interval join of lessons with cycles that scales linearly with the number of lessons.

Joining on the student and then filtering on time compares each lesson with all of its student's
cycles. For a pooled account that is quadratic and runs in a single task. Instead, each student's
timeline is bucketed into cells, each cycle is exploded to the cells it overlaps, and the cell is
added to the join key. Cells with many cycle starts are split recursively until none is oversized.

Cells only determine the candidate pairs. The exact range predicate still decides what matches.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    when,
)

from unspent.functions.times import time_bucket, micros_between
from unspent.operators.joins import find_hot_keys, join_salted, salt_join_inputs
from unspent.sources.scratch import is_broadcast, materialize_lookup

# Longer than a typical cycle, so that one overlaps at most two cells.
CELL_DAYS = 32
# A cell with more cycle starts than this is oversized.
MAX_STARTS_PER_CELL = 64
# Target number of cycle starts per subcell, and maximum number of subcells per split.
STARTS_PER_PART = 2
MAX_PARTS = 65_536

# Null students match no lessons, and payments sharing a timestamp yield only one non-empty cycle.
NEEDS_SPLIT = "student_id IS NOT NULL AND _first < _last"
SPLIT_COLUMNS = ("start_count", "_first", "_last", "_width")


class TimeGrid:
    """Per-student time buckets (cells), sized adaptively from a payments table.

    Each level of splitting costs one aggregation over a few payment columns, and is computed
    lazily on first use.
    """

    def __init__(self, payments: DataFrame):
        self._starts = payments.select(
            "student_id",
            "payment_ts",
            time_bucket("payment_ts", CELL_DAYS).alias("_cell_0"),
        )
        self._splits: list[DataFrame] | None = None

    @cached_property
    def crowded(self) -> DataFrame | None:
        """The oversized top-level cells with `student_id` and `start_count`, or None if none exist."""
        return materialize_lookup(_find_oversized_cells(self._starts, 0))

    def cut(self) -> list[DataFrame]:
        """Compute and cache the cells to split at each level."""
        if self._splits is None:
            splits: list[DataFrame] = []
            starts, oversized = self._starts, self.crowded
            while (
                oversized is not None
                and not (split_cells := oversized.where(NEEDS_SPLIT)).isEmpty()
            ):
                starts = _with_next_level_cell(
                    starts,
                    split_cells,
                    len(splits),
                    _subcell_index("payment_ts"),
                    "inner",
                )
                splits.append(split_cells)
                oversized = materialize_lookup(
                    _find_oversized_cells(starts, len(splits))
                )
            self._splits = splits
        return self._splits

    @property
    def keys(self) -> list[str]:
        """The columns that identify a cell."""
        return _keys(len(self.cut()))

    def locate(self, lessons: DataFrame) -> DataFrame:
        """Add the cell `keys` to each lesson, dropping lessons with a null student or timestamp."""
        df = lessons.where("student_id IS NOT NULL AND booking_ts IS NOT NULL")
        df = df.withColumn("_cell_0", time_bucket("booking_ts", CELL_DAYS))
        for level, split_cells in enumerate(self.cut()):
            df = _with_next_level_cell(
                df, split_cells, level, _subcell_index("booking_ts")
            )
        return df

    def cover(self, cycles: DataFrame) -> DataFrame:
        """Explode each non-empty cycle that has a student to the `keys` of every cell it overlaps."""
        bounds = ("cycle_start_ts", "cycle_end_ts")
        df = cycles.where("student_id IS NOT NULL AND cycle_start_ts < cycle_end_ts")
        df = df.withColumn(
            "_cell_0",
            _explode_range(*(time_bucket(bound, CELL_DAYS) for bound in bounds)),
        )
        for level, split_cells in enumerate(self.cut()):
            df = _with_next_level_cell(
                df, split_cells, level, _explode_range(*map(_subcell_index, bounds))
            )
        return df

    def hot_cells(self, lessons: DataFrame) -> DataFrame | None:
        """Find the cells in which lessons are still skewed, for example by duplicate bookings."""
        return find_hot_keys(lessons, self.keys, self.locate)

    def join(
        self,
        lessons: DataFrame,
        cycles: DataFrame,
        hot_cells: DataFrame | None,
        how: str = "inner",
    ) -> DataFrame:
        """Join lessons with the same student's cycles that contain their `booking_ts`.

        A cycle includes its start and excludes its end. The lessons' `hot_cells` are salted.
        """
        left, right, keys = salt_join_inputs(
            self.locate(lessons), self.cover(cycles), self.keys, hot_cells
        )
        right_keys = {key: f"_piece_{key}" for key in keys}
        conditions = [f"{key} = {right_key}" for key, right_key in right_keys.items()]
        conditions += ["cycle_start_ts <= booking_ts", "booking_ts < cycle_end_ts"]
        joined = left.join(
            right.withColumnsRenamed(right_keys), expr(" AND ".join(conditions)), how
        )
        return joined.drop(*keys[1:], *right_keys.values())


def _keys(level: int) -> list[str]:
    return ["student_id", *(f"_cell_{n}" for n in range(level + 1))]


def _find_oversized_cells(starts: DataFrame, level: int) -> DataFrame:
    """Return oversized cells with their range of start times and subcell width in microseconds."""
    subcell_count = least(col("start_count") / STARTS_PER_PART, lit(MAX_PARTS))
    return (
        starts.groupBy(*_keys(level))
        .agg(
            count("payment_ts").alias("start_count"),
            F.min("payment_ts").alias("_first"),
            F.max("payment_ts").alias("_last"),
        )
        .where(col("start_count") > MAX_STARTS_PER_CELL)
        .withColumn(
            "_width", floor(micros_between("_first", "_last") / subcell_count) + 1
        )
    )


def _subcell_index(moment: str) -> Column:
    """Return a timestamp's subcell index, clamped to the valid range, or 0 in an unsplit cell."""
    offset = micros_between("_first", f"least(greatest({moment}, _first), _last)")
    width = col("_width")
    return when(width.isNull(), 0).otherwise(call_function("div", offset, width))


def _explode_range(first: Column, last: Column) -> Column:
    return explode(sequence(first, last))


def _with_next_level_cell(
    df: DataFrame,
    split_cells: DataFrame,
    level: int,
    cell_index: Column,
    how: str = "left",
) -> DataFrame:
    """Add the next level's cell column. `cell_index` may reference columns of `split_cells`."""
    join_func = DataFrame.join if is_broadcast(split_cells) else join_salted
    joined = join_func(df, split_cells, _keys(level), how)
    return joined.withColumn(f"_cell_{level + 1}", cell_index).drop(*SPLIT_COLUMNS)
