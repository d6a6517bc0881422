"""Shared DataFrame helpers for passing through input columns and joining on skewed keys.

In a corpus any key may account for a third of the rows, so these joins salt every key. This is
cheap because a key's lookup rows are replicated only to the salts that actually occur for it. The
`spread` column determines a row's salt. It should vary within a key and must be deterministic
across task retries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from unspent.operators.joins import SALT_COLUMN, join_null_safe
from unspent.sources.scratch import materialize

ROW_STRUCT_COLUMN = "row"
SALTS_PER_PARTITION = 4
MAX_BROADCAST_BYTES = 32 * 2**20


def pack_columns(
    df: DataFrame, columns: Sequence[str] = ("*",), /, **extra_cols: Column
) -> DataFrame:
    """Nest `columns` in the `row` struct and add `extra_cols`, avoiding name collisions."""
    return df.select(
        struct(*columns).alias(ROW_STRUCT_COLUMN),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def unpack_columns(packed: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the packed columns and append `result_cols`, which replace any of the same name."""
    names = [
        name
        for name in packed.schema[ROW_STRUCT_COLUMN].dataType.names
        if name.lower() not in result_cols
    ]
    return packed.select(
        *(col(ROW_STRUCT_COLUMN).getField(name).alias(name) for name in names),
        *result_cols,
    )


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique `row_no` to distinguish duplicate rows, and materialize to keep it stable."""
    return materialize(df.withColumn("row_no", monotonically_increasing_id()))


def source_partition_id() -> Column:
    """Return the ID of the partition in which `with_row_id` assigned the row's `row_no`.

    Used as `spread`, it produces at most one partial aggregate per key and source partition.
    """
    return shiftright("row_no", 33)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread: Column | str,
    **aggregates: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group aggregates to every row, each given as (`F.sum`, `F.min` or `F.max`, value).

    Unlike a window over all rows, this sends a key's task only one partial aggregate per salt.
    """
    df = _with_salt(df, spread)
    key_window = Window.partitionBy(*keys)
    salted_aggregates = df.groupBy(*keys, SALT_COLUMN).agg(
        *(
            agg_fn(agg_fn(value)).over(key_window).alias(name)
            for name, (agg_fn, value) in aggregates.items()
        )
    )
    return join_null_safe(df, salted_aggregates, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted, null-safe join of `df` with a `lookup` of any size with few rows per key."""
    df = _with_salt(df, spread)
    salted_lookup = join_null_safe(
        df.select(*keys, SALT_COLUMN).distinct(), lookup, keys
    )
    return join_null_safe(df, salted_lookup, [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


class LookupTable:
    """A materialized lookup table with few rows per key.

    Uses a broadcast join if its measured size is small enough, and a salted join otherwise.
    """

    def __init__(self, df: DataFrame):
        self.facts = materialize(df)
        size_bytes = self.facts.agg(F.sum(octet_length(to_json(struct("*"))))).first()[
            0
        ]
        self.is_small = (size_bytes or 0) <= MAX_BROADCAST_BYTES

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        spread: Column | str,
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Null-safe join `df` (left) with this table (right, optionally filtered by `where`)."""
        lookup = self.facts if where is None else self.facts.where(where)
        if self.is_small:
            return join_null_safe(df, broadcast(lookup), keys, how)
        return salted_join(df, lookup, keys, spread, how)


def _with_salt(df: DataFrame, spread: Column | str) -> DataFrame:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        SALT_COLUMN, pmod(xxhash64(spread), SALTS_PER_PARTITION * num_partitions)
    )
