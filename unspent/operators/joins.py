"""Equi-joins shared by several jobs, and salting for skewed join keys.

None of them hints a broadcast of either side: both grow with the data, so Spark decides by size.

Adaptive query execution can also split skewed joins, but is not relied on. It detects skew by
compressed size, which is tiny for duplicate rows, and it skips joins with an aggregate on one side.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from unspent.settings import SEGMENT_COLUMNS
from unspent.sources.raw import Tables
from unspent.sources.scratch import materialize_lookup

# Target number of rows per salt value. Each key's row count is estimated from a sample.
ROWS_PER_SALT = 250_000
SAMPLE_FRACTION = 0.001

SALT_COLUMN = "_salt"

# Maximum number of 64-bit words (4 MB) in the Bloom filter built by `bloom_prefilter`.
MAX_FILTER_WORDS = 500_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def bloom_prefilter(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Keep the rows that may match `keys` on all of its columns, without shuffling `rows`.

    Use before an exact join. Only a bounded Bloom filter, sized for about `key_count` keys, is
    broadcast. Exceeding its capacity adds false positives but never drops a match.
    """
    key_hash = xxhash64(*(col(key.name).cast(key.dataType) for key in keys.schema))
    word_index = shiftrightunsigned(key_hash, 12) % min(
        key_count // 2 + 1, MAX_FILTER_WORDS
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), pmod(hash_bits, 64).cast("int"))
        for hash_bits in (key_hash, shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    hashed_rows = rows.withColumns({"_row_word": word_index, "_mask": mask})
    might_contain = expr("_row_word = _word AND (_bits & _mask) = _mask")
    return hashed_rows.join(broadcast(bloom_filter), might_contain, "semi").drop(
        "_row_word", "_mask"
    )


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    add_keys: Callable[[DataFrame], DataFrame] = lambda sample: sample,
) -> DataFrame | None:
    """Return the keys too large for one task with their salt counts, or None if there are none.

    Hot keys are detected in a sample, to which `add_keys` adds any derived key columns.
    Sampling only affects which keys are salted, so it cannot change a join's result.
    """
    salt_count = (
        ceil(count("*") / (SAMPLE_FRACTION * ROWS_PER_SALT)).cast("int").alias("_salts")
    )
    sample = add_keys(rows.sample(SAMPLE_FRACTION, seed=0))
    return materialize_lookup(sample.groupBy(*keys).agg(salt_count).where("_salts > 1"))


def salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    spread: Column | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a join whose `left` side is skewed, and return them with the join keys.

    For each key in `hot_keys`, every `left` row gets one salt and the `right` rows are replicated
    across all salts. The integer column `spread` selects the salt. It defaults to the partition ID,
    which is all that distinguishes duplicate rows and, unlike a random number, is stable on retry.
    """
    if hot_keys is None:
        return left, right, list(keys)
    salt_count = coalesce("_salts", lit(1))
    row_salt = pmod(spark_partition_id() if spread is None else spread, salt_count)
    all_salts = explode(sequence(lit(0), salt_count - 1))
    left = join_null_safe(left, hot_keys, keys, "left").withColumn(
        SALT_COLUMN, row_salt
    )
    right = join_null_safe(right, hot_keys, keys, "left").withColumn(
        SALT_COLUMN, all_salts
    )
    return left.drop("_salts"), right.drop("_salts"), [*keys, SALT_COLUMN]


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    spread: Column | None = None,
) -> DataFrame:
    """Join `rows` with a lookup table that is unique on `key`, which may be a composite key.

    Hot keys to salt are detected by an extra scan of `rows`, or of `like`, a cheaper proxy table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    hot_keys = find_hot_keys(rows if like is None else like, keys)
    rows, lookup, keys = salt_join_inputs(rows, lookup, keys, hot_keys, spread)
    return rows.join(lookup, keys, how).drop(SALT_COLUMN)


def join_by_student(
    cycles: DataFrame,
    student_lookup: DataFrame,
    payments: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join cycles with a lookup table that has one row per student.

    Cycles may be expensive to compute, so hot keys are detected in `payments`, or in any other
    cheap table with one row per payment. Pass None to skip salting when no account is skewed.
    """
    if payments is None:
        return cycles.join(student_lookup, "student_id", how)
    return join_salted(
        cycles, student_lookup, "student_id", how, payments, xxhash64("payment_id")
    )


def filter_payments_by_students(
    payments: DataFrame, students: DataFrame, like: DataFrame
) -> DataFrame:
    """Filter payments to `students` with a null-safe semi join. See `join_salted` for `like`."""
    hot_keys = find_hot_keys(like, ["student_id"])
    join_inputs = salt_join_inputs(
        payments, students, ["student_id"], hot_keys, xxhash64("payment_id")
    )
    return join_null_safe(*join_inputs, "semi").drop(SALT_COLUMN)


def with_segments(cycles: DataFrame, tables: Tables) -> DataFrame:
    """Add the student's segments and `is_known_student`. Unknown students get null segments."""
    segments = tables.students.select(
        "student_id", *SEGMENT_COLUMNS, lit(True).alias("is_known_student")
    )
    joined = join_by_student(cycles, segments, tables.payments, "left")
    return joined.withColumn("is_known_student", col("is_known_student").isNotNull())


def join_known_students(cycles: DataFrame, tables: Tables) -> DataFrame:
    """Add the student's segments and leave out the cycles of unknown students."""
    return join_by_student(
        cycles, tables.students.select("student_id", *SEGMENT_COLUMNS), tables.payments
    )
