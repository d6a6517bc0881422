"""Split documents into shards of roughly equal byte size using histogram sort.

See Solomonik and Kalé, "Highly Scalable Parallel Sorting" (2010). Each round computes exact byte
counts between candidate splitters across all partitions, then refines the probes around any
splitter still outside its tolerance. The rounds read only keys and sizes. The documents are
shuffled once, at the end.

Additional splitters divide a large shard into several partitions (pieces), so no task holds the
whole shard. The histograms also count rows, which determines each partition's first slot.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    floor,
    length,
    lit,
    lpad,
    xxhash64,
)

from unspent.llm.frames import with_row_id, pack_columns, unpack_columns
from unspent.llm.text import encode_utf8
from unspent.sources.scratch import materialize

# At this limit, partitions grow in size instead. This bounds the probes to broadcast and count.
MAX_PARTITIONS = 65_536
PROBES_PER_SPLITTER = 16
# Splitters within a shard only balance tasks, so they may be off by this fraction of a partition.
PARTITION_TOLERANCE = 0.25


class Splitters(NamedTuple):
    """The start `keys` of all partitions except the first, and the row offset of each partition."""

    keys: list[int]
    rows_before: list[int]
    pieces_per_shard: int
    # Whether duplicate keys prevented a splitter from meeting its tolerance.
    blocked_by_ties: bool


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    order_by: Column | None = None,
    tolerance: float = 0.002,
    piece_bytes: int | None = None,
) -> DataFrame:
    """Add `size`, `shard` and `slot` columns and return the rows ordered by shard and slot.

    Rows are sorted by the integer column `order_by`, then by `doc_id`, nulls last. The default is a
    hash of the text, which randomizes the corpus order but keeps identical texts adjacent. `size`
    is the text's UTF-8 byte length plus 1 (1 for null). Slots are consecutive from 0 in each shard.

    A shard deviates from the mean size by at most `tolerance` times the mean or the size of the
    largest document, whichever is greater. Small inputs may leave shards empty. Ties and duplicate
    rows are all kept, and are split across shards where needed for balance.

    Each task sorts about `piece_bytes`, which defaults to the session's advisory partition size.
    """
    if not 1 <= num_shards <= MAX_PARTITIONS:
        raise ValueError(f"there must be from 1 to {MAX_PARTITIONS} shards")
    piece_bytes = piece_bytes or _get_advisory_partition_bytes(docs.sparkSession)
    order_by = xxhash64(encode_utf8("text")) if order_by is None else order_by
    packed = pack_columns(
        docs,
        size=length(encode_utf8("text")).cast("long") + 1,
        order=_to_sortable_hex(order_by),
    )
    packed = packed.withColumn(
        "key", concat("order", _to_sortable_hex(col("row.doc_id")))
    )
    splitters = find_splitters(packed, num_shards, tolerance, piece_bytes)
    if splitters.blocked_by_ties:
        packed = with_row_id(packed).withColumn(
            "key", concat("order", _to_sortable_hex(col("row_no")))
        )
        splitters = find_splitters(packed, num_shards, tolerance, piece_bytes)

    pieces_per_shard = splitters.pieces_per_shard
    row_offsets = splitters.rows_before
    first_slots = [
        offset - row_offsets[i - i % pieces_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    assigned = _with_range_values(
        packed, splitters.keys, piece=range(len(row_offsets)), first_slot=first_slots
    )
    assigned = assigned.withColumn("piece", col("piece").cast("int"))
    row_number = F.row_number().over(Window.partitionBy("piece").orderBy("key"))
    sharded = assigned.repartitionById(len(row_offsets), "piece").withColumns(
        {
            "shard": floor(col("piece") / pieces_per_shard).cast("int"),
            "slot": col("first_slot") + row_number - 1,
        }
    )
    return unpack_columns(sharded, "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order gives slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    df: DataFrame, num_shards: int, tolerance: float, piece_bytes: int
) -> Splitters:
    """Refine probes over `key` (32 hex digits) until every splitter is within tolerance.

    Refinement also stops for a splitter whose target falls within the rows of a single key. Each
    round narrows the key range around a target at least 16x, so hashed keys converge in about three
    rounds.
    """
    key_sizes = materialize(df.select("key", "size"))
    histogram = _compute_histogram(key_sizes, [])
    total_bytes = sum(bucket.size for bucket in histogram)
    if not total_bytes:
        return Splitters([], [0], 1, False)
    pieces_per_shard = min(
        math.ceil(total_bytes / num_shards / piece_bytes), MAX_PARTITIONS // num_shards
    )
    piece_size = total_bytes / (num_shards * pieces_per_shard)
    while True:
        byte_offsets = list(
            accumulate((bucket.size for bucket in histogram), initial=0)
        )
        row_offsets = list(accumulate((bucket.rows for bucket in histogram), initial=0))
        split_indices, probes, refined_probes, blocked_by_ties = [], set(), set(), False
        for piece in range(1, num_shards * pieces_per_shard):
            target_offset = piece * piece_size
            bucket_idx = bisect_right(byte_offsets, target_offset) - 1
            split_idx = min(
                bucket_idx,
                bucket_idx + 1,
                key=lambda i: abs(byte_offsets[i] - target_offset),
            )
            split_indices.append(split_idx)
            low, high = histogram[bucket_idx].low, histogram[bucket_idx].high
            probes |= {low, high + 1}
            split_tolerance = (
                PARTITION_TOLERANCE
                if piece % pieces_per_shard
                else tolerance * pieces_per_shard / 2
            )
            if (
                abs(byte_offsets[split_idx] - target_offset)
                <= split_tolerance * piece_size
            ):
                continue
            if low == high:
                blocked_by_ties |= histogram[bucket_idx].rows > 1
            else:
                steps = range(PROBES_PER_SPLITTER)
                refined_probes |= {
                    high - (high - low) * step // PROBES_PER_SPLITTER for step in steps
                }
        if not refined_probes:
            start_keys = [*(bucket.low for bucket in histogram), histogram[-1].high + 1]
            keys = [start_keys[i] for i in split_indices]
            return Splitters(
                keys,
                [0, *(row_offsets[i] for i in split_indices)],
                pieces_per_shard,
                blocked_by_ties,
            )
        histogram = _compute_histogram(key_sizes, sorted(probes | refined_probes))


class _Range(NamedTuple):
    low: int
    high: int
    size: int
    rows: int


def _compute_histogram(key_sizes: DataFrame, probes: Sequence[int]) -> list[_Range]:
    """Return the min key, max key, bytes and row count of each non-empty range between probes."""
    bucketed = _with_range_values(key_sizes, probes, range=range(len(probes) + 1))
    range_stats = bucketed.groupBy("range").agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    )
    return sorted(
        _Range(int(low, 16), int(high, 16), size, row_count)
        for _, low, high, size, row_count in range_stats.collect()
    )


def _with_range_values(
    df: DataFrame, bounds: Sequence[int], **values: Sequence[int]
) -> DataFrame:
    """Add a column for each of `values`, indexed by the range of `bounds` that contains `key`."""
    # Encode a bound above the maximum possible key as "G" so it sorts after all hex digits.
    hex_bounds = np.array(
        [f"{bound:032X}" if bound < 2**128 else "G" for bound in bounds], "S32"
    )
    columns = [np.array(column, np.int64) for column in values.values()]
    broadcast_lookup = df.sparkSession.sparkContext.broadcast((hex_bounds, columns))
    names = list(values)

    @arrow_udf(", ".join(f"{name} long" for name in names))
    def lookup_range_values(keys: pa.Array) -> pa.Array:
        boundaries, value_arrays = broadcast_lookup.value
        indices = np.searchsorted(
            boundaries, keys.to_numpy(zero_copy_only=False).astype("S32"), "right"
        )
        return pa.StructArray.from_arrays(
            [pa.array(array[indices]) for array in value_arrays], names
        )

    return (
        df.withColumn("found", lookup_range_values("key"))
        .select("*", "found.*")
        .drop("found")
    )


def _get_advisory_partition_bytes(spark: SparkSession) -> int:
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    number, unit = re.match(r"\s*(\d+)([kmgt]?)", advisory_size.lower()).groups()
    return int(number) * 1024 ** "bkmgt".index(unit or "b")


def _to_sortable_hex(number: Column) -> Column:
    """Encode a signed integer as 16 order-preserving hex digits, with nulls last."""
    unsigned = coalesce(number.cast("long"), lit(2**63 - 1)).bitwiseXOR(lit(-(2**63)))
    return lpad(F.hex(unsigned), 16, "0")
