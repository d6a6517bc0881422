"""Size-bounded blocked Bloom filters, built and probed using only DataFrame functions.

A filter identifies the few rows that need a shuffle so the rest can skip it. All bits for a key
fall in one block, so a probe is a single broadcast join.

During the build, only set bits are stored, as rows distributed across the cluster, so the filter
can be very sparse regardless of table size. Before the broadcast it is folded to a size that fits
its set bits by dropping the high bits of each block index. Folding adds no false negatives.
"""

import math
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    explode,
    getbit,
    lit,
    shiftright,
    substring,
    xxhash64,
)

from unspent.sources.scratch import materialize

# Matches the size of a Spark bitmap.
BITS_PER_BLOCK = 32_768
NUM_HASHES = 3
# Before folding, random bit collisions occur at most once per 50 rows.
BITS_PER_ROW = 256
# After folding, the false positive rate is at most 1 in 400.
BITS_PER_SET_BIT = 8
# Enough for 89 million keys. Beyond that, false positives rise but there are no false negatives.
MAX_FILTER_BYTES = 256 * 2**20


class BloomFilter(NamedTuple):
    """Bloom filter on the column `key`, with materialized `bitmaps` for its non-empty `blocks`.

    The bitmaps are limited to the build's `max_bytes` or one 4 KB block, whichever is larger.
    """

    key: str
    blocks: int
    bitmaps: DataFrame

    @classmethod
    def of_keys(
        cls, df: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BloomFilter":
        """Build a filter containing every value of `key`, including null."""
        num_blocks = _capped_block_count(NUM_HASHES * df.count(), max_bytes)
        return cls(
            key, num_blocks, _build_bitmaps(_explode_bit_positions(df, key, num_blocks))
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: str, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BloomFilter":
        """Build a filter containing every duplicate key, from the bits set by two or more rows."""
        bits = _explode_bit_positions(
            df, key, _required_block_count(BITS_PER_ROW * df.count())
        )
        collisions = materialize(
            bits.groupBy("block", "cell").count().where("count > 1")
        )
        num_blocks = _capped_block_count(collisions.count(), max_bytes)
        return cls(
            key,
            num_blocks,
            _build_bitmaps(collisions.withColumn("block", col("block") % num_blocks)),
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add `suspect`, which is true for all keys in the filter and for a few false positives."""
        probes = df.withColumn("block", _block_index(self.key, self.blocks))
        joined = probes.join(broadcast(self.bitmaps), "block", "left")
        is_match = reduce(
            and_, (_is_bit_set(col("bitmap"), pos) for pos in _bit_positions(self.key))
        )
        return joined.withColumn("suspect", coalesce(is_match, lit(False))).drop(
            "block", "bitmap"
        )


def _required_block_count(num_bits: int) -> int:
    """Return the smallest power-of-two block count that holds `num_bits` bits."""
    return 2 ** math.ceil(math.log2(max(1, num_bits / BITS_PER_BLOCK)))


def _capped_block_count(num_set_bits: int, max_bytes: int) -> int:
    max_blocks = 2 ** math.floor(math.log2(max(1, 8 * max_bytes / BITS_PER_BLOCK)))
    return min(_required_block_count(BITS_PER_SET_BIT * num_set_bits), max_blocks)


def _block_index(key: str, num_blocks: int) -> Column:
    return xxhash64(key).bitwiseAND(num_blocks - 1)


def _bit_positions(key: str) -> list[Column]:
    return [
        xxhash64(key, lit(n)).bitwiseAND(BITS_PER_BLOCK - 1) for n in range(NUM_HASHES)
    ]


def _explode_bit_positions(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    pos = explode(array_distinct(array(*_bit_positions(key))))
    return df.select(_block_index(key, num_blocks).alias("block"), pos.alias("cell"))


def _build_bitmaps(bits: DataFrame) -> DataFrame:
    # Repartition first, or every task would shuffle a full bitmap for every block.
    by_block = bits.repartition("block").groupBy("block")
    return materialize(by_block.agg(bitmap_construct_agg("cell").alias("bitmap")))


def _is_bit_set(bitmap: Column, pos: Column) -> Column:
    byte = substring(bitmap, shiftright(pos, 3).cast("int") + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (pos % 8).cast("int")) == 1
