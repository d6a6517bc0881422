"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

1. Fingerprints are deduplicated, so any number of exact duplicates is searched only once.
2. With the bits divided into `radius` + 1 blocks, fingerprints within the radius match on at least
   one block. Matching fingerprints form a bucket, and oversized buckets are split recursively on
   their remaining bits. This bounds bucket size without losing edges. Singleton buckets are dropped.
3. Buckets are packed into shards with one BK-tree each, and a fingerprint probes only the trees for
   its own buckets. Tasks emit a spanning forest of their matches instead of every pair.
4. The edges are resolved into connected components.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    coalesce,
    col,
    expr,
    first,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from unspent.llm.bk_tree import BkTree
from unspent.llm.bloom import BloomFilter
from unspent.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    contract,
    build_star_edges,
)
from unspent.llm.frames import (
    salted_join,
    with_row_id,
    pack_columns,
    unpack_columns,
    with_group_aggregates,
)
from unspent.llm.text import encode_utf8
from unspent.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42

# Buckets with more fingerprints than this are split. Shards average about `SHARD_NODES` nodes.
MAX_BUCKET = 4_096
SHARD_NODES = 1_024
# Trees use 16 bytes per node. Above this total, each tree is searched in the task that builds it.
MAX_BROADCAST_NODES = 1_000_000

# Batch sizes within a task.
SHINGLE_BATCH_SIZE = 65_536
PROBES_AT_ONCE = 512


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer, or 0 if it is null or has no words.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates.
    ASCII letters are lowercased first. A text with too few words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(data.as_py(), shingle_words) for data in texts],
            pa.int64(),
        )

    return compute_fingerprints(encode_utf8(text))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    Documents are connected if their fingerprints are within Hamming distance `radius`, and
    `component_id` is the minimum `doc_id` in the connected component. Texts without words are
    matched like any others. Rows with a null `doc_id` are included, but `component_id` is null only
    if every id in the component is null.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    with_roots = _with_component_root(with_row_id(fingerprints), radius)
    components = with_group_aggregates(
        with_roots, ["root"], "row_no", component_id=(F.min, col("doc_id"))
    )
    return components.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `group_near_duplicates`.

    The row with the lowest `doc_id` (nulls last) is kept, with ties broken by the lowest text hash.
    A Bloom filter of group members lets documents with no near-duplicate skip the shuffle.
    """
    packed = pack_columns(
        docs, identity=struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    fingerprints = packed.select(
        "identity", simhash("row.text", shingle_words).alias("fingerprint")
    )
    grouped = with_group_aggregates(
        _with_component_root(with_row_id(fingerprints), radius),
        ["root"],
        "row_no",
        best=(F.min, struct(isnull("identity.doc_id"), "identity")),
        members=(F.sum, lit(1)),
    )
    is_canonical = expr("identity = best.identity AS stays")
    duplicate_keys = materialize(
        grouped.where("members > 1").select("identity", is_canonical).distinct()
    )
    packed = BloomFilter.of_keys(duplicate_keys, "identity").flag(packed)
    # Unlike a join, groupBy combines duplicate rows map-side, which avoids skew on `identity`.
    deduplicated = (
        packed.where("suspect")
        .unionByName(duplicate_keys, allowMissingColumns=True)
        .groupBy("identity")
        .agg(
            first("row", ignorenulls=True).alias("row"),
            bool_and("stays").alias("stays"),
        )
        .where("stays IS NOT FALSE")
    )
    return unpack_columns(packed.where("NOT suspect")).union(
        unpack_columns(deduplicated)
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return `EDGES_SCHEMA` edges connecting all fingerprints within `radius` bits, and no others."""
    if not 0 <= radius <= math.log2(MAX_BUCKET):
        raise ValueError(
            f"the radius must be from 0 to {int(math.log2(MAX_BUCKET))} bits"
        )
    members = _bucket_members(fingerprints.select("fingerprint").distinct(), radius)
    num_nodes = members.count()
    shard = pmod(xxhash64("mask", "bits"), max(1, num_nodes // SHARD_NODES))
    probes = members.select(shard.alias("shard"), "fingerprint")
    if num_nodes <= MAX_BROADCAST_NODES:
        return _search_broadcast_trees(probes, radius)

    def build_and_search(shard_table: pa.Table) -> pa.Table:
        shard_fingerprints = shard_table["fingerprint"].to_numpy()
        return _search_tree(
            BkTree.build(shard_fingerprints), shard_fingerprints, radius
        )

    return probes.groupBy("shard").applyInArrow(build_and_search, EDGES_SCHEMA)


def _compute_fingerprint(data: bytes, shingle_words: int) -> int:
    # On bytes, `lower` and `split` only recognize ASCII letters and whitespace.
    words = data.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def _with_component_root(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Add `root`, the minimum fingerprint in each row's connected component."""
    roots = connected_components(find_hamming_edges(fingerprints, radius)).toDF(
        "fingerprint", "root"
    )
    with_roots = salted_join(fingerprints, roots, ["fingerprint"], "row_no", "left")
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _bucket_members(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Bucket fingerprints by (`mask`, `bits`) and return members of buckets sized 2 to `MAX_BUCKET`."""
    levels = []
    to_split, masks = distinct_fingerprints.withColumn("mask", lit(0).cast("long")), [0]
    while masks:
        map_entries = ", ".join(
            f"{mask}L, array({', '.join(f'{child_mask}L' for child_mask in _expand_mask(mask, radius))})"
            for mask in masks
        )
        members = to_split.select(
            "fingerprint", expr(f"explode(map({map_entries})[mask]) AS mask")
        )
        members = members.withColumn("bits", expr("fingerprint & mask"))
        with_sizes = with_group_aggregates(
            members, ["mask", "bits"], "fingerprint", size=(F.sum, lit(1))
        )
        candidates = materialize(with_sizes.where("size > 1"))
        levels.append(candidates.where(col("size") <= MAX_BUCKET))
        to_split = candidates.where(col("size") > MAX_BUCKET)
        masks = [row.mask for row in to_split.select("mask").distinct().collect()]
    return reduce(DataFrame.union, levels)


def _expand_mask(mask: int, radius: int) -> list[int]:
    """Return `radius` + 1 signed masks, each extending `mask` with one block of its unset bits."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if not mask >> bit & 1
    ]
    return [mask + sum(unset_bits[block :: radius + 1]) for block in range(radius + 1)]


def _search_broadcast_trees(probes: DataFrame, radius: int) -> DataFrame:
    def build_tree(shard_table: pa.Table) -> pa.Table:
        nodes, edges = BkTree.build(shard_table["fingerprint"].to_numpy())
        shard = shard_table["shard"][:1]
        return pa.table(
            {"shard": shard, "nodes": [nodes.tobytes()], "edges": [edges.tobytes()]}
        )

    serialized_trees = probes.groupBy("shard").applyInArrow(
        build_tree, "shard long, nodes binary, edges binary"
    )
    broadcast_trees = probes.sparkSession.sparkContext.broadcast(
        {shard: buffers for shard, *buffers in serialized_trees.collect()}
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, offsets = np.unique(batch["shard"].to_numpy(), return_index=True)
            for shard, shard_probes in zip(
                shards, np.split(batch["fingerprint"].to_numpy(), offsets[1:])
            ):
                tree = BkTree(
                    *(
                        np.frombuffer(buffer, np.int64)
                        for buffer in broadcast_trees.value[shard]
                    )
                )
                yield from _search_tree(tree, shard_probes, radius).to_batches()

    return probes.sortWithinPartitions("shard").mapInArrow(search_batches, EDGES_SCHEMA)


def _search_tree(tree: BkTree, probes: np.ndarray, radius: int) -> pa.Table:
    batches = np.array_split(probes, math.ceil(len(probes) / PROBES_AT_ONCE))
    return contract(
        pa.concat_tables(
            build_star_edges(*tree.within(batch, radius)) for batch in batches
        )
    )
