"""Test histogram-sort sharding for sort order, shard balance and contiguous slots."""

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.corpus import to_sorted_tuples, frame, with_conflicting_columns
from unspent.llm import queries
from unspent.llm.sharding import shard_documents, write_shards


def assert_balanced(rows, num_shards, tolerance=0.002):
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row.shard].append(row)
    assert set(by_shard) <= set(range(num_shards))
    mean_size = sum(row.size for row in rows) / num_shards
    max_deviation = max(tolerance * mean_size, *(row.size for row in rows))
    for shard in range(num_shards):
        assert sorted(row.slot for row in by_shard[shard]) == list(
            range(len(by_shard[shard]))
        )
        assert (
            abs(sum(row.size for row in by_shard[shard]) - mean_size) <= max_deviation
        )


def test_query_balances_shard_bytes_and_preserves_all_texts(
    spark, corpus_source, corpus_rows
):
    rows = queries.balanced_shards(spark, corpus_source).collect()
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in corpus_rows}
    assert to_sorted_tuples(
        (*row[:4], row.grown_shard) for row in rows
    ) == to_sorted_tuples(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    )
    assert_balanced(rows, 16)


def test_skewed_keys_are_split_across_tasks_and_written_in_sorted_order(
    spark, tmp_path
):
    docs = spark.range(9_000, numPartitions=5).selectExpr(
        "id AS doc_id",
        "repeat('é', int(id % 40)) AS text",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN (id - 4000) * id * id END AS rank",
    )
    sharded = shard_documents(docs, 4, col("rank"), piece_bytes=25_000)
    rows = sharded.collect()
    assert_balanced(rows, 4)
    assert rows == sorted(rows, key=lambda row: (row.shard, row.slot))
    assert rows == sorted(
        rows, key=lambda row: (row.rank is None, row.rank, row.doc_id)
    )
    partition_sizes = sharded.groupBy(spark_partition_id()).agg(F.sum("size")).collect()
    assert max(size for _, size in partition_sizes) <= 1.5 * 25_000

    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == [row.slot for row in rows if row.shard == 2]


@pytest.mark.parametrize("doc_id", ["id", "IF(id % 3 = 0, NULL, id)"])
def test_shards_stay_balanced_with_many_duplicate_texts_or_rows(spark, doc_id):
    text_expr = "IF(id % 3 = 0, 'the same text', string(id)) AS text"
    docs = spark.range(6_000, numPartitions=4).selectExpr(
        f"{doc_id} AS doc_id", text_expr
    )
    rows = shard_documents(docs, 16).collect()
    assert to_sorted_tuples(row[:2] for row in rows) == to_sorted_tuples(docs)
    assert_balanced(rows, 16)


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], [(1, ""), (2, "x" * 10**6), (2**63 - 1, "y")]]
)
def test_fewer_rows_than_shards(spark, rows):
    docs = with_conflicting_columns(frame(spark, rows))
    actual = shard_documents(docs, 16, col("doc_id")).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.key) for row in actual
    ) == to_sorted_tuples((*r, "mine") for r in rows)
    if rows:
        assert_balanced(actual, 16)
