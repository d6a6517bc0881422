"""Test exact deduplication against reference SQL and hand-written duplicate groups."""

import duckdb
import pytest
from pyspark.sql.functions import col, expr, sha2

from tests.comparison import assert_tables_equal
from tests.llm.corpus import to_sorted_tuples, frame, with_conflicting_columns
from unspent.llm import queries
from unspent.llm.exact_dedup import (
    drop_exact_duplicates,
    flag_duplicate_candidates,
    mark_exact_duplicates,
)

ROWS = [
    *[(5, "ab c"), (4, "a b\tc"), (3, "a\nb\x0bc"), (6, "AB C")],
    *[(7, None), (8, ""), (9, " ")],
    *[(10, "twice"), (10, "twice")],
    *[(None, "no id"), (11, "no id"), (None, "alone")],
    (12, "a\u00a0bc"),
]


def test_query_matches_reference_sql(spark, corpus_source):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_source}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_tables_equal(queries.exact_copies(spark, corpus_source), expected)


def test_keeps_one_row_per_group_by_longest_text_then_lowest_id(spark):
    marked = mark_exact_duplicates(frame(spark, ROWS)).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert to_sorted_tuples(marked) == to_sorted_tuples(
        [
            *[(3, 3, 3, True), (4, 3, 3, False), (5, 3, 3, False), (6, 6, 1, True)],
            *[(7, 9, 3, False), (8, 9, 3, False), (9, 9, 3, True)],
            *[(10, 10, 2, True), (10, 10, 2, False)],
            *[(None, 11, 2, False), (11, 11, 2, True), (None, None, 1, True)],
            (12, 12, 1, True),
        ]
    )


@pytest.mark.parametrize("filter_bytes, most_false_alarms", [(2**20, 0.01), (1, 0.9)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, filter_bytes, most_false_alarms
):
    text = expr(
        "string(CASE WHEN id < 10000 THEN -1 WHEN id < 11000 THEN id div 2 ELSE id END)"
    )
    df = spark.range(30_000, numPartitions=5).withColumn("digest", sha2(text, 256))
    flagged = flag_duplicate_candidates(df, "digest", filter_bytes)
    rates = dict(
        flagged.groupBy(col("id") < 11_000).agg(expr("avg(int(suspect))")).collect()
    )
    assert rates[True] == 1
    assert rates[False] <= most_false_alarms


def test_overwrites_output_columns_and_preserves_other_columns(spark):
    docs = with_conflicting_columns(frame(spark, [(1, "a"), (2, "a")]))
    marked = mark_exact_duplicates(docs).orderBy("doc_id").collect()
    assert [(row.kept, row.row_no, row["a.b"]) for row in marked] == [
        (True, "mine", "mine"),
        (False, "mine", "mine"),
    ]
    assert to_sorted_tuples(drop_exact_duplicates(docs)) == to_sorted_tuples(
        docs.where("doc_id = 1")
    )


def test_empty_input_returns_no_groups(spark):
    assert mark_exact_duplicates(frame(spark, [])).collect() == []


def test_duplicate_flags_without_text_do_not_rescan_documents(spark, corpus_source):
    marked = queries.exact_copies(spark, corpus_source)
    assert marked.inputFiles()
    assert not any(corpus_source in file for file in marked.inputFiles())
