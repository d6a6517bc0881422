"""Test that Bloom filters have no false negatives, obey size limits and scale with duplicates."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, length

from unspent.llm.bloom import BloomFilter


def get_positive_rate(bloom, df):
    return bloom.flag(df).agg(expr("avg(int(suspect))")).first()[0]


def get_bitmap_bytes(bloom):
    return bloom.bitmaps.agg(F.sum(length("bitmap"))).first()[0]


def test_single_block_handles_more_rows_than_bits_when_duplicates_are_rare(spark):
    df = spark.range(100_000).selectExpr("id", "IF(id < 1000, id div 2, id) AS key")
    bloom = BloomFilter.of_repeats(df, "key")
    assert get_bitmap_bytes(bloom) == 4_096
    assert get_positive_rate(bloom, df.where("id < 1000")) == 1
    assert get_positive_rate(bloom, df.where("id >= 1000")) <= 1 / 400


@pytest.mark.parametrize("build", [BloomFilter.of_keys, BloomFilter.of_repeats])
def test_saturated_filter_respects_max_bytes_without_false_negatives(spark, build):
    df = spark.range(60_000).selectExpr("nullif(id div 2, 7) AS key")
    bloom = build(df, "key", max_bytes=10_000)
    assert get_bitmap_bytes(bloom) == 8_192
    assert get_positive_rate(bloom, df) == 1


def test_false_positive_rate_is_low_and_zero_for_empty_filter(spark):
    keys = spark.range(5_000)
    absent_keys = spark.range(5_000, 55_000)
    assert get_positive_rate(BloomFilter.of_keys(keys, "id"), absent_keys) <= 1 / 400
    assert get_positive_rate(BloomFilter.of_keys(keys.limit(0), "id"), absent_keys) == 0
