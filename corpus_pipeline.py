"""From raw documents to a filtered, deduplicated, mixed and tokenized training corpus.

    spark-submit corpus_pipeline.py <input dir with documents and labels> <new output dir>

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Empty input
produces empty output. Each stage's output is materialized to the shared checkpoint directory
before the next stage reads it, so losing an executor only triggers recomputation within one
stage. The checkpoint directory holds the output of at most two stages at a time.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from unspent.llm.exact_dedup import drop_exact_duplicates
from unspent.llm.quality import drop_low_quality, learn_quality_rules
from unspent.llm.queries import (
    MIX_BUDGET,
    plan_production_mix,
    read_table,
    with_bpe_digests,
)
from unspent.llm.simhash import drop_near_duplicates
from unspent.session import build_session
from unspent.sources.scratch import run_materialized_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the labels.

    Documents with null or empty text are also dropped.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences.

    Keeps the longest document in each group, breaking ties by lowest ID (nulls last).
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each SimHash near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including the null source, meets its target.

    Each input row appears zero, one or two times in the output.
    """
    return plan_production_mix(docs).mix(docs, MIX_BUDGET)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token IDs, with digests of the IDs and their decoded bytes.

    Null text produces no token IDs.
    """
    return with_bpe_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents table in `sf_dir`."""
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return run_materialized_stages(read_table(spark, sf_dir, "documents"), stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="new folder for the tokenized corpus")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.target)
