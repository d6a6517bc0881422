"""Predefined queries that run each operator with its production settings on a directory of tables.

`source_dir` contains `documents.parquet`, `labels.parquet`, `pages.parquet` and
`conversations.parquet`. Vocabulary files are read from `tokenizer_dir`, which defaults to the
TOKENIZER_DIR environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from unspent.llm import quality
from unspent.llm.byte_bpe import encode_documents, read_ranks
from unspent.llm.chat_views import render_participant_views
from unspent.llm.exact_dedup import mark_exact_duplicates
from unspent.llm.license_catalog import bundled_catalog
from unspent.llm.licenses import scan_licenses
from unspent.llm.mixing import MixPlan, round_robin_weights, plan_mix
from unspent.llm.sharding import shard_documents
from unspent.llm.simhash import group_near_duplicates
from unspent.llm.text import encode_utf8
from unspent.llm.token_store import write_token_store
from unspent.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from unspent.sources.scratch import new_scratch_path

STORE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

NUM_SHARDS = 16

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# DuckDB SQL equivalent of `exact_copies`.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       text_sha256
FROM (
    SELECT doc_id,
           length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
WINDOW best_first AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id NULLS LAST)
"""


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `source_dir`."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a data mix with a budget of `MIX_BUDGET` times the word count of `docs`."""
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS), [MIX_BUDGET], MAX_EPOCHS)


def with_bpe_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode each document with byte-level BPE.

    Returns `doc_id`, `n_tokens`, SHA-256 digests of the token ids and decoded bytes, and `ids`.
    """
    ranks = read_ranks(get_vocabulary_path(BPE_RANKS_FILE, tokenizer_dir))
    return encode_documents(docs.select("doc_id", "text"), ranks, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def stored_token_ids(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read them back and return per-document metadata."""
    store = write_token_store(
        read_table(spark, source_dir, "documents"),
        output_dir or new_scratch_path(spark, "token-store"),
        get_vocabulary_path(STORE_TOKENIZER, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    return store.read().select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
        "stored_bytes",
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect known licenses and license notices in each document."""
    return scan_licenses(
        read_table(spark, source_dir, "documents"), bundled_catalog(spark)
    )


def chat_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, with the spans to train on."""
    views = render_participant_views(read_table(spark, source_dir, "conversations"))
    return views.withColumn("n_messages", size("messages")).drop("messages")


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and decoded bytes."""
    return with_bpe_digests(
        read_table(spark, source_dir, "documents"), tokenizer_dir
    ).drop("ids")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's statistics and verdict, using fixed rules and rules learned from labels."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    rules = quality.learn_quality_rules(docs, read_table(spark, source_dir, "labels"))
    return quality.apply_quality_rules(docs, rules).drop("text")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    docs = read_table(spark, source_dir, "documents")
    allocations = plan_production_mix(docs).allot(docs, MIX_BUDGET)
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return shard_documents(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        crc32(encode_utf8("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        # Only purely key-based sharding can predict a row's assignment after a shard is added.
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return mark_exact_duplicates(read_table(spark, source_dir, "documents"), ["doc_id"])


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to a model trained on their verdicts."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).drop("url")
