"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass counts the documents that hit each cell of a Bloom filter and keeps the cells hit at
least twice. In the second pass, a document with any cell outside that set is guaranteed unique and
skips the shuffle. Only the remaining candidates are shuffled and compared by SHA-256. The filter
broadcast between the passes scales with the number of duplicated texts, not with the corpus size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
)

from unspent.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from unspent.llm.frames import (
    with_row_id,
    source_partition_id,
    pack_columns,
    unpack_columns,
    with_group_aggregates,
)
from unspent.llm.text import WHITESPACE_PATTERN, empty_if_null
from unspent.sources.scratch import materialize


def mark_exact_duplicates(
    docs: DataFrame,
    columns: Sequence[str] = ("*",),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the `columns` of every row, plus `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are duplicates if they are identical ignoring ASCII whitespace, so null, empty and blank
    texts form one group. Each group keeps the row with the most characters, breaking ties by the
    smallest `doc_id`, nulls last. Identical rows are all counted, but only one can be `kept`.
    The filter is broadcast, and never takes more than `max_filter_bytes` or one 4 KB block.
    """
    marked = _mark_duplicates(docs, columns, max_filter_bytes)
    return unpack_columns(marked, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` marks as `kept`, unchanged."""
    return unpack_columns(
        _mark_duplicates(docs, ("*",), max_filter_bytes).where("kept")
    )


def flag_duplicate_candidates(
    df: DataFrame, digest_col: str, max_filter_bytes: int
) -> DataFrame:
    """Add `suspect`, true for every row with a duplicate digest and for a few false positives."""
    return BloomFilter.of_repeats(df, digest_col, max_filter_bytes).flag(df)


def _mark_duplicates(
    docs: DataFrame, columns: Sequence[str], max_filter_bytes: int
) -> DataFrame:
    text = empty_if_null("text")
    digest = sha2(regexp_replace(text, WHITESPACE_PATTERN, ""), 256)
    df = pack_columns(
        docs, columns, doc_id=col("doc_id"), chars=length(text), text_sha256=digest
    )
    if "text" not in map(str.lower, df.select("row.*").columns):
        # Rows without the text are narrow, so materialize them to avoid rehashing in each pass.
        df = materialize(df)
    df = flag_duplicate_candidates(df, "text_sha256", max_filter_bytes)
    unique_docs = df.where("NOT suspect").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    sort_key = struct(-col("chars"), isnull("doc_id"), "doc_id", "row_no")
    candidates = with_group_aggregates(
        with_row_id(df.where("suspect")),
        ["text_sha256"],
        source_partition_id(),
        best=(F.min, sort_key),
        group_size=(F.sum, lit(1)),
    ).withColumns({"keep_id": col("best.doc_id"), "kept": expr("row_no = best.row_no")})
    return unique_docs.unionByName(candidates.drop("best", "row_no"))
