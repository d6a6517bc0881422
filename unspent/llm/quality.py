"""Quality filtering with two fixed rules and a decision list learned from labelled documents.

Statistics and rules are row-level DataFrame expressions, so applying them requires no shuffle.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from unspent.llm.decision_list import DecisionList, learn_decision_list
from unspent.llm.frames import pack_columns, unpack_columns
from unspent.llm.text import (
    WORD_PATTERN,
    count_matches,
    let,
    empty_if_null,
    split_words,
)

# The fixed rules reject documents with too few words, or too many words in repeated trigrams.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
NGRAM_SIZE = 3

MAX_EXAMPLES = 20_000

OUTPUT_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Ratio features available to learned rules, as (numerator, denominator) statistics.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "upper_case_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}

POSITION_BITS = 31


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over a whole text, all 0 if it is null or blank.

    `n_dup_lines` counts the lines that contain a word and duplicate an earlier line.
    `n_repeat_words` counts the words in any repeated trigram, including its first occurrence.
    """
    lines = F.filter(
        split(empty_if_null(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_counts(parts: Column) -> Column:
        counts = {
            "n_words": size(parts["words"]),
            "word_chars": length(concat_ws("", parts["words"])),
            "n_symbols": count_matches(parts["marks"], r"[#*$%&|<>]"),
            "n_upper": count_matches(parts["marks"], r"\p{Lu}"),
            "n_digits": count_matches(parts["marks"], r"\p{Nd}"),
            "n_punctuation": count_matches(parts["marks"], r"[\p{P}\p{S}]"),
            "n_lines": size(parts["lines"]),
            "n_dup_lines": size(parts["lines"]) - size(array_distinct(parts["lines"])),
            "n_repeat_words": _count_repeated_ngram_words(parts["words"]),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # Most characters are in none of the four counted classes, so strip them once up front.
    stripped_text = regexp_replace(empty_if_null(text), "[a-z ]+", "")
    parts = struct(
        split_words(text).alias("words"),
        lines.alias("lines"),
        stripped_text.alias("marks"),
    )
    return let(parts, compute_counts)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn which documents to reject from `labels` (`doc_id`, `quality` of 0 or 1).

    Fits on the statistics of up to `max_examples` labelled documents, sampled by lowest ID hash,
    excluding those that the fixed rules already reject. Null labels, null IDs and IDs with
    conflicting labels are ignored. Unless both classes occur, the list rejects nothing.
    """
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .where("lowest = highest")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    rows = (
        _with_statistics(labelled_docs)
        .where("NOT base_failed")
        .withColumns({**_build_features(), "bad": col("row.highest") == 0})
        .orderBy(xxhash64("row.doc_id"), *FEATURES)
        .select("bad", *FEATURES)
        .limit(max_examples)
        .collect()
    )
    examples = {name: np.array([row[name] for row in rows]) for name in FEATURES}
    return learn_decision_list(examples, np.array([row.bad for row in rows], bool))


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `OUTPUT_STATISTICS` columns, `base_failed`, `kept` and `learned_rule` to every row.

    A row is kept unless it fails a fixed rule or matches a learned one, which is then reported in
    `learned_rule`. Null and empty texts have no words and fail. Duplicate rows get the same result.
    """
    return unpack_columns(
        _with_quality_flags(docs, rules),
        *OUTPUT_STATISTICS,
        "base_failed",
        "kept",
        "learned_rule",
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that `apply_quality_rules` marks as `kept`, unchanged."""
    return unpack_columns(_with_quality_flags(docs, rules).where("kept"))


def _with_statistics(docs: DataFrame) -> DataFrame:
    # The generator blocks predicate pushdown, so the statistics are computed only once.
    stats = pack_columns(docs).select("*", inline(array(text_statistics("row.text"))))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return stats.withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)


def _with_quality_flags(docs: DataFrame, rules: DecisionList) -> DataFrame:
    flagged = _with_statistics(docs).withColumn(
        "learned_rule", rules.first_match(_build_features())
    )
    return flagged.withColumn("kept", ~col("base_failed") & isnull("learned_rule"))


def _build_features() -> dict[str, Column]:
    return {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in FEATURES.items()
    }


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    N-grams are first sorted by hash, as plain integers. Only those that share a hash are then
    sorted and compared by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(NGRAM_SIZE)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), POSITION_BITS).bitwiseOR(start)

    def to_ngram_struct(packed: Column) -> Column:
        start = packed.bitwiseAND(2**POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("wording"), start.alias("start")
        )

    def find_duplicates(items: Column, key) -> Column:
        def is_duplicate(sorted_items: Column, item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return let(
            sort_array(items),
            lambda sorted_items: F.filter(
                sorted_items, lambda item, i: is_duplicate(sorted_items, item, i)
            ),
        )

    starts = sequence(lit(0), size(words) - NGRAM_SIZE)
    candidates = find_duplicates(
        transform(starts, pack_hash_and_start), lambda n: shiftright(n, POSITION_BITS)
    )
    duplicates = find_duplicates(
        transform(candidates, to_ngram_struct), lambda ngram: ngram["wording"]
    )
    positions = transform(
        duplicates["start"], lambda i: sequence(i, i + NGRAM_SIZE - 1)
    )
    count = size(array_distinct(flatten(positions)))
    return when(size(words) > NGRAM_SIZE, count).otherwise(0)
