"""Weighted source mixing by hash-based sampling, using only DataFrame functions.

Each source reaches its target through full epochs plus the documents whose hash is below a
threshold. The threshold comes from a histogram of word counts by hash bucket, in which only the
boundary bucket is refined further. The documents themselves are neither sorted nor shuffled. All
budgets use the same hashes, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from unspent.llm.frames import LookupTable, pack_columns, unpack_columns
from unspent.llm.text import WORD_PATTERN, count_matches
from unspent.sources.scratch import materialize

# Each histogram pass resolves ten bits of the hash threshold, so at most six passes are needed.
HASH_BITS = 60
BUCKET_BITS = 10


def weights_by_source(weights: Mapping[str | None, float], others: float = 0) -> Column:
    """Assign weights by source name, defaulting to `others` for unlisted sources."""
    weight = when(lit(False), 0.0)
    for source, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(source), float(value))
    return weight.otherwise(float(others))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources, ordered by code point with nulls last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), position % len(weights))


class MixPlan(NamedTuple):
    """A sampling plan for one or more budgets.

    `cuts` holds `source_size`, `target`, full `passes` and hash `threshold` per source and budget.
    """

    cuts: LookupTable
    budgets: tuple[float, ...]
    seed: int

    def allot(self, docs: DataFrame, budget: float) -> DataFrame:
        """Add `size`, `source_size`, `target`, `taken` and `copies` to every row."""
        allocated = self._with_copies(docs, budget).withColumn(
            "taken", expr("size * copies")
        )
        return unpack_columns(
            allocated, "size", "source_size", "target", "taken", "copies"
        )

    def mix(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return each row, unchanged, as many times as it is sampled for `budget`."""
        repeats = explode(array_repeat(lit(0), col("copies")))
        return unpack_columns(
            self._with_copies(docs, budget).withColumn("repeat", repeats)
        )

    def _with_copies(self, docs: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(f"the plan has the budgets {self.budgets}, not {budget}")
        budget_filter = col("budget") == float(budget)
        df = self.cuts.join(
            _with_hash_and_size(docs, self.seed),
            ["source"],
            "hash",
            where=budget_filter,
        )
        return df.withColumn("copies", expr("int(passes) + int(hash < threshold)"))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 2.0,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix of `docs` per budget, where a budget is a multiple of the total word count.

    `weight` is an expression over one row per source, with `source` and `source_size`. Each budget
    is allocated by weight. Sources are capped at `max_epochs` epochs, and the excess is
    redistributed to the others. Each source ends up within half a document of its target.

    Null is treated as a regular source. Sources with no words or no positive weight contribute
    nothing. A null text has no words. Rows with equal `doc_id` and `text` are sampled together.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 0:
        raise ValueError(
            "give at least one budget; budgets and max_epochs cannot be negative"
        )
    doc_sizes = materialize(
        _with_hash_and_size(docs, seed).select("source", "hash", "size")
    )
    target_words = F.round("target").cast("long")
    thresholds = LookupTable(
        _allocate_budgets(doc_sizes, weight, budgets, max_epochs).withColumns(
            {
                "passes": call_function(
                    "div", target_words, greatest("source_size", lit(1))
                ),
                "missing": target_words % greatest("source_size", lit(1)),
                "prefix": lit(0).cast("long"),
                "threshold": lit(0).cast("long"),
            }
        )
    )
    for unresolved_bits in range(HASH_BITS, 0, -BUCKET_BITS):
        if thresholds.facts.where("missing > 0").isEmpty():
            break
        resolved = thresholds.facts.where("missing = 0")
        thresholds = LookupTable(
            resolved.unionByName(
                _refine_thresholds(doc_sizes, thresholds, unresolved_bits)
            )
        )
    return MixPlan(thresholds, tuple(budgets), seed)


def _with_hash_and_size(docs: DataFrame, seed: int) -> DataFrame:
    return pack_columns(
        docs,
        source=col("source"),
        hash=shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - HASH_BITS),
        size=count_matches("text", WORD_PATTERN),
    )


def _allocate_budgets(
    doc_sizes: DataFrame, weight: Column, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Allocate each budget by water-filling. The windows process only one row per source.

    Sources reach their caps in order of cap / weight. Assuming the first k are capped gives a level
    (words per unit of weight) for the rest, and the true level is the maximum over all k.
    """
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("cap", col("source_size") * float(max_epochs))
        .withColumn(
            "budget", explode(lit(sorted({float(budget) for budget in budgets})))
        )
    )
    budget_window = Window.partitionBy("budget")
    running_window = budget_window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    capped_words = F.sum("cap").over(running_window) - col("cap")
    uncapped_weight = (
        F.sum("weight").over(budget_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    remaining_words = (
        col("budget") * F.sum("source_size").over(budget_window) - capped_words
    )
    level = when(
        col("weight") > 0, try_divide(remaining_words, uncapped_weight)
    ).otherwise(0.0)
    target = least("cap", col("weight") * F.max("level").over(budget_window))
    return sources.withColumn("level", level).select(
        "source", "budget", "source_size", target.alias("target")
    )


def _refine_thresholds(
    doc_sizes: DataFrame, thresholds: LookupTable, unresolved_bits: int
) -> DataFrame:
    """Resolve the next `BUCKET_BITS` bits of each threshold whose source still has words `missing`.

    `prefix` holds a threshold's resolved high bits, which identify its boundary bucket. Once that
    bucket holds a single hash, it is included if that brings the source closer to its target.
    """
    shift = unresolved_bits - BUCKET_BITS
    df = doc_sizes.where("size > 0").withColumn(
        "prefix", shiftright("hash", unresolved_bits)
    )
    boundary_docs = thresholds.join(
        df, ["source", "prefix"], "hash", where=col("missing") > 0
    )
    plan_cols = ["source", "budget", "source_size", "target", "passes"]
    histogram = boundary_docs.groupBy(
        *plan_cols, "missing", shiftright("hash", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    return (
        histogram.withColumn(
            "missing", col("missing") - cumulative_words + col("words")
        )
        .where("missing BETWEEN 1 AND words")
        .select(
            *plan_cols,
            expr("IF(low = high, 0, missing) AS missing"),
            col("bucket").alias("prefix"),
            expr("IF(2 * missing >= words, high + 1, low) AS threshold"),
        )
    )
