"""Test source mixing against a brute-force budget allocation."""

from collections import Counter

import pytest
from pyspark.sql.functions import isnull

from tests.llm.corpus import (
    to_sorted_tuples,
    frame,
    with_conflicting_columns,
    split_into_words,
)
from unspent.llm import frames, queries
from unspent.llm.mixing import round_robin_weights, weights_by_source, plan_mix

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_budget_allocation(sizes, weights, budget):
    capped = {}
    while True:
        remaining = budget - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.fixture
def skewed(spark):
    """Generate documents of one to nine words, with half in one source and a few in a rare one."""
    return spark.range(12_000, numPartitions=4).selectExpr(
        "id AS doc_id",
        "repeat('word ', int(id % 9 + 1)) AS text",
        "CASE WHEN id % 2 = 0 THEN 'web' WHEN id % 101 = 0 THEN 'rare' ELSE 'books' END AS source",
    )


def test_query_meets_capped_and_redistributed_targets(
    spark, corpus_source, corpus_rows
):
    sizes = Counter()
    for row in corpus_rows:
        sizes[row["source"]] += len(split_into_words(row["text"]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}
    targets = reference_budget_allocation(sizes, weights, 1.5 * sizes.total())

    actual = queries.source_mix(spark, corpus_source).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.size, row.source_size) for row in actual
    ) == to_sorted_tuples(
        (row["doc_id"], len(split_into_words(row["text"])), sizes[row["source"]])
        for row in corpus_rows
    )
    for source, target in targets.items():
        rows = [row for row in actual if row.source == source]
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(r.size for r in rows) / 2 + 1
        )


def test_smaller_budget_samples_are_subsets_of_larger_ones(skewed):
    budgets = [0, 0.3, 0.9, 1.6, 5]
    plan = plan_mix(skewed, weights_by_source({"web": 1, "rare": 1}, others=2), budgets)
    previous_copies = Counter()
    for budget in budgets:
        rows = plan.allot(skewed, budget).collect()
        copies = Counter({row.doc_id: row.copies for row in rows})
        assert previous_copies <= copies
        assert abs(sum(row.taken - min(budget, 2) * row.size for row in rows)) <= 3 * 5
        previous_copies = copies
    assert set(previous_copies.values()) == {2}
    with pytest.raises(ValueError, match="budgets"):
        plan.mix(skewed, 0.5)


def test_mix_depends_on_seed_but_not_on_partitioning_or_broadcast(skewed, monkeypatch):
    def run_mix(docs, seed=0):
        return to_sorted_tuples(
            plan_mix(docs, round_robin_weights([3, 1]), [1], seed=seed).mix(docs, 1)
        )

    baseline = run_mix(skewed)
    assert run_mix(skewed, seed=1) != baseline
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    assert run_mix(skewed.repartition(7)) == baseline


def test_allocation_handles_edge_case_sources_and_rows(spark):
    rows = [
        *[(1, "a b", None), (1, "a b", None), (None, "c d", None), (2, None, None)],
        *[(3, "", "wordless"), (4, "e f g h i j", "unwanted")],
    ]
    docs = with_conflicting_columns(frame(spark, rows, SOURCE_DOCS_SCHEMA))
    plan = plan_mix(docs, weights_by_source({None: 1, "wordless": 5}), [1])
    null_source_docs = docs.where(isnull("source"))
    assert to_sorted_tuples(plan.mix(docs, 1)) == to_sorted_tuples(
        null_source_docs.union(null_source_docs)
    )
    assert to_sorted_tuples(
        plan.allot(docs, 1).select("source", "target", "hash").distinct()
    ) == to_sorted_tuples(
        [(None, 12.0, "mine"), ("wordless", 0.0, "mine"), ("unwanted", 0.0, "mine")]
    )
