"""Test stage chaining and edge-case handling in the corpus pipeline."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    to_sorted_tuples,
    frame,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from tests.llm.test_quality import reference_statistics
from tests.llm.test_simhash import reference_simhash, reference_components
from unspent.llm import queries
from unspent.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, corpus_source):
    docs = queries.read_table(spark, corpus_source, "documents")
    stage_rows = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_source))
        stage_rows.append(docs.collect())
        assert set(stage_rows[-1]) <= set(stage_rows[-2])
    raw, filtered, exact_deduped, near_deduped, mixed = stage_rows

    labels = dict(
        row[:2] for row in queries.read_table(spark, corpus_source, "labels").collect()
    )
    base_passed = {row for row in raw if not reference_statistics(row.text)[-1]}
    assert (
        {row for row in base_passed if labels.get(row.doc_id) == 1}
        <= set(filtered)
        < base_passed
    )
    assert all(labels.get(row.doc_id) != 0 for row in filtered)

    ascending_priority = sorted(filtered, key=lambda row: (len(row.text), -row.doc_id))
    assert to_sorted_tuples(exact_deduped) == to_sorted_tuples(
        {
            "".join(split_into_words(row.text)): row for row in ascending_priority
        }.values()
    )

    components = reference_components(
        {row.doc_id: reference_simhash(row.text) for row in exact_deduped}, 2
    )
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        set(components.values())
    )
    assert len(near_deduped) < len(exact_deduped) < len(filtered)

    allocation = frame(spark, near_deduped, DOCUMENTS_SCHEMA)
    allocation = (
        queries.plan_production_mix(allocation)
        .allot(allocation, queries.MIX_BUDGET)
        .collect()
    )
    assert Counter(row.doc_id for row in mixed) == Counter(
        {r.doc_id: r.copies for r in allocation}
    )

    result = corpus_pipeline.run(spark, corpus_source).select(
        "doc_id", "decoded_sha256"
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed
    )


@pytest.mark.parametrize(
    "name, rows_out",
    [
        ("quality_rules", 4),
        ("exact_dedup", 3),
        ("simhash_near_dedup", 3),
        ("byte_bpe", 6),
    ],
)
def test_stage_handles_nulls_duplicates_and_column_conflicts(
    spark, corpus_source, name, rows_out
):
    text = (
        queries.read_table(spark, corpus_source, "documents")
        .where("doc_id = 0")
        .first()
        .text
    )
    rows = [
        *[(-1, text, "en", "web", 1)] * 2,
        *[(None, text, None, None, None), (-2, generate_text(7, 60), "en", None, 1)],
        *[(None, None, None, None, None), (-3, "", "", "", 0)],
    ]
    docs = with_conflicting_columns(frame(spark, rows, DOCUMENTS_SCHEMA))
    result = materialize(STAGES[name](spark, docs, corpus_source))
    assert result.count() == rows_out
    assert name == "byte_bpe" or result.columns == docs.columns


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, corpus_source, name):
    assert materialize(
        STAGES[name](spark, frame(spark, [], DOCUMENTS_SCHEMA), corpus_source)
    ).isEmpty()
