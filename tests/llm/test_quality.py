"""Test quality statistics against brute force and learned rules against held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpus import (
    to_sorted_tuples,
    frame,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from unspent.llm import quality, queries
from unspent.llm.decision_list import DecisionList, learn_decision_list

LABELS_SCHEMA = "doc_id long, quality int"


def reference_statistics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_query_matches_reference_statistics(spark, corpus_source, corpus_rows):
    actual = queries.quality_verdicts(spark, corpus_source).collect()
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(
        (row["doc_id"], *reference_statistics(row["text"])) for row in corpus_rows
    )
    assert all(
        row.kept == (not row.base_failed and row.learned_rule is None) for row in actual
    )


@pytest.mark.parametrize("position_bits", [quality.POSITION_BITS, 62])
def test_repeated_trigram_counts_are_exact_with_hash_collisions(
    spark, monkeypatch, position_bits
):
    monkeypatch.setattr(quality, "POSITION_BITS", position_bits)
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "b", "ab", "A", "c\n"], k=n % 70))
        for n in range(210)
    ]
    evaluated = quality.apply_quality_rules(
        frame(spark, enumerate(texts)), DecisionList()
    )
    assert to_sorted_tuples(
        evaluated.select("doc_id", *quality.OUTPUT_STATISTICS, "base_failed")
    ) == to_sorted_tuples(
        (n, *reference_statistics(text)) for n, text in enumerate(texts)
    )


def test_base_rules_accept_text_exactly_at_thresholds(spark):
    unique = [f"w{n}" for n in range(50)]
    at_limit = unique[:15] * 2 + unique[20:]
    over_limit = unique[:15] * 2 + unique[21:]
    docs = frame(
        spark,
        enumerate(
            " ".join(words) for words in (unique, unique[1:], at_limit, over_limit)
        ),
    )
    filtered = quality.drop_low_quality(docs, DecisionList())
    assert to_sorted_tuples(filtered.select("doc_id")) == [(0,), (2,)]


def test_learned_rules_generalize_to_held_out_documents(spark, medium_source):
    docs = queries.read_table(spark, medium_source, "documents")
    labels = queries.read_table(spark, medium_source, "labels")
    rules = quality.learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    held_out = docs.join(labels.where("doc_id % 2 = 1"), "doc_id")
    evaluated = quality.apply_quality_rules(held_out, rules).where("NOT base_failed")
    pass_rates = dict(
        evaluated.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] >= 0.98
    assert pass_rates[0] <= 0.1


def test_sequential_covering_learns_conjunction_and_second_rule_from_noisy_labels(
    spark,
):
    rng = np.random.default_rng(0)
    x, y, z = rng.random((3, 4_000))
    true_labels = ((x > 0.6) & (y <= 0.4)) | (z > 0.9)
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.03)
    rules = learn_decision_list(
        {"x": x[:3_000], "y": y[:3_000], "z": z[:3_000]}, noisy_labels[:3_000]
    )
    assert 2 <= len(rules.rules) <= 4
    assert max(map(len, rules.rules)) <= 4

    rows = zip(*(values[3_000:].tolist() for values in (x, y, z, true_labels)))
    held_out = frame(spark, rows, "x double, y double, z double, truth boolean")
    matched = rules.first_match({name: col(name) for name in "xyz"}).isNotNull()
    assert held_out.where(matched != col("truth")).count() <= 15


@pytest.mark.parametrize("labels", [[], [True] * 6, [False] * 6, [True, False] * 3])
def test_learns_no_rules_from_single_class_or_constant_feature(labels):
    assert (
        learn_decision_list({"x": np.ones(len(labels))}, np.array(labels, bool)).rules
        == ()
    )


def test_handles_edge_case_labels_and_rows(spark):
    clean = [(n, generate_text(n, 80)) for n in range(8)]
    low_quality = [(n, generate_text(n, 80).replace(" ", "### ")) for n in range(8, 16)]
    docs = with_conflicting_columns(
        frame(spark, [*clean, *low_quality, clean[0], (None, low_quality[0][1])])
    )
    edge_cases = [(0, 0), (1, None), (None, 0), (99, 0), (9, 0)]
    labels = frame(
        spark, [*((n, int(n < 8)) for n in range(14)), *edge_cases], LABELS_SCHEMA
    )
    rules = quality.learn_quality_rules(docs, labels)
    assert to_sorted_tuples(quality.drop_low_quality(docs, rules)) == to_sorted_tuples(
        docs.where("doc_id < 8")
    )
    assert (
        quality.apply_quality_rules(docs, rules)
        .where("n_words = 80 AND row = 'mine'")
        .count()
        == 18
    )
    assert quality.learn_quality_rules(docs, labels, max_examples=1) == DecisionList()
    assert (
        quality.learn_quality_rules(docs, frame(spark, [], LABELS_SCHEMA))
        == DecisionList()
    )
