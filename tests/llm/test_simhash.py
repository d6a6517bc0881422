"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force references."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    to_sorted_tuples,
    frame,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from unspent.llm import queries, simhash
from unspent.llm.bk_tree import BkTree
from unspent.llm.components import EDGES_SCHEMA, connected_components


def reference_simhash(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = split_into_words(lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_components(fingerprints, radius):
    """Map each key to the smallest key in its component, linking pairs within `radius` bits."""
    labels = {key: key for key in fingerprints}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_clustered_fingerprints(count):
    """Generate signed fingerprints: a third near one centre, most of the rest in short chains."""
    rng = random.Random(1)
    values = [2**63]
    for n in range(count):
        base = (
            values[0]
            if n % 3 == 0
            else rng.choice(values) if n % 7 else rng.getrandbits(64)
        )
        values.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    return [value - 2**64 * (value >= 2**63) for value in values]


def test_near_duplicate_query_matches_brute_force(spark, corpus_source, corpus_rows):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"]) for row in corpus_rows
    }
    labels = reference_components(fingerprints, 2)
    assert len(set(labels.values())) < len(set(fingerprints.values()))
    assert to_sorted_tuples(
        queries.near_copies(spark, corpus_source)
    ) == to_sorted_tuples(
        (doc_id, f"{value:016x}", labels[doc_id])
        for doc_id, value in fingerprints.items()
    )


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = [*generate_clustered_fingerprints(300), 0, -1]
    indexed = fingerprints[100:]
    probes = fingerprints[:200] + fingerprints[-2:]
    matches = BkTree.build(np.array(indexed)).within(np.array(probes), radius)
    assert sorted(zip(*(side.tolist() for side in matches))) == sorted(
        (a, b) for a in probes for b in set(indexed) if hamming_distance(a, b) <= radius
    )


@pytest.mark.parametrize("radius, broadcast_nodes", [(2, 10**6), (2, 0), (3, 10**6)])
def test_splitting_oversized_buckets_preserves_components(
    spark, monkeypatch, radius, broadcast_nodes
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", 48)
    monkeypatch.setattr(simhash, "SHARD_NODES", 100)
    monkeypatch.setattr(simhash, "PROBES_AT_ONCE", 16)
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", broadcast_nodes)
    fingerprints = generate_clustered_fingerprints(900)
    edges_df = simhash.find_hamming_edges(
        frame(spark, zip(fingerprints), "fingerprint long"), radius
    )
    labels = reference_components(dict(zip(fingerprints, fingerprints)), radius)
    assert to_sorted_tuples(connected_components(edges_df)) == to_sorted_tuples(
        p for p in labels.items() if p[0] != p[1]
    )


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(2).sample(range(-300, 300), 600)
    star = [(5_000, leaf) for leaf in range(1_000, 1_400)]
    components_df = connected_components(
        frame(spark, [*pairwise(chain), *star, (7, 7)], EDGES_SCHEMA)
    )
    assert to_sorted_tuples(components_df.groupBy("parent").count()) == [
        (-300, 599),
        (1_000, 400),
    ]


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = generate_text(3, 3_000)
    second_text = generate_text(4, 200)
    third_text = generate_text(5, 200)
    rows = [
        *[(3, long_text), (2, long_text + " more"), (None, long_text.upper())],
        *[(3, second_text), (3, second_text), (4, second_text)],
        *[(None, third_text), (None, third_text)],
        *[(6, None), (5, " "), (7, "short")],
    ]
    docs_df = with_conflicting_columns(frame(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(
        [
            (2, long_text + " more"),
            (3, second_text),
            (None, third_text),
            (5, " "),
            (7, "short"),
        ]
    )
    assert to_sorted_tuples(
        simhash.group_near_duplicates(docs_df).drop("fingerprint")
    ) == to_sorted_tuples(
        zip([row[0] for row in rows], [2, 2, 2, 3, 3, 3, None, None, 5, 5, 7])
    )


def test_only_duplicate_candidates_are_shuffled_and_only_once(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unique_rows = [(n, generate_text(n, 30)) for n in range(100, 140)]
    duplicate_text = generate_text(6, 30)
    null_id_text = generate_text(7, 30)
    rows = [
        *unique_rows,
        *[
            (1, duplicate_text),
            (2, duplicate_text),
            (None, duplicate_text),
            (None, null_id_text),
        ]
        * 20,
    ]
    deduplicated_df = simhash.drop_near_duplicates(frame(spark, rows))
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    passthrough_plan, _, aggregate_plan = plan.partition("Aggregate")
    assert (
        "Union" in passthrough_plan
        and "Exchange hashpartitioning" not in passthrough_plan
    )
    assert aggregate_plan.count("Exchange hashpartitioning") == 1
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        [*unique_rows, (1, duplicate_text), (None, null_id_text)]
    )


def test_empty_table_has_no_groups(spark):
    assert simhash.group_near_duplicates(frame(spark, [])).collect() == []
