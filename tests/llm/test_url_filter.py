"""Test URL rules on handwritten cases, and language models against brute force and on unseen URLs.

All URLs are synthetic.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, expr

from tests.llm.corpus import to_sorted_tuples, frame, with_conflicting_columns
from unspent.llm import frames, queries, url_model
from unspent.llm.url_filter import classify_urls

PAGES_SCHEMA = "page_id long, url string"
EXAMPLES_SCHEMA = "page_id long, url string, blocked boolean"

# Each case is a URL followed by its expected host, path and matching rule.
CASES = [
    ("https://A.COM/x?y=/z#f", "a.com", "/x", "com/"),
    ("https://a.com", "a.com", "", None),
    ("https://a.com?q=/", "a.com", "", None),
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/"),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("ftp://net/es/a\nb#c", "net", "/es/a\nb", "net/es/"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None),
    ("x://ÄB.org/r?to=http://a.com/", "Äb.org", "/r", None),
    ("a.com/en/", "", "", None),
    ("http://a.org/" + "é" * 200_000, "a.org", "/" + "é" * 200_000, None),
    ("", "", "", None),
    (None, "", "", None),
]


def generate_labelled_urls(count, seed):
    rng = random.Random(seed)
    words_by_label = (
        ("library", "museum", "school", "atlas"),
        ("casino", "bonus", "win", "bet"),
    )
    for page_id in range(count):
        blocked = rng.random() < 0.3
        host = "-".join(rng.choices(words_by_label[blocked], k=2))
        yield page_id, f"https://{host}.example/{rng.randrange(10**4)}", blocked


def test_parses_host_and_path_and_matches_longest_rule(spark):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[3])]
    pages_df = with_conflicting_columns(
        frame(spark, ((n, case[0]) for n, case in cases), PAGES_SCHEMA)
    )
    rows = classify_urls(pages_df, queries.URL_RULES).collect()
    actual = (
        (row.page_id, row.url, row.host, row.path, row.rule, row.key) for row in rows
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (n, *case, "mine") for n, case in cases
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    for row in rows:
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == verdict_by_rule.get(row.rule, model_verdict)


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_scores_match_reference_witten_bell_model(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(url_model, "HELD_OUT_SHARE", 0)
    examples = list(generate_labelled_urls(120, seed=0))

    def iter_ngrams(url):
        padded = "^^^^" + re.sub("[0-9]", "0", url.removeprefix("https://")) + "$"
        for i in range(4, len(padded)):
            yield [padded[i - length : i] for length in range(5)], padded[i]

    ngram_counts = defaultdict(Counter)
    for url, blocked in {example[1:] for example in examples}:
        for contexts, symbol in iter_ngrams(url):
            for context in contexts:
                ngram_counts[blocked, context][symbol] += 1

    def log_probability(blocked, contexts, symbol):
        probability = 1 / url_model.ALPHABET_SIZE
        for counts in (ngram_counts[blocked, context] for context in contexts):
            if counts.total() >= url_model.MIN_CONTEXT_COUNT:
                escapes = url_model.ESCAPE_WEIGHT * len(counts)
                probability = (counts[symbol] + escapes * probability) / (
                    counts.total() + escapes
                )
        return math.log(probability)

    model = url_model.fit_url_model(frame(spark, examples * 2, EXAMPLES_SCHEMA))
    unseen = [*generate_labelled_urls(20, seed=1), (20, "https://qq.zz/_", None)]
    for row in model.score(frame(spark, unseen, EXAMPLES_SCHEMA), "page_id").collect():
        log_ratios = [
            log_probability(True, *ngram) - log_probability(False, *ngram)
            for ngram in iter_ngrams(row.url)
        ]
        assert row.score == pytest.approx(sum(log_ratios) / len(log_ratios), abs=1e-9)


def test_probabilities_are_accurate_and_calibrated_on_unseen_urls(spark):
    rng = random.Random(2)
    noisy_examples = [
        (n, url, label ^ (rng.random() < 0.1))
        for n, url, label in generate_labelled_urls(3_000, seed=2)
    ]
    model = url_model.fit_url_model(frame(spark, noisy_examples, EXAMPLES_SCHEMA))
    scored_df = model.score(
        frame(spark, generate_labelled_urls(500, seed=3), EXAMPLES_SCHEMA), "page_id"
    )
    accuracy_expr = expr("avg(int((block_probability > 0.5) = blocked))")
    class_metrics_df = scored_df.groupBy("blocked").agg(
        accuracy_expr, avg("block_probability")
    )
    for blocked, accuracy, mean_probability in class_metrics_df.collect():
        assert accuracy >= 0.95
        assert mean_probability == pytest.approx(0.9 if blocked else 0.1, abs=0.07)


def test_platt_scaling_recovers_coefficients_and_handles_degenerate_bins():
    probabilities = {
        score / 4: 1 / (1 + math.exp(1 - 3 * score / 4)) for score in range(-8, 9)
    }
    bins = [
        (score, round(1e5 * (1 - p)), round(1e5 * p))
        for score, p in probabilities.items()
    ]
    assert url_model.fit_platt_scaling(bins) == pytest.approx((3, -1), abs=0.01)
    slope, intercept = url_model.fit_platt_scaling([(1.0, 50, 0), (3.0, 0, 50)])
    assert -intercept / slope == pytest.approx(2)
    assert url_model.fit_platt_scaling([(1.0, 5, 0)]) == (1, 0)
    assert all(map(math.isfinite, url_model.fit_platt_scaling([(1.0, 5, 2)])))


@pytest.mark.parametrize(
    "urls", [[], ["http://example.com/en/1", "http://example.org/en/1"]]
)
def test_only_rules_block_without_examples_of_both_classes(spark, urls):
    classified_df = classify_urls(
        frame(spark, enumerate(urls), PAGES_SCHEMA), queries.URL_RULES
    ).orderBy("page_id")
    assert [row.verdict for row in classified_df.collect()] == ["block", "allow"][
        : len(urls)
    ]


def test_query_classifies_every_page_and_model_agrees_with_rules(spark, medium_source):
    rows = queries.url_verdicts(spark, medium_source).collect()
    assert len(rows) == queries.read_table(spark, medium_source, "pages").count()
    agreements = [
        (r.block_probability > 0.5) == (r.verdict == "block") for r in rows if r.rule
    ]
    assert sum(agreements) >= 0.9 * len(agreements)
