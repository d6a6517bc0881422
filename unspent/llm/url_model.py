"""Character-level language models that classify URLs, using only DataFrame functions.

Each class has a variable-order Markov model with Witten-Bell smoothing: a character's probability
is interpolated over all sufficiently frequent contexts, from the empty one to the longest. A URL's
score is the mean log-likelihood ratio per character; higher means more likely to be blocked. Platt
scaling on held-out URLs calibrates the scores into probabilities.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    substring,
    try_element_at,
    unhex,
    when,
)

from unspent.functions.draws import uniform
from unspent.llm.frames import LookupTable, salted_join, pack_columns, unpack_columns
from unspent.llm.text import ascii_lower, empty_if_null
from unspent.sources.scratch import materialize

CLASSES = ("allowed", "blocked")
CONTEXT_CHARS = 4
MIN_CONTEXT_COUNT = 3
# Backoff weight given to the next shorter context, per distinct symbol seen after a context.
ESCAPE_WEIGHT = 4
HELD_OUT_SHARE = 0.2

# The alphabet is printable ASCII without uppercase letters. Digits share one symbol, as they are
# mostly IDs and would only add noise. OTHER replaces any other character, and END marks the end.
START, END, OTHER = "\x02", "\x03", "\x1a"
ALPHABET_SIZE = 95 - 26 - 9 + 2

# Scores are logarithms of bounded ratios, so their histogram has at most a few thousand bins.
BIN_DIGITS = 2


class UrlModel(NamedTuple):
    """Per-context counts for both classes, and the coefficients that map a score to log-odds."""

    contexts: LookupTable
    slope: float
    intercept: float

    def score(self, df: DataFrame, spread: str) -> DataFrame:
        """Add `score` and `block_probability` for each row's `url`, treating null as empty.

        Each distinct URL is scored once. `spread` names a column, such as an ID, used to salt the
        join for very frequent URLs.
        """
        keyed = pack_columns(
            df, address=_normalize_url("url"), spread=col(spread)
        ).withColumn("key", _url_hash())
        scores = _score_urls(keyed.select("key", "address").distinct(), self.contexts)
        log_odds = self.slope * col("score") + self.intercept
        scored = salted_join(keyed, scores, ["key"], "spread")
        scored = scored.withColumn("block_probability", 1 / (1 + exp(-log_odds)))
        return unpack_columns(scored, "score", "block_probability")


def fit_url_model(examples: DataFrame) -> UrlModel:
    """Train a model on `url` and the boolean label `blocked`, ignoring rows with a null label.

    URLs are deduplicated per label. A fifth of them, selected by hash, are held out for
    calibration. If the held-out set is missing a class, raw scores are used as log-odds.
    If the training set is missing a class, nothing can be learned and every probability is 0.
    """
    labelled = examples.where(isnotnull("blocked"))
    urls = materialize(
        labelled.select(_normalize_url("url").alias("address"), "blocked")
        .distinct()
        .withColumns({"key": _url_hash(), "allowed": ~col("blocked")})
        .withColumn("held_out", uniform(0, "key") < HELD_OUT_SHARE)
    )
    training = urls.where("NOT held_out")
    held_out = urls.where("held_out")
    contexts = LookupTable(_count_contexts(training))
    if not all(training.agg(*(count_if(label) for label in CLASSES)).first()):
        return UrlModel(contexts, 0.0, -math.inf)
    bins = (
        _score_urls(held_out.select("key", "blocked", "address"), contexts)
        .groupBy(F.round("score", BIN_DIGITS))
        .agg(count_if(~col("blocked")), count_if("blocked"))
    )
    return UrlModel(contexts, *fit_platt_scaling(sorted(map(tuple, bins.collect()))))


def fit_platt_scaling(bins: Sequence[tuple[float, int, int]]) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit to bins of (score, negatives, positives).

    See Platt, "Probabilistic Outputs for Support Vector Machines" (1999), whose smoothed targets
    keep the fit finite when the classes are separable. Falls back to the identity if a class is
    missing or the fitted slope is not positive.
    """
    negatives, positives = (sum(counts[i] for counts in bins) for i in (1, 2))
    if not negatives or not positives:
        return 1.0, 0.0
    neg_target = 1 / (negatives + 2)
    pos_target = (positives + 1) / (positives + 2)
    points = [
        (score, neg + pos, neg * neg_target + pos * pos_target)
        for score, neg, pos in bins
    ]

    def log_loss(slope: float, intercept: float) -> float:
        logits = (
            (slope * score + intercept, count, target_sum)
            for score, count, target_sum in points
        )
        return sum(
            n * (max(z, 0) + math.log1p(math.exp(-abs(z)))) - t * z
            for z, n, t in logits
        )

    slope, intercept = 0.0, math.log(positives / negatives)
    for _ in range(50):
        # Newton's method with backtracking: halve the step until it does not increase the loss.
        grad_slope = grad_intercept = hess_cross = 0.0
        hess_slope = hess_intercept = 1e-9
        for score, count, target_sum in points:
            prob = (1 + math.tanh((slope * score + intercept) / 2)) / 2
            residual = target_sum - count * prob
            weight = count * prob * (1 - prob)
            grad_slope = grad_slope + residual * score
            grad_intercept = grad_intercept + residual
            hess_slope = hess_slope + weight * score**2
            hess_intercept = hess_intercept + weight
            hess_cross += weight * score
        determinant = max(hess_slope * hess_intercept - hess_cross**2, 1e-18)
        slope_step = (
            hess_intercept * grad_slope - hess_cross * grad_intercept
        ) / determinant
        intercept_step = (
            hess_slope * grad_intercept - hess_cross * grad_slope
        ) / determinant
        previous_loss = log_loss(slope, intercept)
        while log_loss(slope + slope_step, intercept + intercept_step) > previous_loss:
            slope_step = slope_step / 2
            intercept_step = intercept_step / 2
        slope, intercept = slope + slope_step, intercept + intercept_step
        if previous_loss - log_loss(slope, intercept) < 1e-9:
            break
    return (slope, intercept) if slope > 0 else (1.0, 0.0)


def _normalize_url(url: str) -> Column:
    """Lowercase a URL and strip its scheme and fragment."""
    return regexp_replace(
        ascii_lower(empty_if_null(url)), "(?s)^[a-z][a-z0-9+.-]*://|#.*", ""
    )


def _url_hash() -> Column:
    return unhex(sha2("address", 256))


def _explode_ngrams(urls: DataFrame) -> DataFrame:
    """Return one row per character, including END, as a `gram` prefixed by its longest context."""
    symbols = regexp_replace(regexp_replace("address", "[1-9]", "0"), "[^ -~]", OTHER)
    padded = concat(lit(START * CONTEXT_CHARS), symbols, lit(END))
    ngrams = regexp_extract_all(padded, lit(f"(?=(.{{{CONTEXT_CHARS + 1}}}))"))
    return urls.withColumn("gram", explode(ngrams)).drop("address")


def _explode_contexts(ngrams: DataFrame) -> DataFrame:
    """Return one row per `context` of each n-gram's last `symbol`."""
    lengths = range(CONTEXT_CHARS + 1)
    contexts = array(*(substring("gram", CONTEXT_CHARS + 1 - n, n) for n in lengths))
    symbol = substring("gram", -1, 1).alias("symbol")
    return ngrams.select("*", symbol, explode(contexts).alias("context"))


def _count_contexts(urls: DataFrame) -> DataFrame:
    """Count next symbols by context and class: `total`, distinct (`kinds`) and per-symbol `counts`."""
    ngram_counts = (
        _explode_ngrams(urls)
        .groupBy("gram")
        .agg(*(count_if(c).alias(c) for c in CLASSES))
    )
    symbol_counts = (
        _explode_contexts(ngram_counts)
        .groupBy("context", "symbol")
        .agg(*(F.sum(label).alias(label) for label in CLASSES))
    )

    def summarize_class(label: str) -> Column:
        is_observed = col(label) > 0
        counts = map_from_entries(
            collect_list(when(is_observed, struct("symbol", label)))
        )
        return struct(
            F.sum(label).alias("total"),
            count_if(is_observed).alias("kinds"),
            counts.alias("counts"),
        ).alias(label)

    contexts = symbol_counts.groupBy("context").agg(*map(summarize_class, CLASSES))
    return contexts.where(
        greatest(*(f"{label}.total" for label in CLASSES)) >= MIN_CONTEXT_COUNT
    )


def _score_urls(urls: DataFrame, contexts: LookupTable) -> DataFrame:
    """Replace each `address` with its `score`. Input rows must be distinct."""
    ngrams = _explode_ngrams(urls)
    log_ratios = LookupTable(
        _compute_log_likelihood_ratios(ngrams.select("gram").distinct(), contexts)
    )
    # Average as decimals so that the result does not depend on summation order.
    score = avg(col("log_ratio").cast("decimal(18,12)")).cast("double")
    group_keys = [name for name in urls.columns if name != "address"]
    return (
        log_ratios.join(ngrams, ["gram"], "key")
        .groupBy(*group_keys)
        .agg(score.alias("score"))
    )


def _compute_log_likelihood_ratios(
    ngrams: DataFrame, contexts: LookupTable
) -> DataFrame:
    """Compute the blocked-to-allowed log-likelihood ratio of each n-gram's last symbol."""

    def smoothed_probability(label: str) -> Column:
        stats = col(label)
        count = coalesce(try_element_at(stats["counts"], col("symbol")), lit(0))
        escape_count = ESCAPE_WEIGHT * stats["kinds"]
        term = struct(
            length("context"),
            (count / (stats["total"] + escape_count)).alias("own"),
            (escape_count / (stats["total"] + escape_count)).alias("escape"),
        )
        terms = sort_array(
            collect_list(when(stats["total"] >= MIN_CONTEXT_COUNT, term))
        )
        return aggregate(
            terms, lit(1 / ALPHABET_SIZE), lambda acc, x: x["own"] + x["escape"] * acc
        )

    context_stats = contexts.join(
        _explode_contexts(ngrams), ["context"], "gram", "left"
    )
    log_ratio = log(smoothed_probability("blocked") / smoothed_probability("allowed"))
    return context_stats.groupBy("gram").agg(log_ratio.alias("log_ratio"))
