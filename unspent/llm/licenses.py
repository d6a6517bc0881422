"""Licence detection by canonical digest, using only DataFrame functions.

Canonicalization roughly follows the SPDX matching guidelines: it normalizes case and spelling and
removes copyright lines, punctuation and whitespace. The SHA-256 of the result is joined with the
digests of known licences. Only an entire text, paragraph or line can match, which avoids false
positives from a licence with an extra condition or a sentence that merely mentions one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
    xxhash64,
)

from unspent.llm.frames import LookupTable
from unspent.llm.text import let, empty_if_null

# Maps variant word prefixes to their canonical spelling.
CANONICAL_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a lowercased copyright line after any comment markers: "copyright" with a symbol, year or
# placeholder, or a symbol with a year. Also consumes "all rights reserved" on the next line. Lines
# that merely start with "copyright holders" or with "(c)" as a list item do not match.
COPYRIGHT_LINE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}©\n]*"
    r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)[ \t]*\d{4}).*"
    r"(?:\n[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$)?"
)


def canonicalize_lines(text: Column | str) -> Column:
    """Normalize a text to the letters and digits used for matching, preserving line breaks."""
    text = regexp_replace(lower(empty_if_null(text)), r"\r\n?", "\n")
    text = regexp_replace(text, COPYRIGHT_LINE_PATTERN, "")
    text = regexp_replace(text, r"copyright([^\p{L}\p{N}]+)owner", "copyright$1holder")
    for variant, canonical in CANONICAL_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def canonical_digest(text: Column | str) -> Column:
    """Return the SHA-256 of an entire text in canonical form, ignoring line wrapping."""
    return _digest(canonicalize_lines(text))


def scan_licenses(docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match every document against a `catalog` of `license` and `text` or its canonical `digest`.

    Returns `doc_id`, `canonical_sha256`, `license` (set if the entire document matches) and
    `licenses` (all matches of the document or any of its paragraphs or lines, sorted). If several
    licences have the same text, `license` is the first by name.

    Null and empty texts match nothing. Catalog rows with no name, or with no letters or digits, are
    ignored. Rows with the same ID and text are deduplicated. Other columns are ignored.
    """
    license_lookup = LookupTable(_get_catalog_digests(catalog))
    doc_keys = ["doc_id", "text_hash"]
    candidates = docs.select(
        "doc_id",
        xxhash64(empty_if_null("text")).alias("text_hash"),
        posexplode(let(canonicalize_lines("text"), _extract_match_candidates)).alias(
            "position", "unit"
        ),
    ).select(
        *doc_keys,
        F.expr("position = 0 AS entire"),
        _digest(col("unit")).alias("digest")
    )
    joined = license_lookup.join(candidates, ["digest"], "text_hash", "left")
    return (
        joined.where("entire OR license IS NOT NULL")
        .groupBy(*doc_keys)
        .agg(
            F.min(when(col("entire"), col("digest"))).alias("canonical_sha256"),
            F.min(when(col("entire"), col("license"))).alias("license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
        .drop("text_hash")
    )


def _get_catalog_digests(catalog: DataFrame) -> DataFrame:
    digest_exprs = {"digest": lower("digest"), "text": canonical_digest("text")}
    available_exprs = [
        expr for column, expr in digest_exprs.items() if column in catalog.columns
    ]
    if not available_exprs:
        raise ValueError("a catalog needs the column text or digest")
    digests = catalog.select("license", coalesce(*available_exprs).alias("digest"))
    return digests.where(
        isnotnull("license") & (digests.digest != _digest(lit("")))
    ).distinct()


def _extract_match_candidates(lines: Column) -> Column:
    """Return an array of the entire text followed by its distinct paragraphs and lines."""
    candidates = concat(array(lines), split(lines, "\n\n+"), split(lines, "\n"))
    return array_distinct(candidates)


def _digest(lines: Column) -> Column:
    return sha2(replace(lines, lit("\n")), 256)
