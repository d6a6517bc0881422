"""URL filtering with hand-written rules, falling back to a model trained on their verdicts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when

from unspent.llm.frames import pack_columns, unpack_columns
from unspent.llm.text import ascii_lower, empty_if_null
from unspent.llm.url_model import UrlModel, fit_url_model

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A `verdict` for URLs with the prefix `path` on a lowercase `host` or its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """Host and path together, such as `example.com/en/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches `host` and `path`."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `score` and `block_probability` to every page.

    `pages` must have `page_id` and `url` columns. The longest matching rule applies, and block rules
    win ties. An unmatched page is blocked if its probability exceeds `block_threshold`. If no
    `model` is given, one is trained on the pages labeled by the rules; it blocks nothing unless both
    classes are present. A URL that is null or lacks `://` gets an empty host and path and is
    classified by the model. Duplicate rows are kept and receive the same verdict.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    packed = pack_columns(
        pages,
        page_id=col("page_id"),
        url=col("url"),
        host=ascii_lower(
            regexp_extract(empty_if_null("url"), HOST_AND_PATH_PATTERN, 1)
        ),
        path=regexp_extract(empty_if_null("url"), HOST_AND_PATH_PATTERN, 2),
    )
    matched_rule = when(lit(False), lit(None).cast("string"))
    blocked_by_rule = when(lit(False), lit(None).cast("boolean"))
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.verdict != BLOCK, r.name)):
        is_match = rule.fits(col("host"), col("path"))
        matched_rule = matched_rule.when(is_match, rule.name)
        blocked_by_rule = blocked_by_rule.when(is_match, rule.verdict == BLOCK)
    packed = packed.withColumns({"rule": matched_rule, "blocked": blocked_by_rule})

    scored = (model or fit_url_model(packed)).score(packed, "page_id")
    should_block = coalesce("blocked", col("block_probability") > block_threshold)
    classified = scored.withColumn(
        "verdict", when(should_block, BLOCK).otherwise(ALLOW)
    )
    return unpack_columns(
        classified, "host", "path", "rule", "verdict", "score", "block_probability"
    )
