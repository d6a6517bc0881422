"""Data quality checks on the built tables: key constraints, accepted values and coverage."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from unspent.operators import checks
from unspent.plans.build import total_usd
from unspent.plans.models import (
    MART,
    MODELS,
    STAGING_MODELS,
    STG_LESSONS,
    STG_PAYMENTS,
    STG_STUDENTS,
    Model,
)
from unspent.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MART_TYPES = ("actual", "predicted")

ReadModel = Callable[[Model], DataFrame]


class QualityCheck(NamedTuple):
    """A data quality check on a single column."""

    model: Model
    column: str
    name: str

    def violations(self, read_model: ReadModel) -> DataFrame:
        """Return the values or rows that fail the check."""
        df = read_model(self.model)
        match self.name:
            case "unique":
                return checks.find_duplicate_values(df, self.column)
            case "not_null":
                return checks.find_null_rows(df, self.column)
            case "accepted_values":
                return checks.find_unexpected_values(df, self.column, MART_TYPES)
            case "covered_by_mart":
                return checks.find_unmatched_rows(df, self.column, read_model(MART))
        raise ValueError(f"unknown check {self.name}")


CHECKS = (
    QualityCheck(STG_STUDENTS, "student_id", "unique"),
    QualityCheck(STG_STUDENTS, "student_id", "not_null"),
    QualityCheck(STG_PAYMENTS, "payment_id", "unique"),
    QualityCheck(STG_PAYMENTS, "payment_id", "not_null"),
    QualityCheck(STG_PAYMENTS, "payment_id", "covered_by_mart"),
    QualityCheck(STG_PAYMENTS, "student_id", "not_null"),
    QualityCheck(STG_LESSONS, "lesson_id", "unique"),
    QualityCheck(STG_LESSONS, "lesson_id", "not_null"),
    QualityCheck(STG_LESSONS, "student_id", "not_null"),
    QualityCheck(MART, "payment_id", "unique"),
    QualityCheck(MART, "payment_id", "not_null"),
    QualityCheck(MART, "type", "not_null"),
    QualityCheck(MART, "type", "accepted_values"),
)


@dataclass(frozen=True)
class QualityReport:
    """The stored result of every check that ran, and the names of those that failed."""

    rows: DataFrame
    failed: Sequence[str]

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return not self.failed


def count_failures(
    read_model: ReadModel, selected_checks: Sequence[QualityCheck] = CHECKS
) -> DataFrame:
    """Return one row per check with its `failures` count. All checks run even if some fail."""

    def evaluate_check(check: QualityCheck) -> DataFrame:
        return check.violations(read_model).agg(
            lit(check.model.name).alias("model"),
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            count("*").alias("failures"),
        )

    results = reduce(DataFrame.unionByName, map(evaluate_check, selected_checks))
    return results.withColumn("passed", col("failures") == 0)


def summarize_published_models(read_model: ReadModel) -> DataFrame:
    """Return each published model's snapshot date, row count, USD total and check failures."""

    def summarize_model(model: Model) -> DataFrame:
        as_of_date = lit(None) if model in STAGING_MODELS else F.max("as_of_date")
        return read_model(model).agg(
            lit(model.name).alias("model"),
            as_of_date.cast("date").alias("as_of_date"),
            count("*").alias("row_count"),
            total_usd(model),
        )

    summaries = reduce(DataFrame.unionByName, map(summarize_model, MODELS.values()))
    combined = summaries.unionByName(
        count_failures(read_model), allowMissingColumns=True
    )
    return combined.groupBy("model").agg(
        *(F.max(name).alias(name) for name in summaries.columns[1:]),
        coalesce(F.sum("failures"), lit(0)).alias("check_failures"),
    )


def run_checks(
    warehouse: Warehouse,
    target_model: Model | None = None,
    candidate_mart: DataFrame | None = None,
) -> QualityReport:
    """Check all built tables, or just `target_model`, and write results to `audit/check_results`.

    `candidate_mart` is checked in place of the published mart, so it can be tested before release.
    """
    selected_checks = [check for check in CHECKS if target_model in (None, check.model)]
    if not selected_checks:
        raise ValueError(f"{target_model.name} has no checks")

    @cache
    def read_model(model: Model) -> DataFrame:
        if model is MART and candidate_mart is not None:
            return candidate_mart
        return model.table(warehouse).read()

    results_table = warehouse.table(
        "audit", "check_results", description="The latest run of checks."
    )
    results_table.replace(count_failures(read_model, selected_checks).hint("rebalance"))
    results = results_table.read()
    failed_checks = sorted(
        f"{row.model}.{row.column_name} {row.check_name} ({row.failures})"
        for row in results.where("NOT passed").collect()
    )
    if failed_checks:
        logger.error(
            "%d of %d checks failed: %s",
            len(failed_checks),
            len(selected_checks),
            "; ".join(failed_checks),
        )
    return QualityReport(results, failed_checks)
