"""Deterministic sampling of students with their full histories, for low-cost trial runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from unspent.functions.amounts import float_divide
from unspent.functions.draws import uniform
from unspent.operators.joins import join_salted
from unspent.operators.rates import training_cycles
from unspent.operators.usage import compute_closed_usage
from unspent.settings import AS_OF
from unspent.sources.scratch import materialize
from unspent.sources.warehouse import Warehouse


def sample_students(
    payments: DataFrame,
    lessons: DataFrame,
    warehouse: Warehouse,
    fraction: float = 0.1,
    seed: int = 0,
    as_of: date = AS_OF,
) -> DataFrame:
    """Sample a `fraction` of the students with a training cycle and estimate the unbooked rate.

    Their payments and lessons are written to the `sample` layer. Sampling hashes `student_id`, so
    each table is filtered during the scan and only sampled rows are shuffled. Returns one row per
    sampled student, each with the overall `estimated_rate` of the sample.
    """
    is_sampled = col("student_id").isNotNull() & (
        uniform(seed, "student_id") < fraction
    )
    payments = payments.where(is_sampled)
    lessons = lessons.where(is_sampled)
    student_stats = materialize(
        training_cycles(compute_closed_usage(payments, lessons, as_of))
        .groupBy("student_id")
        .agg(
            count("*").alias("training_cycles"),
            F.sum("pct_unbooked").alias("share_sum"),
        )
    )
    for table_name, df in {"payments": payments, "lessons": lessons}.items():
        sampled_rows = join_salted(df, student_stats, "student_id", "semi").select(
            df.columns
        )
        warehouse.table("sample", table_name).replace(sampled_rows)
    overall_rate = student_stats.agg(
        float_divide("sum(share_sum)", "sum(training_cycles)")
    )
    return student_stats.select(
        "student_id",
        "training_cycles",
        float_divide("share_sum", "training_cycles").alias("student_rate"),
        overall_rate.scalar().alias("estimated_rate"),
    )
