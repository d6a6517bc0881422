"""Factory that creates a streaming job by name, with the static tables it needs."""

from datetime import date
from decimal import Decimal

from unspent.operators.cycles import Cycles
from unspent.operators.rates import global_rate
from unspent.operators.usage import measure_usage
from unspent.settings import AS_OF
from unspent.sources.raw import read_payments_and_lessons, read_raw
from unspent.sources.warehouse import Warehouse
from unspent.streaming.breakage import CycleClose, OpenEstimates, PaceAlerts
from unspent.streaming.ingest import DailyBookings, LessonCsvIngest, LessonVersions
from unspent.streaming.job import StreamJob
from unspent.streaming.subscriptions import IdlePayments, SubscriptionSpells

JOBS_BY_LAYER: dict[str, type[StreamJob]] = {
    job_cls.layer: job_cls
    for job_cls in (
        LessonCsvIngest,
        LessonVersions,
        DailyBookings,
        CycleClose,
        OpenEstimates,
        PaceAlerts,
        IdlePayments,
        SubscriptionSpells,
    )
}


def create_job(
    name: str, warehouse: Warehouse, landing: str, source: str, as_of: date = AS_OF
) -> StreamJob:
    """Create the job `name`, with students, static payments and rate from the raw tables at `source`.

    A job that has run before reuses the rate stored on its first run.
    """
    spark = warehouse.spark
    job_cls = JOBS_BY_LAYER[name]
    if job_cls in (CycleClose, IdlePayments):
        return job_cls(warehouse, landing, as_of)
    if job_cls is DailyBookings:
        return job_cls(warehouse, landing, read_raw(spark, source, "raw_students"))
    if job_cls not in (OpenEstimates, PaceAlerts):
        return job_cls(warehouse, landing)

    payments, lessons = read_payments_and_lessons(spark, source)
    cycles = Cycles.of(payments)
    if stored := job_cls.stored_settings(warehouse):
        rate = stored["rate"] and Decimal(stored["rate"])
    else:
        rate = (
            global_rate(measure_usage(cycles, lessons, as_of)).first().avg_pct_unbooked
        )
    if job_cls is PaceAlerts:
        return job_cls(warehouse, landing, cycles, rate)
    return job_cls(
        warehouse, landing, cycles, read_raw(spark, source, "raw_students"), rate, as_of
    )
