"""Generate synthetic raw test rows, randomly sampled around business rule boundaries."""

import random
from datetime import datetime, timedelta

from unspent.functions.times import start_of_day
from unspent.settings import AS_OF, BACKTEST_DAY, BACKTEST_SNAPSHOTS, MONTH_END_CLOSES

ANCHOR_DATES = [
    AS_OF,
    AS_OF,
    BACKTEST_DAY,
    *BACKTEST_SNAPSHOTS[-3:],
    *MONTH_END_CLOSES[-3:],
]
DAY_SHIFTS = [-63, -56, -35, -28, -28, -27, -21, -14, -7, -6, -1, 0, 0, 1, 7]
MICROSECOND_SHIFTS = [-1, 0, 0, 0, 1, 12 * 3_600_000_000]
DELAY_DAYS = [-1, 0, 0, 0, 1, 7, 28, 90]
FIRST_ID = 10_000


def generate_raw_rows(seed: int, students: int = 40) -> dict[str, list[tuple]]:
    """Generate rows for the four typed raw tables, with ids that no other test data uses."""
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    def random_timestamp() -> datetime:
        offset = timedelta(
            rng.choice(DAY_SHIFTS), microseconds=rng.choice(MICROSECOND_SHIFTS)
        )
        return start_of_day(rng.choice(ANCHOR_DATES)) + offset

    def random_id(count: int) -> int:
        return FIRST_ID + rng.randrange(count)

    def random_event(*field_choices: list) -> tuple:
        """Return a student id (possibly unknown), event time, sampled fields and load time."""
        event_time = random_timestamp()
        loaded_at = start_of_day(event_time.date()) + timedelta(rng.choice(DELAY_DAYS))
        values = (random_id(students + 3), event_time, *map(rng.choice, field_choices))
        return *map(maybe_null, values), loaded_at

    def random_segments() -> tuple:
        return tuple(maybe_null(rng.choice(["a", "a", "b", "A", ""])) for _ in range(4))

    plan_choices = [-2, 0, 1, 3, 4, 4, 7, 12, 13], [
        "0.00",
        "-1.00",
        "10.00",
        "10.00",
        "19.99",
    ]
    lesson_hours = ["-1.00", "0.00", "0.50", "0.83", "1.00", "1.00", "2.00"]
    return {
        "raw_students": [
            (
                FIRST_ID + n,
                maybe_null(random_timestamp()),
                *random_segments(),
                random_timestamp() - timedelta(40),
            )
            for n in range(students)
        ],
        "raw_payments": [
            (FIRST_ID + n, *random_event(*plan_choices)) for n in range(students * 5)
        ],
        "raw_lessons": [
            (random_id(students * 30), *random_event(lesson_hours))
            for _ in range(students * 20)
        ],
        "payment_updates": [
            (
                FIRST_ID + n,
                random_id(students * 6),
                *random_event(*plan_choices, [True, False, False]),
            )
            for n in range(students * 2)
        ],
    }
