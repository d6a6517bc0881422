"""Default business settings, used unless a job overrides them."""

from datetime import date, datetime

from unspent.functions.times import month_ends

# Plan length. Sets the end of a student's last cycle; earlier cycles end at the next payment.
CYCLE_DAYS = 28

# A payment within this many days of the previous one counts as a subscription renewal.
RENEWAL_DAYS = 35

# The latest complete day for the bundled reports. Scheduled runs pass yesterday's date instead.
AS_OF = date(2026, 4, 17)

# Snapshot dates for the single backtest and the rolling backtest.
BACKTEST_DAY = date(2026, 2, 15)
BACKTEST_SNAPSHOTS = (
    date(2025, 9, 30),
    date(2025, 10, 30),
    date(2025, 11, 30),
    date(2025, 12, 15),
    date(2025, 12, 30),
    date(2026, 1, 15),
    date(2026, 1, 30),
    date(2026, 2, 28),
    date(2026, 3, 15),
)

# Dates of the completed month-end financial closes.
MONTH_END_CLOSES = tuple(month_ends(date(2025, 4, 1), date(2026, 3, 31)))

# Timestamps that split the raw tables' history into batches for replay through an incremental job.
LOAD_CUTOFFS = (datetime(2026, 3, 1), datetime(2026, 4, 1))

# Student attributes that define cohorts and dashboard filters.
SEGMENT_COLUMNS = ("country_code", "acquisition_channel", "persona", "first_subject")

# Accepted values by segment column.
ACCEPTED_SEGMENT_VALUES = {
    "acquisition_channel": (
        "Search Ads",
        "Organic",
        "Referral",
        "Social & Video",
        "Email",
        "Employers, B2B",
        "Podcast",
    ),
    "persona": ("career_builder", "hobbyist", "newcomer", "test_taker"),
    "first_subject": (
        "english",
        "spanish",
        "german",
        "japanese",
        "mandarin",
        "arabic",
        "korean",
        "swahili",
    ),
}
