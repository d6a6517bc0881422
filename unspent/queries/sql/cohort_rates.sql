-- uses: day_cohorts
SELECT cohort_level, country_code, persona, acquisition_channel, cycle_count,
    rate::DOUBLE AS avg_pct_unbooked
FROM day_cohorts
